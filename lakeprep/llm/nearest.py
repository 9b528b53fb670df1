"""Nearest neighbours by largest inner product, with an inverted multi-index.

Each vector is cut into two halves, which are quantised separately; its cell is
the pair of nearest centroids. A query is first compared with the vectors around its
nearest cell. The worst of the best scores found there, and the extent of
each other cell, tell which cells can't hold a better one. All others are compared
too, so the answer is exact. Vectors without any structure rule out few cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.tables import stored

NEAREST = 20
TRAINING_VECTORS = 20_000
GROUPS = 64
GROUP_ENTRIES = 100_000
GROUP_QUERIES = 20_000
PRODUCTS = 4_000_000


def centroids(points: np.ndarray, k: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """k-means centres of a bounded sample."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = squared_distances(points, centres).argmin(axis=1)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], axis=1)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


class MultiIndex:
    """Centroids of both halves.

    Entries get one more coordinate that brings all of them to the length of the
    longest; the smallest distance to a query is then the largest inner product.
    """

    def __init__(self, sample: np.ndarray, longest: float, cells_per_half: int):
        self.longest, self.cut = longest, (sample.shape[1] + 1) // 2
        points = self.extended(sample)
        self.halves = [centroids(half, cells_per_half) for half in (points[:, : self.cut], points[:, self.cut :])]

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack((vectors, missing))

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(squared_distances(half, c) for half, c in zip((points[:, : self.cut], points[:, self.cut :]), self.halves, strict=True))

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell of each vector, and how far its halves are from the cell's centroids."""
        first, second = self.distances(self.extended(vectors))
        cell = first.argmin(axis=1) * len(self.halves[1]) + second.argmin(axis=1)
        return cell, *(np.sqrt(np.maximum(d.min(axis=1), 0)) for d in (first, second))

    def from_query(self, query: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far the halves of a query are from the centroids of ``cells``."""
        scaled = query * (self.longest / np.linalg.norm(query))
        first, second = (np.sqrt(np.maximum(d[0], 0)) for d in self.distances(np.append(scaled, 0.0)[None]))
        return first[cells // len(second)], second[cells % len(second)]

    def reach(self, query: np.ndarray, score: float) -> float:
        """The squared distance at which an entry has this inner product, with room for rounding."""
        return 2 * self.longest**2 - 2 * self.longest * score / np.linalg.norm(query) + 1e-6 * self.longest**2


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _placed(index: MultiIndex):
    schema = pa.schema([("vector", pa.int64()), ("cell", pa.int64()), ("first", pa.float64()), ("second", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column("vector"), *map(pa.array, index.cells(_matrix(batch.column("embedding"))))], schema=schema)

    return run


def _visiting(index: MultiIndex, cells: pd.DataFrame):
    """The groups that each query has to visit.

    Without a ``floor`` that is the group of the nearest cell; with one, every other
    group with a cell that may hold a score of at least ``floor``.
    """
    schema = pa.schema([("query", pa.int64()), ("floor", pa.float64()), ("groups", pa.list_(pa.int64()))])
    cell, group, first, second = (cells[c].to_numpy() for c in ("cell", "group", "first", "second"))

    def groups(query: np.ndarray, floor: float | None) -> np.ndarray:
        a, b = index.from_query(query, cell)
        nearest = group[(a**2 + b**2).argmin()]
        if floor is None:
            return np.array([nearest])
        least = np.maximum(a - first, 0) ** 2 + np.maximum(b - second, 0) ** 2
        return np.setdiff1d(group[least <= index.reach(query, floor)], [nearest])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [groups(q, floor) for q, floor in zip(_matrix(batch.column("embedding")), batch.column("floor").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("vector"), batch.column("floor"), pa.array(found, schema.field("groups").type)], schema=schema)

    return run


def _compared(nearest: int):
    """Best entries of one group for each query that visits it."""

    def run(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple[int, int, float]] = []
        if len(queries) and len(entries):
            ids, smallest, vectors = entries["vector"].to_numpy(), entries["smallest"].to_numpy(), np.stack(entries["embedding"]).astype(np.float64)
            floors = queries["floor"].fillna(-np.inf).to_numpy(np.float64)
            step = max(1, PRODUCTS // len(vectors))
            for at in range(0, len(queries), step):
                asked = np.stack(queries["embedding"].iloc[at : at + step]).astype(np.float64)
                products = asked @ vectors.T
                least = floors[at : at + step]
                if len(vectors) > nearest:
                    least = np.maximum(least, np.partition(products, -nearest, axis=1)[:, -nearest])
                # Room for rounding: products of a matrix differ a little from those of single vectors.
                close = products >= (least - 1e-9 * np.abs(np.where(np.isfinite(least), least, 0)) - 1e-12)[:, None]
                for query, q, some in zip(queries["query"].iloc[at : at + step], asked, close, strict=True):
                    top = np.flatnonzero(some)
                    exact = (vectors[top] * q).sum(axis=1)
                    best = np.lexsort((smallest[top], -exact))[:nearest]
                    rows += zip([query] * len(best), ids[top[best]].tolist(), exact[best].tolist(), strict=True)
        return pd.DataFrame(rows, columns=["query", "vector", "score"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null, not zero, finite throughout and of the usual length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    good = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite)
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (usual.n if usual else 0))


def nearest_neighbours(vectors: DataFrame, every: int = 20, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` other vectors of each vector whose id is divisible by ``every``.

    ``vectors``: ``vec_id``, ``embedding``. Centroids are fitted on at most
    ``TRAINING_VECTORS`` vectors; every usable one is indexed. Equal vectors are one entry that
    carries its smallest ids, since no answer can hold more of them. Returns
    ``query_id``, ``rank``, ``vec_id``, ``score`` (inner product), ties by the smaller
    vec_id. Unusable vectors neither ask nor answer.
    """
    spark = vectors.sparkSession
    rows = usable(vectors).withColumn("vector", F.xxhash64("embedding"))
    lowest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = stored(
        rows.withColumn("n", lowest).where(F.col("n") <= nearest + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("embedding").alias("embedding")).withColumn("smallest", F.col("ids")[0]),
        "vectors",
    )
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    size = entries.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    if not size.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r.embedding for r in entries.orderBy("vector").select("embedding").limit(TRAINING_VECTORS).collect()], np.float64)
    index = MultiIndex(sample, size.longest, int(min(max(4, size.n**0.5 / 4), 256)))
    placed = stored(entries.select("vector", "embedding").mapInArrow(_placed(index), "vector long, cell long, first double, second double"), "cells")

    # Size and extent of each cell: at most 256 x 256 rows.
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("first").alias("first"), F.max("second").alias("second")).toPandas().sort_values("cell")
    # Neighbouring cells are compared as one group; larger cells are split.
    largest = min(max(nearest + 1, -(-size.n // GROUPS)), GROUP_ENTRIES)
    cells["group"] = (cells["n"].cumsum() - cells["n"]) // largest
    cells["parts"] = -(-cells.groupby("group")["n"].transform("sum") // (2 * largest))
    layout = spark.createDataFrame(cells[["cell", "group", "parts"]])
    parts = layout.select("group", "parts").distinct()

    asking = stored(rows.where(F.col("vec_id") % every == 0).select("vec_id", "vector"), "queries")
    asked = stored(entries.join(asking.select("vector").distinct(), "vector", "left_semi").select("vector", "embedding"), "query-vectors")
    slices = max(1, -(-asked.count() // GROUP_QUERIES))
    each_slice = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))
    held = entries.join(placed, "vector").join(F.broadcast(layout), "cell").select("vector", "smallest", "embedding", "group", F.pmod("vector", "parts").alias("part"), each_slice.alias("slice"))
    keys = ["group", "part", "slice"]

    def compared(queries: DataFrame, label: str) -> DataFrame:
        visits = queries.mapInArrow(_visiting(index, cells), "query long, floor double, groups array<long>").select("query", "floor", F.explode("groups").alias("group"))
        visits = (
            visits.join(F.broadcast(parts), "group")
            .join(asked.withColumnRenamed("vector", "query"), "query")
            .select("query", "floor", "embedding", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.pmod("query", F.lit(slices)).alias("slice"))
        )
        return stored(visits.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(_compared(nearest + 1), "query long, vector long, score double"), label)

    near = compared(asked.withColumn("floor", F.lit(None).cast("double")), "near-vectors")
    # With fewer scores than wanted, nothing can be ruled out yet.
    scores = near.groupBy(F.col("query").alias("vector")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    floors = scores.select("vector", F.coalesce(F.get("scores", F.lit(nearest)), F.lit(float("-inf"))).alias("floor"))
    found = near.unionByName(compared(asked.join(floors, "vector"), "other-vectors"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    answers = (
        found.join(entries.select("vector", "ids"), "vector")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("n", best)
        .where(F.col("n") <= nearest + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("answers"))
    )
    others = F.slice(F.filter("answers", lambda x: x["vec_id"] != F.col("query_id")), 1, nearest)
    return (
        asking.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
        .join(answers, "query")
        .select("query_id", F.posexplode(others).alias("rank", "found"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score")
    )
