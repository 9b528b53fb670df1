"""Exact self-join of documents by the Jaccard similarity of their word shingles.

The Jaccard distance is a metric, which the join uses region by region:

1. *Regions.* Unrelated texts are all at distance 1, so whole documents can't
   serve as the first pivots. A region's first pivot is a fragment of a set
   instead: the shingles whose hashes fall into one part of the hash space.
   Two sets that are close differ in few shingles; with more parts than that
   they agree on a whole part, and so meet in the region of that fragment.
   A set also enters the regions of the next larger size class, which is where
   pairs on both sides of a class boundary meet.
2. *Pivots.* In each region the members are compared with the pivot, the
   member of the smallest hash, unless their sketches rule out a link. That links large groups of copies without
   comparing their members with one another. A region that falls into several
   components gets further pivots in turn, each from its largest component, which are
   compared with the members outside of it. Most members of a group of near copies are close to one of them.
3. *Windows.* Members still in different components can only be close if their
   distances to the pivot, where both are known, differ by no more than the threshold. These pairs are
   joined inside their region, and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.components import components
from lakeprep.llm.tables import release, stored
from lakeprep.llm.wordhash import mixed, shingle_sets, utf8_slabs

WORDS = 4
PERCENT = 85
SKETCH_WORDS, BRIEF_WORDS = 32, 8
# Further pivots of a region before its remaining members are compared in pairs.
TURNS = 2


def size_classes(percent: int) -> np.ndarray:
    """First set size of each class; sets that link are in one class or in neighbouring ones."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def fragment_keys(shingles: np.ndarray, classes: np.ndarray, percent: int) -> np.ndarray:
    """The regions of one set (sorted 64-bit hashes, at least one)."""
    own = int(np.searchsorted(classes, len(shingles), "right")) - 1
    keys = []
    for size_class in (own, own + 1):
        largest = int(classes[size_class + 1]) - 1
        apart = 2 * largest * (100 - percent) // (100 + percent)
        parts = apart + 1 + apart // 16
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        label = mixed(part[first] * np.uint64(0x10001) + np.uint64(size_class))
        keys.append(mixed(np.add.reduceat(mixed(shingles), first) + label))
        if parts - len(first) >= parts - apart:  # all parts that two sets share may be empty ones
            bare = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
            keys.append(mixed(~mixed(bare * np.uint64(0x10001) + np.uint64(size_class))))
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell, for each of 2048 cells of the hash space, whether the set has an odd number there.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    cells = np.bincount((mixed(shingles) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(cells.astype(np.uint8)).view(np.int64)


def _identity(shingles: np.ndarray) -> int:
    """The node that all documents with the same set share."""
    return int(mixed(shingles).sum(dtype=np.uint64).view(np.int64))


def _described(words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("sketch", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in utf8_slabs(batch.column("text")):
                sets = list(shingle_sets(data, at, words))
                columns = [len(x) for x in sets], [_identity(x) if len(x) else None for x in sets], [parity_sketch(x) if len(x) else None for x in sets]
                ids = batch.column("doc_id").slice(row, len(sets)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, f.type) for x, f in zip(columns, list(schema)[1:], strict=True))], schema=schema)

    return run


def _regions(words: int, percent: int):
    """``node`` and each ``region`` that its set enters."""
    classes = size_classes(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, at in utf8_slabs(batch.column("text")):
                sets = [x for x in shingle_sets(data, at, words) if len(x)]
                if sets:
                    keys = [fragment_keys(x, classes, percent).view(np.int64) for x in sets]
                    nodes = np.repeat([_identity(x) for x in sets], [len(k) for k in keys])
                    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(keys))], ["node", "region"])

    return run


def _sets(words: int):
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, at in utf8_slabs(batch.column("text")):
                sets = [x for x in shingle_sets(data, at, words) if len(x)]
                nodes = [_identity(x) for x in sets]
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([x.view(np.int64) for x in sets], schema.field(1).type)], schema=schema)

    return run


def _linked(pairs: DataFrame, documents: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """Add their ``distance``, and whether they are ``linked``, to pairs of nodes ``a``, ``b``."""
    needed = pairs.selectExpr("a AS node").union(pairs.selectExpr("b AS node")).distinct()
    holders = described.join(needed, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = documents.select("doc_id", "text").join(holders.select("doc_id").distinct(), "doc_id", "left_semi")
    # One row a node: a repeated doc_id may bring the same set twice.
    sets = texts.mapInArrow(_sets(words), "node long, shingles array<long>").groupBy("node").agg(F.first("shingles").alias("shingles"))
    sets = stored(sets.join(needed, "node", "left_semi"), "shingle-sets")
    release(documents.sparkSession)
    compared = stored(
        pairs.join(sets.selectExpr("node AS a", "shingles AS x"), "a")
        .join(sets.selectExpr("node AS b", "shingles AS y"), "b")
        .selectExpr("a", "b", "size(array_intersect(x, y)) AS shared", "size(x) + size(y) AS total")
        .selectExpr("a", "b", "1 - shared / (total - shared) AS distance", f"100 * shared >= {percent} * (total - shared) AS linked"),
        "pairs",
    )
    release(documents.sparkSession)
    return compared


def _brief() -> Column:
    """The sketch folded to fewer cells, which is cheaper to compare and rules out fewer pairs."""
    return F.array(*(F.expr(" ^ ".join(f"sketch[{k}]" for k in range(i, SKETCH_WORDS, BRIEF_WORDS))) for i in range(BRIEF_WORDS)))


def _near_enough(percent: int, sketch: str = "sketch", length: int = SKETCH_WORDS) -> Column:
    """Bounds that the sizes and sketches of every linked pair meet."""
    apart = " + ".join(f"bit_count(l.{sketch}[{i}] ^ r.{sketch}[{i}])" for i in range(length))
    return F.expr(
        f"100 * least(l.n_shingles, r.n_shingles) >= {percent} * greatest(l.n_shingles, r.n_shingles)"
        f" AND {100 + percent} * ({apart}) <= {100 - percent} * (l.n_shingles + r.n_shingles)"
    )


def _may_link(percent: int) -> Column:
    """Bounds that every linked pair of region members meets."""
    window = f"coalesce(abs(l.distance - r.distance) <= {(100 - percent) / 100 + 1e-9}, true)"
    return F.expr(f"l.node < r.node AND l.component <> r.component AND {window}") & _near_enough(percent, "brief", BRIEF_WORDS)


def _near_pairs(pairs: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """Those pairs of nodes ``a``, ``b`` that may link by their sizes and sketches."""
    left, right = (about.select(F.col("node").alias(end), F.struct("n_shingles", "sketch").alias(side)) for end, side in (("a", "l"), ("b", "r")))
    return pairs.join(left, "a").join(right, "b").where(_near_enough(percent)).select("a", "b")


def _next_pivots(members: DataFrame, groups: DataFrame, about: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs ``a``, ``b`` of members and a new pivot of their region, where they may link.

    The pivot comes from the region's largest component, by a hash that differs from turn to turn.
    """
    placed = members.select("region", "node").join(groups, "node", "left").selectExpr("region", "node", "coalesce(component, node) AS component")
    parts = placed.groupBy("region", "component").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("order"), "node")).alias("pivot"))
    largest = F.max(F.struct("n", "component", "pivot.node")).alias("top")
    pivots = parts.groupBy("region").agg(largest, F.count("*").alias("parts"), F.sum("n").alias("size")).where("parts > 1 AND size > 2")
    outside = placed.join(pivots, "region").where("component <> top.component").select(F.col("node").alias("a"), F.col("top.node").alias("b")).distinct()
    return _near_pairs(outside, about, percent)


def similar_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document's set holds its distinct shingles of ``words`` words (a shorter
    text is one shingle). Two documents link when their sets' intersection is
    at least ``percent`` hundredths of their union. Texts that are null, empty
    or white space have empty sets and link with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles``, and
    ``component_id``, the smallest doc_id of the group.
    """
    release(documents.sparkSession)
    described = stored(documents.select("doc_id", "text").mapInArrow(_described(words), "doc_id long, n_shingles long, node long, sketch array<long>"), "shingled")
    nodes = described.where("node IS NOT NULL")
    in_region = Window.partitionBy("region")
    members = stored(
        documents.select("text").mapInArrow(_regions(words, percent), "node long, region long")
        .withColumns({"pivot": F.min("node").over(in_region), "last": F.max("node").over(in_region)})
        .where("pivot <> last")
        .distinct(),
        "regions",
    )
    release(documents.sparkSession)
    about = stored(nodes.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "sketches")
    near_pivot = _near_pairs(members.where("node <> pivot").selectExpr("node AS a", "pivot AS b").distinct(), about, percent)
    near_pivot = stored(near_pivot, "pivot-pairs")
    release(documents.sparkSession)
    to_pivot = _linked(near_pivot, documents, nodes, words, percent)
    links = to_pivot.where("linked").select("a", "b")
    for turn in range(TURNS):
        groups = stored(components(links), "groups")
        pairs = stored(_next_pivots(members, groups, about, percent, turn), "pivot-pairs")
        if pairs.isEmpty():
            break
        links = links.unionByName(_linked(pairs, documents, nodes, words, percent).where("linked").select("a", "b"))
    groups = stored(components(links), "groups")

    placed = (
        members.join(to_pivot.selectExpr("a AS node", "b AS pivot", "distance"), ["node", "pivot"], "left")
        .join(groups, "node", "left")
        .selectExpr("region", "node", "pivot", "if(node = pivot, 0, distance) AS distance", "coalesce(component, node) AS component")
    )
    # Regions with the same members are joined once; two members have been compared already.
    open_regions = (
        placed.groupBy("region")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("node")).alias("same"), F.min("pivot").alias("pivot"))
        .where("n > 2 AND low <> high")
        .groupBy("n", "same", "pivot")
        .agg(F.min("region").alias("region"))
    )
    left = stored(placed.join(open_regions.select("region"), "region", "left_semi").join(about.select("node", "n_shingles", _brief().alias("brief")), "node"), "open-regions")
    pairs = left.alias("l").join(left.alias("r"), (F.col("l.region") == F.col("r.region")) & _may_link(percent)).select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
    late = _linked(stored(_near_pairs(pairs, about, percent), "candidates"), documents, nodes, words, percent)
    groups = components(links.unionByName(late.where("linked").select("a", "b")))

    classes = nodes.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(groups, "node", "left").selectExpr("node", "first_id", "coalesce(component, node) AS component")
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(smallest, "component").select("node", "component_id")
    return described.select("doc_id", "n_shingles", "node").join(labels, "node", "left").selectExpr("doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id")


def one_of_each_group(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of similar ones.

    ``words`` and ``percent`` are those of ``similar_documents``.
    Of rows that repeat a doc_id with the same text one stays. Null doc_ids are
    left as they are.
    """
    labels = similar_documents(documents.where("doc_id IS NOT NULL"), words, percent)
    dropped = stored(labels.where("component_id <> doc_id").select("doc_id").distinct(), "similar-ones")
    release(documents.sparkSession)
    repeated = documents.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    kept = documents.join(dropped, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(documents.columns)
