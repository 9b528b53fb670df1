"""Mixing sources to target weights by balanced sampling.

Each source should give a target number of words. The ratio of target to size
says how often each of its documents is taken: the whole part for every
document, the fraction as a chance of one more time. The cube method turns
the chances into yes or no. It moves three chances at a time in the one
direction that changes neither the expected words nor the expected number of
documents, until one of them is 0 or 1. At most two undecided documents are
left of a block; those of all blocks go into the next pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.tables import stored

WEIGHTS = (1, 2, 3)
MOST_TIMES = 3
BLOCK_DOCUMENTS = 1024
WORD = r"[^\\x20\\x09-\\x0D]+"
UNIT = "doc_id long, source string, size long, tie long, copies long, chance double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_times: int = MOST_TIMES) -> DataFrame:
    """The number of words that each source should give.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, weigh ``weights`` in turn and share the total of all sizes by weight. No
    target exceeds ``most_times`` its source's size; what that leaves over is
    shared out again among the others. Returns ``source``, ``source_size``,
    ``target``. The table has one row a source, so its windows are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight).withColumn("most", F.lit(most_times) * F.col("source_size"))
    # Sources fill up in the order of most / weight. A level is the share per weight if all before are
    # full: it rises as long as the next source fills up too, and is highest where that stops.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    onward, before, everyone = order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onward)
    filled = sources.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
    return filled.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def flight(sizes: np.ndarray, chances: np.ndarray, seed: int) -> np.ndarray:
    """Settle all chances but two at most, keeping sum(chance) and sum(chance * size)."""
    near = 1e-9
    x, p = sizes.tolist(), chances.tolist()
    waiting = [i for i, q in enumerate(p) if near < q < 1 - near][::-1]
    luck = np.random.default_rng(seed).random(len(waiting) + 1).tolist()
    moving = []
    while len(waiting) + len(moving) >= 3:
        while len(moving) < 3:
            moving.append(waiting.pop())
        a, b, c = moving
        way = (x[b] - x[c], x[c] - x[a], x[a] - x[b])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / w if w > 0 else -p[i] / w for i, w in zip(moving, way, strict=True) if w)
        down = min(p[i] / w if w > 0 else (p[i] - 1) / w for i, w in zip(moving, way, strict=True) if w)
        step = up if luck.pop() * (up + down) < down else -down
        for i, w in zip(moving, way, strict=True):
            p[i] += step * w
        ends = [min(p[i], 1 - p[i]) for i in moving]
        closest = min(ends)
        for i, end in zip(tuple(moving), ends, strict=True):
            if end <= max(near, closest):
                p[i] = float(round(p[i]))
                moving.remove(i)
    return np.array(p)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide the last few documents so that the words taken come closest to their expectation."""
    open_ones = np.flatnonzero((chances > 0) & (chances < 1))
    choices = (np.arange(1 << len(open_ones))[:, None] >> np.arange(len(open_ones))) & 1
    off = np.abs((choices - chances[open_ones]) @ sizes[open_ones].astype(float))
    settled = np.round(chances)
    settled[open_ones] = choices[int(np.argmin(off))]
    return settled


def _settle(last: bool):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["tie", "doc_id", "size"], ignore_index=True)
        sizes = block["size"].to_numpy()
        chances = flight(sizes, block["chance"].to_numpy(), abs(int(block["tie"].iloc[0])))
        if last:
            chances = land(sizes, chances)
        return block.assign(chance=chances).drop(columns="block")

    return run


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_times: int = MOST_TIMES) -> DataFrame:
    """Decide how often each document is taken so that sources meet their targets.

    ``documents`` needs ``doc_id``, ``text`` and ``source``. A document's size
    is its number of words; null and empty texts have size 0. Returns one row
    per document, repeated rows included: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (of its source), ``copies`` (0 to
    ``most_times``), ``taken``, the words that the mix takes from it, and ``tie``, the hash of its
    doc_id and text. The same rows give the same mix on every run.
    """
    sized = stored(
        documents.select("doc_id", "source", F.expr(f"coalesce(regexp_count(text, '{WORD}'), 0)").cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("tie")),
        "sizes",
    )
    targets = stored(source_targets(sized, weights, most_times), "targets")
    times = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_times)))).otherwise(0.0)
    same_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    units = (
        sized.alias("d")
        .join(targets.alias("t"), same_source)
        .select("d.*", times.alias("times"))
        .select("doc_id", "source", "size", "tie", F.floor("times").alias("copies"), (F.col("times") - F.floor("times")).alias("chance"))
    )
    most = sized.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    done = []
    while True:
        blocks = -(-most // BLOCK_DOCUMENTS)
        placed = units.withColumn("block", F.pmod(F.xxhash64("tie", F.lit(len(done))), F.lit(max(1, blocks))))
        settled = stored(placed.groupBy("source", "block").applyInPandas(_settle(blocks <= 1), UNIT), "settled")
        done.append(settled.where("chance IN (0, 1)"))
        if blocks <= 1:
            break
        units, most = settled.where("chance NOT IN (0, 1)"), 2 * blocks
    chosen = done[0]
    for more in done[1:]:
        chosen = chosen.unionByName(more)
    copies = (F.col("copies") + F.col("chance")).cast("long")
    return (
        chosen.alias("d")
        .join(targets.alias("t"), same_source)
        .select("doc_id", "d.source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), "tie")
    )
