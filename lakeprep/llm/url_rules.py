"""Block and allow lists for web addresses, looked up in Bloom filter cascades.

A rule names a host and a path. It fits the host, its subdomains and all paths that
start with the rule's. A cascade answers exactly whether a key is listed: its first
filter holds the listed keys, the second the unlisted keys of the corpus that the first lets through,
the third the listed keys that the second lets through, and so on until none is left.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.tables import stored

ACTIONS = ("block", "allow")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# One pass looks up at most this many bytes of filters; longer lists take more passes.
PASS_BYTES = 64 << 20
KEY = "struct<key: string, a: bigint, b: bigint>"


@dataclass
class Level:
    """One Bloom filter: ``bits`` and the number of them that each key sets."""

    bits: np.ndarray
    hashes: int
    salt: int

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The bits of each key, one row per hash, from the two halves of its digest."""
        step = _mixed(b, self.salt) | np.uint64(1)
        return (_mixed(a, self.salt) + np.arange(self.hashes, dtype=np.uint64)[:, None] * step) % np.uint64(64 * len(self.bits))

    def lets_through(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        places = self.places(a, b)
        return ((self.bits[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=0)


def _mixed(half: np.ndarray, salt: int) -> np.ndarray:
    mixed = half.astype(np.uint64) ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def holds(cascade: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each key is listed: a key that stops at an odd filter, counted from 0, is."""
    listed = np.zeros(len(a), bool)
    left = np.arange(len(a))
    for depth, level in enumerate(cascade):
        passed = level.lets_through(a[left], b[left])
        listed[left[~passed]] = depth % 2 == 1
        left = left[passed]
    listed[left] = len(cascade) % 2 == 1
    return listed


def _filter(keys: DataFrame, count: int, wrong: float, salt: int) -> Level:
    """A Bloom filter of ``count`` keys that lets through a share ``wrong`` of others."""
    hashes = max(1, round(-math.log2(wrong)))
    level = Level(np.zeros(max(1, math.ceil(-count * math.log2(wrong) / math.log(2) / 64)), np.uint64), hashes, salt)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = level.places(batch["a"].to_numpy(), batch["b"].to_numpy()).ravel()
            word, at = np.unique(places >> np.uint64(6), return_inverse=True)
            bits = np.zeros(len(word), np.uint64)
            np.bitwise_or.at(bits, at, np.uint64(1) << (places & np.uint64(63)))
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

    filled = keys.select("a", "b").mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = level.bits.copy()
    bits[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    return Level(bits, hashes, salt)


def _passing(level: Level, keys: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.lets_through(batch["a"].to_numpy(), batch["b"].to_numpy())))

    return keys.select("a", "b").mapInArrow(run, "a long, b long")


def build_cascade(listed: DataFrame, others: DataFrame, universe: int) -> list[Level]:
    """A cascade that tells ``listed`` from all other keys in ``others``.

    Both have ``a`` and ``b``, the halves of the keys' digests; ``others`` may repeat
    keys and hold listed ones. ``universe``: about how many different keys it has. The first filter
    is strict enough that about as many unlisted keys pass as there are listed ones.
    The filters therefore grow with the list, and only with the logarithm of the corpus.
    """
    inside = stored(listed.select("a", "b").distinct(), "listed-keys")
    count = inside.count()
    wrong = min(0.5, max(count, 1) / (math.sqrt(2) * max(universe, 1)))
    cascade: list[Level] = []
    outside = others
    while count:
        cascade.append(_filter(inside, count, wrong, len(cascade)))
        passing = _passing(cascade[-1], outside)
        if len(cascade) == 1:
            passing = passing.distinct().join(inside, ["a", "b"], "left_anti")
        outside, inside = inside, stored(passing, "passing-keys")
        count, wrong = inside.count(), 0.5
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _key(text: Column) -> Column:
    return F.struct(text.alias("key"), F.xxhash64(F.lit("a"), text).alias("a"), F.xxhash64(F.lit("b"), text).alias("b")).cast(KEY)


def _candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys of all rules that could fit, longest first; of equal ones, the longer host's."""

    def rule(shape: Column) -> Column:
        end, start = F.call_function("substring_index", host, F.lit("."), -shape["labels"]), F.substring(path, F.lit(1), shape["chars"])
        return F.struct((-F.length(end) - shape["chars"]).alias("short"), (-F.length(end)).alias("wide"), F.concat(end, start).alias("text"))

    known = F.array(*[F.struct(F.lit(labels).alias("labels"), F.lit(chars).alias("chars")) for labels, chars in shapes])
    fitting = F.filter(known, lambda shape: (_labels(host) >= shape["labels"]) & (F.length(path) >= shape["chars"]))
    return F.transform(F.array_sort(F.transform(fitting, rule)), lambda rule: _key(rule["text"]))


def _decide(cascades: dict[str, list[Level]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten()
            a, b = keys.field("a").to_numpy(), keys.field("b").to_numpy()
            listed = {action: holds(cascade, a, b) for action, cascade in cascades.items()}
            row = np.repeat(np.arange(len(batch)), batch["keys"].value_lengths().to_numpy())
            place = np.arange(len(row)) - np.searchsorted(row, row)
            hits = np.flatnonzero(np.logical_or.reduce(list(listed.values())))
            rows, first = np.unique(row[hits], return_index=True)
            found = hits[first]
            best, rule, verdict = batch["best"].to_pylist(), batch["rule"].to_pylist(), batch["verdict"].to_pylist()
            texts = keys.field("key").take(pa.array(found)).to_pylist()
            for at, key, text in zip(rows, found, texts, strict=True):
                if best[at] is None or place[key] < best[at]:
                    best[at], rule[at] = int(place[key]), text
                    verdict[at] = next(action for action in ACTIONS if listed[action][key])
            changed = {"best": pa.array(best, pa.int32()), "rule": pa.array(rule, pa.string()), "verdict": pa.array(verdict, pa.string())}
            yield pa.RecordBatch.from_arrays([changed.get(name, batch[name]) for name in batch.schema.names], batch.schema.names)

    return run


def url_verdicts(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Judge the ``url`` of every page by the longest rule that fits it.

    ``pages``: ``page_id`` and ``url``; a null or malformed url has an empty host and
    path and fits no rule. ``rules``: ``host``, ``path`` (empty or starting with ``/``)
    and ``action`` (``block`` or ``allow``); a rule in both lists blocks, one with nulls fits
    nothing. Returns one row per page, repeated ones too: ``page_id``, ``host``, ``path``, ``rule`` (host and path in one text,
    null if none fits) and ``verdict``, which is ``otherwise`` without a rule.

    Lookups need no join. Lists whose filters pass ``pass_bytes`` are split by key and looked up in several passes.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    usable = rules.where("host IS NOT NULL AND host <> '' AND (path = '' OR path LIKE '/%') AND action IN ('block', 'allow')")
    usable = usable.withColumn("host", F.translate("host", UPPER, UPPER.lower()))
    keyed_rules = stored(usable.select("action", _key(F.concat("host", "path")).alias("k"), _labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).select("action", "k.*", "labels", "chars"), "url-rules")
    shapes = sorted(tuple(row) for row in keyed_rules.select("labels", "chars").distinct().collect())
    if not shapes:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    judged = split.select("*", _candidates(F.col("host"), F.col("path"), shapes).alias("keys"))
    judged = judged.selectExpr("*", "CAST(NULL AS INT) AS best", "CAST(NULL AS STRING) AS rule", "CAST(NULL AS STRING) AS verdict")
    universe = judged.select(F.explode("keys").alias("k")).select("k.a", "k.b")
    size = universe.agg(F.approx_count_distinct("a")).first()[0]
    count = keyed_rules.count()
    needed = count * max(1.0, math.log2(max(2.0, 1.5 * size / count))) / math.log(2) / 8
    passes = math.ceil(2 * needed / pass_bytes)
    for turn in range(passes):
        mine = F.pmod("b", F.lit(passes)) == turn
        part = {action: keyed_rules.where(mine & (F.col("action") == action)) for action in ACTIONS}
        cascades = {action: build_cascade(listed, universe, size) for action, listed in part.items()}
        shared = spark.sparkContext.broadcast(cascades)
        judged = judged.mapInArrow(lambda batches, shared=shared: _decide(shared.value)(batches), judged.schema)
        if passes > 1:
            judged = stored(judged, "judged-urls")
            shared.unpersist()
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
