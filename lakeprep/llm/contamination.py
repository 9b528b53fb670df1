"""Documents that hold benchmark questions, also with other numbers and names.

Texts become templates: numbers, units and names give way to typed
placeholders. Windows of template words of documents and benchmark are joined by
hash. A re-parameterised question then matches like a copied one. What stood in
the placeholders decides: a real match replaces each value by one other value
throughout one occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.tables import stored
from lakeprep.llm.wordhash import span_hashes, utf8_slabs, window_hashes, word_spans

WIDTH = 8
LEAST_WORDS = 5
FILTER_BITS = 24
CONSISTENT = 0.8
# A leak holds this share of an item's windows; less is a phrase that many texts have.
SHARE = 0.5
# Units of measure and money that may follow a number.
UNITS = "mm cm m km in ft yd mi miles mile inches feet meters metres g kg mg lb lbs oz tons ml l litres liters s sec seconds min minutes h hours days weeks months years percent dollars euros pounds cents usd eur degrees"
NUMBER, UNIT, NAME = (np.uint64(x) for x in (1, 2, 3))

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_WORD = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".!?:;|\n\r"))


def _lowered(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of ASCII and Latin-1 letters, and which bytes begin an upper-case one."""
    upper, lower = _UPPER[data], data.copy()
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97))
    lower[latin + 1] += 0x20
    lower[upper] += 0x20
    upper[latin] = True
    return lower, upper


_unit_text = np.frombuffer(UNITS.encode(), np.uint8)
_UNIT_WORDS = np.sort(span_hashes(_unit_text, *word_spans(_unit_text != 32, np.array([0, len(_unit_text)]))[:2]))


class Words(NamedTuple):
    """Words of a run of texts, the first word of each text, and what may stand for a word in a template."""

    values: np.ndarray
    first: np.ndarray
    number: np.ndarray
    unit: np.ndarray
    capital: np.ndarray
    opening: np.ndarray


class Behind(NamedTuple):
    """Values of template words, which of them are in placeholders, and where each window starts."""

    values: np.ndarray
    slot: np.ndarray
    start: np.ndarray

    def slots(self, window: int) -> np.ndarray:
        at = slice(self.start[window], self.start[window] + WIDTH)
        return self.values[at][self.slot[at]].view(np.int64)


def read_words(data: np.ndarray, at: np.ndarray) -> Words:
    """A word is a run of letters and digits; separators inside a number belong to it."""
    lower, upper = _lowered(data)
    inside, digit = _WORD[data], _DIGIT[data]
    quote = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))  # dashes, quotation marks and the like
    for k in range(3):
        inside[quote + k] = False
    if len(data) > 2:
        inside[1:-1] |= np.isin(data[1:-1], (44, 46)) & digit[:-2] & digit[2:]
    starts, ends, first = word_spans(inside, at)
    if not len(starts):
        none = np.zeros(0, bool)
        return Words(np.zeros(0, np.uint64), first, none, none, none, none)
    values = span_hashes(lower, starts, ends)
    stops = np.concatenate(([0], np.cumsum(_STOP[data] & ~inside)))
    opening = np.ones(len(starts), bool)
    opening[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opening[first[:-1][first[:-1] < len(starts)]] = True
    digits = np.concatenate(([0], np.cumsum(inside & ~digit & ~np.isin(data, (44, 46)))))
    number = digits[ends] == digits[starts]
    capitals = np.concatenate(([0], np.cumsum(upper)))
    capital = upper[starts] & (capitals[ends] - capitals[starts] == 1) & (ends - starts > 1)
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & np.isin(values[1:], _UNIT_WORDS) & ~opening[1:]
    return Words(values, first, number, unit, capital, opening)


def windows(text: Words, openers: bool) -> tuple[np.ndarray, np.ndarray, Behind]:
    """The first word of each template window, its hash, and the values behind its placeholders.

    A capital makes a name; names in a row are one. The first word of a
    sentence has one anyway: it is a word at first, and a name with ``openers``,
    which gives only windows that hold such a name. One of these may stand for a real word.
    """
    name = text.capital & (openers | ~text.opening)
    words = np.where(text.number, NUMBER, np.where(text.unit, UNIT, np.where(name, NAME, text.values)))
    kept = np.ones(len(words), bool)
    kept[1:] = ~(name[1:] & name[:-1] & ~text.opening[1:])
    place, first = np.flatnonzero(kept), np.concatenate(([0], np.cumsum(kept)))[text.first]
    words, values = words[kept], text.values[kept]
    hashes = window_hashes(words, WIDTH)
    if not len(hashes):
        return place[:0], hashes, Behind(values, words <= NAME, place[:0])
    start = np.arange(len(hashes))
    inside = start + WIDTH <= first[np.searchsorted(first, start, "right")]
    slot, opener = words <= NAME, (name & text.opening)[kept]
    slots, opened = (np.concatenate(([0], np.cumsum(x))) for x in (slot, opener))
    slots, opened = slots[WIDTH:] - slots[:-WIDTH], opened[WIDTH:] - opened[:-WIDTH]
    good = inside & (slots - (opened > 0) <= WIDTH - LEAST_WORDS) & ((opened > 0) | (not openers))
    pick = np.flatnonzero(good)
    return place[pick], hashes[pick], Behind(values, slot, pick)


def whole_hashes(text: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of each ``length`` words in a row of one text."""
    start = np.arange(max(0, len(text.values) - length + 1))
    start = start[start + length <= text.first[np.searchsorted(text.first, start, "right")]] if len(start) else start
    return start, span_hashes(text.values, start, start + length)


FOUND = pa.schema([("key", pa.int64()), ("place", pa.int64()), ("window", pa.int64()), ("slots", pa.list_(pa.int64())), ("length", pa.int64())])
FOUND_SQL = "key long, place long, window long, slots array<long>, length long"


def _windows(maybe: np.ndarray | None = None, lengths: list[int] | None = None):
    """Template windows of each text: ``key``, ``place``, ``window`` and the values in their ``slots``.

    A benchmark item without any is one window of all its words, whose ``length`` is
    their number. Documents are searched for such windows of the given ``lengths``, and
    give only windows that ``maybe`` occur in the benchmark.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in utf8_slabs(batch.column(1)):
                text = read_words(data, at)
                if not len(text.values):
                    continue
                parts = [(*windows(text, openers), 0) for openers in (False, True)]
                if lengths is None:
                    sizes = np.diff(text.first)
                    sizes[np.searchsorted(text.first, np.concatenate([p[0] for p in parts]), "right") - 1] = 0
                    short = np.flatnonzero(sizes)
                    parts += [(text.first[i : i + 1], span_hashes(text.values, text.first[i : i + 1], text.first[i + 1 : i + 2]), None, int(sizes[i])) for i in short]
                else:
                    parts += [(*whole_hashes(text, length), None, length) for length in lengths]
                for place, hashes, behind, length in parts:
                    pick = np.arange(len(hashes))
                    if maybe is not None:
                        bit = hashes >> np.uint64(64 - FILTER_BITS)
                        pick = np.flatnonzero(maybe[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                    inner = [behind.slots(i) if behind else [] for i in pick]
                    owner = np.searchsorted(text.first, place[pick], "right") - 1
                    ids = batch.column(0).cast(pa.int64()).take(pa.array(owner + row))
                    columns = (place[pick] - text.first[owner], hashes[pick].view(np.int64))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns), pa.array(inner, FOUND.field("slots").type), pa.array(np.full(len(pick), length))], schema=FOUND)

    return run


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for each leading part of a window hash that occurs; 2 MB whatever the benchmark's size."""
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    rows = windows.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 63 AS int))")).alias("bits")).toPandas()
    found = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    found[rows["cell"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return found


def _candidates(seen: DataFrame, asked: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` that may have enough windows in common.

    A document with ``need`` of an item's ``of`` windows has one of any ``of - need + 1`` of them.
    The search takes those that the fewest items have, so a phrase that
    many items and documents share brings them together only where it makes up most of an item.
    """
    holders = asked.groupBy("window").agg(F.countDistinct("item_id").alias("items"))
    places = asked.join(holders, "window").groupBy("item_id", "place").agg(F.max("items").alias("items"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("items", "place"))
    telling = places.withColumn("rank", rank).join(sizes, "item_id").where("rank <= of - need + 1").select("item_id", "place")
    keys = asked.join(telling, ["item_id", "place"]).select("item_id", "window").distinct()
    return seen.select("doc_id", "window").distinct().join(keys, "window").select("doc_id", "item_id").distinct()


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items found in them.

    ``documents``: ``doc_id``, ``text``; ``benchmark``: ``item_id``, ``text``. A pair needs a
    share of ``SHARE`` of the item's windows of ``WIDTH`` template words in common, and at least two (one, if the item has no more),
    each with ``LEAST_WORDS`` real words, and placeholder values that translate
    consistently in one occurrence of the item, or over all of them. Items without such
    a window (short ones, or with many numbers) are found where all their words are copied.
    Nulls and empty texts match nothing. Returns ``doc_id``, ``item_id``, ``windows`` (of the item, found) and
    ``coverage``, their share.
    """
    asked = benchmark.select("item_id", "text").where("item_id IS NOT NULL").mapInArrow(_windows(), FOUND_SQL)
    asked = stored(asked.withColumnRenamed("key", "item_id"), "benchmark-windows")
    lengths = [r.length for r in asked.where("length > 0").select("length").distinct().collect()]
    seen = documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(_windows(_filter(asked), lengths), FOUND_SQL)
    seen = stored(seen.selectExpr("key AS doc_id", "window", "slots AS own", "place AS at"), "document-windows")
    sizes = asked.groupBy("item_id").agg(F.countDistinct("place").alias("of"))
    sizes = sizes.withColumn("need", F.greatest(F.least(F.lit(2), "of"), F.ceil(SHARE * F.col("of"))))
    pairs = stored(_candidates(seen, asked, sizes), "leak-candidates")
    matches = pairs.join(asked, "item_id").join(seen, ["doc_id", "window"]).withColumn("shift", F.col("at") - F.col("place"))
    # Windows of one occurrence are shifted alike, but for words put in or left out.
    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    begins = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) >= WIDTH, F.lit(True)).cast("int")
    matches = matches.withColumn("begins", begins).withColumn("occurrence", F.sum("begins").over(by_shift))
    scopes = F.array(F.lit("all"), F.concat(F.lit("near "), "occurrence"), F.concat(F.lit("shift "), "shift"))
    values = F.explode_outer(F.arrays_zip(F.col("slots").alias("theirs"), F.col("own").alias("own")))
    found = (
        matches.withColumn("scope", F.explode(scopes))
        .select("doc_id", "item_id", "scope", "place", values.alias("v"))
        .groupBy("doc_id", "item_id", "scope")
        .agg(F.collect_set("place").alias("places"), F.countDistinct("v").alias("translations"), F.countDistinct("v.theirs").alias("theirs"), F.countDistinct("v.own").alias("own"))
    )
    consistent = F.least("theirs", "own") >= CONSISTENT * F.col("translations")
    passed = found.join(sizes, "item_id").where(consistent & (F.size("places") >= F.col("need")))
    windows = F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long")
    return passed.groupBy("doc_id", "item_id", "of").agg(windows.alias("windows")).select("doc_id", "item_id", "windows", (F.col("windows") / F.col("of")).alias("coverage"))
