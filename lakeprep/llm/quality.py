"""Text quality from compression with dictionaries of good and of bad text.

Text compresses better with a dictionary of its own kind. Two zstandard
dictionaries are built from labelled good and bad passages. A document's
whole text is compressed with each, block by block; the difference of the sizes per byte
becomes a probability by logistic calibration on other labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 112_640
LEVEL = 3
BLOCK_BYTES = 2048
LABELLED_PER_CLASS = 4000
PASSAGE_CHARS = 2000


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)


def preference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Bytes that the good dictionary saves over the bad one, per byte of text (empty: 0)."""
    saved = 0
    for at in range(0, len(text), BLOCK_BYTES):
        block = text[at : at + BLOCK_BYTES]
        saved += len(bad.compress(block)) - len(good.compress(block))
    return saved / max(len(text), 1)


def preferences(rows: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """Replace the ``text`` of ``rows`` (``row``, ``text``) by its ``preference``."""
    schema = rows.drop("text").withColumn("preference", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_good, with_bad = compressor(good), compressor(bad)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            values = [preference(x.as_buffer().to_pybytes() if x.is_valid else b"", with_good, with_bad) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(values, pa.float64())], names=["row", "preference"])

    return rows.select("row", "text").mapInArrow(run, schema)


def calibration(x: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through labelled preferences, by Newton's method.

    A small penalty keeps the curve finite where the classes don't overlap.
    """
    scale = float(np.abs(x).max()) or 1.0
    features, w = np.column_stack((x / scale, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        penalty = np.array([1e-3, 1e-6])
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + np.diag(penalty), features.T @ (good - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def quality_scores(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score the whole text of each document between 0 (bad) and 1 (good).

    ``documents``: ``doc_id``, ``text``; ``labels``: ``doc_id``, ``quality`` (1 good, 0 bad).
    The model learns from at most ``LABELLED_PER_CLASS`` labelled documents of each class
    for which ``learn_from`` holds, half for the dictionaries and half for the
    calibration; documents with contradicting labels are left out. Without
    text of both classes in either half every score is 0.5. Returns ``row``, a struct of the columns to ``keep``, and
    ``score``; a null or empty text has the score of an undecided preference.
    """
    order = F.xxhash64("doc_id", F.lit("quality"))
    known = labels.where((F.lit(True) if learn_from is None else learn_from) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
    known = known.where("good = most").select("doc_id", "good", order.alias("order"))
    chosen = [known.where(F.col("good") == c).orderBy("order", "doc_id").limit(LABELLED_PER_CLASS) for c in (0, 1)]
    # At most two times LABELLED_PER_CLASS rows.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").where("length(text) > 0").select("good", "order", "text")
    start = 1 + F.pmod("order", F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)))
    passages = texts.where("order % 2 = 0").select("good", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("text"), "order").orderBy("order", "text").collect()
    dictionaries = [_dictionary([row.text.encode("utf-8") for row in passages if row.good == c]) for c in (0, 1)]
    rows = documents.select(F.struct(*keep).alias("row"), "text")
    if None in dictionaries:
        return rows.select("row", F.lit(0.5).alias("score"))
    bad, good = dictionaries
    measured = preferences(texts.where("order % 2 <> 0").select(F.struct("good").alias("row"), "text"), good, bad).select("row.good", "preference").toPandas().sort_values(["good", "preference"])
    if measured["good"].nunique() < 2:
        return rows.select("row", F.lit(0.5).alias("score"))
    slope, intercept = calibration(measured["preference"].to_numpy(), measured["good"].to_numpy(float))
    return preferences(rows, good, bad).select("row", (1 / (1 + F.exp(-(F.col("preference") * slope + intercept)))).alias("score"))


def _dictionary(passages: list[bytes]) -> bytes | None:
    """A dictionary of the passages, trained or, where they are too few for that, put together from them."""
    joined = b"\n".join(passages)
    if not joined:
        return None
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, len(joined) // 10)), passages).as_bytes()
    except zstandard.ZstdError:
        return joined[:DICTIONARY_BYTES]
