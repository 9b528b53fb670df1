"""How many tokens a corpus has under every context limit.

Documents are encoded once and counted by their length. Everything else
(totals, quantiles, what a context limit cuts off) follows from that
histogram, exactly and without the texts.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BIN = 1024


def encoding_of(ranks: bytes):
    """The encoding whose rank file has this content."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _counted(ranks: bytes):
    """A task's own histogram; ``ranks`` is the content of a vocabulary file."""
    schema = pa.schema([("n_tokens", pa.int64()), ("documents", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks)
        counts: Counter[int] = Counter()
        for batch in batches:
            counts.update(len(encoding.encode_ordinary(text.as_py() or "")) for text in batch.column(0))
        yield pa.RecordBatch.from_pydict({"n_tokens": list(counts), "documents": list(counts.values())}, schema=schema)

    return run


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Count documents by their number of tokens.

    ``vocabulary`` is the path of a byte-pair rank file (one base64 token and
    its rank a line), read on the driver. Null and empty texts have 0 tokens. Returns
    ``n_tokens``, ``documents``.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    return documents.select("text").mapInArrow(_counted(ranks), "n_tokens long, documents long").groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What the corpus gives at each context limit that is some document's length.

    Per ``context_limit``: ``documents`` of exactly this length,
    ``documents_longer``, ``quantile`` (share of documents up to this length),
    ``total_tokens`` of the whole corpus, ``truncated_tokens`` (every document
    cut to the limit) and ``tokens_lost``. Between two rows, truncated tokens
    grow by ``documents_longer`` a token. An empty corpus gives no rows.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    binned = histogram.withColumns({"bin": F.floor(F.col("n_tokens") / BIN), "tokens": tokens})
    # Sums over the longer documents: first over whole bins, then within one.
    above = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    bins = binned.groupBy("bin").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    bins = bins.select(
        "bin",
        *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "dt"),
        *(F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"),
    )
    inside = Window.partitionBy("bin").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("d_above") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    longer_tokens = F.col("t_above") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return (
        binned.join(bins, "bin")
        .withColumns({"documents_longer": longer, "lost": longer_tokens})
        .withColumn("tokens_lost", F.col("lost") - F.col("documents_longer") * F.col("n_tokens"))
        .select(
            F.col("n_tokens").alias("context_limit"),
            "documents",
            "documents_longer",
            (1 - F.col("documents_longer") / F.col("d_all")).alias("quantile"),
            F.col("t_all").alias("total_tokens"),
            (F.col("t_all") - F.col("tokens_lost")).alias("truncated_tokens"),
            "tokens_lost",
        )
    )
