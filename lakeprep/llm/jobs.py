"""Corpus jobs over the tables of one folder; each takes the session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import contamination, jaccard_join, language, licenses, lines, manifest, mixing, nearest, prefix_trie, quality, token_lengths
from lakeprep.session import read_table


def _fold(of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the labels is kept from training to measure by."""
    predicted = language.identify_languages(read_table(spark, folder, "documents"), _fold(4) != 2)
    return predicted.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; a third of the labels is kept from training to measure by."""
    scored = quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), _fold(3) != 1)
    return scored.select("row.doc_id", "score").select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weight takes from each document."""
    return mixing.mix_documents(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def tokens_by_context_limit(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """What the corpus holds in tokens under each context limit.

    ``vocabulary`` is a rank file; by default the multilingual one in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_lengths.context_limits(token_lengths.length_histogram(read_table(spark, folder, "documents"), path))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier one, exactly or nearly, and that earlier line."""
    return lines.repeated_lines(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, copied or with other names and numbers."""
    return contamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """What conversations share, per distinct sequence of first turns."""
    return prefix_trie.prefix_nodes(read_table(spark, folder, "conversations"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's digest, the digest of the whole table and the proof that ties them."""
    fields = [F.col(name) for name in manifest.DOCUMENT_FIELDS]
    documents = read_table(spark, folder, "documents").select("doc_id", "source", manifest.row_digest(*fields).alias("leaf"))
    return manifest.manifest(documents, "source", "doc_id")
