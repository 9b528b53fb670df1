"""The prefix trie, the manifest and the address lists on small tables with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprep.llm import jobs, manifest, prefix_trie, url_rules

TURNS = "conv_id long, turn long, role string, text string, depth int, owner string"


def test_trie_of_odd_conversations(spark):
    # Made-up turns: a null turn, role and text, a repeated conversation, one row without a conversation.
    rows = [(1, None, "user", "a"), (1, 1, None, "bé"), (2, 0, "user", "a"), (2, 5, "", "bé"), (3, 0, "user", "a"), (3, 1, "user", None), (None, 0, "user", "a")]
    turns = spark.createDataFrame([(*row, 9, "x") for row in rows], TURNS)
    nodes = {(r.conv_id, r.depth): tuple(r)[2:7] for r in prefix_trie.prefix_nodes(turns, spark.createDataFrame([(3,), (4,), (None,)], "conv_id long")).collect()}
    assert nodes == {
        (1, 0): (None, 4, 1, 2, 5),
        (1, 1): (1, 3, 2, 2, 5),
        (1, 2): (1, 2, 0, 1, 3),
        (3, 2): (1, 1, 0, 1, 0),
    }


def test_trie_of_many_shared_beginnings(spark):
    """Conversations over two phrases share beginnings of all lengths; some end inside others."""
    dice = random.Random(5)
    said = {conv: [dice.choice("ab") for _ in range(dice.randint(1, 40) if conv % 3 else 7)] for conv in range(300)}
    said |= {300 + n: ["a"] * n for n in range(1, 70)}
    turns = spark.createDataFrame([(conv, i, "user", text, 0, "") for conv, texts in said.items() for i, text in enumerate(texts)], TURNS)
    members = {}
    for conv, texts in sorted(said.items()):
        for depth in range(len(texts) + 1):
            members.setdefault("".join(texts[:depth]), []).append(conv)
    expected = sorted((convs[0], len(node), len(convs), sum(len(c) - 1 for n, c in members.items() if n and n.startswith(node))) for node, convs in members.items())
    got = prefix_trie.prefix_nodes(turns).select("conv_id", "depth", "n_convs", "saved_tokens").collect()
    assert sorted(map(tuple, got)) == expected


def test_ids_of_one_end_are_joined_over_chunks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 4)
    turns = spark.range(50).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'same' AS text")
    end = prefix_trie.prefix_nodes(turns).where("depth = 1").select("ends_sha256").first()[0]
    assert end == spark.range(1).select(F.sha2(F.lit(",".join(map(str, range(50)))), 256)).first()[0]


def test_empty_tables(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0
    leaves = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.manifest(leaves, "source", "doc_id").count() == 0
    rules = spark.createDataFrame([("a.org", "/", "block")], "host string, path string, action string")
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.url_verdicts(pages, rules).count() == 0


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_manifest_finds_the_changed_row(spark, fanout):
    """Repeated rows, null ids and null groups keep a place; columns of the same names stay."""
    rows = [(i % 40 or None, ("a", "b", None)[i % 3] if i < 90 else "hot", f"text {i % 7}", i) for i in range(200)] + [(1, "alone", "", -1)] * 2
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, n int")
    leaves = table.select("*", manifest.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    signed = manifest.manifest(leaves, "source", "doc_id", fanout)
    text = F.when(F.col("n") % 10 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    folded = manifest.fold(manifest.row_digest(F.col("doc_id"), text), F.col("path"))
    got = signed.select("n", "root", (folded == F.col("root")).alias("same")).collect()
    assert len(got) == len(rows) and len({row.root for row in got}) == 1
    assert all(row.same == (row.n % 10 != 0) for row in got)


def test_addresses_with_many_rules_in_several_passes(spark):
    dice = random.Random(3)
    hosts = [".".join(dice.choice("abc") for _ in range(dice.randint(1, 4))) for _ in range(400)]
    paths = ["", "/", "/a", "/a/b/", "/é/"]
    rules = sorted({(dice.choice(hosts), dice.choice(paths), dice.choice(["block", "allow"])) for _ in range(150)})
    odd = [(None, "/", "block"), ("a", None, "block"), ("a", "x", "block"), ("", "/", "block"), ("a", "/", None)]
    urls = [f"http://{dice.choice(hosts).upper()}{dice.choice(paths)}{dice.choice(['', 'x/b/', '?q=/a', '#/a'])}" for _ in range(1500)]
    urls += [None, "", "a/b", "://", "http://", "http://?x", "http://a\n/b"]

    def judge(url):
        rest = (url or "").partition("://")[2].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fit = [(len(h + p), len(h), a == "block", h + p, a) for h, p, a in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[3:] if fit else (None, "other")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame(rules + odd, "host string, path string, action string")
    for pass_bytes in (url_rules.PASS_BYTES, 150):
        got = url_rules.url_verdicts(pages, listed, "other", pass_bytes).orderBy("page_id").collect()
        assert [tuple(row)[1:] for row in got] == [judge(url) for url in urls]


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("a"), F.xxhash64(F.lit("b"), "id").alias("b"), "id")
    cascade = url_rules.build_cascade(keys.where("id % 17 = 0"), keys.union(keys), 20_000)
    rows = keys.toPandas()
    found = url_rules.holds(cascade, rows["a"].to_numpy(), rows["b"].to_numpy())
    assert np.array_equal(found, rows["id"].to_numpy() % 17 == 0)
    assert len(cascade) > 1 and sum(level.bits.nbytes for level in cascade) < 20_000


def test_jobs_over_a_folder_of_tables(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").count()
    signed = jobs.document_manifest(spark, sf001)
    assert signed.where(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == documents
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    top = jobs.conversation_prefixes(spark, sf001).where("depth = 0").first()
    assert top["n_convs"] == turns.select("conv_id").distinct().count()
