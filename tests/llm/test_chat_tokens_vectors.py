"""Conversations, token histograms and vector search on small made-up tables."""

import os

import numpy as np
import pyarrow as pa
import pytest

from lakeprep.llm import chat, nearest, token_lengths


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\n", "<\\|end|> <\\\\/s> \\<s>", "plain\n\ntext"])
def test_turns_can_be_read_back(text):
    # Made-up turns that imitate the template.
    turns = [("user", text), ("assistant", text), ("odd\n%0A role", text)]
    formatted, spans = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text]


def test_best_branch_of_a_tree(spark):
    rows = [(1, 1, None, 0.0, "user", "q"), (1, 2, 1, 0.2, "assistant", "weak"), (1, 3, 1, 0.9, "assistant", "good"), (1, 4, 3, None, "user", None), (2, 1, 9, 1.0, None, "lost parent")]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")
    paths = {(r.tree_id, r.branch): r.path for r in chat.best_paths(messages, branches=2).collect()}
    assert paths == {(1, 1): [1, 3, 4], (1, 2): [1, 2], (2, 1): [1]}
    assert {r.tree_id: r.n_turns for r in chat.format_trees(messages).collect()} == {1: 3, 2: 1}
    assert chat.format_trees(messages.limit(0)).count() == 0


def test_messages_in_a_circle_are_left_out(spark):
    # Made-up trees: two messages that answer each other, one below them, a circle of three, and a chain.
    parents = [(1, 1, 2), (1, 2, 1), (1, 3, 2), (1, 4, None), (2, 1, 3), (2, 2, 1), (2, 3, 2), (3, 1, None), *((3, i, i - 1) for i in range(2, 70))]
    messages = spark.createDataFrame([(*p, 0.0) for p in parents], "tree_id long, message_id long, parent_id long, score double")
    assert {r.tree_id: r.path for r in chat.best_paths(messages).collect()} == {1: [4], 3: list(range(1, 70))}


def test_context_limits_equal_brute_force(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = [None, "", "a b c", "a b c", "word " * 3000, "über"]
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    with open(vocabulary, "rb") as file:
        encoding = token_lengths.encoding_of(file.read())
    lengths = [len(encoding.encode_ordinary(t or "")) for t in texts]
    rows = token_lengths.context_limits(token_lengths.length_histogram(documents, vocabulary)).collect()
    assert {r.context_limit for r in rows} == set(lengths)
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert r.total_tokens == sum(lengths) and r.documents_longer == sum(n > r.context_limit for n in lengths)
    assert token_lengths.context_limits(token_lengths.length_histogram(documents.limit(0), vocabulary)).count() == 0


def test_neighbours_against_brute_force(spark):
    vectors = np.random.default_rng(0).standard_normal((600, 8))
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8)]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    hits = 0
    for i in range(0, 600, 20):
        own = found[found.query_id == i].sort_values("rank")
        scores = vectors @ vectors[i]
        order = [j for j in sorted(range(600), key=lambda j: (-round(scores[j], 12), j)) if j != i][:20]
        assert list(own["rank"]) == list(range(1, 21))
        hits += len(set(own.vec_id) & set(order))
    assert hits >= 0.9 * 20 * 30 and found.query_id.max() < 600
    assert nearest.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_neighbours_in_a_large_table_without_structure(spark):
    vectors = np.random.default_rng(3).standard_normal((40_000, 48))
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors))})
    found = nearest.nearest_neighbours(spark.createDataFrame(table), every=1000).toPandas()
    for i in range(0, len(vectors), 1000):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        assert list(found[found.query_id == i].sort_values("rank").vec_id) == list(np.argsort(-scores)[:20])
