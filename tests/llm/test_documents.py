"""Corpus jobs on small tables made up for these tests, odd rows included."""

import itertools
import random
import re

import pytest
from lakeprep.llm import contamination, jaccard_join, language, licenses, lines, mixing, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, drop string, score double"
WORD = re.compile(r"[^\x20\x09-\x0d]+")
# Made-up prose, long enough for shingles.
PROSE = " ".join(f"word{i * i % 97}x{i}" for i in range(120))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "aa" if i % 2 else "bb", f"s{i % 3}" if i % 4 else None, 0, "x", 1.0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Copies, near copies, null, empty, blank, very short and very long texts, and a repeated row."""
    near = PROSE.replace("word0x0 ", "other ")
    far = PROSE.replace("word", "term")
    rows = table(spark, [PROSE, near, far, None, "", " \n\t", "one two", "One  TWO", "x" * 200_000, PROSE + " end", "ü " * 5000])
    return rows.unionByName(rows.where("doc_id = 0"))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_groups(rows, words=4):
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    own = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                own[a] = own[b] = min(own[a], own[b])
    return {i: (len(sets[i]), own[i]) for i in sets}


def test_similar_documents_equal_brute_force(spark, odd, nothing):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(odd).collect()}
    assert found == brute_groups([(r.doc_id, r.text) for r in odd.collect()])
    assert found[9][1] == 0 and found[7][1] == 6
    kept = jaccard_join.one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5, 6, 8, 10]
    assert jaccard_join.similar_documents(nothing).count() == 0


def _counted(monkeypatch, module, name):
    """How many pairs each call of an exact comparison gets."""
    compare, counts = getattr(module, name), []
    monkeypatch.setattr(module, name, lambda pairs, *more: counts.append(pairs.count()) or compare(pairs, *more))
    return counts


def test_documents_with_shared_passages_are_not_compared_shingle_by_shingle(spark, monkeypatch):
    # Made-up texts, three quarters alike, which meet in regions without being linked.
    counts = _counted(monkeypatch, jaccard_join, "_linked")
    shared = " ".join(f"word{i}" for i in range(340))
    docs = table(spark, [f"{shared} " + " ".join(f"own{k}x{i}" for i in range(50)) for k in range(12)])
    assert {r.component_id for r in jaccard_join.similar_documents(docs).collect()} == set(range(12))
    assert sum(counts) == 0


def test_lines_with_shared_parts_are_not_compared_shingle_by_shingle(spark, monkeypatch):
    # Made-up lines, two thirds alike, which share buckets without being copies.
    counts = _counted(monkeypatch, lines, "_similar")
    shared = " ".join(f"word{i * i}" for i in range(60))
    docs = table(spark, [f"{shared} " + " ".join(f"own{k}x{i}" for i in range(14)) for k in range(12)])
    assert lines.repeated_lines(docs).count() == 0
    assert sum(counts) == 0


@pytest.mark.parametrize("module, run, large", [(jaccard_join, "one_of_each_group", "shingle-sets"), (lines, "repeated_lines", "signatures")])
def test_shuffle_files_of_a_large_step_go_before_the_next(odd, monkeypatch, module, run, large):
    store, free, steps = module.stored, module.release, []
    monkeypatch.setattr(module, "stored", lambda df, label: (store(df, label), steps.append(label))[0])
    monkeypatch.setattr(module, "release", lambda spark: (free(spark), steps.append("release")))
    getattr(module, run)(odd)
    assert large in steps
    assert all(after == "release" for step, after in itertools.pairwise(steps) if step == large)


def test_repeated_lines(spark, odd, nothing):
    long = "a line that is long enough to be compared by its many shingles, with a name at its end: "
    docs = table(spark, [f"{long}Ann\nfirst", f"second\n{long}Bob", f"{long}Ann", None, "", "first\nthird"])
    found = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no) for r in lines.repeated_lines(docs).collect()}
    assert found == {(1, 1): (0, 0), (2, 0): (0, 0), (5, 0): (0, 1)}
    left = lines.without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{long}Ann\nfirst", 1: "second", 3: None, 4: "", 5: "third"}
    assert lines.repeated_lines(nothing).count() == 0


def test_rows_without_an_id_of_their_own_keep_their_lines(spark):
    texts = [(None, "shared\nonly here"), (None, "first\nshared"), (7, "again\nseventh"), (7, "eighth\nagain"), (8, "copied"), (8, "copied")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    left = sorted(r.text for r in lines.without_repeated_lines(docs).collect())
    assert sorted(" ".join(left).split()) == sorted("shared only here first again seventh eighth copied".split())
    found = sorted((r.doc_id or 0, r.first_doc_id or 0) for r in lines.repeated_lines(docs).collect())
    assert found == [(0, 0), (7, 7), (8, 8)]


def test_short_lines_that_are_barely_similar(spark):
    # Made-up lines: several edited copies of each, which share buckets without all being similar.
    pick, texts = random.Random(5), []
    word = lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randint(2, 5)))
    for _ in range(500):
        words = [word() for _ in range(24)]
        for _ in range(6):
            copy = words.copy()
            copy[pick.choice((0, 1, 2, 11, 21, 22, 23))] = word()
            texts.append(" ".join(copy))
    shingles = [{t[k : k + 10] for k in range(len(t) - 9)} for t in texts]
    group = {r.node: r.component for r in lines.similar_lines(table(spark, texts)).collect()}
    nodes = [r.node for r in table(spark, texts).selectExpr("doc_id", "xxhash64(text) AS node").orderBy("doc_id").collect()]
    pairs = [(a, b) for first in range(0, len(texts), 6) for a, b in itertools.combinations(range(first, first + 6), 2) if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    found = sum(group.get(nodes[a], a) == group.get(nodes[b], b) for a, b in pairs if nodes[a] != nodes[b])
    assert found >= 0.995 * sum(nodes[a] != nodes[b] for a, b in pairs)


def test_lines_with_carriage_returns_and_without_spaces(spark):
    # Made-up lines: names between carriage returns, and one long word in two spellings.
    pick = random.Random(2)
    word = "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(400))
    docs = table(spark, ["Anna\rBerta\rCarla\rDora", "Anna\rBerta\rCarla\rEmil", "Anna\rBerta\rCarla\rDora", f"b{word}", f"c{word}"])
    found = {(r.doc_id, r.first_doc_id) for r in lines.repeated_lines(docs).collect()}
    assert found == {(2, 0), (4, 3)}


def test_mix_meets_targets(spark, odd, nothing):
    docs = table(spark, ["w " * (5 + i % 50) for i in range(3000)])
    rows = mixing.mix_documents(docs).toPandas()
    assert (rows["taken"] == rows["copies"] * rows["size"]).all() and rows["copies"].between(0, 3).all()
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert abs(by_source["target"].sum() - rows["size"].sum()) < 1e-3
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-6).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 55).all()
    again = mixing.mix_documents(docs.repartition(7)).toPandas()
    assert sorted(zip(rows.doc_id, rows.taken)) == sorted(zip(again.doc_id, again.taken))
    assert mixing.mix_documents(odd).count() == odd.count()
    assert mixing.mix_documents(nothing).count() == 0


def test_benchmark_leaks_see_through_names_and_numbers(spark, nothing):
    # Made-up questions.
    ask = "A farmer called {} has {} apples and gives {} of them to the neighbour while {} keeps the rest of the harvest at home."
    benchmark = spark.createDataFrame([(1, ask.format("Maria", 12, 5, "Maria")), (2, "too short"), (3, None)], "item_id long, text string")
    docs = table(spark, [ask.format("Maria", 12, 5, "Maria"), "Before. " + ask.format("Peter", 70, 31, "Peter") + " After.", PROSE, None, ""])
    assert {(r.doc_id, r.item_id) for r in contamination.benchmark_leaks(docs, benchmark).collect()} == {(0, 1), (1, 1)}
    assert contamination.benchmark_leaks(nothing, benchmark).count() == 0


def test_a_common_phrase_is_no_leak(spark):
    # Made-up questions and texts that share one phrase.
    phrase = "Which of the following statements best describes the main idea of the passage above"
    own = lambda kind, i: " ".join(f"{kind}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}{k * 'x'}y" for k in range(24))
    benchmark = spark.createDataFrame([(i, f"{own('q', i)} {phrase}") for i in range(40)], "item_id long, text string")
    docs = table(spark, [f"{phrase} {own('d', i)}" for i in range(40)] + [f"{own('q', 7)} {phrase}"])
    assert {(r.doc_id, r.item_id) for r in contamination.benchmark_leaks(docs, benchmark).collect()} == {(40, 7)}


def test_few_labels_give_an_undecided_score(spark):
    docs = table(spark, [PROSE, PROSE.upper(), None])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    scores = [r.score for r in quality.quality_scores(docs, labels).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_benchmark_leaks_beside_a_variant_of_the_same_question(spark):
    # Made-up questions.
    ask = "a farmer has {} apples and gives {} of them to the neighbour while the rest of the harvest stays at home."
    benchmark = spark.createDataFrame([(1, ask.format(12, 5))], "item_id long, text string")
    docs = table(spark, [ask.format(12, 5) + " " + ask.format(70, 31), ask.format(12, 5)])
    assert {(r.doc_id, r.item_id, r.coverage) for r in contamination.benchmark_leaks(docs, benchmark).collect()} == {(0, 1, 1.0), (1, 1, 1.0)}


def test_benchmark_leaks_of_short_sentences_and_short_items(spark):
    # Made-up questions.
    benchmark = spark.createDataFrame([(1, "Tom has 12 apples. Tom gives 5 away."), (2, "What is 7 plus 5?"), (3, "1 2 3 4 5 6 7 8 9 10 11 12 are numbers")], "item_id long, text string")
    docs = table(spark, ["Eva has 30 apples. Eva gives 7 away.", "Now: what is 7 plus 5? Twelve.", "What is 7 plus 6?", "so 1 2 3 4 5 6 7 8 9 10 11 12 are numbers", PROSE])
    assert {(r.doc_id, r.item_id) for r in contamination.benchmark_leaks(docs, benchmark).collect()} == {(0, 1), (1, 2), (3, 3)}


def test_wrapped_and_short_license_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction."
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation."
    docs = table(spark, ["Released under CC0 1.0.", "Available under CC BY-SA 4.0.", f"Title\n\n{mit}\n\nMore text.", gpl, "She studied at MIT."])
    found = {r.doc_id: r.licenses for r in licenses.license_notices(docs).collect()}
    assert found == {0: ["CC0"], 1: ["CC-BY-SA"], 2: ["MIT"], 3: ["GPL"], 4: []}


def test_license_notices(spark, odd, nothing):
    docs = table(spark, ["text\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 3.", "He lost his driving license last week.", None, "", "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."])
    found = {r.doc_id: r.licenses for r in licenses.license_notices(docs).collect()}
    assert found == {0: ["MIT"], 1: ["GPL"], 2: [], 3: [], 4: [], 5: ["Apache", "CC-BY-NC"]}
    for templates in licenses.NOTICES.values():
        assert all(re.search(licenses.SPEAKS_OF_LICENCES, x) or x.startswith(("You may", "This program")) or "License" in x for x in templates)


def test_held_out_accuracy(spark, sf001, data_root, nothing, odd):
    from pyspark.sql import functions as F

    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    told = language.identify_languages(docs, ~held).join(docs.select("doc_id", "lang"), "doc_id").where(held)
    assert told.where("lang = lang_pred").count() >= 0.97 * told.count()
    # The smaller table has only a few bad documents to learn from.
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.quality_scores(docs, labels, ~held).select("row.doc_id", "score").join(labels, "doc_id").where(held)
    assert scored.where("(score >= 0.5) = (quality = 1)").count() >= 0.95 * scored.count()
    assert {r.lang_pred for r in language.identify_languages(odd).where("doc_id IN (3, 4, 5)").collect()} == {"und"}
    assert language.identify_languages(nothing).count() == 0
    assert quality.quality_scores(odd, labels.limit(0)).where("score = 0.5").count() == odd.count()
