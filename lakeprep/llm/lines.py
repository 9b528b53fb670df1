"""Near-duplicate lines, found by MinHash and checked exactly.

A line's signature holds the smallest hashes of its character shingles. Only shingles that
start a word (or follow a character other than a-z; in words of over twelve letters also a
rare letter, so that text without spaces has some) enter it: the same ones
in every copy of a passage, at a fraction of the work. Lines that agree on a
band of the signature are candidates. Their true similarity is the Jaccard
similarity of all their character shingles. Every step is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.components import components
from lakeprep.llm.tables import release, stored

SHINGLE = 10
SIMILARITY = 0.8
BANDS, ROWS = 8, 3
SKETCH_WORDS = 32
STARTS = rf"(?s)(?:(?<![a-z])|(?<=[a-z]{{11}}[jkqvxz]))(?=(\S.{{0,{SHINGLE - 1}}}))"
EVERY = rf"(?s)(?=(.{{{SHINGLE}}}))"


def text_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``line_no`` (from 0) and ``line`` of all lines that aren't blank.

    ``row`` tells rows apart whose doc_id is null or repeated.
    """
    return documents.select("doc_id", _row().alias("row"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(r"line RLIKE '\\S'")


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def signatures(lines: DataFrame) -> DataFrame:
    """``node`` (the line's hash) and ``mins``, one row per different line.

    Each hash function mixes a number of its own into the shingle's hash, so that
    they err independently.
    """
    shingle = F.explode(F.regexp_extract_all("line", F.lit(STARTS), F.lit(1)))
    hashed = lines.select(F.xxhash64("line").alias("node"), shingle.alias("shingle")).select("node", F.hash("shingle").alias("h"))
    mins = hashed.groupBy("node").agg(*(F.min(F.hash("h", F.lit(i))).alias(f"m{i}") for i in range(BANDS * ROWS)))
    return mins.select("node", F.array(*(F.col(f"m{i}") for i in range(BANDS * ROWS))).alias("mins"))


def _shingles(line: str) -> Column:
    """The different character shingles of a line; a shorter line is one."""
    found = F.when(F.length(line) <= SHINGLE, F.array(line)).otherwise(F.regexp_extract_all(line, F.lit(EVERY), F.lit(1)))
    return F.array_distinct(F.transform(found, lambda x: F.xxhash64(x)))


def _alike(sets: Column) -> Column:
    """Whether two shingle sets are similar enough. As a lambda's argument they are worked out once."""
    shared, total = F.size(F.array_intersect(sets["x"], sets["y"])), F.size(sets["x"]) + F.size(sets["y"])
    return shared >= SIMILARITY * (total - shared)


def sketches(lines: DataFrame) -> DataFrame:
    """``node``, its number of ``shingles``, and a ``sketch`` of them, one row per different line.

    The sketch tells for each of 2048 cells whether an odd number of shingles fall
    there. Two lines differ in at least as many shingles as their sketches in bits.
    """
    texts = lines.groupBy(F.xxhash64("line").alias("node")).agg(F.first("line").alias("line"))
    each = texts.select("node", F.explode(_shingles("line")).alias("h"))
    word, bit = F.expr(f"shiftrightunsigned(h, 6) & {SKETCH_WORDS - 1}"), F.expr("shiftleft(1L, cast(h & 63 AS int))")
    parts = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"s{i}") for i in range(SKETCH_WORDS)]
    return each.groupBy("node").agg(F.count("*").alias("shingles"), *parts)


def _may_be_similar() -> Column:
    """A bound that every pair of similar lines meets.

    Sets of sizes x and y with similarity s differ in (x + y) (1 - s) / (1 + s) elements.
    """
    apart = " + ".join(f"bit_count(l.s{i} ^ r.s{i})" for i in range(SKETCH_WORDS))
    return F.expr(f"greatest(abs(l.shingles - r.shingles), {apart}) <= {(1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9}D * (l.shingles + r.shingles)")


def _near_pairs(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Those pairs of line hashes ``a``, ``b`` that may be similar by their sketches."""
    ends = pairs.join(sketched.alias("l"), F.expr("a = l.node")).join(sketched.alias("r"), F.expr("b = r.node"))
    near = stored(ends.where(_may_be_similar()).select("a", "b"), "line-pairs")
    release(pairs.sparkSession)
    return near


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of line hashes whose lines are similar enough."""
    needed = pairs.selectExpr("a AS node").union(pairs.selectExpr("b AS node")).distinct()
    hashed = lines.select(F.xxhash64("line").alias("node"), "line")
    texts = stored(hashed.join(needed, "node", "left_semi").groupBy("node").agg(F.first("line").alias("line")), "candidate-lines")
    release(lines.sparkSession)
    return stored(
        pairs.join(texts.selectExpr("node AS a", "line AS first"), "a")
        .join(texts.selectExpr("node AS b", "line AS second"), "b")
        .select("a", "b", F.transform(F.array(F.struct(_shingles("first").alias("x"), _shingles("second").alias("y"))), _alike)[0].alias("similar")),
        "similar-lines",
    ).where("similar")


def similar_lines(documents: DataFrame) -> DataFrame:
    """Groups of similar lines: ``node`` (a line's hash) and its ``component``.

    Lines of a bucket are compared with its smallest. Where that leaves a bucket in
    several groups, its lines of different groups are compared with each
    other. Pairs whose sketches rule out that they are similar are left out.
    Lines without a similar one have no row.
    """
    lines = text_lines(documents)
    signed = stored(signatures(lines), "signatures")
    release(documents.sparkSession)
    bands = F.array(*(F.xxhash64(F.lit(b), *(F.col("mins")[b * ROWS + r] for r in range(ROWS))) for b in range(BANDS)))
    in_bucket = Window.partitionBy("bucket")
    members = stored(
        signed.select("node", F.explode(bands).alias("bucket"))
        .withColumns({"pivot": F.min("node").over(in_bucket), "last": F.max("node").over(in_bucket)})
        .where("pivot <> last")
        .select("bucket", "node", "pivot"),
        "buckets",
    )
    needed = members.select("node").distinct()
    sketched = stored(sketches(lines.join(needed, F.xxhash64("line") == F.col("node"), "left_semi")), "line-sketches")
    release(documents.sparkSession)
    near = _similar(_near_pairs(members.where("node <> pivot").selectExpr("node AS a", "pivot AS b").distinct(), sketched), lines)
    groups = stored(components(near), "line-groups")
    placed = members.join(groups, "node", "left").selectExpr("bucket", "node", "coalesce(component, node) AS component")
    mixed = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("node")).alias("same"))
    mixed = mixed.where("n > 2 AND low <> high").groupBy("n", "same").agg(F.min("bucket").alias("bucket"))
    open_ones = placed.join(mixed.select("bucket"), "bucket", "left_semi")
    open_ones = stored(open_ones.join(sketched, "node"), "open-buckets")
    late = open_ones.alias("l").join(open_ones.alias("r"), F.expr("l.bucket = r.bucket AND l.node < r.node AND l.component <> r.component") & _may_be_similar())
    more = _similar(stored(late.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct(), "line-pairs"), lines)
    groups = stored(components(near.unionByName(more)), "line-groups")
    release(documents.sparkSession)
    return groups


def _copies(documents: DataFrame) -> DataFrame:
    """Rows that repeat both doc_id and text: ``row``, and how many there are (``n``)."""
    return stored(documents.where(r"text RLIKE '\\S'").groupBy(_row().alias("row")).agg(F.count("*").alias("n")).where("n > 1"), "copied-rows")


def _kept_lines(documents: DataFrame) -> DataFrame:
    """The line that stays (``kept``) for each line (``node``) that is repeated."""
    lines = text_lines(documents).select("doc_id", "row", "line_no", F.xxhash64("line").alias("node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "line_no", "row"))
    nodes = lines.groupBy("node").agg(first.alias("first"), F.count("*").alias("n"))
    grouped = nodes.join(similar_lines(documents), "node", "left").withColumn("group", F.coalesce("component", "node"))
    groups = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("lines")).where("lines > 1")
    return grouped.join(groups, "group").select("node", "kept")


def _repeats(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``line_no`` and ``kept`` of repeated lines, but for the kept ones."""
    lines = text_lines(documents).select("doc_id", "row", "line_no", F.xxhash64("line").alias("node"))
    return lines.join(kept, "node").where("row <> kept.row OR line_no <> kept.line_no").select("doc_id", "row", "line_no", "kept")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one, exactly or nearly.

    ``documents``: ``doc_id``, ``text``. Of each group of similar lines the one with the smallest
    doc_id and line number stays; the others are returned: ``doc_id``, ``line_no``,
    ``first_doc_id``, ``first_line_no``. Blank lines never count. Null doc_ids come
    last. Of rows that repeat both doc_id and text, one can keep its lines.
    """
    kept = _kept_lines(documents)
    again = kept.select("kept").distinct().join(_copies(documents), F.col("kept.row") == F.col("row"))
    again = again.select("kept.doc_id", "row", "kept.line_no", "kept", F.explode(F.array_repeat(F.lit(0), (F.col("n") - 1).cast("int")))).drop("col")
    return _repeats(documents, kept).unionByName(again).select("doc_id", "line_no", F.col("kept.doc_id").alias("first_doc_id"), F.col("kept.line_no").alias("first_line_no"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without the lines that ``repeated_lines`` names.

    A document that loses every line goes; one that had none (null or blank) stays as it is.
    """
    copies, rows = _copies(documents), documents.select(F.struct("*").alias("document"), _row().alias("row"))
    rows = rows.join(copies, "row", "left_anti").unionByName(rows.join(copies, "row", "left_semi").dropDuplicates(["row"]))
    once = rows.select("document.*")
    drop = _repeats(once, _kept_lines(once)).groupBy("row").agg(F.collect_set("line_no").alias("drop"))
    left = F.array_join(F.filter(F.split("document.text", "\n"), lambda _, i: ~F.array_contains("drop", i)), "\n")
    cut = rows.join(drop, "row", "left").select("document", F.when(F.col("drop").isNotNull(), left).alias("left")).where(r"left IS NULL OR left RLIKE '\\S'")
    return cut.select(F.col("document").withField("text", F.coalesce("left", "document.text")).alias("document")).select("document.*")
