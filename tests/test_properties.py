"""Properties: lenient casts against plain-Python statements of the rules,
unique keys, and results that do not depend on how the input is split."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import oracle
from lakeprep.functions.parsing import lenient_date, lenient_double, lenient_int
from lakeprep.jobs import retail
from lakeprep.plans import retail as retail_plan

WS = " \t\n\r\f\x0b"


def py_int(text):
    if text is None:
        return None
    t = text.strip(WS)
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def py_double(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def py_date(text):
    if text is None:
        return None
    t = text.strip(WS)
    m = re.fullmatch(r"([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2})([T ].*)?)?)?", t, re.S)
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(3) or 1), int(m.group(5) or 1)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


number_text = st.one_of(
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,12}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
    st.sampled_from(["", "n/a", "$4.50", "NaN", "Infinity", "1,000", "0x10", "3000000000", "-2147483648", "2147483648"]),
    st.none(),
)
date_text = st.one_of(
    st.from_regex(r"\A[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ][0-9:]{0,8})?)?)?\Z"),
    st.sampled_from(["2024/01/05", "05/01/2024", "2024-02-30", "24-1-5", " 2024-1-5 ", "2024-01-05x"]),
    st.none(),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_lenient_numbers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(lenient_int(F.col("t")).alias("i"), lenient_double(F.col("t")).alias("d")).collect()
    for text, row in zip(texts, got):
        assert row["i"] == py_int(text), text
        assert row["d"] == py_double(text), text


@settings(max_examples=60, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=40))
def test_lenient_dates_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(lenient_date(F.col("t")).alias("v")).collect()
    for text, row in zip(texts, got):
        assert row["v"] == py_date(text), text


def test_cleaned_keys_are_unique_and_split_does_not_matter(spark, odd):
    lines = retail.sale_lines(spark, odd)
    instant = F.lit(dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    a = retail_plan.clean_sales(lines, instant)
    ids = a.groupBy("transaction_id").count().where("count > 1").count()
    assert ids == 0
    b = retail_plan.clean_sales(lines.repartition(7, "line_no").sortWithinPartitions(F.rand(3)), instant)
    assert oracle.diff(oracle.spark_rows(a), oracle.spark_rows(b)) == ""


def test_cleaning_cleaned_rows_again_changes_nothing(spark, sf001):
    instant = F.lit(dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    cleaned = retail_plan.clean_sales(retail.sale_lines(spark, sf001), instant)
    as_lines = cleaned.select(
        F.lit("again.json").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.lit(dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)).cast("timestamp").alias("landed_at"),
        F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in retail_plan.SALE_FIELDS])).alias("record"),
    )
    again = retail_plan.clean_sales(as_lines, instant)
    assert oracle.diff(oracle.spark_rows(again), oracle.spark_rows(cleaned)) == ""
