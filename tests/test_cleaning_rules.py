"""Cleaning rules on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeprep.functions.parsing import lenient_date, lenient_double, lenient_int, trim_ws
from lakeprep.operators import metrics
from lakeprep.plans import retail
from lakeprep.sources.json_lines import malformed_lines

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(
    "text, expected",
    [
        (" 3 ", 3), ("3.0", 3), ("2.7", 2), ("-4", -4), ("+5", 5), ("abc", None), ("$5", None),
        ("1e2", None), ("", None), ("3000000000", None), ("NaN", None), (None, None),
    ],
)
def test_lenient_int(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_int(F.col("t")).alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("4.50", 4.5), (" 2 ", 2.0), ("1e2", 100.0), ("-0.5", -0.5), ("$4.50", None), ("n/a", None),
     ("NaN", None), ("Infinity", None), ("", None)],
)
def test_lenient_double(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_double(F.col("t")).alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-05", dt.date(2024, 1, 5)), ("2024-1-5", dt.date(2024, 1, 5)),
        ("2024-01-05T10:00:00", dt.date(2024, 1, 5)), ("2024-01-05 23:59", dt.date(2024, 1, 5)),
        ("2024-01", dt.date(2024, 1, 1)), ("2024", dt.date(2024, 1, 1)), (" 2024-02-29 ", dt.date(2024, 2, 29)),
        ("2024/01/05", None), ("05/01/2024", None), ("2024-02-30", None), ("2023-02-29", None),
        ("24-01-05", None), ("not-a-date", None), (None, None),
    ],
)
def test_lenient_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_date(F.col("t")).alias("v")).first()["v"]
    assert got == expected


# Invented sale records for the test, one per line; the last one is cut off.
GOLDEN = [
    '{"transaction_id":1,"product":"pen","category":"office","quantity":2,"price_per_unit":1.5,"total_amount":3.0,"store_id":"S1","city":"Oslo","sale_date":"2024-01-05","sales_rep":"r1"}',
    '{"transaction_id":1,"product":"pen","category":"office","quantity":2,"price_per_unit":1.5,"total_amount":3.0,"store_id":"S1","city":"Oslo","sale_date":"2024-01-05","sales_rep":"r1"}',
    '{"transaction_id":2,"product":"ink","quantity":"3","price_per_unit":4.0,"total_amount":99.0,"store_id":"S1","city":"Oslo","sale_date":"2024-01-05"}',
    '{"transaction_id":3,"product":"pen","price_per_unit":1.5,"store_id":"S2","city":"Rome","sale_date":"2024-02-01"}',
    '{"transaction_id":4,"product":"pad","quantity":5,"total_amount":50.0,"store_id":"S2","city":"Rome","sale_date":"2024-02-01"}',
    '{"transaction_id":5,"quantity":-1,"price_per_unit":2.0,"sale_date":"2024-02-30"}',
    '{"product":"ink","quantity":1,"price_per_unit":4.0,"store_id":"S2","city":"Rome","sale_date":"2024-02-02"}',
    '{"product":"ink","quantity":1,"price_per_unit":4.0,"store_id":"S2","city":"Rome","sale_date":"2024-02-02"}',
    '{"transaction_id":6,"product":',
]


def _lines(spark, texts, file_name="f.json", landed=T0):
    rows = [(file_name, i + 1, landed, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, record string")


def test_golden_case(spark):
    lines = _lines(spark, GOLDEN)
    audit = retail.row_audit(lines).first().asDict()
    assert audit == {
        "lines_read": 9, "blank_lines": 0, "malformed_lines": 1, "records_parsed": 8,
        "duplicates_removed": 2, "rows_kept": 6,
    }
    cleaned = retail.clean_sales(lines)
    daily = [tuple(r) for r in metrics.daily_revenue(cleaned).collect()]
    assert daily == [(None, -2.0), (dt.date(2024, 1, 5), 15.0), (dt.date(2024, 2, 1), 1.5), (dt.date(2024, 2, 2), 4.0)]
    top = [tuple(r) for r in metrics.top_products(cleaned).collect()]
    assert top == [("ink", 16.0, 4), ("pen", 4.5, 3), ("pad", 0.0, 5), ("Unknown", -2.0, -1)]
    stores = [tuple(r) for r in metrics.store_performance(cleaned).collect()]
    assert stores[0] == ("S1", "Oslo", 15.0, 2, 7.5)
    assert stores[1][:4] == ("S2", "Rome", 5.5, 2) and abs(stores[1][4] - 5.5 / 3) < 1e-12
    assert stores[2] == ("Unknown", "Unknown", -2.0, 1, -2.0)
    monthly = [tuple(r) for r in metrics.monthly_trends(cleaned).collect()]
    assert monthly == [(None, -2.0), ("2024-01", 15.0), ("2024-02", 5.5)]


def test_odd_lines(spark):
    # Invented lines for the test: blanks, an empty object, an array, single
    # quotes, a trailing comma, plain text, NaN and a nested value.
    texts = [
        "", "   ", "{}", '[{"transaction_id": 7, "product": "a"}, {"transaction_id": 8, "product": "b"}]',
        "{'transaction_id': 9}", '{"transaction_id": 10,}', "ERROR 504 upstream timeout",
        '{"transaction_id": 11, "price_per_unit": NaN, "product": {"x": [1, 2]}, "city": true}',
        '{"transaction_id": "12", "product": ""}', "[]",
    ]
    lines = _lines(spark, texts)
    rec = {(r["line_no"], r["elem"]): r for r in retail.parse_sale_lines(lines).collect()}
    assert set(rec) == {(3, 0), (4, 0), (4, 1), (8, 0), (9, 0)}
    assert all(v is None for k, v in rec[(3, 0)].asDict().items() if k in retail.SALE_FIELDS)
    assert rec[(4, 1)]["transaction_id"] == "8"
    assert rec[(8, 0)]["price_per_unit"] == "NaN"
    assert rec[(8, 0)]["product"] == '{"x":[1,2]}'
    assert rec[(8, 0)]["city"] == "true"
    cleaned = {r["transaction_id"]: r for r in retail.clean_sales(lines).collect()}
    assert cleaned[11]["price_per_unit"] == 0.0 and cleaned[11]["total_amount"] == 0.0
    assert cleaned[12]["product"] == "" and cleaned[None]["product"] == "Unknown"
    audit = retail.row_audit(lines).first()
    assert (audit["blank_lines"], audit["malformed_lines"], audit["records_parsed"]) == (2, 3, 5)


def test_earliest_received_copy_survives(spark):
    late = _lines(spark, ['{"transaction_id": 1, "product": "late"}'], "a.json", T0 + dt.timedelta(days=1))
    early = _lines(spark, ['{"transaction_id": 1, "product": "early"}'], "b.json", T0)
    got = retail.clean_sales(late.unionByName(early)).collect()
    assert [r["product"] for r in got] == ["early"]


def test_cleaning_shuffles_once(spark):
    lines = _lines(spark, GOLDEN)
    plan = retail.clean_sales(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    parse_nodes = [line for line in plan.splitlines() if "from_json(" in line]
    # One projection holds the parse: an array parse and an object parse,
    # each under its own condition, so every line is parsed once.
    assert len(parse_nodes) == 1 and parse_nodes[0].count("from_json(") == 2


def test_malformed_lines_are_found_with_one_parse_per_line(spark, capsys):
    # Made-up lines: an object, an array, a cut one, a blank one and plain text.
    texts = ['{"product": "Tea"}', '[{"product": "Tea"}]', '{"product": "Te', " ", "Tea"]
    lines = spark.createDataFrame([("a.json", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, record string")
    bad = malformed_lines(lines, ["product"])
    assert sorted(map(tuple, bad.collect())) == [("a.json", 2, '{"product": "Te'), ("a.json", 4, "Tea")]
    bad.explain()
    # One parser for objects and one for arrays; a filter on their results would repeat both.
    assert capsys.readouterr().out.count("from_json(") == 2


def test_cleaning_fits_into_compiled_code(spark):
    lines = spark.createDataFrame([("a.json", 1, T0, "{}")], "file_name string, line_no long, landed_at timestamp, record string")
    typed = retail.typed_sales(retail.parse_sale_lines(lines))
    plan = typed._jdf.queryExecution().executedPlan()
    stages = spark.sparkContext._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    # Java only interprets methods of more than 8,000 bytes, which takes many times longer.
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8_000


@pytest.mark.parametrize("text, expected", [(" \t\r\n 7 a\v\f", "7 a"), (" \n", ""), ("\u00a07", "\u00a07"), (None, None)])
def test_trim_takes_ascii_white_space_only(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(trim_ws("t").alias("v")).first()["v"] == expected
