"""Employee line handling: reference SQL, a brute-force CSV reader, and
hand-built odd lines."""

import csv
import datetime as dt
import json

import pytest

import oracle
from lakeprep.jobs import employees, employees_sql
from lakeprep.operators.records import apply_line_function, python_line_function
from lakeprep.plans import employees as plan

NAMES = [
    "employee_header_filter", "employee_positional_map", "employee_record_json",
    "employee_line_transform", "employee_schema_file_load", "employees_line_load",
    "employees_quoted_load", "employee_line_quarantine", "employee_line_shapes",
    "employee_department_headcount", "employee_salary_by_department",
]

HEADER = ",".join(plan.EMPLOYEE_FIELDS)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    df = getattr(employees, name)(spark, folder)
    cols, expected = oracle.duckdb_rows(folder, getattr(employees_sql, name.upper()))
    assert df.columns == cols
    assert oracle.diff(oracle.spark_rows(df), expected) == ""


def _lines(spark, texts):
    # Invented employee export lines, made up for the test.
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("f.csv", i + 1, t, s) for i, s in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, line string")


ODD = [
    HEADER + "\r",
    'Ann,Lee,"Editor, copy",Sales,a@example.com,Town,555,100,pw\r',
    "",
    HEADER,
    "Bo,Kim,Clerk,Ops,b@example.org",
    'Cy,Ng,"Lead ""A"", B","Ops, East",c@example.net,City,556,,pw2,,',
    "Dee,Öz,Cook,Kitchen,d@example.com,Vil,557,90,pw3",
]


def test_positional_and_header_rules(spark):
    df = _lines(spark, ODD)
    kept = [r["line"] for r in plan.drop_headers(df).orderBy("line_no").collect()]
    assert kept == [ODD[1][:-1], "", ODD[4], ODD[5], ODD[6]]
    mapped = {r["line_no"]: r for r in plan.positional_map(df).collect()}
    assert mapped[1]["tokens"] == 9 and mapped[1]["password"] == "password"
    assert mapped[2]["job_title"] == '"Editor' and mapped[2]["department"] == ' copy"'
    assert mapped[3]["first_name"] == "" and mapped[3]["tokens"] == 1 and mapped[3]["last_name"] is None
    assert mapped[5]["email"] == "b@example.org" and mapped[5]["address"] is None
    records = {r["line_no"]: r["json"] for r in plan.record_json(df).collect()}
    assert records[3] == '{"first_name":""}'
    assert list(json.loads(records[5])) == plan.EMPLOYEE_FIELDS[:5]
    assert json.loads(records[7])["last_name"] == "Öz" and "Öz" in records[7]


def test_quoted_reading_matches_python_csv(spark):
    df = _lines(spark, ODD)
    got = {r["line_no"]: r for r in plan.quoted_split(df).select("line_no", "_fields").collect()}
    assert set(got) == {2, 5, 6, 7}
    for no in got:
        text = ODD[no - 1].rstrip("\r")
        expect = [f if f != "" else None for f in next(csv.reader([text]))]
        assert got[no]["_fields"] == expect
    bad = {r["line_no"]: r["fields"] for r in plan.quarantine(df).collect()}
    assert bad == {5: 5, 6: 11}


def test_quoted_load_matches_python_csv_on_tables(spark, sf001):
    lines = employees.employee_lines(spark, sf001).collect()
    expected = []
    for r in lines:
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            continue
        fields = next(csv.reader([text]))
        if fields[0] == "first_name":
            continue
        fields = [f if f != "" else None for f in fields][:9]
        expected.append(tuple(fields + [None] * (9 - len(fields))))
    got = oracle.spark_rows(employees.employees_quoted_load(spark, sf001))
    assert oracle.diff(got, expected) == ""


def test_python_line_function_equals_builtin(spark, sf001):
    lines = employees.employee_lines(spark, sf001)

    def to_json(line):
        line = line[:-1] if line.endswith("\r") else line
        tokens = line.split(",")
        if tokens[0] == "first_name":
            return None
        return json.dumps(dict(zip(plan.EMPLOYEE_FIELDS, tokens)), ensure_ascii=False, separators=(",", ":"))

    fns = {"python": python_line_function(to_json), **plan.line_functions()}
    a = oracle.spark_rows(apply_line_function(lines, fns, "python"))
    b = oracle.spark_rows(apply_line_function(lines, fns, "positional_json"))
    assert oracle.diff(a, b) == ""
    with pytest.raises(KeyError):
        apply_line_function(lines, fns, "missing")
