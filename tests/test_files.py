"""Raw file readers: exact round trips through real files."""

import datetime as dt
import gzip
import os
import tempfile

import oracle
from lakeprep.jobs import retail, trips
from lakeprep.sources.files import list_files, read_extracts, read_sale_files, read_text_lines


def _write_lines(folder, name, lines, gz=False):
    text = "".join(line + "\n" for line in lines)
    path = os.path.join(folder, name)
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path


def test_sale_files_round_trip(spark, sf001):
    table = retail.sale_lines(spark, sf001).select("file_name", "line_no", "record")
    names = [r["file_name"] for r in table.select("file_name").distinct().orderBy("file_name").limit(40).collect()]
    folder = tempfile.mkdtemp(prefix="sales-files-")
    by_file = {}
    for r in table.where(table.file_name.isin(names)).orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["record"])
    for name, lines in by_file.items():
        _write_lines(folder, name, lines)
    got = read_sale_files(spark, folder, suffix=".json").select("file_name", "line_no", "record")
    expected = [
        (n, i + 1, line) for n, lines in by_file.items() if n.endswith(".json") for i, line in enumerate(lines)
    ]
    assert oracle.diff(oracle.spark_rows(got), expected) == ""
    everything = read_sale_files(spark, folder, suffix=None).count()
    assert everything == sum(len(v) for v in by_file.values())


def test_text_lines_keep_blank_and_carriage_return(spark):
    folder = tempfile.mkdtemp(prefix="text-files-")
    # Made-up export lines for the test.
    _write_lines(folder, "a.csv", ["h,x\r", "", "1,2\r"])
    _write_lines(folder, "b.csv.gz", ["only"], gz=True)
    rows = sorted(oracle.spark_rows(read_text_lines(spark, folder).select("file_name", "line_no", "line")))
    assert rows == [("a.csv", 1, "h,x\r"), ("a.csv", 2, ""), ("a.csv", 3, "1,2\r"), ("b.csv.gz", 1, "only")]
    landed = read_text_lines(spark, folder).select("landed_at").first()[0]
    assert isinstance(landed, dt.datetime)


def test_trip_extracts_round_trip(spark, sf001):
    raw = trips.trip_rows(spark, sf001)
    cols = [c for c in raw.columns if c not in ("source_file", "landed_at")]
    wanted = raw.where(raw.source_file.startswith("yellow_tripdata_2024-01"))
    folder = tempfile.mkdtemp(prefix="trip-files-")
    by_file = {}
    for r in wanted.collect():
        by_file.setdefault(r["source_file"], []).append(r)
    fmt = {"tpep_pickup_datetime": lambda v: v.strftime("%Y-%m-%d %H:%M:%S"),
           "tpep_dropoff_datetime": lambda v: v.strftime("%Y-%m-%d %H:%M:%S")}
    for name, rows in by_file.items():
        lines = [",".join(cols)]
        for r in rows:
            lines.append(",".join("" if r[c] is None else fmt.get(c, str)(r[c]) for c in cols))
        gz = name.endswith(".gz") and not name.endswith(".incomplete")
        _write_lines(folder, name, lines, gz=gz)
    schema = raw.select(*cols).schema
    got = read_extracts(spark, folder, schema=schema, months=["2024-01"]).select(*cols, "source_file")
    expected = [tuple(r[c] for c in cols) + (r["source_file"],) for r in wanted.collect()
                if r["source_file"].endswith((".csv", ".csv.gz"))]
    assert oracle.diff(oracle.spark_rows(got), expected) == ""
    assert any(n.endswith(".incomplete") for n in list_files(spark, folder))
