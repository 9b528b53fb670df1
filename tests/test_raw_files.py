"""Jobs over folders of raw files, and loads that are stopped and run again."""

import datetime as dt
import gzip
import json
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

import oracle
from lakeprep.operators.schema import from_text, read_schema_file
from lakeprep.plans import employees, retail, trips
from lakeprep.plans.incremental import DailyRevenueStore
from lakeprep.session import run_folder
from lakeprep.sinks import compaction
from lakeprep.sinks.compaction import compact
from lakeprep.sinks.tables import append_once, replace_owned
from lakeprep.sources.files import read_csv_by_header, read_lines, read_text_lines
from lakeprep.streaming.employees import run_employee_text_stream
from lakeprep.streaming.trips import ingest_files, run_trip_file_stream

FIELDS = [("VendorID", "INTEGER"), ("tpep_pickup_datetime", "TIMESTAMP"), ("PULocationID", "INTEGER"), ("DOLocationID", "INTEGER"), ("fare", "FLOAT"), ("flag", "STRING")]


def put(folder, name, text, seconds=None):
    path = os.path.join(folder, name)
    with (gzip.open if name.endswith(".gz") else open)(path, "wb") as f:
        f.write(text.encode())
    if seconds:
        os.utime(path, (seconds, seconds))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="raw-files-")


@pytest.fixture
def declared(spark):
    return spark.createDataFrame([("trips", i, name, kind) for i, (name, kind) in enumerate(FIELDS, 1)], "schema_name string, position int, field_name string, field_type string")


# Made-up extracts: other column orders, an extra column, missing columns, quoted text, NaN, an empty one and an aborted upload.
EXTRACTS = {
    "yellow_tripdata_2024-01_0001.csv": 'VendorID,tpep_pickup_datetime,PULocationID,DOLocationID,fare,flag\n1,2024-01-02 03:04:05.5,7,8,NaN," a,""b"" "\n1.0,2023-12-31 23:59:59,7,8,1e2,\n',
    "yellow_tripdata_2024-01_0002.csv.gz": "flag,fare,extra,DOLocationID,PULocationID,tpep_pickup_datetime\nY,-0.1,5,2,1,2024-01-05 00:00:00\nY,-0.1,5,2,1,2024-01-05 00:00:00\n",
    "yellow_tripdata_2024-02_0001.csv": "PULocationID,VendorID\n3,2.5\n",
    "yellow_tripdata_2024-02_0002.csv": "",
    "yellow_tripdata_2024-02_0003.csv.gz.incomplete": "VendorID\n9\n",
    "notes.csv": "VendorID\n9\n",
}
ROWS = {
    (1, "2024-01-02T03:04:05.500000", 7, 8, "NaN", ' a,"b" ', "2024-01", "2024-01"): 1,
    (1, "2023-12-31T23:59:59", 7, 8, 100.0, None, "2023-12", "2024-01"): 1,
    (None, "2024-01-05T00:00:00", 1, 2, -0.1, "Y", "2024-01", "2024-01"): 2,
    (None, None, 3, None, None, None, None, "2024-02"): 1,
}


def test_extracts_go_by_their_own_headers(spark, folder, declared):
    for name, text in EXTRACTS.items():
        put(folder, name, text)
    out = run_folder(spark, "test-folder")
    for _ in range(2):
        run = trips.ingest_folder(spark, folder, declared, out, "lakeprep_test", "trips_folder")
        table = trips.read_table_form(spark, f"{out}/trips", trips.trips_schema(declared))
        assert oracle.normalise(oracle.spark_rows(table)) == ROWS
    rejected = {r[0] for r in spark.read.parquet(run.rejected_path).collect()}
    assert rejected == {"yellow_tripdata_2024-02_0003.csv.gz.incomplete", "notes.csv"}
    assert {"source_year=2024"} == {n for n in os.listdir(f"{out}/lake".removeprefix("file:")) if "=" in n}


def test_csv_keeps_undeclared_columns_as_text(spark, folder):
    put(folder, "a.csv", "x,y\n1,2\n")
    put(folder, "b.csv", "z,x\n03,4\n")
    rows = read_csv_by_header(spark, folder, ["a.csv", "b.csv"], ["y"])
    assert rows.columns == ["y", "x", "z", "source_file", "landed_at"]
    assert sorted((tuple(r)[:4] for r in rows.collect()), key=str) == sorted([("2", "1", None, "a.csv"), (None, "4", "03", "b.csv")], key=str)


def test_reading_extracts_fits_into_compiled_code(spark, folder):
    columns = [(f"n{i}", "bigint") for i in range(6)] + [(f"x{i}", "double") for i in range(11)] + [("at", "timestamp"), ("to", "timestamp")]
    for month in ("2023-10", "2024-01"):
        put(folder, f"yellow_tripdata_{month}_0000.csv", ",".join(name for name, _ in columns) + "\n" + "1," * 18 + "1\n")
    rows = trips.extracts_of(trips.read_extract_files(spark, folder, sorted(os.listdir(folder)), columns), ["2023-10"])
    # An adaptive plan shows no code before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = rows._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    stages = spark.sparkContext._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    # Java only interprets methods of more than 8,000 bytes, which takes many times longer.
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8_000


def test_integers_of_text_keep_their_exact_value(spark):
    texts = {
        "12": 12, "3.0": 3, "1e3": 1000, "-7": -7, "2.5": None, "NaN": None, "Infinity": None, "x": None, "": None, None: None,
        "9007199254740993": 2**53 + 1, "-9007199254740993": -(2**53) - 1, "9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63), "9223372036854775808": None,
    }
    rows = spark.createDataFrame([(t, t) for t in texts], "text string, n string")
    assert {r["text"]: r["n"] for r in from_text(rows, [("n", "bigint")]).collect()} == texts


@pytest.mark.parametrize("max_files", [1, 3, None])
def test_extract_stream_loads_each_file_once(spark, folder, declared, max_files):
    schema, out = trips.trips_schema(declared), run_folder(spark, "test-file-stream")
    args = (folder, schema, f"{out}/trips", f"{out}/rejected", f"{out}/checkpoint", max_files)
    for half in (0, 1, 2):
        for i, (name, text) in enumerate(EXTRACTS.items()):
            if i % 2 == half:
                put(folder, name, text, 1_700_000_000 - 40 * 86_400 * half + i)
        table = run_trip_file_stream(spark, *args)
    assert oracle.normalise(oracle.spark_rows(table)) == ROWS
    assert spark.read.parquet(f"{out}/rejected").count() == 2
    # A batch that is played again after its files were moved adds nothing.
    if max_files is None:
        ingest_files(spark, folder, sorted(EXTRACTS), schema, f"{out}/trips", f"{out}/rejected", "batch-0")
        assert oracle.normalise(oracle.spark_rows(table)) == ROWS


@pytest.mark.parametrize("stop", ["writing", "moving"])
def test_append_once_after_a_stop(spark, stop):
    rows = spark.range(1000).selectExpr("id", "id % 7 AS part")
    path = f"{run_folder(spark, 'test-append')}/table"
    local = path.removeprefix("file:")
    append_once(rows, path, ["part"], "first")
    append_once(rows.where("id < 500"), path, ["part"], "second")
    if stop == "writing":
        # As if the third load had been stopped before all its files were there.
        rows.where("id < 10").write.partitionBy("part").parquet(f"{path}/_loads/third")
    else:
        append_once(rows, path, ["part"], "third")
        for part in (2, 5):
            newest = max((f for f in os.scandir(f"{local}/part={part}") if f.name.endswith(".parquet")), key=lambda f: f.stat().st_mtime_ns)
            os.rename(newest.path, f"{local}/_loads/third/part={part}/{newest.name}")
    append_once(rows, path, ["part"], "third")
    append_once(rows, path, ["part"], "third")
    counts = spark.read.parquet(path).groupBy("id").count().groupBy(F.col("id") < 500, "count").count().collect()
    assert sorted(map(tuple, counts)) == [(False, 2, 500), (True, 3, 500)]


def test_reload_removes_partitions_without_rows(spark):
    path = f"{run_folder(spark, 'test-owned')}/table"
    rows = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 3)], "own string, sub string, n int")
    replace_owned(rows, path, "own", ["sub"], ["n"], ["a", "b"])
    replace_owned(rows.where("n = 1"), path, "own", ["sub"], ["n"], ["a"])
    assert sorted(map(tuple, spark.read.parquet(path).select("own", "sub", "n").collect())) == [("a", "x", 1), ("b", "x", 3)]
    assert sorted(n for n in os.listdir(f"{path}/own=a".removeprefix("file:")) if "=" in n) == ["sub=x"]


def test_compaction_keeps_rows_and_settles(spark):
    path = f"{run_folder(spark, 'test-compaction')}/table"
    local = path.removeprefix("file:")
    rows = spark.range(4000).selectExpr("id % 2 AS part", "xxhash64(id) % 50 AS a", "id % 11 AS b", "sha2(string(id), 512) AS text")
    for load in range(5):
        append_once(rows.where(f"part = 0 OR {load} = 0"), path, ["part"], f"load-{load}", ["a", "b"])
    before = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert compact(spark, path, ["part"], ["a", "b"], 300_000) == ["part=0"]
    files = sorted(f for f in os.listdir(f"{local}/part=0") if f.endswith(".parquet"))
    assert len(files) > 1
    spans = []
    for name in files:
        keys = [tuple(r) for r in spark.read.parquet(f"{path}/part=0/{name}").select("a", "b").toLocalIterator()]
        assert keys == sorted(keys)
        spans.append((keys[0], keys[-1]))
    assert all(one[1] <= two[0] for one, two in zip(sorted(spans), sorted(spans)[1:], strict=False))
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == before
    assert compact(spark, path, ["part"], ["a", "b"], 300_000) == []
    # A run that was stopped while it overwrote a partition has left a whole copy of it.
    spark.read.parquet(f"{path}/part=1").write.parquet(f"{path}/_compactions/stopped/part=1")
    open(f"{local}/_compactions/stopped/_written", "w").close()
    spark.read.parquet(f"{path}/part=0").limit(0).drop("part").write.mode("overwrite").parquet(f"{path}/part=1")
    compact(spark, path, ["part"], ["a", "b"], 300_000)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == before


def schema_file(folder, fields):
    put(folder, "schema.json", json.dumps({"BigQuery Schema": [{"name": n, "type": t} for n, t in fields]}, indent=1))
    return f"{folder}/schema.json"


def test_employee_files_follow_the_schema_file(spark, folder):
    # Made-up employees.
    put(folder, "one.csv", 'first_name,last_name\r\nAnn,Lee,"Chief, tea",Ops,a@example.org,x,1,5000,pw\r\n\r\nAnn\r\n')
    put(folder, "two.csv", "Bo,Ray,Cook,Ops,b@example.org,x,1,n/a,pw,,\nfirst_name\nBo,Ray,Cook,Ops,b@example.org,x,1,7,pw")
    fields = [("salary", "INTEGER"), ("first_name", "STRING"), ("unknown", "FLOAT"), ("job_title", "STRING")]
    described = schema_file(tempfile.mkdtemp(prefix="schema-"), fields)
    assert read_schema_file(spark, described) == fields
    table = f"{run_folder(spark, 'test-employees')}/table"
    expected = [(None, "", None, None), (None, "Ann", None, None), (1, "Ann", None, '"Chief'), (None, "Bo", None, "Cook"), (7, "Bo", None, "Cook")]
    once = employees.load_text_folder(spark, folder, described, table)
    assert once.columns == [n for n, _ in fields]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected, key=str)
    assert employees.load_text_folder(spark, folder, described, table).count() == 2 * len(expected)


def test_employee_stream_takes_late_and_equal_files(spark, folder):
    described = schema_file(tempfile.mkdtemp(prefix="schema-"), [("first_name", "STRING"), ("email", "STRING")])
    out = run_folder(spark, "test-employee-stream")
    for name, seconds in (("a.csv", 1_700_000_000), ("b.csv", 1_700_000_000), ("late.csv", 1_600_000_000)):
        put(folder, name, "first_name,x\nAnn,Lee,,,a@example.org\n", seconds)
        table = run_employee_text_stream(spark, folder, described, f"{out}/table", f"{out}/checkpoint", 1)
    assert [tuple(r) for r in table.collect()] == [("Ann", "a@example.org")] * 3


def test_sale_files_keep_the_first_by_time_name_and_line(spark, folder):
    sale = lambda key, product: json.dumps({"transaction_id": key, "product": product, "quantity": 2, "price_per_unit": 1.5}) + "\n"
    put(folder, "b.json", sale(1, "second") + "{bad\n\n" + sale(2, "line 4") + sale(2, "line 5"), 1_700_000_000)
    put(folder, "a.tmp", sale(1, "late"), 1_700_000_001)
    put(folder, "a.JSON", f"[{sale(3, 'one').strip()}, 4, {sale(3, 'two').strip()}]\n" + sale(1, "first"), 1_700_000_000)
    run = retail.run_retail_folder(spark, folder, run_folder(spark, "test-retail-folder"))
    got = {r["transaction_id"]: r["product"] for r in spark.read.parquet(run.cleaned_path).collect()}
    assert got == {1: "first", 2: "line 4", 3: "one"}
    assert (run.counts["records_parsed"], run.counts["duplicates_removed"], run.counts["rows_kept"]) == (7, 4, 3)
    assert spark.read.parquet(run.kpi_paths["daily_revenue"]).first()["daily_revenue"] == 9.0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        retail.run_retail_folder(spark, f"{folder}/missing", run_folder(spark, "test-retail-folder"))


def test_lines_of_a_split_file_stay_in_order(spark, folder):
    texts = [f"line {i}" * (i % 5) for i in range(5000)]
    put(folder, "long.txt", "\n".join(texts))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 5
        assert [r["line"] for r in lines.orderBy("line_no").collect()] == texts
        numbered = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["line_no"], r["line"]) for r in numbered) == list(enumerate(texts, 1))


def test_first_merge_can_be_stopped_and_replayed(spark):
    lines = spark.createDataFrame(
        [("a", i, dt.datetime(2024, 1, 1), json.dumps({"transaction_id": i % 4, "quantity": 1, "price_per_unit": float(i), "sale_date": f"2024-01-0{1 + i % 3}"})) for i in range(8)],
        "file_name string, line_no long, landed_at timestamp, record string",
    )
    store = DailyRevenueStore(spark, run_folder(spark, "test-merge"))
    # As if the merge had been stopped before its first file was there.
    os.makedirs(f"{store.cleaned_path}/merge=one/_temporary".removeprefix("file:"))
    store.merge(lines.where("line_no < 6"), tag="one")
    store.merge(lines.where("line_no >= 6"), tag="two")
    assert store.cleaned().count() == 4
    plain = spark.read.parquet(store.daily_path).select(F.col("sale_date").cast("string"), "daily_revenue")
    assert sorted(map(tuple, plain.collect())) == [("2024-01-01", 3.0), ("2024-01-02", 1.0), ("2024-01-03", 2.0)]


def test_compaction_rewrites_partitions_side_by_side(spark, monkeypatch):
    path = f"{run_folder(spark, 'test-compaction')}/table"
    for _ in range(2):
        spark.range(40).selectExpr("id AS a", "id % 4 AS part").coalesce(1).write.mode("append").partitionBy("part").parquet(path)
    overwrite, both = compaction._overwrite, threading.Barrier(2, timeout=60)
    monkeypatch.setattr(compaction, "_overwrite", lambda *args: (both.wait(), overwrite(*args)))
    assert sorted(compact(spark, path, ["part"], ["a"])) == [f"part={i}" for i in range(4)]
    assert spark.read.parquet(path).count() == 80
