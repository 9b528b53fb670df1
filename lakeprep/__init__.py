"""lakeprep: ingest, clean and report jobs on Spark DataFrames.

The library turns raw landed data (JSON sale lines, CSV trip extracts and
employee text exports) into typed, deduplicated tables and business reports.
Every operator is a plain ``DataFrame -> DataFrame`` function built on the
public DataFrame, SQL and Structured Streaming APIs, so Catalyst plans it and
Spark distributes it.

Sub-packages:

- ``functions``: column expressions (lenient casts, text splitting, money sums).
- ``sources``: readers for raw lines, JSON records, CSV extracts and tables.
- ``operators``: cleaning, schema enforcement, reports and layouts.
- ``sinks``: Parquet and catalog writers, partitioned and clustered.
- ``plans``: whole batch jobs composed from the operators.
- ``streaming``: the same jobs as incremental Structured Streaming queries.
- ``jobs``: ready-made runs over a folder of the standard input tables.
"""

__version__ = "0.1.0"
