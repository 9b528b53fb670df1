"""Schema enforcement and declared schemas.

A declared schema is an ordered list of ``(name, spark type)``. Enforcing it
keeps exactly the declared columns, in order, and converts each leniently:
bad values become NULL instead of failing the job. A schema may be declared
in code or read from a schema table of ``(schema_name, position, field_name,
field_type)`` rows, with warehouse type names.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.parsing import (
    lenient_date,
    lenient_double,
    lenient_int,
    lenient_whole_long,
)

Field = tuple[str, str]

# Warehouse type names and the Spark types a load into the warehouse uses.
WAREHOUSE_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "NUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean",
    "BOOL": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "DATETIME": "timestamp_ntz",
}


def declared_fields(schema_rows: DataFrame, schema_name: str) -> list[tuple[str, str]]:
    """Fields of one declared schema as ``(field_name, field_type)`` in
    position order, read from a schema table."""
    rows = (
        schema_rows.where(F.col("schema_name") == schema_name)
        .select("position", "field_name", "field_type")
        .dropDuplicates(["position"])
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"schema {schema_name!r} is not declared")
    return [(r["field_name"], r["field_type"]) for r in rows]


def warehouse_schema(fields: Sequence[tuple[str, str]], overrides: dict[str, str] | None = None) -> list[Field]:
    """Map warehouse type names to Spark type names; ``overrides`` maps a
    warehouse type name to another Spark type."""
    mapping = dict(WAREHOUSE_TYPES)
    mapping.update(overrides or {})
    out = []
    for name, wtype in fields:
        key = wtype.strip().upper()
        if key not in mapping:
            raise ValueError(f"unknown declared type {wtype!r} for field {name!r}")
        out.append((name, mapping[key]))
    return out


def struct_type(schema: Sequence[Field]) -> T.StructType:
    """A nullable ``StructType`` for a declared schema."""
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in schema])


def convert(col: Column, source: T.DataType, target: str) -> Column:
    """Lenient conversion of one column to a target Spark type name."""
    target = target.lower()
    if target in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        if isinstance(source, (T.FloatType, T.DoubleType)):
            whole = lenient_whole_long(col)
            return whole if target in ("bigint", "long") else whole.try_cast(target)
        if isinstance(source, T.StringType):
            return lenient_int(col, target)
        return col.try_cast(target)
    if target in ("double", "float"):
        if isinstance(source, T.StringType):
            return lenient_double(col).cast(target)
        return col.try_cast(target)
    if target == "date":
        if isinstance(source, T.StringType):
            return lenient_date(col)
        return col.try_cast("date")
    if target == "string":
        return col if isinstance(source, T.StringType) else col.cast("string")
    return col.try_cast(target)


def enforce(df: DataFrame, schema: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto a declared schema, converting each column.

    ``keep`` columns (lineage such as file and line) come first, unchanged.
    A declared column missing from ``df`` is an error; extra columns go.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n, _ in schema if n not in types]
    if missing:
        raise ValueError(f"declared columns missing from input: {missing}")
    return df.select(
        *[F.col(c) for c in keep],
        *[convert(F.col(n), types[n], t).alias(n) for n, t in schema],
    )


def read_schema_file(spark: SparkSession, path: str, key: str = "BigQuery Schema") -> list[tuple[str, str]]:
    """Fields that a JSON schema file declares, as ``(name, type)`` in file order.

    The file holds one object whose ``key`` lists objects with ``name`` and ``type``.
    """
    text = spark.read.text(path, wholetext=True).first()
    fields = json.loads(text[0]).get(key) if text else None
    if not fields:
        raise ValueError(f"{path} declares no fields under {key!r}")
    return [(field["name"], field["type"]) for field in fields]


def from_text(df: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Turn the declared columns of ``df`` from text into typed values.

    Numbers keep their exact value, NaN and infinities included; an integer may be
    written with a fraction of zero. A declared ``timestamp`` becomes the wall-clock
    time that the text names. Other text becomes NULL.
    """
    # A parsed number is used several times. As a column of its own, it is parsed once and keeps the generated code small.
    numbers = {f"_{name}_number": F.col(name).try_cast("double") for name, target in schema if target == "bigint"}
    values = {}
    for name, target in schema:
        text = F.col(name)
        if target == "bigint":
            number = F.col(f"_{name}_number")
            # Doubles of this size don't hold every integer.
            exact = F.when(F.abs(number).between(2.0**53, 2.0**63), text.try_cast("bigint"))
            values[name] = F.coalesce(exact, lenient_whole_long(number))
        elif target == "timestamp":
            values[name] = text.try_cast("timestamp_ntz")
        elif target != "string":
            values[name] = text.try_cast(target)
    return df.withColumns(numbers).withColumns(values).drop(*numbers)


def type_name(dt: T.DataType) -> str:
    """Type name as Spark writes it in a DDL schema ('bigint', 'timestamp_ntz')."""
    return dt.simpleString()


def compare_columns(df: DataFrame, fields: Sequence[tuple[str, str]], accepted: dict[str, Sequence[str]]) -> list[tuple]:
    """Compare a table's columns with declared fields.

    Returns ``(field_name, declared_type, actual_type, status)`` per name in
    either, with status 'match', 'cast', 'missing' or 'extra'. ``accepted``
    maps a declared type to the actual type names that count as a match.
    """
    actual = {f.name: type_name(f.dataType) for f in df.schema.fields}
    declared = dict(fields)
    rows = []
    for name in list(declared) + [c for c in actual if c not in declared]:
        d, a = declared.get(name), actual.get(name)
        if d is None:
            status = "extra"
        elif a is None:
            status = "missing"
        elif a in accepted.get(d.upper(), ()):
            status = "match"
        else:
            status = "cast"
        rows.append((name, d, a, status))
    return rows
