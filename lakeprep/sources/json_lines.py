"""JSON Lines parsing of raw text lines into records.

Each input row is one line of a landed file (``file_name``, ``line_no``,
``landed_at`` and the line's text). A line holding an object gives one
record, a line holding an array gives one record per object in it, a blank line
gives none, and a line that is not valid JSON is *malformed*. Declared fields
are kept as raw text so that the type conversions of a later step decide what
a bad value becomes; everything is parsed on the JVM by ``from_json``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.parsing import json_scalar_text

# Strict JSON: single quotes, unquoted names and trailing commas are errors;
# the bare tokens NaN and Infinity are accepted as numbers.
JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
}

LINE_BLANK = "blank"
LINE_MALFORMED = "malformed"
LINE_JSON = "json"


def _record_type(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


# Column that receives the text of an object line the reader cannot parse;
# named so that no record key will collide with it.
UNPARSED_COLUMN = "_lakeprep_unparsed_line"


# A number with an exponent, after strings and other numbers. The JSON reader would respell it.
EXPONENT = r"[0-9][eE][+-]?[0-9]"
BARE_EXPONENT = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9.]++(?![eE])|-(?![0-9]))*+)(-?[0-9.]+[eE][+-]?[0-9]+)'


def _parsed_line(text: Column, line: T.DataType) -> Column:
    """The values of a line, parsed between ``{"line":[`` and ``],"end":1}``.

    A valid line is the only value there, and the parser reaches the end mark.
    NULL for any other line.
    """
    kind = T.StructType(
        [T.StructField("line", T.ArrayType(line)), T.StructField("end", T.IntegerType()), T.StructField(UNPARSED_COLUMN, T.StringType())]
    )
    return F.from_json(F.concat(F.lit('{"line":['), text, F.lit('],"end":1}')), kind, {**JSON_READ_OPTIONS, "columnNameOfCorruptRecord": UNPARSED_COLUMN})


def _only_value(parsed: Column) -> Column:
    ok = parsed[UNPARSED_COLUMN].isNull() & (parsed["end"] == 1) & (F.size(parsed["line"]) == 1)
    return F.when(ok, parsed["line"][0])


def classify_lines(lines: DataFrame, fields: Sequence[str], text_col: str = "record") -> DataFrame:
    """Add ``line_kind`` (blank, malformed or json) and ``_records``, the
    parsed records of a JSON line as an array of text-field structs, which is NULL
    where an array line holds something other than an object.

    Each line is parsed once: a line starting with '[' as an array whose elements
    stay text until they are known to be objects, any other line as one object. Both
    parses sit in their own projection so that no later expression or filter
    repeats them.
    """
    text = F.col(text_col)
    is_array = text.rlike(r"^\s*\[")
    spelled = F.when(text.rlike(EXPONENT), F.regexp_replace(text, BARE_EXPONENT, '$1"$2"')).otherwise(text)
    record = _record_type(fields)
    parsed = lines.select(
        "*",
        F.when(is_array, _parsed_line(spelled, T.ArrayType(T.StringType()))).alias("_array"),
        F.when(~is_array, _parsed_line(spelled, record)).alias("_object"),
    )
    obj = _only_value(F.col("_object"))
    fields_of = lambda e: F.struct(*[F.get_json_object(e, f"$.{f}").alias(f) for f in fields])
    is_object = lambda e: e.startswith("{") & F.get_json_object(e, "$").isNotNull()
    elements = F.transform(_only_value(F.col("_array")), lambda e: F.when(is_object(e), fields_of(e)))
    records = F.coalesce(elements, F.when(obj.isNotNull(), F.array(obj)))
    kind = (
        F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit(LINE_BLANK))
        .when(records.isNull(), F.lit(LINE_MALFORMED))
        .otherwise(F.lit(LINE_JSON))
    )
    return (
        parsed.withColumn("line_kind", kind)
        .withColumn("_records", F.when(F.col("line_kind") == LINE_JSON, records))
        .drop("_array", "_object")
    )


def records_of(
    classified: DataFrame,
    fields: Sequence[str],
    carry: Sequence[str] = ("file_name", "line_no", "landed_at"),
) -> DataFrame:
    """Explode the records of classified lines (see ``classify_lines``).

    Blank and malformed lines carry no records. The rows without one are
    dropped after an outer explode rather than by a filter on the parse
    result: a filter there would be pushed below the projection and parse
    every line again.
    """
    exploded = classified.select(
        *[F.col(c) for c in carry],
        F.posexplode_outer("_records").alias("elem", "_r"),
    ).where(F.col("_r").isNotNull())
    return exploded.select(
        *[F.col(c) for c in carry],
        F.col("elem").cast("int").alias("elem"),
        *[json_scalar_text(F.col(f"_r.{f}")).alias(f) for f in fields],
    )


def json_records(
    lines: DataFrame,
    fields: Sequence[str],
    text_col: str = "record",
    carry: Sequence[str] = ("file_name", "line_no", "landed_at"),
) -> DataFrame:
    """One row per parsed record: the ``carry`` columns, ``elem`` (0-based
    position in an array line, else 0) and each field as JSON text."""
    return records_of(classify_lines(lines, fields, text_col), fields, carry)


def malformed_lines(
    lines: DataFrame,
    fields: Sequence[str],
    text_col: str = "record",
    carry: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """The lines that are not valid JSON, with their text unchanged.

    As in ``records_of``, an outer explode comes before the filter, so that each line is parsed once.
    """
    classified = classify_lines(lines, fields, text_col)
    malformed = F.when(F.col("line_kind") == LINE_MALFORMED, F.array(text_col))
    exploded = classified.select(*[F.col(c) for c in carry], F.explode_outer(malformed).alias(text_col))
    return exploded.where(F.col(text_col).isNotNull())
