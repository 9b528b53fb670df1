"""Text lines to records: header filtering, positional and quote-aware
splitting, JSON serialisation and pluggable per-line functions.

Each line transform is a column expression (``Column -> Column``), so it runs
inside generated code with no Python worker and no shuffle; a plain Python
function can still be plugged in, and then runs Arrow-batched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field followed by its comma: a double-quoted run (doubled quotes
# inside) or a run without commas. Matched against the line plus one comma.
QUOTED_FIELD = r'("(?:[^"]++|"")*+"|[^,]*),'


def strip_cr(col: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col, r"\r\z", "")


def first_token(col: Column) -> Column:
    """Text before the first comma, or the whole line without one."""
    return F.substring_index(col, ",", 1)


def is_header(col: Column, header_first: str) -> Column:
    """True when the line's first token is exactly the header's first name."""
    return first_token(col) == F.lit(header_first)


def comma_tokens(col: Column) -> Column:
    """All comma-separated tokens, quotes ignored (a blank line has one)."""
    return F.split(col, ",", -1)


def positional(tokens: Column, names: Sequence[str]) -> list[Column]:
    """Token i as field i; missing tokens NULL, extra tokens ignored."""
    return [F.get(tokens, i).alias(n) for i, n in enumerate(names)]


def quoted_fields(col: Column) -> Column:
    """Fields split on commas outside double quotes. A quoted field loses its
    enclosing quotes and a doubled quote inside becomes one; an empty field
    is NULL."""
    raw = F.regexp_extract_all(F.concat(col, F.lit(",")), F.lit(QUOTED_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) > 1)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(f), F.lit(""))

    return F.transform(raw, unquote)


def record_json(fields: Sequence[Column], names: Sequence[str]) -> Column:
    """Compact JSON object with keys in the given order; NULL fields omitted."""
    return F.to_json(F.struct(*[f.alias(n) for f, n in zip(fields, names)]))


LineFunction = Callable[[Column], Column]


def positional_json(names: Sequence[str]) -> LineFunction:
    """The default line function: header lines give NULL (dropped), any other
    line a JSON record of its comma tokens by position."""
    header = names[0]

    def fn(line: Column) -> Column:
        clean = strip_cr(line)
        tokens = comma_tokens(clean)
        body = record_json([F.get(tokens, i) for i in range(len(names))], names)
        return F.when(is_header(clean, header), F.lit(None).cast("string")).otherwise(body)

    return fn


def python_line_function(fn: Callable[[str], str | None]) -> LineFunction:
    """Wrap a plain Python ``str -> JSON str or None`` function as a line
    function. It runs in Arrow batches (a pandas UDF), one call per line."""

    @F.pandas_udf(T.StringType())
    def apply(lines: pd.Series) -> pd.Series:
        return lines.map(lambda s: None if s is None else fn(s))

    return apply


def apply_line_function(
    lines: DataFrame,
    functions: Mapping[str, LineFunction],
    name: str,
    text_col: str = "line",
    keep: Sequence[str] = ("file_name", "line_no"),
    out_col: str = "json",
) -> DataFrame:
    """Apply the line function registered under ``name`` to every line;
    lines for which it returns NULL are dropped."""
    if name not in functions:
        raise KeyError(f"no line function named {name!r}; known: {sorted(functions)}")
    out = lines.select(*keep, functions[name](F.col(text_col)).alias(out_col))
    return out.where(F.col(out_col).isNotNull())
