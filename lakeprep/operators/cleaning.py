"""Record cleaning: default fill, derived-value repair, key dedup, stamping.

All steps are lazy projections except the dedup, which is one aggregation
keyed on the dedup key. The dedup keeps the first record by an explicit
order, so the survivor is repeatable; it is written as a ``min`` of a struct
so that Spark combines map-side and a hot key (for example all records
without an id) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a fixed default per
    column. Empty strings are values, not gaps, and stay."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        if name not in defaults:
            cols.append(F.col(name))
            continue
        c = F.col(name)
        gap = c.isNull()
        if isinstance(types[name], (T.FloatType, T.DoubleType)):
            gap = gap | F.isnan(c)
        cols.append(F.when(gap, F.lit(defaults[name]).cast(types[name])).otherwise(c).alias(name))
    return df.select(*cols)


def repair_derived(df: DataFrame, target: str, expected: Column, flag: str | None = None) -> DataFrame:
    """Set ``target`` to ``expected`` wherever they differ, with no tolerance.

    With ``flag``, a boolean column says which rows changed.
    """
    expected = expected.cast(df.schema[target].dataType)
    differs = ~F.col(target).eqNullSafe(expected)
    out = df.withColumn("_differs", differs).withColumn(
        target, F.when(F.col("_differs"), expected).otherwise(F.col(target))
    )
    if flag:
        out = out.withColumnRenamed("_differs", flag)
        return out
    return out.drop("_differs")


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """One row per key: the first row by ``order`` (ascending, NULL first),
    output whole. NULL keys form one group. ``order`` should make rows of a
    group distinct for the survivor to be unique; the remaining columns break
    any tie. With ``count_col``, the number of rows of the group is added.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    aggs = [F.min(packed).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    out_cols = [F.col(k) if k in keys else F.col(f"_first.{k}").alias(k) for k in df.columns]
    if count_col:
        out_cols.append(F.col(count_col))
    return grouped.select(*out_cols)


def stamp(df: DataFrame, column: str, instant: Column) -> DataFrame:
    """Append one audit timestamp column with the given instant."""
    return df.withColumn(column, instant.cast("timestamp"))
