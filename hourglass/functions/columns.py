"""Column expressions: NaN handling, calendar fields, flags, order-safe firsts and modes.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all) double and float columns.

    Spark treats NaN as an ordinary value that compares larger than any number,
    so it would win a max and poison a mean; the tables treat it as missing.
    """
    floating = (T.DoubleType, T.FloatType)
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, floating)]
    if cols is not None:
        wanted = set(cols)
        names = [n for n in names if n in wanted]
    if not names:
        return df
    return df.withColumns({n: F.nanvl(F.col(n), F.lit(None).cast(df.schema[n].dataType)) for n in names})


def sunday_weekday(d: str | Column) -> Column:
    """Day of week with Sunday = 0 up to Saturday = 6."""
    return (F.dayofweek(col_of(d)) - 1).cast("int")


def calendar_columns(df: DataFrame, ts: str = "ts", date_col: str = "dteday") -> DataFrame:
    """Add the date, calendar year, month and Sunday-based weekday of a timestamp or date column."""
    day = F.to_date(F.col(ts))
    return df.withColumns(
        {
            date_col: day,
            "yr": F.year(day).cast("int"),
            "mnth": F.month(day).cast("int"),
            "weekday": sunday_weekday(day),
        }
    )


def workingday_flag(holiday: str | Column, weekend: str | Column) -> Column:
    """1 when both flags are 0, otherwise 0 (also when either is missing)."""
    both_zero = (col_of(holiday) == 0) & (col_of(weekend) == 0)
    return F.when(F.coalesce(both_zero, F.lit(False)), 1).otherwise(0).cast("int")


def first_by_time(value: str | Column, ts: str | Column) -> Column:
    """Aggregate: the first non-missing value in time order; equal times give the smallest value.

    ``first`` is not order-safe after a shuffle and ``min_by(v, ts)`` can pick a
    NULL, so the ordering key is NULL for missing values and carries the value
    itself as a tie-break.
    """
    v = col_of(value)
    return F.min_by(v, F.when(v.isNotNull(), F.struct(col_of(ts).alias("t"), v.alias("v"))))


def mode_largest(value: str | Column) -> Column:
    """Aggregate: the most frequent non-missing numeric value, the largest one winning a tie.

    ``mode(v, deterministic=True)`` returns the smallest tied value, so the
    value is negated going in and coming out.
    """
    v = col_of(value)
    return -F.mode(-v, True)


def cyclic_pair(c: str | Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*c/period``."""
    angle = F.lit(2.0 * math.pi) * col_of(c).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
