"""Repairs: sentinels to missing, linear interpolation along a series, per-series fills.

Ordered repairs are windows partitioned by series.  A series' daily rows are
bounded by its calendar, so no window collects an unbounded partition; the
gap fill looks backward in date order and backward in reverse date order,
never using frames that end at ``unboundedFollowing``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interpolate_linear(
    df: DataFrame, keys: Sequence[str], order: str, col: str, missing: Column | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Fill missing values of ``col`` linearly by row position within each series.

    With the nearest known values at positions a < i < b the fill is
    ``v_a + (v_b - v_a) * (i - a) / (b - a)``; elapsed time is ignored.  Leading
    gaps stay missing and trailing gaps repeat the last known value.  Known
    values never change.  ``missing`` marks values to treat as missing in
    addition to NULL (e.g. a sentinel zero).
    """
    is_missing = F.col(col).isNull()
    if missing is not None:
        is_missing = is_missing | F.coalesce(missing, F.lit(False))
    fwd = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    back = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    upto_fwd = fwd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto_back = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known_v = F.when(~F.col("__miss"), F.col(col))
    known_p = F.when(~F.col("__miss"), F.col("__pos"))
    staged = (
        df.withColumn("__miss", is_missing)
        .withColumn("__pos", F.row_number().over(fwd))
        .withColumn("__va", F.last(known_v, ignorenulls=True).over(upto_fwd))
        .withColumn("__pa", F.last(known_p, ignorenulls=True).over(upto_fwd))
        .withColumn("__vb", F.last(known_v, ignorenulls=True).over(upto_back))
        .withColumn("__pb", F.last(known_p, ignorenulls=True).over(upto_back))
    )
    between = F.col("__va") + (F.col("__vb") - F.col("__va")) * (F.col("__pos") - F.col("__pa")) / (
        F.col("__pb") - F.col("__pa")
    )
    filled = (
        F.when(~F.col("__miss"), F.col(col))
        .when(F.col("__va").isNull(), F.lit(None))
        .when(F.col("__vb").isNull(), F.col("__va"))
        .otherwise(between)
    )
    out = staged.withColumn(col, filled.cast(df.schema[col].dataType))
    if flag_col:
        out = out.withColumn(flag_col, F.col("__miss"))
    return out.drop("__miss", "__pos", "__va", "__pa", "__vb", "__pb")


def fill_by_group(
    df: DataFrame, keys: Sequence[str], medians: Sequence[str] = (), modes: Sequence[str] = (),
    count_col: str | None = "n_filled",
) -> DataFrame:
    """Fill NULLs with the group's median (measures) or most frequent value, largest on a tie (states).

    Group statistics are window aggregates over the series partition, so the
    rows are shuffled once and no join back is needed.  A group whose column
    is all NULL keeps NULLs.
    """
    w = Window.partitionBy(*keys)
    fills = {c: F.coalesce(F.col(c), F.median(c).over(w).cast(df.schema[c].dataType)) for c in medians}
    fills.update({c: F.coalesce(F.col(c), (-F.mode(-F.col(c), True).over(w)).cast(df.schema[c].dataType)) for c in modes})
    out = df
    if count_col:
        was_null = [F.col(c).isNull().cast("int") for c in [*medians, *modes]]
        out = out.withColumn("__nulls", F.array(*was_null))
    out = out.withColumns(fills)
    if count_col:
        filled_now = [
            (F.col("__nulls")[i] == 1) & F.col(c).isNotNull() for i, c in enumerate([*medians, *modes])
        ]
        total = sum((x.cast("int") for x in filled_now[1:]), filled_now[0].cast("int"))
        out = out.withColumn(count_col, total.cast("int")).drop("__nulls")
    return out
