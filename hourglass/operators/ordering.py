"""Time order within each series and over a whole table: row numbers, chronological holdout, expanding-window folds.

Windows are partitioned by series (a station's daily rows are bounded by its
calendar) and whole tables are numbered range by range, so no operator sends
all rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.session import written


def sequence_id(df: DataFrame, keys: Sequence[str], order: str, name: str = "row_number") -> DataFrame:
    """Number each series' rows 1..n in ``order`` (which must be unique within a series)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(order)).cast("long"))


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_number") -> DataFrame:
    """Number the rows of the whole table 1..n in ``order``, which must be unique.

    Rows are sorted in ranges, each by a task of its own.  The rows before a
    range are added to the places within it; their table has one row a range.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the range above its lowest 33 bits and the place in it below.
    ranged = written(ranged.withColumn("__id", F.monotonically_increasing_id()).withColumn("__range", F.shiftright("__id", 33)), "numbered_rows")
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    place = F.col("__before") + F.col("__id").bitwiseAND((1 << 33) - 1) + 1
    return ranged.join(F.broadcast(ranges), "__range").withColumn(name, place).drop("__id", "__range", "__before")


def hold_out_last(df: DataFrame, order: Sequence[str], test_size: float = 0.2) -> DataFrame:
    """Number all rows in ``order`` and hold out the last ``floor(test_size * n)`` of the whole table as ``test``."""
    numbered = number_rows(df, order)
    n = numbered.count()
    return numbered.withColumn("split", F.when(F.col("row_number") > n - int(n * test_size), "test").otherwise("train"))


def time_at(df: DataFrame, time: str, position: int) -> Column:
    """The time of the row at ``position`` (1..n) in time order, as a literal of the column's type.

    Rows are counted by day, then by second within the day found, then by exact
    time within that second, so no task orders more than a million values.
    """
    second = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    for part in (F.to_date(time), second, F.col(time)):
        counts = df.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
        upto = counts.withColumn("upto", F.sum("n").over(Window.orderBy("part"))).where(F.col("upto") >= position)
        found = upto.select(F.min_by(F.struct(F.col("part").cast("string").alias("part"), "n", "upto"), "part").alias("r")).first().r
        position -= found.upto - found.n
        df = df.where(part == F.lit(found.part).cast(counts.schema["part"].dataType))
    return F.lit(found.part).cast(df.schema[time].dataType)


def chronological_split(
    df: DataFrame, keys: Sequence[str], order: str, test_size: float = 0.2, split_col: str = "split"
) -> DataFrame:
    """Hold out the last ``floor(test_size * n)`` rows of each series as ``test``; the rest are ``train``.

    Adds ``row_number`` (1..n in order) and ``split``.
    """
    numbered = sequence_id(df, keys, order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    n_test = F.floor(F.col("__n") * F.lit(test_size)).cast("long")
    return (
        numbered.withColumn("__n", n)
        .withColumn(split_col, F.when(F.col("row_number") > F.col("__n") - n_test, "test").otherwise("train"))
        .drop("__n")
    )


def time_series_folds(
    df: DataFrame, keys: Sequence[str], order: str, n_splits: int = 5, position: str | None = None
) -> DataFrame:
    """Expanding-window folds: fold j trains on the first ``n - (k - j) * t`` rows and validates on the next t.

    ``t = floor(n / (k + 1))``; the remainder goes to the first training block.
    Emits one row per (row, fold) that the fold uses, with ``fold`` and ``role``
    ('train' or 'validate').  Series with fewer than k + 1 rows give no rows.
    ``position`` names an existing 1..n numbering; otherwise one is computed.
    """
    if position is None:
        df = sequence_id(df, keys, order, "__i")
        position = "__i"
    w = Window.partitionBy(*keys)
    staged = df.withColumn("__n", F.count(F.lit(1)).over(w)).withColumn(
        "__t", F.floor(F.col("__n") / F.lit(n_splits + 1)).cast("long")
    )
    folds = staged.filter(F.col("__t") > 0).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    end = F.col("__n") - (F.lit(n_splits) - F.col("fold")) * F.col("__t")
    i = F.col(position)
    role = F.when(i <= end, "train").when(i <= end + F.col("__t"), "validate")
    out = folds.withColumn("role", role).filter(F.col("role").isNotNull()).withColumn("fold", F.col("fold").cast("int"))
    return out.drop("__n", "__t", *(["__i"] if position == "__i" else []))
