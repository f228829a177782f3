"""Model inputs: long-form design matrices with first-level-dropped dummies, scaling, calendar encodings.

``design_long`` publishes the design matrix as rows of (keys, row key, feature,
position, value).  Category levels are found per series with one ``collect_set``
(the levels of a category are bounded by its domain), the smallest is dropped,
and each remaining level becomes a 0/1 feature by ``explode``.  Model fits need no
such rows: ``model_rows`` keeps one narrow row per day for the shuffle, and
``encode`` builds the same inputs inside the task that fits the series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.columns import cyclic_pair


@dataclass(frozen=True)
class DesignSpec:
    """Column roles of a regression design: plain inputs (in order), then nominal columns to encode."""

    continuous: tuple[str, ...]
    nominal: tuple[str, ...]
    label: str = "cnt"
    date: str = "dteday"
    keys: tuple[str, ...] = ("station_id",)


# The trusted daily records: weather measures and flags as they are, calendar and weather state encoded.
DAILY_RECORDS_DESIGN = DesignSpec(
    continuous=("temp", "hum", "windspeed", "yr", "holiday"),
    nominal=("season", "mnth", "weekday", "weathersit"),
)

# The daily rollup of the hourly feed, split by year.
ROLLUP_DESIGN = DesignSpec(
    continuous=("t1", "hum", "wind_speed", "is_holiday"),
    nominal=("mnth", "weekday", "weather_code"),
)


def _level_feature(c: str, pos0: int):
    def make(level, k):
        return F.struct(
            F.concat(F.lit(f"{c}_"), level.cast("string")).alias("feature"),
            (F.lit(pos0) + k + 1).cast("long").alias("pos"),
            F.when(F.col(c).cast("int") == level, 1.0).otherwise(0.0).alias("value"),
        )

    return make


def design_long(df: DataFrame, spec: DesignSpec, carry: Sequence[str] = ()) -> DataFrame:
    """The design matrix in long form: (keys, date, feature, pos, value, carry...).

    Plain inputs keep their values (NULL stays NULL).  Each kept level of a
    nominal column is ``<column>_<level>``: 1 where the row has that level, else
    0, and 0 in all its columns when the row's value is NULL.  ``pos`` orders
    features: plain inputs first, then each nominal column's levels ascending.
    """
    keys = list(spec.keys)
    base = [*keys, spec.date, *carry]
    # Each series' kept levels as window aggregates over the series partition: no
    # self-join, so the input lineage is computed once.
    series = Window.partitionBy(*keys)
    rows = df.withColumns({
        f"__lv_{c}": F.filter(F.array_sort(F.collect_set(F.col(c).cast("int")).over(series)), lambda _, n: n > 0)
        for c in spec.nominal
    })
    plain = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.lit(i << 32).cast("long").alias("pos"), F.col(c).cast("double").alias("value"))
            for i, c in enumerate(spec.continuous)
        ]
    )
    parts = [plain]
    for j, c in enumerate(spec.nominal):
        pos0 = (len(spec.continuous) + j) << 32
        lv = F.coalesce(F.col(f"__lv_{c}"), F.array().cast("array<int>"))
        parts.append(F.transform(lv, _level_feature(c, pos0)))
    return rows.select(*base, F.explode(F.flatten(F.array(*parts))).alias("f")).select(
        *base, "f.feature", "f.pos", "f.value"
    )


def model_rows(df: DataFrame, spec: DesignSpec, carry: Sequence[str] = ()) -> DataFrame:
    """One row per day with the columns that ``encode`` needs: plain inputs as doubles, categories as whole numbers."""
    return df.select(
        *spec.keys, spec.date, *carry,
        *[F.col(c).cast("double").alias(c) for c in spec.continuous],
        *[F.col(c).cast("int").cast("double").alias(c) for c in spec.nominal],
    )


def encode(group: pd.DataFrame, spec: DesignSpec, levels_from: str | None = None) -> tuple[pd.DataFrame, np.ndarray, list[str]]:
    """The inputs of ``design_long`` for one series' ``model_rows``: rows in date order, matrix, column names.

    ``levels_from`` names the split whose rows alone say which category levels
    there are; a level that occurs only elsewhere gives zeros.
    """
    rows = group.sort_values(spec.date).reset_index(drop=True)
    known = np.ones(len(rows), bool) if levels_from is None else (rows["split"] == levels_from).to_numpy()
    inputs = {c: rows[c].to_numpy(float) for c in spec.continuous}
    for c in spec.nominal:
        codes = rows[c].to_numpy(float)
        for level in np.unique(codes[known & ~np.isnan(codes)])[1:]:
            inputs[f"{c}_{int(level)}"] = (codes == level).astype(float)
    return rows, np.column_stack(list(inputs.values())), list(inputs)


def standardize(df: DataFrame, keys: Sequence[str], cols: Sequence[str], train: F.Column, suffix: str = "_z") -> DataFrame:
    """Z-scores from the training rows' mean and population deviation (a deviation of 0 counts as 1).

    Statistics are window aggregates over the series partition.  A value that
    is NULL, or a series without a non-null training value, gives NULL.
    """
    w = Window.partitionBy(*keys)
    out = df
    for c in cols:
        v = F.when(train, F.col(c).cast("double"))
        mu = F.avg(v).over(w)
        sd = F.stddev_pop(v).over(w)
        scale = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        out = out.withColumn(f"{c}{suffix}", (F.col(c) - mu) / scale)
    return out


def cyclic_encode(df: DataFrame, col: str, period: float, prefix: str | None = None) -> DataFrame:
    """Sine and cosine of ``2*pi*col/period`` as ``<col>_sin`` and ``<col>_cos``."""
    s, c = cyclic_pair(col, period)
    prefix = prefix or col
    return df.withColumns({f"{prefix}_sin": s, f"{prefix}_cos": c})


def holiday_proximity(
    df: DataFrame, keys: Sequence[str], date: str, flag: str, lo: int = 1, hi: int = 3
) -> DataFrame:
    """Distance in days to the nearest holiday of the same series and a buffer flag for ``lo..hi`` days.

    The previous and next holiday dates come from two ordered windows over the
    series partition (forward and reversed), an exact band join without any
    row pairs.  A holiday itself has distance 0 and buffer 0; a series without
    holidays gets a NULL distance and buffer 0.
    """
    fwd = Window.partitionBy(*keys).orderBy(F.col(date).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    back = Window.partitionBy(*keys).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hday = F.when(F.col(flag) == 1, F.col(date))
    prev_h = F.last(hday, ignorenulls=True).over(fwd)
    next_h = F.last(hday, ignorenulls=True).over(back)
    staged = df.withColumn("__prev", prev_h).withColumn("__next", next_h)
    dist = F.least(F.datediff(F.col(date), F.col("__prev")), F.datediff(F.col("__next"), F.col(date)))
    return (
        staged.withColumn("nearest_holiday_days", dist.cast("int"))
        .withColumn(
            "holiday_buffer",
            F.coalesce(F.col("nearest_holiday_days").between(lo, hi), F.lit(False)).cast("int"),
        )
        .drop("__prev", "__next")
    )
