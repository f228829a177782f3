"""Hourly-to-daily rollups with coverage tracking, carry-over checks and rule audits.

The rollup is one ``groupBy(series, date).agg(...)``: Spark computes partial
aggregates before the shuffle, so a hot station or city costs no more than its
share of map-side work, and every aggregate is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.columns import first_by_time, mode_largest, sunday_weekday, workingday_flag

SERIES = ("station_id",)

CARRY_OVER = ("is_holiday", "is_weekend", "season")
MEANS = ("t1", "t2", "hum", "wind_speed")
SUMS = ("cnt",)
MODES = ("weather_code",)

# Column order of the daily rollup table.
DAILY_COLUMNS = (
    "instant", "dteday", "yr", "mnth", "weekday", "is_holiday", "is_weekend", "workingday",
    "season", "weather_code", "t1", "t2", "hum", "wind_speed", "cnt", "n_hours_recorded",
)


def default_rules(ts: str = "ts") -> dict[str, Column]:
    """The rule per column: carry-over takes the first value in time order, measures
    the unrounded mean, counts the sum (0 when all are missing), the weather state
    the mode with the largest code winning a tie."""
    rules: dict[str, Column] = {"n_hours_recorded": F.count(F.lit(1))}
    for c in CARRY_OVER:
        rules[c] = first_by_time(F.col(c).cast("int"), ts)
    rules["workingday"] = first_by_time(workingday_flag("is_holiday", "is_weekend"), ts)
    for c in MEANS:
        rules[c] = F.avg(c)
    for c in SUMS:
        rules[c] = F.coalesce(F.sum(c), F.lit(0)).cast("long")
    for c in MODES:
        rules[c] = mode_largest(F.col(c).cast("int"))
    return rules


def varying_flags(cols: Sequence[str] = CARRY_OVER) -> Column:
    """How many of the supposedly constant columns take more than one value within the group."""
    return reduce(add, [F.coalesce(F.min(c) != F.max(c), F.lit(False)).cast("int") for c in cols])


def daily_partials(
    hourly: DataFrame, keys: Sequence[str] = SERIES, ts: str = "ts", rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per (series, date of ts) with the rule aggregates; rows without ts are dropped.

    Absent days get no row, so this never needs a calendar.
    """
    rules = dict(rules or default_rules(ts))
    return (
        hourly.filter(F.col(ts).isNotNull())
        .groupBy(*keys, F.to_date(ts).alias("dteday"))
        .agg(*[expr.alias(name) for name, expr in rules.items()])
    )


def add_day_calendar(daily: DataFrame, date_col: str = "dteday") -> DataFrame:
    d = F.col(date_col)
    return daily.withColumns(
        {"yr": F.year(d).cast("int"), "mnth": F.month(d).cast("int"), "weekday": sunday_weekday(d)}
    )


def rollup_daily(
    hourly: DataFrame, keys: Sequence[str] = SERIES, ts: str = "ts", rules: Mapping[str, Column] | None = None,
    with_instant: bool = True, extra: Sequence[str] = (),
) -> DataFrame:
    """Roll hourly readings up to one row per series and day.

    ``instant`` numbers each series' days 1..n by date.  The window is
    partitioned by series, whose daily rows are bounded by the calendar.
    ``extra`` names further rules to keep as columns.
    """
    daily = add_day_calendar(daily_partials(hourly, keys, ts, rules))
    cols = [c for c in DAILY_COLUMNS if c != "instant"]
    if with_instant:
        w = Window.partitionBy(*keys).orderBy("dteday")
        daily = daily.withColumn("instant", F.row_number().over(w).cast("long"))
        cols = ["instant", *cols]
    ordered = [*keys, "dteday", *[c for c in cols if c != "dteday"], *extra]
    return daily.select(*ordered)


def carry_over_violations(
    hourly: DataFrame, keys: Sequence[str] = SERIES, cols: Sequence[str] = CARRY_OVER, ts: str = "ts"
) -> DataFrame:
    """The (series, day, column) triples where a supposedly constant column takes more than one value.

    Each day holds a handful of distinct flag values, so ``collect_set`` per
    group is bounded; one aggregate covers all columns without a distinct expand.
    """
    per_day = (
        hourly.filter(F.col(ts).isNotNull())
        .groupBy(*keys, F.to_date(ts).alias("dteday"))
        .agg(*[F.collect_set(F.col(c).cast("double")).alias(c) for c in cols])
    )
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("vals")) for c in cols])
    )
    return (
        per_day.select(*keys, "dteday", entries.alias("e"))
        .select(*keys, "dteday", "e.column_name", "e.vals")
        .filter(F.size("vals") > 1)
        .select(
            *keys, "dteday", "column_name",
            F.size("vals").cast("long").alias("n_distinct"),
            F.array_min("vals").alias("min_value"),
            F.array_max("vals").alias("max_value"),
        )
    )


def incomplete_periods(daily: DataFrame, expected: int = 24, count_col: str = "n_hours_recorded") -> DataFrame:
    """Rows of a daily rollup with fewer than ``expected`` readings, with the hours missing."""
    return daily.filter(F.col(count_col) < expected).withColumn(
        "missing_hours", (F.lit(expected) - F.col(count_col)).cast("long")
    )


def period_coverage(
    hourly: DataFrame, keys: Sequence[str] = SERIES, ts: str = "ts", expected: int = 24
) -> DataFrame:
    """Coverage of every calendar day between each series' first and last reading.

    Days with no readings get a row too: each day with readings also gives the
    days up to the next one, so the feed is read once.
    """
    counts = (
        hourly.filter(F.col(ts).isNotNull())
        .groupBy(*keys, F.to_date(ts).alias("dteday"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    last = F.coalesce(F.date_sub("following", 1), "recorded")
    return (
        counts.withColumnRenamed("dteday", "recorded")
        .withColumn("following", F.lead("recorded").over(Window.partitionBy(*keys).orderBy("recorded")))
        .select(*keys, "recorded", "n_rows", F.explode(F.sequence("recorded", last)).alias("dteday"))
        .withColumn("n_rows", F.when(F.col("dteday") == F.col("recorded"), F.col("n_rows")).otherwise(0).cast("long"))
        .select(
            *keys, "dteday", "n_rows",
            (F.col("n_rows") / F.lit(float(expected))).alias("coverage"),
            F.when(F.col("n_rows") == 0, "absent")
            .when(F.col("n_rows") < expected, "partial")
            .when(F.col("n_rows") == expected, "full")
            .otherwise("over_full").alias("status"),
            F.greatest(F.lit(expected) - F.col("n_rows"), F.lit(0)).cast("long").alias("missing_hours"),
        )
    )


def _code_counts(hourly: DataFrame, keys: Sequence[str], col: str, ts: str) -> DataFrame:
    return (
        hourly.filter(F.col(ts).isNotNull() & F.col(col).isNotNull())
        .groupBy(*keys, F.to_date(ts).alias("dteday"), F.col(col).cast("int").alias("code"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def worst_state_rollup(
    hourly: DataFrame, keys: Sequence[str] = SERIES, col: str = "weather_code", min_hours: int = 4, ts: str = "ts"
) -> DataFrame:
    """The day's largest code that occurs in at least ``min_hours`` readings, else its mode."""
    return (
        _code_counts(hourly, keys, col, ts)
        .groupBy(*keys, "dteday")
        .agg(
            F.max(F.when(F.col("n") >= min_hours, F.col("code"))).alias("worst"),
            F.max_by("code", F.struct("n", "code")).alias("mode"),
            F.sum("n").cast("long").alias("n_rows"),
        )
        .select(*keys, "dteday", F.coalesce("worst", "mode").alias("worst_code"), "n_rows")
    )


def threshold_sweep(
    hourly: DataFrame,
    truth: DataFrame,
    thresholds: Sequence[int],
    keys: Sequence[str] = SERIES,
    col: str = "weather_code",
    truth_col: str = "weathersit",
    ts: str = "ts",
) -> DataFrame:
    """Agreement of the worst-state rule with a trusted daily state at each minimum duration.

    Code counts are computed once; every threshold is one more aggregate
    column on the same grouped rows, and the thresholds are unpivoted only
    after the join with the trusted table.
    """
    per_day = (
        _code_counts(hourly, keys, col, ts)
        .groupBy(*keys, "dteday")
        .agg(
            F.max_by("code", F.struct("n", "code")).alias("mode"),
            *[F.max(F.when(F.col("n") >= k, F.col("code"))).alias(f"w{k}") for k in thresholds],
        )
    )
    trusted = truth.filter(F.col(truth_col).isNotNull()).select(*keys, "dteday", F.col(truth_col).alias("truth"))
    joined = per_day.join(trusted, [*keys, "dteday"], "inner")
    agg = joined.agg(
        F.count(F.lit(1)).alias("n_days"),
        *[
            F.sum((F.coalesce(F.col(f"w{k}"), F.col("mode")) == F.col("truth")).cast("long")).alias(f"m{k}")
            for k in thresholds
        ],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(k).alias("min_hours"), F.col(f"m{k}").alias("n_match")) for k in thresholds])
    )
    return agg.select("n_days", rows.alias("r")).select(
        F.col("r.min_hours").cast("int").alias("min_hours"),
        F.col("n_days").cast("long").alias("n_days"),
        F.coalesce(F.col("r.n_match"), F.lit(0)).cast("long").alias("n_match"),
    ).withColumn("match_rate", F.try_divide(F.col("n_match").cast("double"), F.col("n_days").cast("double")))


# Candidate rules of the audit, in tie-break order.
AUDIT_RULES = ("sum", "mean", "max", "min", "mode", "midnight", "constant")


def _rule_exprs(c: str, ts: str) -> dict[str, Column]:
    v = F.col(c).cast("double")
    at_midnight = F.when((F.hour(ts) == 0) & (F.minute(ts) == 0) & (F.second(ts) == 0), v)
    lo, hi = F.min(v), F.max(v)
    return {
        "sum": F.sum(v),
        "mean": F.avg(v),
        "max": hi,
        "min": lo,
        "mode": mode_largest(v),
        "midnight": F.when(F.min(at_midnight) == F.max(at_midnight), F.min(at_midnight)),
        "constant": F.when(lo == hi, lo),
    }


def rollup_rule_audit(
    hourly: DataFrame,
    truth: DataFrame,
    pairs: Mapping[str, str],
    keys: Sequence[str] = SERIES,
    ts: str = "ts",
    tolerance: float = 1e-4,
) -> DataFrame:
    """Score every candidate rule of every hourly column against the trusted daily column.

    One aggregate computes all candidates per (series, day); after an equi-join
    with the trusted table one global aggregate counts matches for every
    (column, rule), and only that small result is unpivoted.
    """
    per_day = (
        hourly.filter(F.col(ts).isNotNull())
        .groupBy(*keys, F.to_date(ts).alias("dteday"))
        .agg(*[e.alias(f"{h}__{r}") for h, d in pairs.items() for r, e in _rule_exprs(h, ts).items()])
    )
    trusted = truth.select(*keys, "dteday", *[F.col(d).cast("double").alias(f"truth__{d}") for d in pairs.values()])
    joined = per_day.join(trusted, [*keys, "dteday"], "inner")
    aggs = []
    for h, d in pairs.items():
        t = F.col(f"truth__{d}")
        aggs.append(F.count(t).alias(f"n__{d}"))
        for r in AUDIT_RULES:
            v = F.col(f"{h}__{r}")
            hit = t.isNotNull() & v.isNotNull() & (F.abs(v - t) <= tolerance)
            aggs.append(F.sum(F.coalesce(hit, F.lit(False)).cast("long")).alias(f"m__{d}__{r}"))
    totals = joined.agg(*aggs)
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("column_name"), F.lit(r).alias("rule"), F.lit(i).alias("rule_pos"),
                    F.col(f"n__{d}").alias("n_days"), F.col(f"m__{d}__{r}").alias("n_match"),
                )
                for d in pairs.values()
                for i, r in enumerate(AUDIT_RULES)
            ]
        )
    )
    scored = totals.select(entries.alias("e")).select("e.*").withColumns(
        {
            "n_days": F.col("n_days").cast("long"),
            "n_match": F.coalesce(F.col("n_match"), F.lit(0)).cast("long"),
        }
    ).withColumn("match_rate", F.try_divide(F.col("n_match").cast("double"), F.col("n_days").cast("double")))
    best = Window.partitionBy("column_name").orderBy(F.desc_nulls_last("match_rate"), "rule_pos")
    return scored.withColumn("is_best", F.row_number().over(best) == 1).select(
        "column_name", "rule", "n_days", "n_match", "match_rate", "is_best"
    )
