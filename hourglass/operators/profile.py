"""Data-quality profiles: missing cells, duplicates, value counts, quartile fences, summaries.

Each profile is a handful of aggregates.  Per-column results are produced by
unpivoting to ``(column_name, value)`` and grouping, so one plan serves any
number of columns; totals that every row needs are scalar subqueries, not
cross joins or single-partition windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _NUMERIC)


def long_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str], drop_nulls: bool = True) -> DataFrame:
    """Unpivot ``cols`` to rows of (keys..., column_name, value as double)."""
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    )
    out = df.select(*keys, entries.alias("e")).select(*keys, "e.column_name", "e.value")
    return out.filter(F.col("value").isNotNull()) if drop_nulls else out


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, missing cells (NULL, or NaN in floating columns), their share, column count."""
    fields = df.schema.fields
    floating = (T.DoubleType, T.FloatType)

    def missing(f: T.StructField) -> Column:
        c = F.col(f.name)
        cond = (c.isNull() | F.isnan(c)) if isinstance(f.dataType, floating) else c.isNull()
        return F.count_if(cond).alias(f.name)

    totals = df.agg(F.count(F.lit(1)).alias("__n"), *[missing(f) for f in fields])
    entries = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n_missing")) for f in fields])
    )
    return totals.select(F.col("__n").alias("n_rows"), entries.alias("e")).select(
        "e.column_name",
        "n_rows",
        F.col("e.n_missing").cast("long").alias("n_missing"),
        F.try_divide(F.col("e.n_missing").cast("double"), F.col("n_rows").cast("double")).alias("missing_share"),
        F.lit(len(fields)).cast("long").alias("n_columns"),
    )


def duplicate_readings(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows, fully repeated rows beyond each first copy, and rows beyond the first per key.

    Distinct rows nest inside key groups, so after one hash partitioning on the
    key both groupings run without another shuffle.  Grouping treats NULL as
    equal to NULL and NaN as equal to NaN.  Rows whose key has a NULL part are
    left out of the key count.
    """
    key = list(key)
    rows = df.repartition(*key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    per_key = rows.groupBy(*key).agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    key_ok = F.lit(True)
    for k in key:
        key_ok = key_ok & F.col(k).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("long").alias("n_duplicate_rows"),
        F.coalesce(F.sum(F.when(key_ok, F.col("rows") - 1)), F.lit(0)).cast("long").alias("n_repeated_station_hours"),
    )


def value_counts(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Rows per value of an expression (NULL is a value here) and their share of all rows."""
    total = df.agg(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(value.alias(name))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("share", F.col("n_rows") / total)
    )


def exact_quantiles(vals: DataFrame, groups: Sequence[str], probabilities: Sequence[float], pieces: int = 100) -> DataFrame:
    """Exact interpolated quantiles ``q`` of ``value`` for a few groups of any size.

    Approximate quantiles cut each group into pieces of similar size.  The rows
    in each piece tell which pieces hold the wanted ranks, and only those are
    sorted, so no task holds a whole group.  The groups must be few, such as the
    columns of a table, as their cuts are broadcast.
    """
    groups = list(groups)
    cuts = vals.groupBy(*groups).agg(
        F.percentile_approx("value", [i / pieces for i in range(1, pieces)]).alias("cuts"), F.count("value").alias("total"))
    piece = F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("piece")
    counts = vals.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(cuts), groups).select(
        *groups, "value", "n", "total", piece)
    ranks = [F.lit(p) * (F.col("total") - 1) for p in probabilities]
    upto = F.sum("n").over(Window.partitionBy(*groups).orderBy("piece"))
    wanted = F.exists(F.array(*[edge(r) for r in ranks for edge in (F.floor, F.ceil)]),
                      lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("n")))
    held = (
        counts.groupBy(*groups, "piece").agg(F.sum("n").alias("n"), F.first("total").alias("total"))
        .withColumn("before", upto - F.col("n")).where(wanted).select(*groups, "piece", "before")
    )
    inside = F.sum("n").over(Window.partitionBy(*groups, "piece").orderBy("value"))
    placed = counts.join(F.broadcast(held), [*groups, "piece"]).withColumn("end", F.col("before") + inside)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("n")), F.col("value")))

    found = placed.groupBy(*groups).agg(
        F.first("total").alias("total"),
        *[at(edge(r)).alias(f"{name}{i}") for i, r in enumerate(ranks) for name, edge in (("low", F.floor), ("high", F.ceil))])
    between = [F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * (r - F.floor(r)) for i, r in enumerate(ranks)]
    return found.select(*groups, F.array(*between).alias("q"))


def quartile_fences(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], k: float = 1.5, few_groups: bool = False
) -> DataFrame:
    """Per (keys, column): exact interpolated quartiles, Tukey fences, values strictly outside, range.

    The quartiles are one exact ``percentile`` aggregate per group, or
    ``exact_quantiles`` where there are ``few_groups`` too large for one task;
    the outlier count is a second pass over the same unpivoted values, joined to
    the fences on the group key.  No data is changed.
    """
    vals = long_values(df, keys, cols)
    groups = [*keys, "column_name"]
    spans = [F.min("value").alias("min_value"), F.max("value").alias("max_value")]
    if few_groups:
        summary = vals.groupBy(*groups).agg(*spans).join(exact_quantiles(vals, groups, [0.25, 0.75]), groups)
    else:
        summary = vals.groupBy(*groups).agg(F.percentile("value", [0.25, 0.75]).alias("q"), *spans)
    stats = (
        summary
        .select(
            *groups,
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("q3"),
            "min_value",
            "max_value",
        )
        .withColumns(
            {
                "lower_fence": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                "upper_fence": F.col("q3") + k * (F.col("q3") - F.col("q1")),
            }
        )
    )
    fences = stats.select(*groups, "lower_fence", "upper_fence")
    outliers = (
        vals.join(F.broadcast(fences) if few_groups else fences, groups)
        .groupBy(*groups)
        .agg(F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias("n_outliers"))
    )
    return stats.join(outliers, groups, "left").select(
        *groups, "q1", "q3", "lower_fence", "upper_fence",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
        "min_value", "max_value",
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: Spark type, count, mean, sample deviation, exact quartiles, range, distinct values."""
    types = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(df.schema[c].dataType.simpleString()))])
    vals = long_values(df, (), cols)
    return (
        vals.groupBy("column_name")
        .agg(
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count_distinct("value").alias("n_distinct"),
        )
        .join(exact_quantiles(vals, ["column_name"], [0.25, 0.5, 0.75]), "column_name")
        .select(
            "column_name", types[F.col("column_name")].alias("data_type"), "n_values", "mean", "stddev", "min_value",
            F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
            "max_value", F.col("n_distinct").cast("long").alias("n_distinct"),
        )
    )


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the minimum and maximum, empty bins included.

    The maximum falls into the last bin; when all values are equal they all fall
    into bin 1 and every bin has width 0.  The range is a one-row aggregate
    read back as scalar subqueries.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    bin_of = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_days"),
    )


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (a before b), over rows where both are present.

    NULL when either column is constant over those rows.  One aggregate covers all pairs.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs += [
            F.count(F.when(both, 1)).alias(f"n{i}"),
            F.var_pop(xs).alias(f"vx{i}"),
            F.var_pop(ys).alias(f"vy{i}"),
            F.corr(xs, ys).alias(f"r{i}"),
        ]
    totals = df.agg(*aggs)
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"n{i}").alias("n"),
                    F.when((F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0), F.col(f"r{i}")).alias("correlation"),
                )
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    return totals.select(entries.alias("e")).select(
        "e.column_a", "e.column_b", F.col("e.n").cast("long").alias("n"), "e.correlation"
    )


def functional_dependency(df: DataFrame, a: str, b: str) -> DataFrame:
    """Crosstab of ``a`` against ``b`` and whether each ``a`` maps to one ``b``.

    The crosstab has one row per occurring pair, bounded by the two domains,
    so the windows over it are small.
    """
    cross = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n_days"))
    per_a = F.count(F.lit(1)).over(Window.partitionBy(a))
    single = cross.withColumn("single_season", per_a == 1)
    determined = single.agg(F.coalesce(F.bool_and("single_season"), F.lit(True))).scalar()
    return single.select(a, b, "n_days", "single_season", determined.alias("determined"))


def leakage_share(df: DataFrame, keys: Sequence[str], target: str, parts: Sequence[str]) -> DataFrame:
    """Per group: rows, rows on which the parts add up to the target, and that share."""
    total = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(total == F.col(target)).alias("n_equal"),
    ).withColumn("share", F.col("n_equal") / F.col("n_days"))


def constant_columns(df: DataFrame, split: str, cols: Sequence[str]) -> DataFrame:
    """Per (split, column): distinct non-null values and whether the column is constant (0 or 1 value)."""
    return (
        long_values(df, (split,), cols, drop_nulls=False)
        .groupBy(split, "column_name")
        .agg(F.count_distinct("value").alias("n_distinct"))
        .select(split, "column_name", F.col("n_distinct").cast("long").alias("n_distinct"),
                (F.col("n_distinct") <= 1).alias("is_constant"))
    )
