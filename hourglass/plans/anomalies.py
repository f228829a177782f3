"""Anomaly jobs over the daily records: forest scores, flags, counterfactual causes and their summaries.

The forest sees the six unscaled features of every deduplicated daily record,
rentals included.  Humidity is not repaired here.  Missing values are filled
per station (measures by the median, the weather state by its mode) because a
forest needs complete rows; the counterfactual baseline is the median of the
values as recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.operators import anomaly, clean, profile
from hourglass.plans.daily import ANOMALY_FEATURES, SERIES
from hourglass.session import written
from hourglass.sources import read_daily_records, read_stations

N_TREES = 300
MAX_SAMPLES = 256
SEED = 42
CONTAMINATION = 0.05
NETWORK_FEATURES = ("temp", "atemp", "hum", "windspeed", "weathersit", "relative_cnt")


def forest_input(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated daily records with recorded medians beside them and missing features filled."""
    w = Window.partitionBy(*SERIES)
    d = read_daily_records(spark, root)
    d = d.select(
        *SERIES, "dteday", *[F.col(c).cast("double").alias(c) for c in ANOMALY_FEATURES]
    ).withColumns({f"__med_{c}": F.median(c).over(w) for c in ANOMALY_FEATURES})
    return clean.fill_by_group(
        d, SERIES, medians=("temp", "atemp", "hum", "windspeed", "cnt"), modes=("weathersit",), count_col=None
    )


def scored_days(spark: SparkSession, root: str) -> DataFrame:
    """Every daily record with raw score, shifted score, flag and counterfactual top cause."""
    return anomaly.isolation_forest_scores(
        forest_input(spark, root), SERIES, "dteday", ANOMALY_FEATURES, N_TREES, MAX_SAMPLES, SEED, CONTAMINATION
    )


def _with_features(spark: SparkSession, root: str, scored: DataFrame) -> DataFrame:
    recorded = read_daily_records(spark, root).select(*SERIES, "dteday", *ANOMALY_FEATURES)
    return scored.join(recorded, [*SERIES, "dteday"])


def isolation_forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per station, every daily record scored by a 300-tree isolation forest (lower is more unusual)."""
    s = scored_days(spark, root)
    return s.select(*SERIES, "dteday", "raw_score", "anomaly_score", "is_anomaly")


def anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flagged days per station (the lowest 5% of scores), ranked most unusual first, with counts and share."""
    s = scored_days(spark, root)
    w = Window.partitionBy(*SERIES)
    rank = F.row_number().over(Window.partitionBy(*SERIES).orderBy("anomaly_score", "dteday"))
    counted = s.withColumn("n_days", F.count(F.lit(1)).over(w)).withColumn(
        "n_anomalies", F.count_if("is_anomaly").over(w)
    )
    return (
        counted.filter("is_anomaly")
        .withColumn("anomaly_rank", rank.cast("int"))
        .select(
            *SERIES, "anomaly_rank", "dteday", "anomaly_score", "n_days", "n_anomalies",
            (F.col("n_anomalies") / F.col("n_days")).alias("anomaly_share"),
        )
    )


def anomaly_top_causes(spark: SparkSession, root: str) -> DataFrame:
    """For each flagged day, every feature's counterfactual gain (feature set to the station median) and the winner."""
    s = scored_days(spark, root).filter("is_anomaly")
    names = F.array(*[F.lit(c) for c in ANOMALY_FEATURES])
    return (
        s.select(*SERIES, "dteday", "anomaly_score", "raw_score", "top_cause", F.posexplode("variant_scores").alias("pos", "v"))
        .select(
            *SERIES, "dteday", "anomaly_score", (F.col("pos") + 1).cast("int").alias("feature_order"),
            names[F.col("pos")].alias("feature"), (F.col("v") - F.col("raw_score")).alias("delta"),
            (names[F.col("pos")] == F.col("top_cause")).alias("is_top_cause"),
        )
    )


def anomaly_detection_explained(spark: SparkSession, root: str) -> DataFrame:
    """Flagged days per station with their recorded features, score, top cause and its gain, most unusual first."""
    s = _with_features(spark, root, scored_days(spark, root).filter("is_anomaly"))
    rank = F.row_number().over(Window.partitionBy(*SERIES).orderBy("anomaly_score", "dteday"))
    return s.withColumn("anomaly_rank", rank.cast("int")).select(
        *SERIES, "anomaly_rank", "dteday", "cnt", "temp", "atemp", "hum", "windspeed", "weathersit",
        "anomaly_score", "top_cause", "top_cause_delta",
    )


def anomaly_cause_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per station and feature: flagged days it explains and their share, zero for features that explain none."""
    s = scored_days(spark, root)
    counts = s.groupBy(*SERIES).agg(
        F.count_if("is_anomaly").alias("n_anomalies"),
        *[F.count_if(F.col("is_anomaly") & (F.col("top_cause") == c)).alias(c) for c in ANOMALY_FEATURES],
    )
    causes = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("feature_order"), F.col(c).alias("n_days"))
        for i, c in enumerate(ANOMALY_FEATURES)
    ])
    return counts.select(*SERIES, "n_anomalies", F.inline(causes)).select(
        *SERIES, "feature", "feature_order", "n_days",
        F.try_divide(F.col("n_days").cast("double"), F.col("n_anomalies").cast("double")).alias("share"),
    )


def city_anomaly_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day, how many stations flag the day: weather moves a whole city, a fault one station."""
    cities = read_stations(spark, root).select("station_id", "city_id")
    share = F.col("n_flagged") / F.col("n_stations")
    return (
        scored_days(spark, root).join(cities, "station_id")
        .groupBy("city_id", "dteday")
        .agg(F.count(F.lit(1)).alias("n_stations"), F.count_if("is_anomaly").alias("n_flagged"))
        .withColumn("flagged_share", share)
        .withColumn("scope", F.when((F.col("n_stations") > 1) & (F.col("n_flagged") > 0),
                                    F.when(F.col("flagged_share") >= 0.5, "city").otherwise("station")))
    )


def anomaly_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Each anomaly feature's full daily series per station, marked on the days it was the top cause."""
    s = _with_features(spark, root, scored_days(spark, root))
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in ANOMALY_FEATURES])
    )
    return s.select(*SERIES, "dteday", "is_anomaly", "top_cause", entries.alias("e")).select(
        *SERIES, "dteday", F.col("e.feature").alias("feature"), F.col("e.value").alias("value"), "is_anomaly",
        (F.col("is_anomaly") & (F.col("top_cause") == F.col("e.feature"))).alias("is_top_cause"),
    )


def network_anomalies(spark: SparkSession, root: str, n_trees: int = N_TREES) -> DataFrame:
    """Every station-day scored by one forest over the whole network, the lowest 5 % flagged with their top cause.

    Rentals count relative to the station's median day, so that large stations
    do not stand out by size.  Missing features take the median of all records.
    """
    keys = [*SERIES, "dteday"]
    typical = F.greatest(F.median("cnt").over(Window.partitionBy(*SERIES)), F.lit(1.0))
    days = read_daily_records(spark, root).withColumn("relative_cnt", F.col("cnt") / typical)
    days = written(days.select(*keys, *[F.col(c).cast("double").alias(c) for c in NETWORK_FEATURES]), "network_days")
    found = profile.exact_quantiles(profile.long_values(days, (), NETWORK_FEATURES), ["column_name"], [0.5]).collect()
    medians = {row.column_name: row.q[0] for row in found if row.q[0] is not None}
    baseline = [medians.get(c, 0.0) for c in NETWORK_FEATURES]
    filled = days.select(*keys, *[F.coalesce(c, F.lit(value)).alias(c) for c, value in zip(NETWORK_FEATURES, baseline)])
    forest = anomaly.shared_forest(filled, keys, NETWORK_FEATURES, n_trees, MAX_SAMPLES, SEED)
    scored = written(anomaly.score_with_forest(filled, keys, NETWORK_FEATURES, baseline, forest), "network_scores")
    border = profile.exact_quantiles(scored.select(F.lit("all").alias("rows"), F.col("raw_score").alias("value")), ["rows"], [CONTAMINATION])
    best = anomaly.top_cause(F.col("raw_score"), F.col("variant_scores"), NETWORK_FEATURES)
    return (
        scored.join(F.broadcast(border))
        .withColumn("anomaly_score", F.col("raw_score") - F.col("q")[0])
        .withColumn("is_anomaly", F.col("anomaly_score") < 0)
        .select(*keys, "anomaly_score", "is_anomaly", F.when(F.col("is_anomaly"), best["feature"]).alias("top_cause"))
    )
