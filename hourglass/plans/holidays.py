"""What public holidays do to demand in the days around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.sources import read_cities, read_daily_records, read_holidays, read_stations

NEAR_DAYS = 3
USUAL_DAYS = 28


def days_around(holidays: DataFrame, days: int) -> DataFrame:
    """The dates up to ``days`` before and after each of ``holidays`` (country_code, holiday_date): adds day_offset, dteday."""
    around = holidays.withColumn("day_offset", F.explode(F.sequence(F.lit(-days), F.lit(days))))
    return around.withColumn("dteday", F.date_add("holiday_date", F.col("day_offset")))


def holiday_period_demand(spark: SparkSession, root: str) -> DataFrame:
    """Rentals on the days around each public holiday beside what the same stations usually have on that weekday.

    Usual are a station's days of the same weekday up to four weeks from the
    holiday that lie near no holiday themselves.  Dates are matched by listing
    the days around each holiday, so a holiday needs no record of its own.
    """
    countries = read_stations(spark, root).select("station_id", "city_id").join(
        read_cities(spark, root).where("country_code is not null").select("city_id", "country_code"), "city_id")
    days = read_daily_records(spark, root).select("station_id", "dteday", "cnt").join(
        countries.select("station_id", "country_code"), "station_id").withColumn("weekday", F.dayofweek("dteday"))
    holidays = read_holidays(spark, root).select("country_code", "holiday_date").distinct()
    near = days_around(holidays, NEAR_DAYS)

    ordinary = days.join(near, ["country_code", "dteday"], "left_anti")
    usual = ordinary.join(days_around(holidays, USUAL_DAYS), ["country_code", "dteday"]).groupBy(
        "station_id", "holiday_date", "weekday").agg(F.avg("cnt").alias("usual_cnt"))
    return (
        days.join(near, ["country_code", "dteday"]).join(usual, ["station_id", "holiday_date", "weekday"])
        .groupBy("country_code", "holiday_date", "day_offset")
        .agg(F.count(F.lit(1)).alias("n_stations"), F.sum("cnt").alias("cnt"), F.sum("usual_cnt").alias("usual_cnt"))
        .withColumn("ratio", F.try_divide(F.col("cnt").cast("double"), F.col("usual_cnt")))
    )
