"""Declared schemas and readers for the station tables.

Every reader takes the folder that holds the tables (``<root>/<name>.parquet``)
and reads with a declared schema, so a changed file fails loudly instead of
silently changing types.  Double columns are read as stored; NaN handling is a
separate, explicit step (:func:`hourglass.functions.columns.nan_to_null`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourglass.functions.columns import nan_to_null

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("t1", T.DoubleType()),
        T.StructField("t2", T.DoubleType()),
        T.StructField("hum", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("weather_code", T.DoubleType()),
        T.StructField("is_holiday", T.DoubleType()),
        T.StructField("is_weekend", T.DoubleType()),
        T.StructField("season", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("dteday", T.DateType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("yr", T.IntegerType()),
        T.StructField("mnth", T.IntegerType()),
        T.StructField("holiday", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("workingday", T.IntegerType()),
        T.StructField("weathersit", T.IntegerType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("atemp", T.DoubleType()),
        T.StructField("hum", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("casual", T.LongType()),
        T.StructField("registered", T.LongType()),
        T.StructField("cnt", T.LongType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

CITIES_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("utc_offset_minutes", T.IntegerType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

HOLIDAYS_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

WEATHER_CODES_SCHEMA = T.StructType(
    [
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The table's path for a file stream: a pattern, since a stream takes one single file only through a pattern."""
    return table_path(root, f"{{{name}}}")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_hourly(spark: SparkSession, root: str, nan_as_null: bool = True) -> DataFrame:
    """The raw hourly feed, NaN in double columns turned into NULL by default."""
    df = read_table(spark, root, "hourly_readings", HOURLY_SCHEMA)
    return nan_to_null(df) if nan_as_null else df


def read_daily_records(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """The trusted daily export; exact repeated rows are kept once by default."""
    df = read_table(spark, root, "daily_records", DAILY_SCHEMA)
    return df.dropDuplicates() if distinct else df


def read_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations", STATIONS_SCHEMA)


def read_cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cities", CITIES_SCHEMA)


def read_holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holidays", HOLIDAYS_SCHEMA)


def read_weather_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_codes", WEATHER_CODES_SCHEMA)
