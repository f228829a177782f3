"""Readers and writers: declared schemas for the station tables, CSV and partitioned sinks."""

from hourglass.sources.tables import (
    CITIES_SCHEMA,
    DAILY_SCHEMA,
    HOLIDAYS_SCHEMA,
    HOURLY_SCHEMA,
    STATIONS_SCHEMA,
    WEATHER_CODES_SCHEMA,
    read_cities,
    read_daily_records,
    read_holidays,
    read_hourly,
    read_stations,
    read_table,
    read_weather_codes,
)
from hourglass.sources.files import LINE_STATUSES, csv_scan, csv_sink, load_time_series, partitioned_sink

__all__ = [
    "CITIES_SCHEMA",
    "DAILY_SCHEMA",
    "HOLIDAYS_SCHEMA",
    "HOURLY_SCHEMA",
    "LINE_STATUSES",
    "STATIONS_SCHEMA",
    "WEATHER_CODES_SCHEMA",
    "csv_scan",
    "csv_sink",
    "load_time_series",
    "partitioned_sink",
    "read_cities",
    "read_daily_records",
    "read_holidays",
    "read_hourly",
    "read_stations",
    "read_table",
    "read_weather_codes",
]
