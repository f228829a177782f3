"""CSV scans and sinks, and a partitioned sink that writes one output per allowed value."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zone-free times keep their microseconds.
LOCAL_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# What load_time_series can say of a line.
LINE_STATUSES = ("bad_number", "bad_time", "loaded", "wrong_length")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file or folder with a header; the declared schema wins over inference."""
    reader = spark.read.option("header", True).option("timestampNTZFormat", LOCAL_TIME)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def load_time_series(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header line by line: the columns of ``schema``, ``status`` and ``damaged_line``.

    Status is 'wrong_length' for a line with too few or too many fields, else
    'bad_time' or 'bad_number' where a field does not fit its type, else
    'loaded'.  A damaged line keeps its text, and its sound fields their values.
    An empty field is a null and NaN a number.  Lines end at every line break.
    """
    line = T.StructField("damaged_line", T.StringType())
    typed = (
        spark.read.schema(T.StructType([*schema.fields, line])).option("header", True).option("timestampNTZFormat", LOCAL_TIME)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", line.name).csv(path)
    )
    # Only damaged lines are taken apart again, as text, to find out what is wrong.
    as_text = ", ".join(f"{name} string" for name in [*schema.names, line.name])
    fields = F.from_csv(line.name, as_text, {"columnNameOfCorruptRecord": line.name})
    times = [f.name for f in schema.fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType, T.DateType))]
    bad_time = reduce(or_, [F.col(c).isNull() & F.col("__fields")[c].isNotNull() for c in times], F.lit(False))
    status = (
        F.when(F.col(line.name).isNull(), "loaded").when(F.col("__fields")[line.name].isNotNull(), "wrong_length")
        .when(bad_time, "bad_time").otherwise("bad_number")
    )
    return typed.withColumn("__fields", fields).withColumn("status", status).drop("__fields")


def csv_sink(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite") -> None:
    """Write the columns in the given order as CSV with a header."""
    df.select(*columns).write.mode(mode).option("header", True).option("timestampNTZFormat", LOCAL_TIME).csv(path)


def partitioned_sink(
    df: DataFrame, path: str, col: str, values: Sequence, fmt: str = "parquet", mode: str = "overwrite"
) -> DataFrame:
    """Write the rows whose ``col`` is one of ``values``, one output folder per value.

    Returns the rows that were not written (other values or NULL), so that a
    caller can report them; ``~isin`` alone would lose the NULL rows.
    """
    keep = F.col(col).isin(list(values))
    df.filter(keep).write.mode(mode).partitionBy(col).format(fmt).save(path)
    return df.filter(~F.coalesce(keep, F.lit(False)))
