"""Written intermediate tables: they cut lineage, survive lost executors and give joins plain inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourglass.session import run_folder


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    A join whose inputs come straight from such a table can split skewed keys
    at run time, which it cannot do above an aggregate.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
