"""The regression workflow pointed at sales lines instead of bike rentals: only the column roles differ."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.columns import sunday_weekday
from hourglass.operators.features import DesignSpec
from hourglass.operators.pooled_regression import regress
from hourglass.sources.tables import read_table

log = logging.getLogger("hourglass")

SALES_LINES = DesignSpec(
    continuous=("l_quantity", "l_discount", "l_tax"),
    nominal=("l_returnflag", "l_linestatus", "ship_month", "ship_weekday"),
    label="l_extendedprice",
    date="l_shipdate",
    keys=(),
)


def sales_price_regression(spark: SparkSession, root: str) -> DataFrame:
    """How well a sales line's price follows from its quantity, rates, flags and shipping day, on the latest fifth of the lines.

    Missing cells, repeated rows and each input's variance inflation go to the log.
    """
    lines = read_table(spark, root, "lineitem")
    shipped = F.to_date("l_shipdate")
    found = regress(lines.withColumns({"ship_month": F.month(shipped), "ship_weekday": sunday_weekday(shipped)}), SALES_LINES)
    for row in found.missing_cells.where("n_missing > 0").collect():
        log.warning("%s: %d of %d cells missing", row.column_name, row.n_missing, row.n_rows)
    log.warning("%d repeated rows", found.repeated_rows)
    for name, value in found.inflation.items():
        log.warning("variance inflation of %s: %.3g", name, value)
    return found.metrics
