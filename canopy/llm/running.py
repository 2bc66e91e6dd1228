"""Running totals within keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, key: str, order: str, tie: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a key's rows up to and with each row, by (order, tie).

    ``order`` is a 64-bit hash.  Its 4096 ranges are summed first, so no task
    needs all rows of a key.  ``key`` is not null; ``rows`` are read twice.
    """
    rows = rows.withColumn("_range", F.shiftright(order, 52)).withColumn("_value", value)
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(key, "_range").agg(F.sum("_value").alias("_sum"))
              .select(key, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(key, "_range").orderBy(order, tie).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(starts, [key, "_range"])
            .withColumn(name, F.col("_start") + F.sum("_value").over(inside))
            .drop("_range", "_value", "_start"))
