"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: 4096 buckets give a relative standard error of
# about 1.6%, and below a few hundred distinct values the sketch still holds
# every hash, so small counts come out exact.
HLL_LG_K = 12


def distinct_estimate(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Per group, an HLL estimate of the number of distinct ``value``.

    Sketches merge map-side, so a hot group costs one sketch per task.
    """
    return df.groupBy(group).agg(
        F.expr(f"hll_sketch_estimate(hll_sketch_agg({value}, {HLL_LG_K}))").cast("bigint").alias(name))


def percentiles_with_exact_max(df: DataFrame, column: str, ps: list[float],
                               accuracy: int = 10000) -> DataFrame:
    """One row per p: an approximate percentile (rank error 1/accuracy);
    p = 1.0 is the exact maximum."""
    approx = [p for p in ps if p < 1.0]
    agg = df.agg(F.percentile_approx(column, approx, accuracy).alias("_q") if approx else F.lit(None),
                 F.max(column).alias("_max"))
    rows = [F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(approx)]
    if any(p >= 1.0 for p in ps):
        rows.append(F.struct(F.lit(1.0).alias("p"), F.col("_max").alias("value")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.p").cast("double").alias("p"), F.col("r.value").cast("bigint").alias("value"))


def top_parents(parents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` parents with the most distinct children.

    Counts are exact: distinct edges combine map-side and the top-k is a
    bounded ``takeOrdered``.
    """
    return (parents.select("file_id", "parent_id").distinct()
            .groupBy("parent_id").agg(F.count("*").alias("approx_children"))
            .orderBy(F.desc("approx_children"), F.asc("parent_id")).limit(k))
