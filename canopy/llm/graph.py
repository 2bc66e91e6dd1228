"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns (node, component), one row per node.  Rows with a null end are
    ignored; loops and repeated edges do no harm.  Each round links the larger
    neighbours of every node to its smallest neighbour, then does the same for
    the smaller ones, until only stars are left; the rounds are written to the
    shared checkpoint folder, and only a count and a checksum reach the driver.
    """
    pairs = (edges.where("a IS NOT NULL AND b IS NOT NULL")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state, seen = materialize(pairs, "edges"), None
    while True:
        both = state.unionAll(state.where("u <> v").select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.join(least, "u").where("v >= u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        stars = (larger.join(lowest, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").distinct())
        state = materialize(stars, "stars")
        now = state.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == seen:
            return state.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        seen = now
