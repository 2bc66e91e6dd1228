"""Mixing of sources to target weights that change over the course of training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.running import running_total
from canopy.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to (key, source_size, weight): shares of the summed sizes by weight, at most ``most`` times a source.

    What a full source can't take goes to the others by weight.  Only sums
    reach the driver, once for each time that more sources fill up.
    """
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (total or 0) / (weights or 1), F.lit(most) * F.col("source_size")
    while True:
        above = F.col("weight") * F.lit(level) > full
        taken, open_weight = sources.agg(
            F.sum(F.when(above, full).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        if not open_weight or ((total or 0) - taken) / open_weight <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(level)), full.cast("double")))
        level = (total - taken) / open_weight


def curriculum(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               source_column: str = "source", most: int = 3, seed: int = 0) -> DataFrame:
    """Plan which documents training sees, how often, and when.

    ``weights`` has one row per source: (source, start, end); a source's weight
    moves from ``start`` to ``end`` as training goes from 0 to 1, and its mean
    sets the source's share of all words.  Within a source, documents come in
    random but repeatable order, again and again until the share is met.  The
    demand up to a moment is the integral of the weight; solving it for a
    document's place in its source gives the moment at which it is due.

    Returns one row per document, sorted by its first moment: ``id_column``,
    ``source_column``, ``size`` (words), ``source_size``, ``target`` (words) and
    ``positions`` (one moment from 0 to 1 per repeat; empty: not taken).  Null
    texts have size 0.  Rows that repeat an id within a source are one document.
    Sources without weights are not taken.
    """
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                        F.coalesce(F.regexp_count(text_column, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    sized = materialize(sized.groupBy("id", "source").agg(F.sum("size").alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("named"), F.col("start").cast("double").alias("start"), F.col("end").cast("double").alias("end"))
    sources = materialize(
        totals.join(given, totals.source.eqNullSafe(given.named), "left").drop("named").na.fill(0.0, ["start", "end"])
        .withColumn("weight", (F.col("start") + F.col("end")) / 2)
        .withColumn("key", F.xxhash64(F.col("source").isNull(), "source")), "sources")
    rows = sized.withColumn("key", F.xxhash64(F.col("source").isNull(), "source")).withColumn("draw", F.xxhash64(F.lit(seed), "id"))
    placed = running_total(rows, "key", "draw", "id", F.col("size"), "upto").join(
        source_targets(sources, most).drop("source", "weight"), "key")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    middle = F.col("upto") - F.col("size") / 2
    more = (F.col("size") > 0) & (whole < most) & (middle < F.col("target") - whole * F.col("source_size"))
    copies = (whole + more.cast("int")).cast("int")

    def moment(repeat):
        part = F.least(F.lit(1.0), (repeat * F.col("source_size") + middle) / F.greatest("target", F.lit(1e-9)))
        start, end = F.col("start"), F.col("end")
        below = start + F.sqrt(start * start + (end * end - start * start) * part)
        return F.when(below > 0, (start + end) * part / below).otherwise(0.0)

    return (placed.withColumn("copies", copies)
            .withColumn("positions", F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), moment))
                        .otherwise(F.array().cast("array<double>")))
            .select(F.col("id").alias(id_column), F.col("source").alias(source_column),
                    "size", "source_size", "target", "positions")
            .orderBy(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), id_column))


def in_training_order(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """The rows of ``docs`` as ``plan`` takes them: repeated, sorted by the moment at which each is due."""
    taken = plan.select(F.col(id_column).alias("_id"), F.col(source_column).alias("_source"), F.explode("positions").alias("_due"))
    rows = docs.select(F.struct("*").alias("_row"))
    return (rows.join(taken, F.col(f"_row.{id_column}").eqNullSafe(F.col("_id"))
                      & F.col(f"_row.{source_column}").eqNullSafe(F.col("_source")))
            .orderBy("_due", "_id").select("_row.*"))
