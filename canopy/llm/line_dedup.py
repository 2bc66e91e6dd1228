"""Removal of passages that repeat across or within documents, by windows of three lines and by runs of words."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import passages
from canopy.session import materialize

WINDOW = 3


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Line numbers (from 0) that repeat an earlier passage of lines: (id, text_hash, line).

    Blank lines don't count, and outer spaces are ignored.  Every run of
    three lines is hashed; of a run that occurs more than once, the occurrence
    with the smallest (id, text_hash, line) stays and the lines of all others are covered.
    A text with fewer than three lines is one run.  Every distinct line of the
    input survives somewhere.
    """
    text = F.col(text_column)
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x, k: F.struct(F.trim(x).alias("line"), k.alias("at"))),
                     lambda x: x.line != "")
    numbered = (docs.where(text.isNotNull())
                .select(F.col(id_column).alias("id"), F.hash(text).alias("text_hash"), lines.alias("lines"))
                .where("size(lines) > 0"))
    runs = numbered.select("id", "text_hash", F.explode(F.expr(f"""
        transform(sequence(0, greatest(size(lines) - {WINDOW}, 0)), k ->
            named_struct('run', slice(lines.line, k + 1, {WINDOW}), 'at', slice(lines.at, k + 1, {WINDOW})))""")).alias("w"))
    runs = materialize(runs.select(
        "id", "text_hash", F.xxhash64("w.run").alias("one"), F.xxhash64(F.lit(WINDOW), "w.run").alias("two"), "w.at"), "line-runs")
    place = F.struct("id", "text_hash", F.element_at("at", 1).alias("line"))
    # Written before the join, so that Spark can split the places of a common run over several tasks.
    first = materialize(runs.groupBy("one", "two").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").select("one", "two", "first"), "first-line-runs")
    later = runs.join(first, ["one", "two"]).where(place != F.col("first"))
    return later.select("id", "text_hash", F.explode("at").alias("line")).distinct()


def _cut(texts: pa.Array, lines: pa.Array, runs: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), lines.to_pylist(), runs.to_pylist(), strict=True)
    cut = [(None, None, None) if text is None else passages.cut_text(text, *places) for text, *places in rows]
    kinds = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    return pa.StructArray.from_arrays([pa.array([x[k] for x in cut], kind) for k, kind in enumerate(kinds)],
                                      names=["text", "removed", "shortened"])


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut from the text.

    Passages are windows of three lines (``repeated_lines``) and runs of words
    inside or across lines (``passages``).  ``removed_lines`` has the numbers of
    the lines removed whole, ``shortened_lines`` of those cut in part; columns
    of these names that the rows have already are replaced.  Texts
    that repeat nothing, null and empty ones are returned as they are; a text
    that only repeats others becomes empty.  Rows equal in id and text are the
    same document and are treated alike.
    """
    texts = docs.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.hash(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    lines = repeated_lines(docs, id_column, text_column).withColumn("run", F.lit(None).cast("int"))
    runs = passages.repeated_runs(texts).select("id", "text_hash", F.lit(None).cast("int").alias("line"), F.col("at").alias("run"))
    places = lines.union(runs).groupBy("id", "text_hash").agg(
        F.collect_set("line").alias("lines"), F.collect_set("run").alias("runs"))
    rows = docs.select(F.struct("*").alias("row"), F.hash(text_column).alias("own_hash"))
    joined = rows.join(places, F.col(f"row.{id_column}").eqNullSafe(F.col("id"))
                       & (F.col("own_hash") == F.col("text_hash")), "left")
    text, changed = F.col(f"row.{text_column}"), F.col("lines").isNotNull()
    # Called nondeterministic, so that a filter on the result doesn't cut every text a second time, by Python workers of its own.
    cut = F.arrow_udf(_cut, "text string, removed array<int>, shortened array<int>").asNondeterministic()
    found = joined.withColumn("cut", cut(F.when(changed, text), "lines", "runs"))
    none = F.array().cast("array<int>")
    return found.select(
        *(F.when(changed, F.col("cut.text")).otherwise(text).alias(c) if c == text_column else F.col(f"row.`{c}`")
          for c in docs.drop("removed_lines", "shortened_lines").columns),
        F.coalesce("cut.removed", none).alias("removed_lines"), F.coalesce("cut.shortened", none).alias("shortened_lines"))
