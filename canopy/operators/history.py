"""Versions of every file across crawls: what it was called, what it was, and where it lay.

A file's state in one run is that of its latest copy there, with the parents of
all its copies.  A version is a longest stretch of runs with one state; runs that
don't list the file are passed over, so a state that returns is a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = ["name", "mime_type", "trashed", "parent_ids"]
VERSION_COLUMNS = ["id", "version", *STATE_COLUMNS, "first_run", "last_run", "replaced_in"]


def run_states(items: DataFrame) -> DataFrame:
    """(id, run_seq, state columns): one row per file and run that lists it.

    Copies are merged before the shuffle, so a file that every user lists costs little.
    """
    parents = F.coalesce("parents", F.array().cast("array<string>"))
    return (items.groupBy("id", "run_seq").agg(
        F.max_by(F.struct("name", "mime_type", "trashed"), F.struct("user_seq", "page_seq", "item_pos")).alias("last"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(parents)))).alias("parent_ids"))
        .select("id", "run_seq", "last.*", "parent_ids"))


def add_runs(history: DataFrame | None, states: DataFrame) -> DataFrame:
    """The versions of ``history`` continued by the ``run_states`` of later runs.

    Only each file's newest version can change, so earlier ones are passed on
    as they are.  Runs no later than the newest in ``history`` are passed over,
    which makes adding a run twice harmless.
    """
    new = states.select("id", F.lit(None).cast("bigint").alias("version"), *STATE_COLUMNS,
                        F.col("run_seq").cast("bigint").alias("first_run"), F.col("run_seq").cast("bigint").alias("last_run"))
    if history is not None:
        newest_run = history.agg(F.max("last_run")).first()[0]
        if newest_run is not None:
            new = new.where(F.col("first_run") > newest_run)
        new = new.unionByName(history.where("replaced_in IS NULL").drop("replaced_in"))

    by_run = Window.partitionBy("id").orderBy("first_run")
    state = F.struct(*STATE_COLUMNS)
    versions = (new.withColumn("_changed", (~state.eqNullSafe(F.lag(state).over(by_run))).cast("bigint"))
                .withColumn("version", F.coalesce(F.first("version").over(by_run), F.lit(1)) + F.sum("_changed").over(by_run) - 1)
                .groupBy("id", "version", *STATE_COLUMNS).agg(F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"))
                .withColumn("replaced_in", F.lead("first_run").over(Window.partitionBy("id").orderBy("version")))
                .select(*VERSION_COLUMNS))
    return versions if history is None else history.where("replaced_in IS NOT NULL").select(*VERSION_COLUMNS).unionByName(versions)
