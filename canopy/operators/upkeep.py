"""Bring stored paths up to date after the catalog has changed, by rebuilding only those that can have changed.

Stored paths show the names and parent links that they were built from.  A node
is touched if these differ from the catalog's now.  A path without a touched
node stays as it is.  Every other path of the new hierarchy has a first touched
node, and what comes before it is a path that stays, so new paths grow from
those alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import label_from_names
from canopy.operators.hierarchy import PATH_COLUMNS, build_paths, reached_from, root_nodes
from canopy.session import materialize


@dataclass
class PathUpdate:
    """``paths`` now, and ``changes``: one row per path that was added, removed or relabelled."""

    paths: DataFrame
    changes: DataFrame


def touched_nodes(known: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Ids whose (id, name, parent_id) rows differ between ``known`` and the hierarchy of ``nodes`` and ``edges``.

    Nodes that no root reaches have no path and so always count as touched.
    """
    now = nodes.select("id", "name").join(edges.select(F.col("file_id").alias("id"), "parent_id"), "id", "left")
    return (known.withColumn("old", F.lit(True)).unionByName(now.withColumn("old", F.lit(False)))
            .groupBy("id", "name", "parent_id").agg(F.min("old").alias("a"), F.max("old").alias("b"))
            .where("a = b").select("id").distinct())


def update_paths(stored: DataFrame, nodes: DataFrame, edges: DataFrame) -> PathUpdate:
    """The paths of ``nodes`` and ``edges``, taking from ``stored`` those that no change can have reached."""
    known = materialize(stored.select(F.col("file_id").alias("id"), F.element_at("names", -1).alias("name"),
                                      F.try_element_at("path", F.lit(-2)).alias("parent_id")).distinct(), "upkeep-known")
    touched = materialize(touched_nodes(known, nodes, edges), "upkeep-touched")
    links = materialize(edges.select("file_id", "parent_id").unionByName(
        known.where("parent_id IS NOT NULL").select(F.col("id").alias("file_id"), "parent_id")).distinct(), "upkeep-links")
    below = materialize(reached_from(touched, links), "upkeep-below")

    # Paths that end above or beside all touched nodes are passed on unread; the others are searched node by node.
    # Each is numbered, so that only its number travels with its nodes, and written once with what was found.
    ends_below = below.select(F.col("id").alias("file_id"), F.lit(True).alias("low"))
    stored = materialize(stored.select(*PATH_COLUMNS).join(ends_below, "file_id", "left")
                         .withColumn("number", F.monotonically_increasing_id()), "upkeep-stored")
    hits = (stored.where("low").select("number", F.explode("path").alias("id")).join(touched, "id", "left_semi")
            .select("number").distinct().withColumn("hit", F.lit(True)))
    searched = materialize(stored.where("low").join(hits, "number", "left").select(*PATH_COLUMNS, F.coalesce("hit", F.lit(False)).alias("hit")),
                           "upkeep-searched")
    kept = stored.where("low IS NULL").select(*PATH_COLUMNS).unionByName(searched.where("NOT hit").drop("hit"))

    first = edges.join(touched.select(F.col("id").alias("file_id")), "file_id", "left_semi").join(
        nodes.select(F.col("id").alias("file_id"), "name"), "file_id").select(F.col("file_id").alias("id"), "parent_id", "name")
    grown = kept.join(first, kept.file_id == first.parent_id).select(
        F.col("id").alias("file_id"), F.array_append("path", F.col("id")).alias("path"), F.array_append("names", F.col("name")).alias("names"))
    roots = root_nodes(nodes, edges).join(touched, "id", "left_semi").select(
        F.col("id").alias("file_id"), F.array("id").alias("path"), F.array("name").alias("names"))
    rebuilt = materialize(build_paths(nodes, edges.join(below.select(F.col("id").alias("parent_id")), "parent_id", "left_semi"),
                                      start=roots.unionByName(grown)), "upkeep-rebuilt")
    return PathUpdate(kept.unionByName(rebuilt), path_changes(searched.where("hit"), rebuilt))


def path_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How two sets of paths differ: path_ids, id, change, old_label and new_label; equal paths give no row."""
    def side(paths: DataFrame, label: str) -> DataFrame:
        return paths.select(F.col("path").alias("path_ids"), F.struct(label_from_names("names").alias("label")).alias(label))

    change = (F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added")
              .when(~F.col("old.label").eqNullSafe(F.col("new.label")), "relabelled"))
    return (side(before, "old").join(side(after, "new"), "path_ids", "full").withColumn("change", change).where("change IS NOT NULL")
            .select("path_ids", F.element_at("path_ids", -1).alias("id"), "change",
                    F.col("old.label").alias("old_label"), F.col("new.label").alias("new_label")))
