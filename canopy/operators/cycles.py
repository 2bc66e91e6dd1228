"""Nodes on directed parent cycles, grouped into strongly connected components.

Distributed forward-backward colouring on DataFrames:

1. Trim: repeatedly drop nodes with no incoming or no outgoing edge among
   the remaining ones; such nodes lie on no cycle.  On a hierarchy this
   leaves only the few nodes on or between cycles.
2. Colour: every node takes the smallest id that can reach it (min-label
   propagation along edges, one join per step).  A node whose colour is its
   own id is a pivot, and its component is the set of same-colour nodes
   that reach it (backward propagation).  The pivot is the smallest id of
   its component.  Found components are removed and the rest is coloured
   again.

Every step is a join plus an aggregation keyed by node id; the driver only
learns whether a step changed anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import checkpoint_dir, materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "cycles")


def _trim(edges: DataFrame) -> DataFrame:
    """Edges among nodes that have both an in-edge and an out-edge, to a fixpoint."""
    cur = edges
    n = cur.count()
    while True:
        srcs = cur.select(F.col("src").alias("node")).distinct()
        dsts = cur.select(F.col("dst").alias("node")).distinct()
        both = srcs.join(dsts, "node", "inner")
        nxt = _cut(
            cur.join(both.select(F.col("node").alias("src")), "src", "left_semi")
            .join(both.select(F.col("node").alias("dst")), "dst", "left_semi")
            .select("src", "dst"))
        m = nxt.count()
        if m == n:
            return nxt
        cur, n = nxt, m


def _propagate_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Colour each node with the smallest id that can reach it."""
    colour = _cut(nodes.select("node", F.col("node").alias("colour")))
    while True:
        incoming = (edges.join(colour.select(F.col("node").alias("src"), F.col("colour").alias("c")),
                               "src", "inner")
                    .groupBy(F.col("dst").alias("node")).agg(F.min("c").alias("c")))
        nxt = _cut(
            colour.join(incoming, "node", "left")
            .select("node", F.least("colour", F.coalesce("c", "colour")).alias("colour"),
                    (F.col("c") < F.col("colour")).alias("_changed")))
        changed = nxt.filter(F.col("_changed")).limit(1).count() > 0
        colour = nxt.select("node", "colour")
        if not changed:
            return colour


def _components(colour: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes that reach their colour's pivot within that colour: (node, colour)."""
    coloured = (edges
                .join(colour.select(F.col("node").alias("src"), F.col("colour").alias("cs")), "src")
                .join(colour.select(F.col("node").alias("dst"), F.col("colour").alias("cd")), "dst")
                .filter(F.col("cs") == F.col("cd"))
                .select("src", "dst", F.col("cs").alias("colour")))
    found = _cut(colour.filter(F.col("node") == F.col("colour")))
    while True:
        new = (coloured.join(found.select(F.col("node").alias("dst"), "colour"), ["dst", "colour"])
               .select(F.col("src").alias("node"), "colour")
               .join(found.select("node"), "node", "left_anti")
               .distinct())
        new = _cut(new)
        if new.isEmpty():
            return found
        found = _cut(found.unionByName(new))


def cycle_members(edges: DataFrame) -> DataFrame:
    """Nodes that can reach themselves along ``file_id -> parent_id`` links.

    Returns ``id``, ``cycle_key`` (smallest id of its component) and
    ``cycle_size`` (nodes in the component).
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col("file_id").alias("src"), F.col("parent_id").alias("dst")).distinct()
    self_loops = _cut(links.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node")))
    rest = _trim(links)
    results = []
    while not rest.isEmpty():
        nodes = (rest.select(F.col("src").alias("node"))
                 .unionByName(rest.select(F.col("dst").alias("node"))).distinct())
        colour = _propagate_min(nodes, rest)
        comps = _components(colour, rest)
        results.append(comps)
        done = comps.select("node")
        rest = _cut(rest.join(done.select(F.col("node").alias("src")), "src", "left_anti")
                    .join(done.select(F.col("node").alias("dst")), "dst", "left_anti"))
        rest = _trim(rest)
    spark = edges.sparkSession
    if results:
        comps = results[0]
        for c in results[1:]:
            comps = comps.unionByName(c)
    else:
        comps = spark.createDataFrame([], "node string, colour string")
    sizes = comps.groupBy("colour").agg(F.count("*").alias("cycle_size"))
    members = comps.join(sizes, "colour").filter(F.col("cycle_size") > 1)
    loops = (self_loops.join(members.select("node"), "node", "left_anti")
             .select("node", F.col("node").alias("colour"), F.lit(1).cast("bigint").alias("cycle_size")))
    return (members.select("node", "colour", "cycle_size").unionByName(loops)
            .select(F.col("node").alias("id"), F.col("colour").alias("cycle_key"),
                    F.col("cycle_size").cast("bigint").alias("cycle_size")))
