"""The folder hierarchy: nodes, edges, root-to-node paths and what derives from them.

A file can have several parents, so the hierarchy is a graph, and it is
represented by its paths: one row per root-to-node walk along child links,
root first.  A node with k routes from the roots has k rows, and so does
everything below it.  Every parentless node is a root, ordinary files
included.  A parent id that no stored file carries becomes a placeholder
node, named 'root' for drive roots and 'missing' otherwise; placeholders are
derived on every rebuild, so a folder listed later replaces its placeholder.

Paths are built breadth-first, one equi-join for every four levels, and what each
join adds is written to the shared folder so lineage stays one join long.  A walk
never revisits a node; a cycle that no root reaches is left out with
everything reachable only through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import is_folder, join_ids, label_from_names, placeholder_name
from canopy.session import checkpoint_dir, materialize, materialize_counted

NODE_COLUMNS = ["id", "name", "mime_type", "trashed", "is_placeholder"]
PATH_COLUMNS = ["file_id", "path", "names", "depth"]


class DepthLimitExceeded(RuntimeError):
    """Raised when a path would grow past the caller's ``max_depth``."""


def stored_nodes(files: DataFrame) -> DataFrame:
    """One row per stored file id with the attributes the hierarchy uses."""
    cols = [c for c in ("id", "name", "mime_type", "trashed") if c in files.columns]
    out = files.select(*cols).dropDuplicates(["id"])
    if "trashed" not in cols:
        out = out.withColumn("trashed", F.lit(None).cast("boolean"))
    return out.select("id", "name", "mime_type", "trashed")


def dangling_parent_ids(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Distinct parent ids equal to no stored file id (exact comparison)."""
    return (
        parents.select("parent_id").distinct()
        .join(files.select(F.col("id").alias("parent_id")), "parent_id", "left_anti")
    )


def dangling_parents(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Dangling parents with their kind ('root' or 'missing') and child count."""
    children = (parents.select("file_id", "parent_id").distinct()
                .groupBy("parent_id").agg(F.count("*").alias("children")))
    return (
        dangling_parent_ids(files, parents)
        .join(children, "parent_id", "inner")
        .select("parent_id", placeholder_name("parent_id").alias("kind"), "children")
    )


def hierarchy_nodes(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Stored files plus one placeholder per dangling parent.

    Placeholders have a NULL ``mime_type``, so they are never folders.
    """
    stored = stored_nodes(files).withColumn("is_placeholder", F.lit(False))
    placeholders = dangling_parent_ids(stored, parents).select(
        F.col("parent_id").alias("id"), placeholder_name("parent_id").alias("name"),
        F.lit(None).cast("string").alias("mime_type"), F.lit(None).cast("boolean").alias("trashed"),
        F.lit(True).alias("is_placeholder"))
    return stored.unionByName(placeholders).select(*NODE_COLUMNS)


def hierarchy_edges(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Distinct (file_id, parent_id) edges whose child is a stored file."""
    # Joined first: what is dealt by file_id needn't be dealt again to drop copies.
    return (
        parents.select("file_id", "parent_id")
        .join(files.select(F.col("id").alias("file_id")).distinct(), "file_id", "left_semi")
        .distinct()
    )


def root_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes that are the child of no edge; every path starts at one."""
    return nodes.join(edges.select(F.col("file_id").alias("id")), "id", "left_anti")


_STRIDE = 4  # levels that one join adds


def _strides(links: DataFrame) -> DataFrame:
    """Walks of one to ``_STRIDE`` links: _node, where they start, and the ``ids`` and ``names`` of the nodes they go through."""
    one = links.select("_node", F.array("child_id").alias("ids"), F.array("child_name").alias("names"))

    def joined(walks: DataFrame, more: DataFrame) -> DataFrame:
        more = more.select(F.col("_node").alias("_from"), F.col("ids").alias("_ids"), F.col("names").alias("_names"))
        return (walks.join(more, F.element_at("ids", -1) == F.col("_from")).filter(~F.arrays_overlap("ids", "_ids"))
                .select("_node", F.concat("ids", "_ids").alias("ids"), F.concat("names", "_names").alias("names")))

    two = joined(one, one)
    return one.unionByName(two).unionByName(joined(two, one.unionByName(two)))


def build_paths(nodes: DataFrame, edges: DataFrame, max_depth: int | None = None, names: bool = True,
                start: DataFrame | None = None) -> DataFrame:
    """Every root-to-node path: ``file_id``, ``path`` (ids), ``names``, ``depth``.

    Each join adds four levels of nodes with children of their own; all other
    nodes are attached to the finished paths in one last join, which is left to
    the caller's query.  The driver only learns how many paths may go on.
    ``max_depth`` (nodes per path) raises instead of truncating.  Without
    ``names`` that column is empty, and long names aren't copied down the paths.
    ``start`` (file_id, path, names) gives paths to go on from instead of the roots.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    name = F.col("name") if names else F.lit(None).cast("string").alias("name")
    links = (
        edges.join(nodes.select(F.col("id").alias("file_id"), name.alias("child_name")), "file_id", "inner")
        .select(F.col("parent_id").alias("_node"), F.col("file_id").alias("child_id"), "child_name")
    )
    having = edges.select(F.col("parent_id").alias("child_id")).distinct().withColumn("inner", F.lit(True))
    links = materialize(links.join(having, "child_id", "left").withColumn("inner", F.coalesce("inner", F.lit(False))),
                        "hierarchy-links")

    def check_depth(paths: DataFrame) -> None:
        if max_depth is not None and not paths.filter(F.size("path") > max_depth).isEmpty():
            raise DepthLimitExceeded(f"a path is longer than max_depth={max_depth}")

    strides = materialize(_strides(links.filter("inner")), "hierarchy-strides")
    if start is None:
        start = root_nodes(nodes, edges).select(F.col("id").alias("file_id"), F.array("id").alias("path"), F.array(name).alias("names"))
    level = materialize(start, "hierarchy-roots")
    out, going_on = level, 1
    while going_on:
        below = (level.join(strides, level.file_id == strides._node).filter(~F.arrays_overlap("path", "ids"))
                 .select(F.element_at("ids", -1).alias("file_id"), F.concat("path", "ids").alias("path"),
                         F.concat(level.names, strides.names).alias("names"), F.size("ids").alias("stride")))
        added, going_on = materialize_counted(below, "hierarchy-level", F.col("stride") == _STRIDE)
        check_depth(added)
        level = added.filter(F.col("stride") == _STRIDE).drop("stride")
        out = out.unionByName(added.drop("stride"))
    leaves = links.filter(~F.col("inner"))
    ends = out.join(leaves, out.file_id == leaves._node).select(
        F.col("child_id").alias("file_id"), F.array_append("path", F.col("child_id")).alias("path"),
        F.array_append("names", F.col("child_name")).alias("names"))
    check_depth(ends)
    return out.unionByName(ends).withColumn("depth", F.size("path").cast("bigint")).select(*PATH_COLUMNS)


def file_paths(paths: DataFrame) -> DataFrame:
    return paths.select("file_id", "path", "depth")


def path_labels(paths: DataFrame) -> DataFrame:
    """``path_text``, ``id`` and the ' > '-joined ``label`` of every path."""
    return paths.select(join_ids("path").alias("path_text"), F.col("file_id").alias("id"),
                        label_from_names("names").alias("label"))


def path_segments(paths: DataFrame) -> DataFrame:
    """One row per step of each path: 1-based ``pos``, ``node_id`` and its name."""
    return (
        paths.select(join_ids("path").alias("path_text"),
                     F.posexplode(F.arrays_zip(F.col("path").alias("node_id"),
                                               F.col("names").alias("name"))).alias("pos0", "seg"))
        .select("path_text", (F.col("pos0") + 1).cast("bigint").alias("pos"),
                F.col("seg.node_id").alias("node_id"), F.col("seg.name").alias("name"))
    )


def _prefixes(paths: DataFrame) -> DataFrame:
    return paths.select("file_id", "path",
                        F.posexplode("path").alias("_pos", "ancestor_id"))


def ancestor_pairs(paths: DataFrame, ancestors: DataFrame | list[str] | None = None) -> DataFrame:
    """Pair every path with every path at or below it (prefix containment).

    Each path of depth d is paired with its d prefixes, so the output has one
    row per real pair and no theta join is planned.  ``ancestors`` (ids, or a
    DataFrame with an ``id`` column) keeps only pairs whose ancestor path ends
    at one of them.
    """
    pre = _prefixes(paths)
    if isinstance(ancestors, DataFrame):
        pre = pre.join(ancestors.select(F.col("id").alias("ancestor_id")), "ancestor_id", "left_semi")
    elif ancestors is not None:
        pre = pre.filter(F.col("ancestor_id").isin(list(ancestors)))
    return pre.select(
        join_ids(F.slice("path", 1, F.col("_pos") + 1)).alias("ancestor_path"),
        "ancestor_id", join_ids("path").alias("path_text"), "file_id")


def subtree_sizes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each folder path, how many paths have it as a prefix (itself included).

    The count per ancestor path is aggregated before the join to the folder
    list, so a root that prefixes everything costs one partial row per task.
    """
    counts = (
        _prefixes(paths)
        .groupBy(F.slice("path", 1, F.col("_pos") + 1).alias("_anc"))
        .agg(F.count("*").alias("children_count"))
        .select(join_ids("_anc").alias("path_text"), F.element_at("_anc", -1).alias("id"),
                "children_count")
    )
    folders = nodes.filter(is_folder("mime_type") & ~F.col("is_placeholder")).select("id")
    return counts.join(folders, "id", "left_semi").select("path_text", "id", "children_count")


def reachable_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ids of the nodes that have a path, found without building paths."""
    return reached_from(root_nodes(nodes, edges).select("id"), edges)


def reached_from(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ids of the nodes in ``start`` and of all nodes below them.

    Each round moves from newly reached nodes to their children not seen
    before, so the work grows with the edges and not with the number of paths.
    Nodes without children are attached in one last join.
    """
    links = edges.select(F.col("parent_id").alias("id"), F.col("file_id").alias("child"))
    inner = materialize(links.join(edges.select(F.col("parent_id").alias("child")).distinct(), "child", "left_semi"), "reach-links")
    new = materialize(start, "reached")
    seen = new
    while not new.isEmpty():
        children = inner.join(new, "id", "left_semi").select(F.col("child").alias("id")).distinct()
        new = materialize(children.join(seen, "id", "left_anti"), "reached")
        seen = seen.unionByName(new)
    return seen.unionByName(links.join(seen, "id", "left_semi").select(F.col("child").alias("id"))).distinct()


def unreachable_nodes(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Stored files with no path, with their number of distinct parents."""
    reached = reachable_ids(hierarchy_nodes(files, parents), hierarchy_edges(files, parents))
    n_parents = (parents.select("file_id", "parent_id").distinct()
                 .groupBy(F.col("file_id").alias("id")).agg(F.count("*").alias("parents")))
    return (
        stored_nodes(files).join(reached, "id", "left_anti")
        .join(n_parents, "id", "left")
        .select("id", "name", F.coalesce("parents", F.lit(0)).cast("bigint").alias("parents"))
    )


def folder_growth(before: DataFrame, after: DataFrame, files_before: DataFrame, files_after: DataFrame) -> DataFrame:
    """Per folder on any path of two hierarchies: how many paths hold it before and after, and how many came and went.

    A path is its list of ids, so renaming changes nothing, and moving a folder
    removes and adds all paths under it.  Both sides meet in one aggregation by
    path; the counts per folder are summed up before they are shuffled.
    """
    sides = before.select("path", F.lit(True).alias("old")).unionByName(after.select("path", F.lit(False).alias("old")))
    paths = sides.groupBy("path").agg(F.max("old").alias("was"), F.max(~F.col("old")).alias("is"))
    counts = paths.select(F.explode("path").alias("id"), "was", "is").groupBy("id").agg(
        F.count_if("was").alias("paths_before"), F.count_if("is").alias("paths_after"),
        F.count_if(~F.col("was")).alias("added"), F.count_if(~F.col("is")).alias("removed"))
    named = (files_after.select("id", "name", "mime_type", F.lit(1).alias("age"))
             .unionByName(files_before.select("id", "name", "mime_type", F.lit(2).alias("age")))
             .groupBy("id").agg(F.min_by(F.struct("name"), "age").alias("file"), F.max(is_folder("mime_type")).alias("folder")))
    return counts.join(named.filter("folder"), "id").select("id", "file.name", "paths_before", "paths_after", "added", "removed")


def shortest_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, depth) of every node that a root reaches: the number of nodes on its shortest path.

    Each round moves from newly reached nodes to children not seen before.
    """
    links = edges.select(F.col("parent_id").alias("id"), F.col("file_id").alias("child"))
    inner = materialize(links.join(edges.select(F.col("parent_id").alias("child")), "child", "left_semi"), "depth-links")
    seen, new, depth, left = None, root_nodes(nodes, edges).select("id"), 1, 1
    while left:
        new, left = materialize_counted(new.withColumn("depth", F.lit(depth).cast("bigint")), "depths", F.lit(True))
        seen = new if seen is None else seen.unionByName(new)
        children = inner.join(new, "id", "left_semi").select(F.col("child").alias("id")).distinct()
        new, depth = children.join(seen, "id", "left_anti"), depth + 1
    ends = (links.join(seen, "id").groupBy(F.col("child").alias("id")).agg((F.min("depth") + 1).alias("depth"))
            .join(seen, "id", "left_anti"))
    return seen.unionByName(ends)


def single_home_tree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """A plain tree: every node that a root reaches lies in one home, and its other parents are listed as shortcuts.

    The home is the parent nearest to a root, the smallest id among equals.
    Returns id, parent_id (NULL for a root), depth, label, below (nodes under it in the tree) and shortcuts.
    """
    depths = materialize(shortest_depths(nodes, edges), "tree-depths")
    above = depths.select(F.col("id").alias("parent_id"), F.col("depth").alias("parent_depth"))
    homes = (edges.select(F.col("file_id").alias("id"), "parent_id").join(depths, "id").join(above, "parent_id", "left")
             .groupBy("id", "depth").agg(
                 F.min(F.when(F.col("parent_depth") == F.col("depth") - 1, F.col("parent_id"))).alias("parent_id"),
                 F.array_sort(F.collect_set("parent_id")).alias("parents")))
    homes = materialize(homes, "tree-homes")
    tree = homes.select(F.col("id").alias("file_id"), "parent_id")
    paths = materialize(build_paths(nodes.join(depths, "id", "left_semi"), tree), "tree-paths")
    below = paths.select(F.explode("path").alias("id")).groupBy("id").agg((F.count("*") - 1).alias("below"))
    none = F.array().cast("array<string>")
    return (paths.select(F.col("file_id").alias("id"), "depth", label_from_names("names").alias("label")).join(below, "id")
            .join(homes.drop("depth"), "id", "left")
            .select("id", "parent_id", "depth", "label", "below",
                    F.coalesce(F.array_remove("parents", F.col("parent_id")), none).alias("shortcuts")))
