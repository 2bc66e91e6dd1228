"""Keeping stored paths, file history and the list of stored files in step with later crawls, on made-up rows."""

from __future__ import annotations

import random

from canopy.operators import hierarchy as H
from canopy.operators.upkeep import update_paths
from canopy.plans.upkeep import record_history
from canopy.sources.catalog_store import CatalogStore

from .helpers import item, page, pages_df


def _graph(spark, names, links):
    files = spark.createDataFrame([(i, n, "x", False) for i, n in names.items()], "id string, name string, mime_type string, trashed boolean")
    links = spark.createDataFrame(sorted(links), "file_id string, parent_id string")
    return H.hierarchy_nodes(files, links), H.hierarchy_edges(files, links)


def _paths(df):
    found = [(tuple(r.path), tuple(r.names), r.depth) for r in df.select("path", "names", "depth").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_updated_paths_equal_a_full_rebuild(spark):
    draw = random.Random(5)
    ids = [f"n{k:02}" for k in range(16)]
    for _ in range(2):
        names = {i: draw.choice(["a", "b", None, ""]) for i in ids[:14]}
        links = {(c, p) for c in ids[:14] for p in ids if draw.random() < 0.12 and (c > p or draw.random() < 0.05)}
        links |= {("n05", "unlisted"), ("n13", "n05")}
        before = _graph(spark, names, links)
        changed = {i: draw.choice(["a", "c"]) if draw.random() < 0.2 else n for i, n in names.items() if draw.random() > 0.1} | {"n15": "new"}
        moved = {link for link in links if draw.random() > 0.1} | {("n15", "n02"), ("n09", "n15")}
        after = _graph(spark, changed, moved)
        stored = H.build_paths(*before)
        update = update_paths(stored, *after)
        old, new = _paths(stored), _paths(H.build_paths(*after))
        assert _paths(update.paths) == new

        def label(names):
            return " > ".join(n for n in names if n is not None) if any(n is not None for n in names) else None
        old, new = ({p: label(n) for p, n, _ in side} for side in (old, new))
        expected = {(p, "removed", old[p], None) for p in old.keys() - new.keys()} | {(p, "added", None, new[p]) for p in new.keys() - old.keys()}
        expected |= {(p, "relabelled", old[p], new[p]) for p in old.keys() & new.keys() if old[p] != new[p]}
        found = [(tuple(r.path_ids), r.change, r.old_label, r.new_label) for r in update.changes.collect()]
        assert set(found) == expected and len(found) == len(expected)
        assert update_paths(update.paths, *after).changes.isEmpty()


def test_history_of_files_over_runs(spark, scratch):
    early = [
        page(1, 0, 0, "ann", [item("a", "one", parents=["q"]), item("b", "b")]), page(1, 1, 0, "bob", [item("a", "two", parents=["p", "q"])]),
        page(2, 0, 0, "ann", [item("a", "two", parents=["q", "p"]), item("a", "two")]),
        page(3, 0, 0, "ann", [item("b", "b", trashed=True)])]
    late = [page(5, 0, 0, "ann", [item("a", "two", parents=["p", "q"]), item("b", "b")]), page(6, 0, 0, "ann", [item("a"), item("c", "c")])]
    expected = {
        ("a", 1, "two", None, ("p", "q"), 1, 5, 6), ("a", 2, None, None, (), 6, 6, None), ("c", 1, "c", None, (), 6, 6, None),
        ("b", 1, "b", None, (), 1, 1, 3), ("b", 2, "b", True, (), 3, 3, 5), ("b", 3, "b", None, (), 5, 5, None)}

    def rows(df):
        return sorted(((r.id, r.version, r.name, r.trashed, tuple(r.parent_ids), r.first_run, r.last_run, r.replaced_in)
                       for r in df.collect()), key=str)

    whole, stepwise = CatalogStore(spark, f"{scratch}/whole"), CatalogStore(spark, f"{scratch}/steps")
    assert rows(record_history(pages_df(spark, early + late), whole)) == sorted(expected, key=str)
    record_history(pages_df(spark, early), stepwise)
    stepwise.replace({"files": spark.createDataFrame([("a",)], "id string")})  # replacing the catalog keeps the history
    for pages in (late[:1], late[1:], late):
        found = record_history(pages_df(spark, pages), stepwise)
    assert rows(found) == sorted(expected, key=str)
