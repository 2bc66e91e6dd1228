"""Paths, placeholders, labels, subtree sizes, cycles and their brute-force checks."""

from __future__ import annotations

import random

import pytest

from canopy.operators import hierarchy as H
from canopy.operators.cycles import cycle_members
from canopy.operators.reports import largest_folders

FOLDER = "application/vnd.google-apps.folder"


def _tables(spark, files, edges):
    fdf = spark.createDataFrame(
        [(i, n, m, t, o, f"https://example.com/{i}", None, None) for i, n, m, t, o in files],
        "id string, name string, mime_type string, trashed boolean, owners string, "
        "web_view_link string, created_time string, modified_time string")
    pdf = spark.createDataFrame(edges, "file_id string, parent_id string")
    return fdf, pdf


def _brute_paths(files, edges):
    ids = {f[0] for f in files}
    parents = {p for _, p in edges}
    nodes = ids | {p for p in parents if p not in ids}
    kids = {}
    for c, p in set(edges):
        if c in ids:
            kids.setdefault(p, set()).add(c)
    children = {c for c, _ in set(edges) if c in ids}
    out = []

    def walk(path):
        out.append(tuple(path))
        for k in sorted(kids.get(path[-1], ())):
            if k not in path:
                walk(path + [k])
    for r in sorted(nodes - children):
        walk([r])
    return sorted(out)


FILES = [
    ("F1", "Team", FOLDER, False, '[{"emailAddress": "ann"}]'),
    ("F2", "Ops", FOLDER, False, None),
    ("F3", "Both", FOLDER, False, "[]"),
    ("D1", "Passwords", "text/plain", False, None),
    ("F4", None, FOLDER, False, None),
    ("D2", "", "text/plain", True, None),
    ("D3", None, "text/plain", False, None),
    ("C1", "key loop", FOLDER, False, None),
    ("C2", "loop", FOLDER, False, None),
    ("E1", "empty", FOLDER, False, None),
]
EDGES = [("F1", "0AxUk9PVA"), ("F2", "F1"), ("F3", "F1"), ("F3", "F2"), ("D1", "F3"),
         ("D1", "F1"), ("F4", "GONE"), ("D2", "F4"), ("C1", "C2"), ("C2", "C1"), ("E1", "F1"),
         ("F1", "F1x"), ("X9", "F1")]


def test_paths_match_brute_force(spark):
    fdf, pdf = _tables(spark, FILES, EDGES)
    paths = H.build_paths(H.hierarchy_nodes(fdf, pdf), H.hierarchy_edges(fdf, pdf))
    assert sorted(tuple(r.path) for r in paths.collect()) == _brute_paths(FILES, EDGES)


def test_placeholders_roots_and_labels(spark):
    fdf, pdf = _tables(spark, FILES, EDGES)
    nodes = H.hierarchy_nodes(fdf, pdf)
    ph = {r.id: r.name for r in nodes.filter("is_placeholder").collect()}
    assert ph == {"0AxUk9PVA": "root", "GONE": "missing", "F1x": "missing"}
    roots = {r.id for r in H.root_nodes(nodes, H.hierarchy_edges(fdf, pdf)).collect()}
    assert roots == {"0AxUk9PVA", "GONE", "F1x", "D3"}
    paths = H.build_paths(nodes, H.hierarchy_edges(fdf, pdf))
    labels = {r.path_text: r.label for r in H.path_labels(paths).collect()}
    assert labels["GONE.F4.D2"] == "missing > "            # NULL skipped, '' kept
    assert labels["D3"] is None                             # every name NULL
    assert labels["0AxUk9PVA.F1.F2.F3.D1"] == "root > Team > Ops > Both > Passwords"
    assert not any(k.startswith("C") for k in labels)       # unreachable cycle


def test_subtree_sizes_count_paths_and_k_squared_rows(spark):
    fdf, pdf = _tables(spark, FILES, EDGES)
    nodes = H.hierarchy_nodes(fdf, pdf)
    paths = H.build_paths(nodes, H.hierarchy_edges(fdf, pdf))
    sizes = {r.path_text: r.children_count for r in H.subtree_sizes(paths, nodes).collect()}
    brute = _brute_paths(FILES, EDGES)
    folders = {f[0] for f in FILES if f[2] == FOLDER}
    expected = {".".join(p): sum(1 for q in brute if q[:len(p)] == p) for p in brute if p[-1] in folders}
    assert sizes == expected
    assert sizes["0AxUk9PVA.F1.E1"] == 1                    # empty folder scores 1
    rows = largest_folders(H.subtree_sizes(paths, nodes), fdf, H.path_labels(paths)).collect()
    k = sum(1 for p in brute if p[-1] == "F3")
    assert k == 4 and sum(1 for r in rows if r.id == "F3") == k * k   # k paths -> k x k rows
    assert [r.children_count for r in rows] == sorted((r.children_count for r in rows), reverse=True)
    assert {r.owner for r in rows if r.id in ("F2", "F3")} == {None}


def test_reachable_cycle_stops_before_revisit(spark):
    files = [(i, i, FOLDER, False, None) for i in ("A", "B")]
    edges = [("A", "R0"), ("B", "A"), ("A", "B")]
    fdf, pdf = _tables(spark, files, edges)
    paths = H.build_paths(H.hierarchy_nodes(fdf, pdf), H.hierarchy_edges(fdf, pdf))
    assert sorted(tuple(r.path) for r in paths.collect()) == [("R0",), ("R0", "A"), ("R0", "A", "B")]


def test_max_depth_raises_and_long_chain(spark):
    files = [(f"c{i}", f"c{i}", FOLDER, False, None) for i in range(101)]
    edges = [(f"c{i}", f"c{i - 1}") for i in range(1, 101)]
    fdf, pdf = _tables(spark, files, edges)
    nodes, e = H.hierarchy_nodes(fdf, pdf), H.hierarchy_edges(fdf, pdf)
    with pytest.raises(H.DepthLimitExceeded):
        H.build_paths(nodes, e, max_depth=100)
    assert H.build_paths(nodes, e).count() == 101


def test_cycle_members_against_brute_force(spark):
    rng = random.Random(3)
    edges = {(f"v{rng.randrange(40)}", f"v{rng.randrange(40)}") for _ in range(70)}
    edges |= {("s1", "s1"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")}
    pdf = spark.createDataFrame(sorted(edges), "file_id string, parent_id string")
    got = {r.id: (r.cycle_key, r.cycle_size) for r in cycle_members(pdf).collect()}
    adj = {}
    for c, p in edges:
        adj.setdefault(c, set()).add(p)

    def reach(s):
        seen, stack = set(), [s]
        while stack:
            for n in adj.get(stack.pop(), ()):
                if n not in seen:
                    seen.add(n)
                    stack.append(n)
        return seen
    reaches = {n: reach(n) for n in {x for e in edges for x in e}}
    on_cycle = {n for n, r in reaches.items() if n in r}
    expected = {}
    for n in on_cycle:
        comp = {m for m in on_cycle if m in reaches[n] and n in reaches[m]} | {n}
        expected[n] = (min(comp), len(comp))
    assert got == expected
