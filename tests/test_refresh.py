"""Refreshing, strict ingest, account coverage and comparing crawls, on made-up pages."""

from __future__ import annotations

import pytest

from canopy.operators import hierarchy as H
from canopy.operators.crawl import account_coverage, grant_status, listing_stops
from canopy.plans.ingest import BadListing, ingest_pages, ingest_until_bad, refresh_from_pages
from canopy.schemas import FOLDER_MIME
from canopy.sources import listing as L
from canopy.sources.catalog_store import BASE_TABLES, CatalogStore

from .helpers import grant, item, page, pages_df


def _stored(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in BASE_TABLES}


def test_masked_fields_are_not_checked(spark):
    files = [{"id": "a", "trashed": "yes"}, {"id": "b", "permissions": None, "name": "B"}, {"id": "c", "parents": [1]}, {"id": 4}]
    pages = pages_df(spark, [page(1, 0, 0, "ann", files)])
    found = L.decode_items(pages, fields=["id", "name", "parents"]).collect()
    assert [(r.item_pos, r.id, r.name, r.trashed, r.permissions) for r in found] == [(0, "a", None, None, None), (1, "b", "B", None, None)]


def test_refresh_takes_the_latest_listing_and_keeps_the_rest(spark, scratch):
    store = CatalogStore(spark, scratch)
    ingest_pages(pages_df(spark, [page(1, 0, 0, "ann", [
        item("a", "old", parents=["p"], grants=[grant("g", "user", "owner", "ann"), grant("h", "anyone", "reader")], description="note"),
        item("b", "stays")])]), store)
    numbers = {r.id: r.db_id for r in store.read("files").collect()}
    later = pages_df(spark, [
        page(2, 0, 0, "ann", [item("a", "newer"), item("c", "added")]),
        page(2, 1, 0, "bob", [item("a", "newest", parents=["q"], grants=[grant("g", "user", "reader", "ann")])]),
        page(2, 1, 1, "bob", [{"name": "has no id"}])])
    changes = refresh_from_pages(later, store)
    assert {(r.id, r.change) for r in changes.collect()} == {("a", "refreshed"), ("b", "kept"), ("c", "added")}
    files = {r.id: r for r in store.read("files").collect()}
    assert [files[i]["name"] for i in "abc"] == ["newest", "stays", "added"] and files["a"].description is None
    assert {i: files[i].db_id for i in "ab"} == numbers and files["c"].db_id not in numbers.values()
    assert {(r.id, r.role) for r in store.read("permissions").collect()} == {("g", "reader"), ("h", "reader")}
    assert {r.parent_id for r in store.read("parents").collect()} == {"p", "q"}
    assert [r.reason for r in store.read("quarantine").collect()] == ["no_id"]
    before = _stored(store)
    again = refresh_from_pages(later, store)
    assert {r.change for r in again.collect()} == {"refreshed", "kept"}
    assert _stored(store) == before


def test_interrupted_refresh_leaves_the_old_catalog(spark, scratch):
    store = CatalogStore(spark, scratch)
    ingest_pages(pages_df(spark, [page(1, 0, 0, "ann", [item("a", "old", parents=["p"])])]), store)
    before = _stored(store)
    tables = {name: store.read(name) for name in BASE_TABLES}
    broken = spark.range(1).selectExpr("raise_error('made-up failure') AS id")
    with pytest.raises(Exception, match="made-up failure"):
        store.replace({**tables, "files": tables["files"].limit(0), "parents": broken})
    assert _stored(store) == before
    store.replace({"parents": tables["parents"].limit(0)})
    assert _stored(store) == {**before, "parents": []}


def test_revoked_grants_leave_the_store(spark):
    pages = pages_df(spark, [
        page(1, 0, 0, "ann", [item("a", grants=[grant("1", "anyone", "reader"), grant("2", "user", "reader", "x")]), item("b", grants=[])]),
        page(2, 0, 0, "ann", [item("a", grants=[grant("2", "user", "writer", "x")]), item("b"), item("c")]), page(3, 0, 0, "ann", [item("a")])])
    stored = spark.createDataFrame([(f, g, "user", None, None, "reader") for f, g in ["a1", "a1", "a2", "b1", "c1", "d1"]],
                                   "file_id string, id string, perm_type string, email_address string, domain string, role string")
    found = [(r.file_id + r.id, r.status, r.checked_in) for r in grant_status(L.decode_items(pages), stored).collect()]
    assert sorted(found) == [("a1", "revoked", 2), ("a2", "confirmed", 2), ("b1", "revoked", 1), ("c1", "unchecked", None), ("d1", "unchecked", None)]


def test_listings_stop_at_their_first_bad_page(spark, scratch):
    pages = pages_df(spark, [
        page(1, 0, 0, "ann", [item("a"), item("b")]),
        page(1, 0, 1, "ann", body='{"error": {}}', token="t1"), page(1, 0, 1, "ann", [item("c")], token="t1", minutes=5),
        page(1, 0, 2, "ann", [item("d"), {"id": 5}, {"name": "x"}], token="t2"), page(1, 0, 3, "ann", [item("e")], token="t3"),
        page(1, 1, 0, "bob", body='{"error": {}}'), page(1, 1, 0, "bob", body="cut of", minutes=1), page(1, 1, 1, "bob", [item("f")]),
        page(1, 2, 0, "cyd", []), page(1, 2, 1, "cyd", body='{"files": [{"id": "g"}], "nextPageToken": 7}', token="t9"),
        page(2, 0, 0, "ann", [item("h")])])
    expected = {(1, 0, 2, 3, 2, "t2", "bad_id"), (1, 1, 0, 0, 0, None, "error_page"), (1, 2, 1, 0, 1, "t9", "bad_token"),
                (2, 0, 1, 1, None, None, None)}
    assert {tuple(r) for r in listing_stops(pages).collect()} == expected
    store = CatalogStore(spark, scratch)
    with pytest.raises(BadListing, match="bad_id in run 1, user 0, page 2"):
        ingest_until_bad(pages, store, fail=True)
    assert not store.has("files")
    assert {tuple(r) for r in ingest_until_bad(pages, store).collect()} == expected
    assert {r.id for r in store.read("files").collect()} == {"a", "b", "c", "h"}


def test_accounts_met_but_not_listed(spark):
    pages = pages_df(spark, [
        page(1, 0, 0, "Ann@X.org", [item("a", owners=["ann@x.org"]), item("b", owners=["BOB@y.org", "ann@x.org"], grants=[
            grant("1", "user", "owner", "Bob@y.org"), grant("2", "user", "reader", "nobody"), grant("3", "group", "reader", "team@x.org")])]),
        page(1, 1, 0, "cyd@x.org", body="cut of"), page(1, 2, 0, "dee@x.org", []), page(2, 0, 0, "eve@x.org", [item("c", owners=["ann@x.org"])])])
    found = account_coverage(pages, L.decode_pages(pages, mark_pages=True))
    assert {tuple(r) for r in found.collect()} == {
        ("ann@x.org", "x.org", True, 2, 1, 0), ("bob@y.org", "y.org", False, 1, 1, 1), ("nobody", None, False, 0, 0, 1),
        ("cyd@x.org", "x.org", False, 0, 0, 0), ("dee@x.org", "x.org", True, 0, 0, 0), ("eve@x.org", "x.org", True, 0, 0, 0)}


def _hierarchy(spark, files, links):
    files = spark.createDataFrame([(i, n, FOLDER_MIME if i.isupper() else "x", False) for i, n in files],
                                  "id string, name string, mime_type string, trashed boolean")
    links = spark.createDataFrame(links, "file_id string, parent_id string")
    return files, H.hierarchy_nodes(files, links), H.hierarchy_edges(files, links)


def test_growth_after_a_move_a_rename_and_a_deletion(spark):
    old = _hierarchy(spark, [("A", "a"), ("B", "b"), ("C", "c"), ("x", "x"), ("y", "y")], [("C", "A"), ("x", "C"), ("y", "B")])
    new = _hierarchy(spark, [("A", "renamed"), ("B", "b"), ("C", "c"), ("x", "x")], [("C", "B"), ("x", "C")])
    found = H.folder_growth(H.build_paths(*old[1:], names=False), H.build_paths(*new[1:], names=False), old[0], new[0])
    assert {tuple(r) for r in found.collect()} == {("A", "renamed", 3, 1, 0, 2), ("B", "b", 2, 3, 2, 1), ("C", "c", 2, 2, 2, 2)}


def test_tree_with_one_home_each(spark):
    links = [("B", "A"), ("C", "B"), ("x", "C"), ("x", "B"), ("x", "Z"), ("y", "x"), ("L", "M"), ("M", "L"), ("y", "L")]
    _, nodes, edges = _hierarchy(spark, [(i, i.lower()) for i in "ABCxyLM"], links)
    found = {r.id: tuple(r)[1:] for r in H.single_home_tree(nodes, edges).collect()}
    assert found == {
        "A": (None, 1, "a", 2, []), "B": ("A", 2, "a > b", 1, []), "C": ("B", 3, "a > b > c", 0, []), "Z": (None, 1, "missing", 2, []),
        "x": ("Z", 2, "missing > x", 1, ["B", "C"]), "y": ("x", 3, "missing > x > y", 0, ["L"])}


def test_long_chain_and_diamonds_keep_every_path(spark):
    links = [(f"n{k + 1:02}", f"n{k:02}") for k in range(13)] + [("n05", "n03"), ("n12", "n09")]
    _, nodes, edges = _hierarchy(spark, [(f"n{k:02}", "n") for k in range(14)], links)
    paths = H.build_paths(nodes, edges).collect()
    assert sorted(r.depth for r in paths if r.file_id == "n13") == [11, 12, 13, 14]
    assert all(len(set(r.path)) == r.depth == len(r.names) for r in paths)
    with pytest.raises(H.DepthLimitExceeded):
        H.build_paths(nodes, edges, max_depth=13)
