"""First copy wins, child rows accumulate, numbering, merges and replays."""

from __future__ import annotations

from canopy.operators import normalize as N
from canopy.operators.numbering import dense_sequence
from canopy.plans.ingest import ingest_pages
from canopy.sources import listing as L
from canopy.sources.catalog_store import CatalogStore

from .helpers import grant, item, page, pages_df


def _fixture_pages(spark):
    ann0 = [
        item("F1", "Team", "folder", ["0AxUk9PVA"], ["ann"], [grant("p1", "user", "owner", "ann")]),
        item("D1", "Passwords", "file", ["F1"], ["ann"],
             [grant("p1", "user", "owner", "ann"), grant("p3", "anyone", "reader")]),
    ]
    bob0 = [
        item("D1", "Renamed", "file", ["F2"], ["ann"],
             [grant("p3", "anyone", "writer"), grant("p6", "user", "writer", "bob")]),
        item("D4", None, "file", ["F1"], [], [grant("p2", "user", "owner", "bob")]),
    ]
    return pages_df(spark, [page(1, 1, 0, "bob", bob0, minutes=1), page(1, 0, 0, "ann", ann0)])


def test_first_wins_and_children_accumulate(spark):
    items = L.decode_items(_fixture_pages(spark))
    files = {r.id: r for r in N.extract_files(items).collect()}
    assert files["D1"].name == "Passwords"
    assert files["D4"].name is None
    grants = {(r.file_id, r.id): r.role for r in N.extract_permissions(items).collect()}
    assert grants[("D1", "p3")] == "reader"
    assert ("D1", "p6") in grants
    edges = {(r.file_id, r.parent_id) for r in N.extract_parents(items).collect()}
    assert {("D1", "F1"), ("D1", "F2")} <= edges
    views = {(r.id, r.user_email) for r in N.extract_user_files(items).collect()}
    assert views == {("F1", "ann"), ("D1", "ann"), ("D1", "bob"), ("D4", "bob")}


def test_dense_sequence_is_gap_free_in_order(spark):
    df = spark.range(0, 5000).selectExpr("cast(id * 7 % 5000 as bigint) as k", "id")
    out = dense_sequence(df, ["k"], name="n", start=10, num_partitions=7).collect()
    assert sorted((r.k, r.n) for r in out) == [(k, k + 10) for k in range(5000)]


def test_ingest_twice_equals_once_and_numbers_continue(spark, scratch):
    store = CatalogStore(spark, scratch)
    pages = _fixture_pages(spark)
    first = ingest_pages(pages, store)
    assert sorted((r.id, r.db_id) for r in first.files.collect()) == [("D1", 2), ("D4", 3), ("F1", 1)]
    counts = {n: store.read(n).count() for n in ("files", "user_files", "permissions", "parents")}
    again = ingest_pages(pages, store)
    assert again.files.count() == 0
    assert {n: store.read(n).count() for n in counts} == counts
    more = pages_df(spark, [page(2, 0, 0, "ann", [item("N1", "new", parents=["F1"])])])
    added = ingest_pages(more, store)
    assert [(r.id, r.db_id) for r in added.files.collect()] == [("N1", 4)]


def test_split_batches_equal_one_batch(spark, scratch):
    pages = _fixture_pages(spark)
    whole = CatalogStore(spark, scratch + "/whole")
    ingest_pages(pages, whole)
    split = CatalogStore(spark, scratch + "/split")
    for user in ("ann", "bob"):
        ingest_pages(pages.filter(f"user_email = '{user}'"), split)
    for name in ("permissions", "parents", "user_files"):
        assert sorted(map(tuple, whole.read(name).collect())) == sorted(map(tuple, split.read(name).collect()))
    keep = ["id", "name", "db_id"]
    assert sorted(map(tuple, whole.read("files").select(*keep).collect())) == \
        sorted(map(tuple, split.read("files").select(*keep).collect()))
