"""Values of the page and catalog reports, worked out by hand for one small made-up crawl and catalog."""

import pytest

from canopy.operators.hierarchy import unreachable_nodes
from canopy.plans import crawl, stored
from canopy.schemas import FOLDER_MIME
from tests.helpers import grant, item, page, pages_df


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Addresses, names and grants are made up for the test."""
    folder = str(tmp_path_factory.mktemp("catalog"))
    reader, writer = grant("g", "user", "reader", "bob"), grant("g", "user", "writer", "bob")
    owner = grant("o", "user", "owner", "ann")
    first = page(2, 0, 0, "ann", [item("a", "A", owners=["ann"], grants=[reader, owner]), item("b", "B")], next_token="t1")
    pages = [
        first, first,
        page(2, 0, 0, "ann", [item("z", "late")], minutes=9),
        page(2, 0, 1, "ann", [item("c", "C", "folder")], token="other", minutes=1),
        page(2, 1, 3, "bob", [item("a", "A", sharedWithMeTime="2026-01-01T00:00:00Z")], token="t3"),
        page(2, 1, 4, "bob", body="{"),
        page(2, 2, 0, "cid", [item("k", "Door keys", parents=["c"], grants=[grant("w", "anyone", "reader")])], token="t9"),
        page(3, 0, 0, "ann", [item("a", "A2", owners=["ann"], grants=[writer])]),
    ]
    tables = {
        "listing_pages": pages_df(spark, pages),
        "drive_files": spark.createDataFrame(
            [("b", "Budget", "text/plain"), ("top", "Top", FOLDER_MIME), ("in", "Inner", FOLDER_MIME), ("p", "RÉSUMÉ", "x"), ("p", "copy", "x"),
             ("q", "My RÉSUMÉ", "x")],
            "id string, name string, mime_type string").selectExpr(
                "*", "false AS trashed", "'[]' AS owners", "'' AS web_view_link", "'' AS created_time", "'' AS modified_time"),
        "file_grants": spark.createDataFrame(
            [("a", "o", "user", None, "owner", False), ("top", "1", "domain", "X.example", "reader", None), ("top", "2", "anyone", None, "reader", True),
             ("in", "3", "anyone", None, "reader", False), ("q", "4", "domain", "x.example", "reader", False), ("b", "5", "everyone", None, "r" * 14, False)],
            "file_id string, id string, perm_type string, domain string, role string, deleted boolean").selectExpr("*", "'ann' AS email_address"),
        "file_parents": spark.createDataFrame([("in", "top"), ("b", "in"), ("q", "top"), ("q", "top")], "file_id string, parent_id string"),
        "user_file_views": spark.createDataFrame([("b", None), ("gone", "ann")], "id string, user_email string"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_changes_between_copies(spark, base):
    assert rows(crawl.renamed_files(spark, base), "id", "kept_name", "later_name", "first_seen_ord_user", "run_seq") == [("a", "A", "A2", "ann", 3)]
    assert rows(crawl.grant_role_changes(spark, base), "id", "file_id", "first_role", "later_role") == [("g", "a", "reader", "writer")]
    assert rows(crawl.multi_listed_files(spark, base), "id", "listers", "runs", "copies") == [("a", 2, 2, 3)]


def test_listed_files_by_user(spark, base):
    assert rows(crawl.listing_user_summary(spark, base), "user_email", "files_seen", "owned", "shared_with_me", "folders") == [
        ("ann", 3, 1, 0, 1), ("bob", 1, 0, 1, 0), ("cid", 1, 0, 0, 0)]
    assert rows(crawl.approx_distinct_files_per_user(spark, base), "user_email", "approx_files") == [("ann", 3), ("bob", 1), ("cid", 1)]
    assert rows(crawl.owner_counts_from_pages(spark, base), "email_address", "count") == [("ann", 1)]
    assert rows(crawl.listed_items_filtered(spark, base), "id", "name") == [("a", "A"), ("b", "B"), ("k", "Door keys")]


def test_new_against_stored(spark, base):
    assert rows(crawl.new_files_against_stored(spark, base), "id", "first_listed_by") == [("a", "ann"), ("c", "ann"), ("k", "cid")]
    assert rows(crawl.new_grants_since_stored(spark, base), "id", "file_id", "role") == [("g", "a", "reader"), ("w", "k", "reader")]


def test_exposure(spark, base):
    assert rows(crawl.exposure_audit_from_pages(spark, base), "id", "perm_type", "label") == [("k", "anyone", "C > Door keys")]
    assert rows(stored.exposed_files_custom_keywords(spark, base), "id", "perm_type", "domain", "label") == [
        ("q", "domain", "x.example", "Top > My RÉSUMÉ")]
    assert rows(stored.inherited_public_exposure(spark, base), "id", "folder_id", "widest") == [
        ("b", "in", "anyone"), ("b", "top", "domain"), ("in", "top", "domain"), ("q", "top", "domain")]


def test_paths_and_estimates(spark, base):
    deep = stored.path_segments(spark, base).where("path_text LIKE '%b'")
    assert rows(deep, "pos", "node_id", "name") == [(1, "top", "Top"), (2, "in", "Inner"), (3, "b", "Budget")]
    assert rows(stored.approx_top_parent_fanout(spark, base), "parent_id", "approx_children") == [("in", 1), ("top", 2)]
    assert rows(stored.approx_grants_per_domain(spark, base), "domain", "approx_files") == [("x.example", 2)]
    assert rows(stored.approx_children_count_percentiles(spark, base).where("p IN (0.5, 1)"), "p", "value") == [(0.5, 2), (1.0, 4)]
    assert stored.sampled_path_audit(spark, base, fraction=1.0).count() == 5


def test_reachability_does_not_follow_every_path(spark):
    """A chain of 30 diamonds has 2^30 paths; beside it lies a cycle that no root reaches."""
    links = [("x", "y"), ("y", "x"), ("under", "x")]
    for k in range(30):
        links += [(f"l{k}", f"n{k}"), (f"r{k}", f"n{k}"), (f"n{k + 1}", f"l{k}"), (f"n{k + 1}", f"r{k}")]
    parents = spark.createDataFrame(links, "file_id string, parent_id string").coalesce(1)
    files = parents.selectExpr("file_id AS id", "file_id AS name", "'' AS mime_type").distinct()
    assert rows(unreachable_nodes(files, parents), "id", "parents") == [("under", 1), ("x", 1), ("y", 1)]


def test_only_needed_columns_are_kept_for_the_first_copy(spark, base):
    plan = crawl.listed_items_filtered(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "md5_checksum" not in plan
    plan = crawl.owner_counts_from_pages(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "display_name" not in plan
