"""Strict decoding, safe reruns and the SQL views, on small made-up pages and catalogs."""

import datetime as dt

import pytest

from canopy.operators.crawl import crawl_completeness
from canopy.operators.reports import inheritance_gaps
from canopy.plans.ingest import BadListing, ingest_pages
from canopy.sources.catalog_store import CatalogStore
from canopy.sources.listing import listed_items, listing_errors, resume_listing
from tests.helpers import PAGE_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def pages_of(spark, *bodies):
    return spark.createDataFrame([(2, k, 0, f"u{k}@x.example", None, T0, b) for k, b in enumerate(bodies)], PAGE_SCHEMA)


def test_text_around_a_body_is_bad_json(spark):
    good = '{"files": [{"id": "a"}]}'
    bodies = [good, f" {good}\n", f"{good} x {{", f"{good}, {good}", f"{good}] }}", f"] {good}", "", None, "5", "{"]
    pages = pages_of(spark, *bodies)
    assert {r.user_seq for r in listed_items(pages).collect()} == {0, 1}
    assert {r.user_seq: r.reason for r in listing_errors(pages).collect()} == {
        **dict.fromkeys([2, 3, 4, 5, 6, 7, 9], "bad_json"), 8: "no_files"}


def test_only_a_missing_token_completes_a_listing(spark):
    pages = pages_of(spark, '{"files": []}', '{"files": [], "nextPageToken": 5}', '{"files": [], "nextPageToken": "t"}')
    assert {r.user_seq: r.complete for r in crawl_completeness(pages).collect()} == {0: True, 1: False, 2: False}


def test_planning_resumed_pages_starts_no_job(spark):
    tokens = spark.createDataFrame([(2, "u0@x.example", "t", T0)], "run_seq long, user_email string, page_token string, recorded_at timestamp")
    pages = pages_of(spark, '{"files": []}')
    group = "planning"
    spark.sparkContext.setJobGroup(group, group)
    listed_items(resume_listing(pages, tokens))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)


def test_strict_ingest_writes_nothing(spark, scratch):
    store = CatalogStore(spark, f"{scratch}/strict")
    with pytest.raises(BadListing, match="no_id in run 2, user 1, page 0, item 0"):
        ingest_pages(pages_of(spark, '{"files": [{"id": "a"}]}', '{"files": [{"name": "b"}]}'), store, strict=True)
    assert store.read("files") is None
    ingest_pages(pages_of(spark, '{"files": [{"id": "a"}]}'), store, strict=True)
    assert store.read("files").count() == 1


def test_interrupted_rebuild_is_passed_over(spark, scratch):
    store = CatalogStore(spark, f"{scratch}/derived")
    store.overwrite("paths", spark.range(3))
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/derived/paths/v9")
    assert store.read("paths").count() == 3


def test_inheritance_gaps(spark):
    folder = "application/vnd.google-apps.folder"
    files = spark.createDataFrame([("top", "T", folder), ("in", "I", folder), ("a", "A", "x"), ("b", "B", "x"), ("c", "C", "x")],
                                  "id string, name string, mime_type string")
    grants = spark.createDataFrame([
        ("top", "domain", "X.example", None), ("top", "domain", "x.example", False), ("in", "anyone", None, False), ("in", "anyone", None, True),
        ("a", "domain", "x.example", False), ("b", "anyone", "ignored", False), ("c", "anyone", None, True)],
        "file_id string, perm_type string, domain string, deleted boolean")
    above = spark.createDataFrame([("in", "top"), ("a", "top"), ("a", "in"), ("b", "top"), ("c", "top"), ("c", "in")], "file_id string, above string")
    assert sorted((r.id, r.folder_id, r.perm_type, r.domain or "") for r in inheritance_gaps(files, grants, above).collect()) == [
        ("a", "in", "anyone", ""), ("c", "in", "anyone", ""), ("c", "top", "domain", "x.example")]
