"""Physical plans stay JVM-side and avoid pair-wise joins."""

from __future__ import annotations

import os

import pytest

from canopy.operators import hierarchy as H
from canopy.plans import crawl, stored

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    stored.subtree_sizes, stored.largest_folders, stored.exposed_sensitive_files,
    stored.inherited_public_exposure, stored.distinct_files_under_folder, stored.ancestor_pairs,
    crawl.listed_items, crawl.catalog_files, crawl.catalog_permissions, crawl.listing_errors,
    crawl.crawl_completeness,
])
def test_no_python_or_nested_loop_operators(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan of {job.__name__}"


def test_scan_prunes_columns(spark, data_dir):
    df = stored.owner_file_counts(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:string,id:string,email_address:string,role:string" in plan \
        or "role" in plan and "display_name" not in plan


def test_parent_links_are_dealt_by_file_only(spark):
    files = spark.createDataFrame([("a",), ("b",)], "id string")
    parents = spark.createDataFrame([("a", "b"), ("a", "b"), ("x", "b")], "file_id string, parent_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        edges = H.hierarchy_edges(files, parents)
        assert _plan(edges).count("Exchange hashpartitioning") == 2
        assert [tuple(r) for r in edges.collect()] == [("a", "b")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
