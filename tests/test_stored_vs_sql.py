"""Stored-catalog jobs compared with their expected-result SQL, run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from canopy.plans import stored, stored_sql

from .helpers import as_multiset

TABLES = ["drive_files", "file_grants", "file_parents", "user_file_views"]

CASES = {
    "file_paths": (stored.file_paths, stored_sql.FILE_PATHS_SQL),
    "path_labels": (stored.path_labels, stored_sql.PATH_LABELS_SQL),
    "ancestor_pairs": (stored.ancestor_pairs, stored_sql.ANCESTOR_PAIRS_SQL),
    "descendants_of_drive_root": (stored.descendants_of_drive_root, stored_sql.DESCENDANTS_OF_DRIVE_ROOT_SQL),
    "subtree_sizes": (stored.subtree_sizes, stored_sql.SUBTREE_SIZES_SQL),
    "largest_folders": (stored.largest_folders, stored_sql.LARGEST_FOLDERS_SQL),
    "node_depths": (stored.node_depths, stored_sql.NODE_DEPTHS_SQL),
    "unreachable_nodes": (stored.unreachable_nodes, stored_sql.UNREACHABLE_NODES_SQL),
    "exposed_sensitive_files": (stored.exposed_sensitive_files, stored_sql.EXPOSED_SENSITIVE_FILES_SQL),
    "label_name_search": (stored.label_name_search, stored_sql.LABEL_NAME_SEARCH_SQL),
    "dangling_parents": (stored.dangling_parents, stored_sql.DANGLING_PARENTS_SQL),
    "hierarchy_nodes": (stored.hierarchy_nodes, stored_sql.HIERARCHY_NODES_SQL),
    "root_nodes": (stored.root_nodes, stored_sql.ROOT_NODES_SQL),
    "owner_file_counts": (stored.owner_file_counts, stored_sql.OWNER_FILE_COUNTS_SQL),
    "grant_type_summary": (stored.grant_type_summary, stored_sql.GRANT_TYPE_SUMMARY_SQL),
    "multi_parent_files": (stored.multi_parent_files, stored_sql.MULTI_PARENT_FILES_SQL),
    "orphan_grants": (stored.orphan_grants, stored_sql.ORPHAN_GRANTS_SQL),
    "files_without_owner": (stored.files_without_owner, stored_sql.FILES_WITHOUT_OWNER_SQL),
    "user_access_summary": (stored.user_access_summary, stored_sql.USER_ACCESS_SUMMARY_SQL),
    "shared_drive_inventory": (stored.shared_drive_inventory, stored_sql.SHARED_DRIVE_INVENTORY_SQL),
    "trashed_but_shared_files": (stored.trashed_but_shared_files, stored_sql.TRASHED_BUT_SHARED_FILES_SQL),
    "stale_public_files": (stored.stale_public_files, stored_sql.STALE_PUBLIC_FILES_SQL),
    "external_domain_shares": (stored.external_domain_shares, stored_sql.EXTERNAL_DOMAIN_SHARES_SQL),
    "effective_access": (stored.effective_access, stored_sql.EFFECTIVE_ACCESS_SQL),
    "owner_departure_impact": (stored.owner_departure_impact, stored_sql.OWNER_DEPARTURE_IMPACT_SQL),
}


def _duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    job, sql = CASES[name]
    df = job(spark, base)
    cols, expected = _duck(base, sql)
    assert df.columns == cols
    got = df.collect()
    assert as_multiset(got) == as_multiset(expected)
    if name == "largest_folders":
        assert [tuple(r) for r in got] == [tuple(r) for r in expected]
