"""Decoding pages: page choice, strict item checks and the quarantine report."""

from __future__ import annotations

import json

from canopy.sources import listing as L

from .helpers import grant, item, page, pages_df


def _ids(df):
    return sorted((r.page_seq, r.item_pos, r.id) for r in df.collect())


def test_earliest_usable_row_per_key_and_replays_once(spark):
    rows = [
        page(1, 0, 0, "ann", body='{"error": {"code": 500}}', minutes=0),
        page(1, 0, 0, "ann", [item("a"), item("b")], minutes=5),
        page(1, 0, 0, "ann", [item("a"), item("b")], minutes=5),   # exact replay
        page(1, 0, 0, "ann", [item("z")], minutes=9),               # later refetch: ignored
        page(1, 0, 1, "ann", body='{"files": [', minutes=1),        # truncated JSON
    ]
    items = L.listed_items(pages_df(spark, rows))
    assert _ids(items) == [(0, 0, "a"), (0, 1, "b")]


def test_empty_first_page_hides_later_refetch(spark):
    rows = [page(1, 0, 0, "ann", [], minutes=0), page(1, 0, 0, "ann", [item("a")], minutes=3)]
    assert L.listed_items(pages_df(spark, rows)).count() == 0


def test_item_checks_and_reasons(spark):
    # Made-up malformed items for the test.
    files = [
        {"name": "no id"},
        {"id": 7, "name": "numeric id"},
        {"id": "t", "trashed": "yes"},
        {"id": "p", "permissions": None},
        {"id": "q", "permissions": [{"type": "anyone"}]},
        {"id": "r", "parents": [1]},
        {"id": "ok1", "parents": "x", "size": "12"},
        {"id": "ok2", "parents": None, "permissions": [{"id": "g", "type": "everyone", "role": "reader"}]},
        {"id": "ok2", "name": "repeat in page"},
    ]
    pages = pages_df(spark, [page(1, 0, 0, "ann", files)])
    items = L.listed_items(pages).collect()
    assert sorted((r.item_pos, r.id, r.n_parents, r.n_permissions) for r in items) == [
        (6, "ok1", 0, 0), (7, "ok2", 0, 1), (8, "ok2", 0, 0)]
    errors = sorted((r.item_pos, r.reason) for r in L.listing_errors(pages).collect())
    assert errors == [(0, "no_id"), (1, "bad_id"), (2, "bad_type"), (3, "bad_permissions"),
                      (4, "bad_permissions"), (5, "bad_parent")]


def test_page_reasons(spark):
    rows = [
        page(1, 0, 0, "ann", body='{"error": {"code": 403}}'),
        page(1, 0, 1, "ann", body="not json"),
        page(1, 0, 2, "ann", body='{"kind": "x"}'),
        page(1, 0, 3, "ann", body=json.dumps({"files": [{"id": "a"}], "nextPageToken": 5})),
        page(1, 0, 3, "ann", body=json.dumps({"files": [{"id": "a"}], "nextPageToken": 5})),
    ]
    pages = pages_df(spark, rows)
    got = sorted((r.page_seq, r.item_pos, r.reason) for r in L.listing_errors(pages).collect())
    assert got == [(0, None, "error_page"), (1, None, "bad_json"), (2, None, "no_files"),
                   (3, None, "bad_token")]
    # A bad token is reported, but the page's items still count.
    assert _ids(L.listed_items(pages)) == [(3, 0, "a")]


def test_names_kept_byte_for_byte(spark):
    odd_names = ["  Lead space", "tab\tname", "ＦＵＬＬ", "emoji 🎉", "", "x" * 10000]
    files = [item(f"n{i}", name=n) for i, n in enumerate(odd_names)]
    got = {r.id: r.name for r in L.listed_items(pages_df(spark, [page(1, 0, 0, "ann", files)])).collect()}
    assert [got[f"n{i}"] for i in range(len(odd_names))] == odd_names


def test_select_fields_nulls_others_and_drops_grants(spark):
    files = [item("a", name="A", parents=["P"], grants=[grant("g", "anyone", "reader")])]
    items = L.decode_items(pages_df(spark, [page(1, 0, 0, "ann", files)]))
    kept = L.with_item_counts(L.select_fields(items, ["name", "parents"])).first()
    assert (kept.id, kept.name, kept.mime_type, kept.parents, kept.n_permissions) == ("a", "A", None, ["P"], 0)


def test_resume_listing(spark):
    rows = [
        page(1, 0, 0, "ann", [item("a")], next_token="t1"),
        page(1, 0, 1, "ann", [item("b")], token="t1", next_token="t2"),
        page(1, 0, 2, "ann", [item("c")], token="t2"),
        page(1, 1, 0, "bob", [item("d")]),
        page(1, 2, 0, "cid", [item("e")]),
    ]
    tokens = spark.createDataFrame(
        [(1, "ann", "t0", T(0)), (1, "ann", "t1", T(5)), (1, "cid", "nope", T(1))],
        "run_seq bigint, user_email string, page_token string, recorded_at timestamp")
    kept = L.resume_listing(pages_df(spark, rows), tokens)
    assert sorted((r.user_email, r.page_seq) for r in kept.collect()) == [
        ("ann", 1), ("ann", 2), ("bob", 0)]
    unmatched = L.unmatched_resume_tokens(pages_df(spark, rows), tokens).collect()
    assert [(r.user_email, r.page_token) for r in unmatched] == [("cid", "nope")]


def T(minutes):
    import datetime as dt
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)
