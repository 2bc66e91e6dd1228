"""Streaming jobs equal batch ingest, and restarts or replays add nothing."""

from __future__ import annotations

import os
from canopy.sources import listing as L

from .helpers import grant, item, page, pages_df


def _write_batches(spark, folder, batches):
    """One Parquet file per batch, directly in ``folder``, in arrival order."""
    import glob
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        tmp = os.path.join(os.path.dirname(folder), f"_stage{i}")
        pages_df(spark, rows).coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(os.path.join(tmp, "part-*.parquet"))
        target = os.path.join(folder, f"batch{i}.parquet")
        os.rename(part, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _batches():
    a0 = [item("F1", "Team", "folder", ["0AxUk9PVA"], ["ann"], [grant("p1", "user", "owner", "ann")]),
          item("D1", "secret plan", "file", ["F1"], ["ann"], [grant("p3", "anyone", "reader")])]
    a1 = [item("D1", "renamed", "file", ["F2"], ["ann"], [grant("p3", "anyone", "writer"),
                                                            grant("p4", "domain", "reader", domain="x.org")])]
    b0 = [item("D4", "login notes", "file", ["F1"], ["bob"], [grant("p5", "anyone", "reader")])]
    return [
        [page(1, 0, 0, "ann", body='{"error": {"code": 500}}', minutes=0)],
        [page(1, 0, 0, "ann", a0, minutes=1), page(1, 0, 1, "ann", a1, token="t1", minutes=2)],
        [page(1, 0, 0, "ann", [item("LATE")], minutes=3),           # refetch of a used key
         page(1, 1, 0, "bob", b0, minutes=4), page(1, 1, 0, "bob", b0, minutes=4)],
    ]


def test_quarantine_arrival_order_rule(spark):
    rows = [page(1, 0, 0, "ann", body="oops", minutes=0), page(1, 0, 0, "ann", [item("a")], minutes=1),
            page(1, 0, 0, "ann", body="late oops", minutes=2)]
    pages = pages_df(spark, rows)
    assert L.bad_rows(L.decode_pages(pages, arrival_order=True)).count() == 1
    assert L.bad_rows(L.decode_pages(pages)).count() == 2
