"""Builders for small listing pages and comparison helpers."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from canopy.schemas import FOLDER_MIME

PAGE_SCHEMA = ("run_seq bigint, user_seq int, page_seq bigint, user_email string, "
               "page_token string, fetched_at timestamp, body string")
T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def item(id_, name=None, kind="file", parents=None, owners=None, grants=None, **extra):
    """One listed item as a dict; ``kind`` 'folder' sets the folder mime type."""
    d = {"id": id_}
    if name is not None:
        d["name"] = name
    d["mimeType"] = FOLDER_MIME if kind == "folder" else "text/plain"
    if parents is not None:
        d["parents"] = parents
    if owners is not None:
        d["owners"] = [{"emailAddress": o} for o in owners]
    if grants is not None:
        d["permissions"] = grants
    d["webViewLink"] = f"https://example.com/{id_}"
    d.update(extra)
    return d


def grant(id_, type_, role, email=None, **extra):
    g = {"id": id_, "type": type_, "role": role}
    if email is not None:
        g["emailAddress"] = email
    g.update(extra)
    return g


def page(run, user_seq, page_seq, user, files=None, token=None, next_token=None, minutes=0,
         body=None):
    """One stored page row; ``body`` overrides the JSON built from ``files``."""
    if body is None:
        doc = {"files": files or []}
        if next_token is not None:
            doc["nextPageToken"] = next_token
        body = json.dumps(doc)
    return (run, user_seq, page_seq, user, token, T0 + dt.timedelta(minutes=minutes), body)


def pages_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def as_multiset(rows, columns=None):
    """Order-insensitive view of rows (Row objects or tuples)."""
    out = Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        if columns is not None:
            key = tuple(_norm(d[c]) for c in columns)
        else:
            key = tuple(_norm(v) for v in (d.values() if isinstance(d, dict) else d))
        out[key] += 1
    return out


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v
