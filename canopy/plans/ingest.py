"""Ingest listing pages into a stored catalog, first copy winning.

``ingest_pages`` is the whole batch job: decode once, derive the four
tables and the quarantine report, and append to the store only keys it
does not hold yet.  Files are appended before their child rows, and every
append is an anti-join against the store, so a crashed run can simply be
run again and replaying the same pages appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators import normalize as N
from canopy.operators.crawl import LISTING_KEY, listing_stops
from canopy.operators.numbering import dense_sequence
from canopy.schemas import (
    FILES_COLUMNS,
    ORD_COLS,
    PAGE_KEY,
    PARENTS_COLUMNS,
    PARENTS_KEY,
    PERMISSIONS_COLUMNS,
    PERMISSIONS_KEY,
    USER_FILES_COLUMNS,
    USER_FILES_KEY,
)
from canopy.session import checkpoint_dir, materialize
from canopy.sources import listing as L
from canopy.sources.catalog_store import CatalogStore

QUARANTINE_COLUMNS = PAGE_KEY + ["fetched_at", "item_pos", "reason"]


@dataclass
class IngestResult:
    """What one ingest appended: the new files rows, with ``db_id``, as written."""

    files: DataFrame


def _append_new(store: CatalogStore, name: str, incoming: DataFrame, keys: list[str],
                columns: list[str]) -> DataFrame:
    stored = store.read(name)
    new = incoming if stored is None else N.insert_if_absent(stored, incoming, keys)
    # The stored side was listed when ``stored`` was read, so appending to the
    # same folder in this job cannot feed back into the anti-join.
    store.append(name, new.select(*columns))


def new_file_numbers(items: DataFrame, store: CatalogStore) -> DataFrame:
    """(id, db_id) for every listed file that the store lacks: unused numbers that rise in ingest order."""
    keys = N.first_wins(items, ["id"], N.ord_struct(), ["id", *ORD_COLS])
    stored = store.read("files")
    new = keys if stored is None else N.insert_if_absent(stored, keys, ["id"])
    return dense_sequence(new, ORD_COLS, name="db_id", start=store.max_db_id() + 1).select("id", "db_id")


class BadListing(ValueError):
    """Raised by a strict ingest that meets a page or item it can't decode."""


def ingest_pages(pages: DataFrame, store: CatalogStore, arrival_order: bool = False,
                 strict: bool = False) -> IngestResult:
    """Append the catalog rows that ``pages`` add to ``store``.

    ``arrival_order`` selects the quarantine rule of ``decode_pages``.  With
    ``strict``, any row for the quarantine raises ``BadListing`` with the first
    reasons before anything is written.
    """
    checkpoint_dir(pages.sparkSession)
    decoded = materialize(L.decode_pages(pages, arrival_order), "ingest-items")
    items = decoded.filter(F.col("reason").isNull())
    bad = L.bad_rows(decoded)
    if strict and (first := bad.orderBy(*PAGE_KEY, "fetched_at", "item_pos").take(5)):
        raise BadListing("; ".join(
            f"{r.reason} in run {r.run_seq}, user {r.user_seq}, page {r.page_seq}, item {r.item_pos}" for r in first))

    new_files = N.extract_files(items).join(new_file_numbers(items, store), "id").select(*FILES_COLUMNS, "db_id")
    store.append("files", new_files)

    _append_new(store, "user_files", N.extract_user_files(items), USER_FILES_KEY, USER_FILES_COLUMNS)
    _append_new(store, "permissions", N.extract_permissions(items), PERMISSIONS_KEY, PERMISSIONS_COLUMNS)
    _append_new(store, "parents", N.extract_parents(items), PARENTS_KEY, PARENTS_COLUMNS)

    store.append("quarantine", _new_in_quarantine(bad, store))
    return IngestResult(new_files)


def _new_in_quarantine(bad: DataFrame, store: CatalogStore) -> DataFrame:
    bad = bad.withColumn("_pos_key", F.coalesce("item_pos", F.lit(-1)))
    q_keys = PAGE_KEY + ["fetched_at", "_pos_key"]
    stored = store.read("quarantine")
    if stored is not None:
        bad = bad.join(stored.withColumn("_pos_key", F.coalesce("item_pos", F.lit(-1))).select(*q_keys), q_keys, "left_anti")
    return bad.select(*QUARANTINE_COLUMNS)


def refresh_from_pages(pages: DataFrame, store: CatalogStore) -> DataFrame:
    """Replace the store's rows by the latest listing of each file, grant and view that ``pages`` hold.

    What the pages don't list stays as it is, and nothing is deleted.  Stored
    files keep their ``db_id``.  All tables change in one step, so a crash
    leaves the old catalog; refreshing again from the same pages changes nothing.
    Returns (id, change): 'added', 'refreshed' or 'kept'.
    """
    decoded = materialize(L.decode_pages(pages), "refresh-items")
    items = decoded.filter(F.col("reason").isNull())
    latest = {
        "user_files": (N.last_wins(items, USER_FILES_KEY, N.ord_struct(), USER_FILES_COLUMNS), USER_FILES_KEY, USER_FILES_COLUMNS),
        "permissions": (N.last_wins(N.flatten_grants(items), PERMISSIONS_KEY, N.ord_struct(["gpos"]), PERMISSIONS_COLUMNS),
                        PERMISSIONS_KEY, PERMISSIONS_COLUMNS),
        "parents": (N.extract_parents(items), PARENTS_KEY, PARENTS_COLUMNS),
    }
    tables = {}
    for name, (rows, keys, columns) in latest.items():
        stored = store.read(name)
        tables[name] = (rows if stored is None else N.replace_stored(stored, rows, keys)).select(*columns)

    listed = N.last_wins(items, ["id"], N.ord_struct(), FILES_COLUMNS)
    numbers = new_file_numbers(items, store).withColumn("change", F.lit("added"))
    stored = store.read("files")
    if stored is not None:
        stored = stored.dropDuplicates(["id"])
        numbers = numbers.unionByName(stored.select("id", "db_id", F.lit("refreshed").alias("change")))
    listed = listed.join(numbers, "id")
    files = listed if stored is None else N.replace_stored(stored, listed, ["id"])
    files = materialize(files.select(*FILES_COLUMNS, "db_id", F.coalesce("change", F.lit("kept")).alias("change")), "refreshed-files")
    tables["files"] = files.drop("change")

    bad, stored = _new_in_quarantine(L.bad_rows(decoded), store), store.read("quarantine")
    tables["quarantine"] = bad if stored is None else stored.select(*QUARANTINE_COLUMNS).unionByName(bad)
    store.replace(tables)
    return files.select("id", "change")


@dataclass
class ListingStop:
    """Where a listing stopped and why, as text for an error."""

    run_seq: int
    user_seq: int
    stop_page: int
    reason: str

    def __str__(self) -> str:
        return f"{self.reason} in run {self.run_seq}, user {self.user_seq}, page {self.stop_page}"


def ingest_until_bad(pages: DataFrame, store: CatalogStore, fail: bool = False) -> DataFrame:
    """Append what each listing holds before its first bad page; other listings go on.

    Returns one row per listing (see ``listing_stops``).  With ``fail``, any bad
    page raises ``BadListing`` with the first reasons, before anything is written.
    """
    stops = materialize(listing_stops(pages), "listing-stops")
    if fail and (first := stops.where("stop_page IS NOT NULL").orderBy(*LISTING_KEY).take(5)):
        raise BadListing("; ".join(str(ListingStop(r.run_seq, r.user_seq, r.stop_page, r.reason)) for r in first))
    accepted = (pages.join(stops.select(*LISTING_KEY, "stop_page"), LISTING_KEY)
                .where(F.col("stop_page").isNull() | (F.col("page_seq") < F.col("stop_page"))).select(*pages.columns))
    ingest_pages(accepted, store)
    return stops
