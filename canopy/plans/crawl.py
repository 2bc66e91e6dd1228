"""Questions answered from the saved listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import SENSITIVE_KEYWORDS, first_owner_email
from canopy.operators import crawl as C
from canopy.operators import normalize as N
from canopy.operators.approx import distinct_estimate
from canopy.operators.numbering import dense_sequence
from canopy.operators.reports import owner_counts
from canopy.schemas import FOLDER_MIME, ORD_COLS, PAGE_KEY
from canopy.sources import listing as L
from canopy.session import materialize
from canopy.sources.tables import Catalog

# Ingest only items that are neither trashed nor folders (NULL mimeType passes).
DEFAULT_ITEM_CONDITION = (
    f"NOT coalesce(trashed, false) AND NOT coalesce(mime_type = '{FOLDER_MIME}', false)")
DEFAULT_FIELDS = ["id", "name", "parents"]


def _items(spark: SparkSession, base: str, grant_columns: list[str] | None = None) -> DataFrame:
    return L.decode_items(Catalog(spark, base).listing_pages, grant_columns)


def listed_items(spark: SparkSession, base: str) -> DataFrame:
    return L.listed_items(Catalog(spark, base).listing_pages)


def listed_items_selected_fields(spark: SparkSession, base: str,
                                 fields: list[str] | None = None) -> DataFrame:
    """Items with only the named fields, as if the source had been asked for no others."""
    items = L.with_item_counts(L.decode_items(Catalog(spark, base).listing_pages, fields=fields or DEFAULT_FIELDS))
    return items.select(*PAGE_KEY, "item_pos", "id", "name", "mime_type",
                        F.coalesce("parents", F.array().cast("array<string>")).alias("parent_ids"),
                        "n_permissions")


def listed_items_filtered(spark: SparkSession, base: str, condition=None) -> DataFrame:
    items = L.filter_listing(_items(spark, base),
                             DEFAULT_ITEM_CONDITION if condition is None else condition)
    return N.extract_files(items, columns=["id", "name", "mime_type", "trashed"])


def resumed_pages(spark: SparkSession, base: str) -> DataFrame:
    c = Catalog(spark, base)
    return L.resume_listing(c.listing_pages, c.resume_tokens)


def listing_errors(spark: SparkSession, base: str) -> DataFrame:
    return L.listing_errors(Catalog(spark, base).listing_pages)


def page_chain_breaks(spark: SparkSession, base: str) -> DataFrame:
    return C.page_chain_breaks(Catalog(spark, base).listing_pages)


def crawl_completeness(spark: SparkSession, base: str) -> DataFrame:
    return C.crawl_completeness(Catalog(spark, base).listing_pages)


def duplicate_page_writes(spark: SparkSession, base: str) -> DataFrame:
    return C.duplicate_page_writes(Catalog(spark, base).listing_pages)


def listing_user_summary(spark: SparkSession, base: str) -> DataFrame:
    return C.listing_user_summary(_items(spark, base))


# Columns reported by the files projection, in report order.
CATALOG_FILES_REPORT = [
    "id", "name", "mime_type", "description", "trashed", "starred", "explicitly_trashed",
    "trashed_time", "web_content_link", "web_view_link", "created_time", "modified_time",
    "drive_id", "shared", "md5_checksum", "head_revision_id", "file_extension", "owners",
    "properties", "version", "size", "quota_bytes_used",
]


def catalog_files(spark: SparkSession, base: str) -> DataFrame:
    return N.extract_files(_items(spark, base), columns=CATALOG_FILES_REPORT)


def catalog_user_files(spark: SparkSession, base: str) -> DataFrame:
    return N.extract_user_files(_items(spark, base))


def catalog_permissions(spark: SparkSession, base: str) -> DataFrame:
    return N.extract_permissions(_items(spark, base)).select(
        "id", "file_id", "perm_type", "email_address", "domain", "role", "deleted",
        "allow_file_discovery", "display_name", "expiration_time")


def catalog_parents(spark: SparkSession, base: str) -> DataFrame:
    return N.extract_parents(_items(spark, base))


def new_files_against_stored(spark: SparkSession, base: str) -> DataFrame:
    files = N.extract_files(_items(spark, base), columns=["name", "mime_type", "modified_time", "user_email"])
    stored = Catalog(spark, base).drive_files.select("id")
    return N.insert_if_absent(stored, files, ["id"]).select(
        "id", "name", "mime_type", "modified_time", F.col("user_email").alias("first_listed_by"))


def files_db_ids(spark: SparkSession, base: str, start: int = 1) -> DataFrame:
    winners = N.first_wins(_items(spark, base), ["id"], N.ord_struct(), ["id"] + ORD_COLS)
    return dense_sequence(winners, ORD_COLS, name="db_id", start=start).select("id", "db_id")


def renamed_files(spark: SparkSession, base: str) -> DataFrame:
    return C.renamed_files(_items(spark, base))


def new_grants_since_stored(spark: SparkSession, base: str) -> DataFrame:
    grants = N.extract_permissions(_items(spark, base, ["id", "perm_type", "role", "email_address", "domain"]))
    stored = Catalog(spark, base).file_grants.select("id", "file_id")
    return N.insert_if_absent(stored, grants, ["id", "file_id"]).select(
        "id", "file_id", "perm_type", "role", "email_address", "domain")


def grant_role_changes(spark: SparkSession, base: str) -> DataFrame:
    return C.grant_role_changes(_items(spark, base, ["id", "role", "deleted"]))


def multi_listed_files(spark: SparkSession, base: str) -> DataFrame:
    return C.multi_listed_files(_items(spark, base))


def crawl_account_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Which accounts the crawl has met but not listed, and how many of their files it saw only through others."""
    pages = Catalog(spark, base).listing_pages
    decoded = L.decode_pages(pages, grant_columns=["perm_type", "email_address"], mark_pages=True)
    return C.account_coverage(pages, materialize(decoded.select("user_email", "item_pos", "reason", "id", "owners", "permissions"), "account-items"))


def owner_counts_from_pages(spark: SparkSession, base: str) -> DataFrame:
    return owner_counts(N.extract_permissions(_items(spark, base, ["id", "role", "email_address"])))


def approx_distinct_files_per_user(spark: SparkSession, base: str) -> DataFrame:
    return distinct_estimate(_items(spark, base).select("user_email", "id"),
                             "user_email", "id", "approx_files")


def exposure_audit_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """From raw pages: ingest, rebuild the hierarchy, report exposed sensitive files."""
    from canopy.operators import hierarchy as H
    from canopy.operators.reports import exposed_files
    items = _items(spark, base).select(
        *ORD_COLS, "user_email", "id", "name", "mime_type", "trashed", "web_view_link",
        "created_time", "modified_time", "owners", "permissions", "parents")
    items = materialize(items, "exposure-items")
    files = materialize(N.extract_files(items), "exposure-files")
    grants = N.extract_permissions(items)
    parents = materialize(N.extract_parents(items), "exposure-parents")
    nodes = H.hierarchy_nodes(files, parents)
    paths = H.build_paths(nodes, H.hierarchy_edges(files, parents))
    return exposed_files(files, grants, H.path_labels(paths), SENSITIVE_KEYWORDS)


def folder_growth_between_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per folder, how many paths the later full crawl has added and removed since the earlier one."""
    from canopy.operators import hierarchy as H
    c, found = Catalog(spark, base), []
    for pages in (c.listing_pages, c.recrawl_pages):
        items = materialize(L.decode_items(pages).select(*ORD_COLS, "id", "name", "mime_type", "parents"), "growth-items")
        files = materialize(N.extract_files(items, columns=["name", "mime_type"]), "growth-files")
        edges = materialize(N.extract_parents(items), "growth-parents")
        found.append((H.build_paths(H.hierarchy_nodes(files, edges), H.hierarchy_edges(files, edges), names=False), files))
    (before, files_before), (after, files_after) = found
    return H.folder_growth(before, after, files_before, files_after)


def crawl_files_view(files: DataFrame) -> DataFrame:
    """The columns the ingest jobs report for the files table."""
    return files.select("id", "name", "mime_type", "trashed", "created_time", "modified_time",
                        "web_view_link", first_owner_email("owners").alias("owner_email"),
                        "owners", "size")
