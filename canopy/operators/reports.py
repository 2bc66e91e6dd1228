"""Audit reports over the catalog and the hierarchy.

Each function takes DataFrames and returns one lazy plan.  Stored tables may
hold replayed whole rows; callers pass distinct rows (see
``canopy.sources.tables.Catalog``), and reports that count say what they
count distinctly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import (
    SENSITIVE_KEYWORDS,
    email_domain,
    first_owner_email,
    is_folder,
    name_matches_any,
    wide_grant,
)


def largest_folders(sizes: DataFrame, files: DataFrame, labels: DataFrame) -> DataFrame:
    """Folder sizes with details and every label of the folder, largest first.

    ``sizes`` is ``subtree_sizes``; ``labels`` is ``path_labels``.  The join
    to labels is on the folder id alone, so a folder with k paths yields
    k x k rows.  Ordered by ``children_count`` descending, then ``id`` and
    ``file_path``.
    """
    details = files.select("id", "name", "web_view_link", first_owner_email("owners").alias("owner"),
                           "created_time", "modified_time")
    return (
        sizes.select("id", "children_count")
        .join(details, "id", "inner")
        .join(labels.select("id", F.col("label").alias("file_path")), "id", "inner")
        .select("name", "id", "file_path", "web_view_link", "owner", "children_count",
                "created_time", "modified_time")
        .orderBy(F.desc("children_count"), F.asc("id"), F.asc("file_path"))
    )


def owner_counts(grants: DataFrame, distinct_keys: bool = False) -> DataFrame:
    """Owner grants per address (NULL addresses form one group).

    With ``distinct_keys`` replayed rows are dropped per (file_id, id) after
    the role filter, so the filter still reaches the scan.
    """
    owners = grants.filter(F.col("role") == "owner")
    if distinct_keys:
        owners = owners.dropDuplicates(["file_id", "id"])
    return owners.groupBy("email_address").agg(F.count("*").alias("count"))


def exposed_files(files: DataFrame, grants: DataFrame, labels: DataFrame,
                  keywords: Iterable[str] = SENSITIVE_KEYWORDS) -> DataFrame:
    """Sensitively named files shared with anyone or a domain, per grant and path.

    A name matches when its lower-case form contains a keyword.  Trashed,
    deleted, expired and discovery flags are ignored; files without a path
    drop out at the join to ``labels``.
    """
    matched = files.filter(name_matches_any("name", keywords)).select(
        "id", "web_view_link", "created_time", "modified_time",
        first_owner_email("owners").alias("owner"))
    wide = grants.filter(wide_grant("perm_type")).select(
        F.col("file_id").alias("id"), F.col("id").alias("_grant"), "perm_type", "domain"
    ).dropDuplicates(["id", "_grant"])
    return (
        matched.join(wide, "id", "inner")
        .join(labels.select("id", "label"), "id", "inner")
        .select("id", "perm_type", "domain", "web_view_link", "created_time", "modified_time",
                "owner", "label")
    )


def trashed_but_shared(files: DataFrame, grants: DataFrame) -> DataFrame:
    """Trashed files that still carry a live grant to anyone or a domain."""
    trashed = files.filter(F.col("trashed") == F.lit(True)).select(
        "id", "trashed_time", first_owner_email("owners").alias("owner"))
    live = grants.filter(wide_grant("perm_type") & ~F.coalesce(F.col("deleted"), F.lit(False)))
    return (
        trashed.join(live.select(F.col("file_id").alias("id"), F.col("id").alias("grant_id"),
                                 "perm_type", "domain"), "id", "inner")
        .select("id", "grant_id", "perm_type", "domain", "trashed_time", "owner")
        .dropDuplicates(["id", "grant_id"])
    )


def parse_instant(text_col) -> F.Column:
    """RFC 3339 text to TIMESTAMP; NULL when it does not parse."""
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.try_to_timestamp(c)


def stale_public_files(files: DataFrame, grants: DataFrame, cutoff: str) -> DataFrame:
    """Files with a live 'anyone' grant, last modified before ``cutoff``."""
    anyone = (grants.filter((F.col("perm_type") == "anyone")
                            & ~F.coalesce(F.col("deleted"), F.lit(False)))
              .select(F.col("file_id").alias("id")))
    cutoff_ts = F.to_timestamp(F.lit(cutoff))
    return (
        files.filter(parse_instant("modified_time") < cutoff_ts)
        .join(anyone, "id", "left_semi")
        .select("id", "name", "modified_time", first_owner_email("owners").alias("owner"))
    )


def shared_drive_inventory(files: DataFrame, grants: DataFrame) -> DataFrame:
    """Per shared drive: files, folders, widely exposed files and distinct owners."""
    exposed_ids = (grants.filter(wide_grant("perm_type"))
                   .select(F.col("file_id").alias("id"), F.lit(True).alias("_exposed")).distinct())
    return (
        files.filter(F.col("drive_id").isNotNull())
        .select("id", "drive_id", is_folder("mime_type").alias("_folder"),
                first_owner_email("owners").alias("_owner"))
        .join(exposed_ids, "id", "left")
        .groupBy("drive_id").agg(
            F.countDistinct("id").alias("files"),
            F.countDistinct(F.when(F.col("_folder"), F.col("id"))).alias("folders"),
            F.countDistinct(F.when(F.col("_exposed"), F.col("id"))).alias("exposed"),
            F.countDistinct("_owner").alias("owners"))
    )


def files_without_owner(files: DataFrame, grants: DataFrame) -> DataFrame:
    """Files with no owner address in ``owners`` and no addressed owner grant."""
    owned = grants.filter((F.col("role") == "owner") & F.col("email_address").isNotNull()).select(
        F.col("file_id").alias("id"))
    return (
        files.filter(first_owner_email("owners").isNull())
        .join(owned, "id", "left_anti")
        .select("id", "name", "mime_type")
    )


def user_access_summary(views: DataFrame, grants: DataFrame, files: DataFrame) -> DataFrame:
    """Per user: visible stored files, viewed, shared with them, widely exposed."""
    exposed_ids = (grants.filter(wide_grant("perm_type"))
                   .select(F.col("file_id").alias("id"), F.lit(True).alias("_exposed")).distinct())
    return (
        views.join(files.select("id"), "id", "left_semi")
        .join(exposed_ids, "id", "left")
        .groupBy("user_email", "id").agg(
            F.max("viewed_by_me").alias("viewed"),
            F.max(F.col("shared_with_me_time").isNotNull()).alias("shared_with_me"),
            F.max("_exposed").alias("exposed"))
        .groupBy("user_email").agg(
            F.count("*").alias("files"), *(F.count_if(c).alias(c) for c in ("viewed", "shared_with_me", "exposed")))
    )


def grant_type_summary(grants: DataFrame) -> DataFrame:
    """Per (perm_type, role): distinct grants, distinct files, deleted grants."""
    keyed = grants.select("perm_type", "role", "file_id", "id", "deleted").dropDuplicates(
        ["perm_type", "role", "file_id", "id"])
    return keyed.groupBy("perm_type", "role").agg(
        F.count("*").alias("grants"),
        F.countDistinct("file_id").alias("files"),
        F.count(F.when(F.col("deleted") == F.lit(True), 1)).alias("deleted"))


def external_domain_shares(files: DataFrame, grants: DataFrame) -> DataFrame:
    """User and group grants to addresses outside the owner's email domain."""
    owners = (files.select("id", first_owner_email("owners").alias("owner"))
              .filter(F.col("owner").isNotNull()))
    people = grants.filter(F.col("perm_type").isin("user", "group")
                           & F.col("email_address").isNotNull())
    return (
        people.join(owners.withColumnRenamed("id", "file_id"), "file_id", "inner")
        .filter(email_domain("email_address") != email_domain("owner"))
        .select("file_id", "id", "email_address", "role", "owner", "deleted")
        .dropDuplicates(["file_id", "id"])
    )


def multi_parent_files(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Stored files with two or more distinct parents, parents sorted by code point."""
    return (
        parents.select("file_id", "parent_id").distinct()
        .join(files.select(F.col("id").alias("file_id")), "file_id", "left_semi")
        .groupBy(F.col("file_id").alias("id"))
        .agg(F.count("*").alias("parents"), F.array_sort(F.collect_list("parent_id")).alias("parent_ids"))
        .filter(F.col("parents") >= 2)
    )


def exposing_folders(files: DataFrame, grants: DataFrame) -> DataFrame:
    """Folders with a live anyone or domain grant, and the widest kind of it."""
    return (
        grants.filter(wide_grant("perm_type") & ~F.coalesce(F.col("deleted"), F.lit(False)))
        .join(files.filter(is_folder("mime_type")).select(F.col("id").alias("file_id")),
              "file_id", "left_semi")
        .groupBy(F.col("file_id").alias("id"))
        .agg(F.max(F.col("perm_type") == "anyone").alias("_anyone"))
        .select("id", F.when(F.col("_anyone"), "anyone").otherwise("domain").alias("widest"))
    )


def inherited_public_exposure(above: DataFrame, exposing: DataFrame) -> DataFrame:
    """Nodes below a folder that has a live anyone/domain grant, through any path."""
    return (above.join(exposing.withColumnRenamed("id", "above"), "above")
            .select(F.col("file_id").alias("id"), F.col("above").alias("folder_id"), "widest"))


def effective_access(above: DataFrame, files: DataFrame, grants: DataFrame) -> DataFrame:
    """Who reaches each file through its own live grants or those of any node above it.

    ``above`` is ``nodes_above``.  The grantee is an address, else a domain, in
    lower case; NULL stands for everyone.  ``direct`` tells whether the file
    itself is shared so, and ``inherited_from`` counts the nodes above that
    pass the access down.
    """
    live = grants.filter(~F.coalesce("deleted", F.lit(False))).select(
        F.col("file_id").alias("above"), "perm_type",
        F.coalesce(F.lower("email_address"), F.lower("domain")).alias("grantee")).distinct()
    ids = files.select(F.col("id").alias("file_id")).distinct()
    reach = above.unionByName(ids.withColumn("above", F.col("file_id")))
    return (
        reach.join(live, "above").join(ids, "file_id", "left_semi")
        .groupBy("file_id", "perm_type", "grantee").agg(
            F.max(F.col("above") == F.col("file_id")).alias("direct"),
            F.count_if(F.col("above") != F.col("file_id")).alias("inherited_from"))
    )


def owner_departure_impact(above: DataFrame, files: DataFrame, grants: DataFrame) -> DataFrame:
    """Per owner: files, those that nobody else reaches, and files of others below the owner's own."""
    owned = (files.select(F.col("id").alias("file_id"), F.lower(first_owner_email("owners")).alias("owner"))
             .filter(F.col("owner").isNotNull()).distinct())
    shared = (effective_access(above, files, grants).join(owned, "file_id")
              .filter(~F.col("grantee").eqNullSafe(F.col("owner")))
              .select("file_id", F.lit(True).alias("_shared")).distinct())
    holders = owned.select(F.col("file_id").alias("above"), F.col("owner").alias("_holder"))
    below = (above.join(holders, "above").join(owned, "file_id")
             .filter(F.col("owner") != F.col("_holder")).select("_holder", "file_id").distinct()
             .groupBy(F.col("_holder").alias("owner")).agg(F.count("*").alias("_below")))
    return (
        owned.join(shared, "file_id", "left")
        .groupBy("owner").agg(F.count("*").alias("files"), F.count_if(F.col("_shared").isNull()).alias("sole_access"))
        .join(below, "owner", "left")
        .select("owner", "files", "sole_access", F.coalesce("_below", F.lit(0)).alias("others_below"))
    )


def label_search(labels: DataFrame, term: str) -> DataFrame:
    """Paths whose label contains ``term``, ignoring case; NULL labels never match."""
    return labels.filter(F.coalesce(F.lower("label").contains(term.lower()), F.lit(False))).select(
        "path_text", "id", "label")


def sample_paths(labels: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each path independently with probability ``fraction``.

    The decision is a hash of the seed and the path text, so the same seed
    and data give the same sample whatever the partitioning.
    """
    unit = (F.xxhash64(F.lit(seed), F.col("path_text")).bitwiseAND(F.lit((1 << 53) - 1))
            / F.lit(float(1 << 53)))
    return labels.filter(unit < F.lit(fraction)).select("path_text", "id", "label")


def inheritance_gaps(files: DataFrame, grants: DataFrame, above: DataFrame) -> DataFrame:
    """Stored files below a widely shared folder whose own wide grants don't reach its audience.

    One row per file, folder and audience ('anyone', or 'domain' with its
    lower-cased domain).  A file open to anyone covers every audience.  Only
    folders with a wide grant are joined to the nodes below them.
    """
    anyone = F.col("perm_type") == "anyone"
    wide = (grants.filter(F.col("perm_type").isin("anyone", "domain") & ~F.coalesce("deleted", F.lit(False)))
            .select("file_id", "perm_type", F.when(~anyone, F.lower("domain")).alias("domain")).distinct())
    folders = (files.filter(is_folder("mime_type")).select(F.col("id").alias("folder_id"), F.col("name").alias("folder_name"))
               .join(wide.withColumnRenamed("file_id", "folder_id"), "folder_id"))
    reach = above.withColumnRenamed("above", "folder_id").join(folders, "folder_id")
    own = wide.select(F.col("file_id").alias("_file"), F.col("perm_type").alias("_type"), F.col("domain").alias("_domain"))
    covered = (F.col("file_id") == F.col("_file")) & ((F.col("_type") == "anyone") | (
        (F.col("perm_type") == "domain") & F.col("domain").eqNullSafe(F.col("_domain"))))
    return (reach.join(own, covered, "left_anti").join(files.select(F.col("id").alias("file_id"), "name"), "file_id")
            .select(F.col("file_id").alias("id"), "name", "folder_id", "folder_name", "perm_type", "domain"))
