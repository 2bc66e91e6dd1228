"""Crawl health and change reports over listing pages and decoded items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import email_domain, first_owner_email, is_folder
from canopy.operators.normalize import flatten_grants, ord_struct
from canopy.operators.numbering import dense_sequence
from canopy.schemas import PAGE_KEY
from canopy.session import materialize
from canopy.sources.listing import decode_items, item_reason_sql, parse_pages, spread_pages, valid_item_count

LISTING_KEY = ["run_seq", "user_seq"]


def page_status(pages: DataFrame) -> DataFrame:
    """One narrow row per stored page row: key, fetch time, usability, token, valid items.

    Bodies are parsed here once and dropped; everything after works on these
    small rows.
    """
    return parse_pages(spread_pages(pages)).select(
        *PAGE_KEY, "user_email", "page_token", "fetched_at", "usable", "page_reason",
        "next_page_token", "has_next", F.when(F.col("usable"), valid_item_count()).alias("valid_items"),
        F.sha2(F.col("body"), 256).alias("_body_hash"))


def used_pages(status: DataFrame) -> DataFrame:
    """Per page key, the earliest-fetched usable row (keys with none are absent)."""
    usable = status.filter(F.col("usable"))
    return (
        usable.groupBy(*PAGE_KEY).agg(
            F.min_by(F.struct("user_email", "page_token", "next_page_token", "valid_items", "fetched_at"),
                     F.col("fetched_at")).alias("_u"))
        .select(*PAGE_KEY, "_u.*")
    )


def crawl_completeness(pages: DataFrame) -> DataFrame:
    """Per listing (run, user): used and failed pages, items, completion, fetch span."""
    return completeness_from_status(page_status(pages))


def completeness_from_status(status: DataFrame) -> DataFrame:
    """``crawl_completeness`` over page status rows (replayed rows count once)."""
    status = status.dropDuplicates(PAGE_KEY + ["fetched_at"])
    per_key = status.groupBy(*PAGE_KEY).agg(
        F.max("usable").alias("_usable"),
        F.min_by(F.struct((~F.col("has_next")).alias("last"),
                          F.col("valid_items").alias("items")),
                 F.when(F.col("usable"), F.col("fetched_at"))).alias("_u"),
        F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"),
        F.first("user_email").alias("user_email"))
    per_listing = per_key.groupBy(*LISTING_KEY).agg(
        F.first("user_email").alias("user_email"),
        F.count(F.when(F.col("_usable"), 1)).alias("used_pages"),
        F.count(F.when(~F.col("_usable"), 1)).alias("failed_pages"),
        F.coalesce(F.sum(F.when(F.col("_usable"), F.col("_u.items"))), F.lit(0)).alias("items"),
        F.max("page_seq").alias("_max_seq"),
        F.max_by(F.struct(F.col("_usable"), F.col("_u.last")), F.col("page_seq")).alias("_top"),
        F.min("_first").alias("first_fetched"), F.max("_last").alias("last_fetched"))
    complete = F.coalesce(F.col("_top._usable") & F.col("_top.last"), F.lit(False))
    return per_listing.select(
        F.col("run_seq").cast("bigint"), F.col("user_seq").cast("int"), "user_email",
        F.col("used_pages").cast("bigint"), F.col("failed_pages").cast("bigint"),
        F.col("items").cast("bigint"), complete.alias("complete"), "first_fetched", "last_fetched")


def duplicate_page_writes(pages: DataFrame) -> DataFrame:
    """Page keys stored more than once: rows, exact replays, fetches, usability.

    Whole rows are compared through a SHA-256 of the body, so no body is
    shuffled.
    """
    status = page_status(pages)
    row_id = F.struct("fetched_at", "user_email", "page_token", "_body_hash")
    return (
        status.groupBy(*PAGE_KEY).agg(
            F.count("*").alias("rows"), F.countDistinct(row_id).alias("_distinct"),
            F.countDistinct("fetched_at").alias("fetches"), F.max("usable").alias("usable"))
        .filter(F.col("rows") > 1)
        .select(*PAGE_KEY, "rows", (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
                "fetches", "usable")
    )


def page_chain_breaks(pages: DataFrame) -> DataFrame:
    """Used pages whose token is not the previous used page's ``nextPageToken``.

    Used pages are numbered globally in key order (range partitioned, so a
    listing with a huge number of pages is spread over many tasks), and each
    page is matched to its predecessor by an equi-join on number - 1.
    """
    return chain_breaks_from_status(page_status(pages))


def chain_breaks_from_status(status: DataFrame) -> DataFrame:
    """``page_chain_breaks`` over page status rows."""
    used = used_pages(status).select(*PAGE_KEY, "user_email", "page_token", "next_page_token")
    numbered = dense_sequence(used, PAGE_KEY, name="_n")
    prev = numbered.select(
        (F.col("_n") + 1).alias("_n"), F.col("run_seq").alias("_prun"),
        F.col("user_seq").alias("_puser"), F.col("next_page_token").alias("_ptoken"))
    joined = numbered.join(prev, "_n", "left")
    same_listing = (F.col("_prun") == F.col("run_seq")) & (F.col("_puser") == F.col("user_seq"))
    first_used = F.col("_prun").isNull() | ~same_listing
    reason = (
        F.when(first_used & (F.col("page_seq") > 0), F.lit("no_predecessor"))
        .when(first_used & (F.col("page_seq") == 0) & F.col("page_token").isNotNull(),
              F.lit("token_mismatch"))
        .when(~first_used & ~F.col("page_token").eqNullSafe(F.col("_ptoken")), F.lit("token_mismatch"))
    )
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*PAGE_KEY, "user_email", "reason"))


def renamed_files(items: DataFrame) -> DataFrame:
    """Files whose later copies carry a name other than the kept (first) one."""
    kept = items.groupBy("id").agg(F.min_by("name", ord_struct()).alias("kept_name"))
    by_name = items.groupBy("id", "name").agg(
        F.min_by(F.struct("user_email", "run_seq"), ord_struct()).alias("_first"))
    return (
        by_name.join(kept, "id", "inner")
        .filter(~F.col("name").eqNullSafe(F.col("kept_name")))
        .select("id", "kept_name", F.col("name").alias("later_name"),
                F.col("_first.user_email").alias("first_seen_ord_user"),
                F.col("_first.run_seq").alias("run_seq"))
    )


def grant_role_changes(items: DataFrame) -> DataFrame:
    """Grants whose role or deleted flag in a later copy differs from the first."""
    grants = flatten_grants(items)
    first = grants.groupBy("id", "file_id").agg(
        F.min_by(F.struct(F.col("role").alias("first_role"), F.col("deleted").alias("first_deleted")),
                 ord_struct(["gpos"])).alias("_f"))
    variants = grants.select("id", "file_id", F.col("role").alias("later_role"),
                             F.col("deleted").alias("later_deleted")).distinct()
    return (
        variants.join(first, ["id", "file_id"], "inner")
        .filter(~(F.col("later_role").eqNullSafe(F.col("_f.first_role"))
                  & F.col("later_deleted").eqNullSafe(F.col("_f.first_deleted"))))
        .select("id", "file_id", "_f.first_role", "_f.first_deleted", "later_role", "later_deleted")
    )


def multi_listed_files(items: DataFrame) -> DataFrame:
    """Files listed by two or more users, or in two or more runs."""
    return (
        items.groupBy("id").agg(
            F.countDistinct("user_email").alias("listers"), F.countDistinct("run_seq").alias("runs"),
            F.count("*").alias("copies"))
        .filter((F.col("listers") >= 2) | (F.col("runs") >= 2))
    )


def listing_user_summary(items: DataFrame) -> DataFrame:
    """Per listing user: distinct files seen, owned, shared with them, folders."""
    owner = F.get_json_object("owners", "$[0].emailAddress")
    seen = items.groupBy("user_email", "id").agg(
        F.max(owner == F.col("user_email")).alias("owned"),
        F.max(F.col("shared_with_me_time").isNotNull()).alias("shared_with_me"),
        F.max(is_folder("mime_type")).alias("folders"))
    return seen.groupBy("user_email").agg(
        F.count("*").alias("files_seen"), *(F.count_if(c).alias(c) for c in ("owned", "shared_with_me", "folders")))


def listing_stops(pages: DataFrame) -> DataFrame:
    """How far each listing (run, user) can be ingested before its first bad page, and why it stops there.

    A page is bad if no stored row of it has a usable body, if any of its items
    can't be decoded, or if its next token isn't a string.  ``pages`` and
    ``items`` count what comes before.  ``restart_token`` fetched the page where
    the listing stopped; it is NULL, as are ``stop_page`` and ``reason``, if all pages are good.
    """
    rows = parse_pages(spread_pages(pages)).select(
        *PAGE_KEY, "page_token", "fetched_at", "usable", "page_reason", F.size("files").alias("items"),
        F.expr(f"try_element_at(filter(transform(files, item -> {item_reason_sql()}), r -> r IS NOT NULL), 1)").alias("item_reason"),
        (F.col("has_next") & F.col("next_page_token").isNull()).alias("bad_token"))
    when_usable = F.when(F.col("usable"), F.col("fetched_at"))
    judged = rows.groupBy(*PAGE_KEY).agg(
        F.min_by(F.struct("page_token", "page_reason"), "fetched_at").alias("earliest"),
        F.min_by(F.struct("items", "item_reason", "bad_token"), when_usable).alias("used"), F.max("usable").alias("usable"))
    reason = (F.when(~F.col("usable"), F.col("earliest.page_reason")).when(F.col("used.item_reason").isNotNull(), F.col("used.item_reason"))
              .when(F.col("used.bad_token"), F.lit("bad_token")))
    judged = materialize(judged.select(*PAGE_KEY, reason.alias("reason"), F.col("used.items").alias("items"),
                                       F.col("earliest.page_token").alias("restart_token")), "judged-pages")
    bad = F.when(F.col("reason").isNotNull(), F.col("page_seq"))
    stops = judged.groupBy(*LISTING_KEY).agg(F.min(bad).alias("stop_page"), F.min_by(F.struct("restart_token", "reason"), bad).alias("stop"))
    before = F.col("stop_page").isNull() | (F.col("page_seq") < F.col("stop_page"))
    return (judged.select(*PAGE_KEY, "items").join(stops, LISTING_KEY).groupBy(*LISTING_KEY, "stop_page", "stop").agg(
        F.count_if(before).alias("pages"), F.coalesce(F.sum(F.when(before, F.col("items"))), F.lit(0)).cast("long").alias("items"))
        .select(*LISTING_KEY, "pages", "items", "stop_page", "stop.restart_token", "stop.reason"))


def account_coverage(pages: DataFrame, decoded: DataFrame) -> DataFrame:
    """Accounts that a crawl met as listing user, owner or grantee, and what it saw of their files only through others.

    ``decoded`` is ``decode_pages`` of ``pages`` with ``mark_pages``.  Each item
    gives one row per address it names; they are merged per address and item
    before anything is counted, so a file that everyone lists costs little.
    """
    lister, owner = F.lower("user_email"), F.lower(first_owner_email("owners"))
    granted = F.expr("""transform(filter(coalesce(permissions, array()), g -> g.perm_type = 'user' AND g.email_address IS NOT NULL),
        g -> named_struct('address', lower(g.email_address), 'owns', false, 'has_grant', true, 'lists', false))""")

    def role(address, name: str):
        return F.struct(address.alias("address"), *(F.lit(name == x).alias(x) for x in ("owns", "has_grant", "lists")))

    met = (decoded.where("item_pos >= 0 AND reason IS NULL")
           .select("id", F.explode(F.concat(F.array(role(owner, "owns"), role(lister, "lists")), granted)).alias("role"))
           .select("id", "role.*").where("address IS NOT NULL")
           .groupBy("address", "id").agg(*(F.max(c).alias(c) for c in ("owns", "has_grant", "lists"))))
    counts = met.groupBy("address").agg(
        F.count_if("owns").alias("owned"), F.count_if(F.col("owns") & ~F.col("lists")).alias("missed"), F.count_if("has_grant").alias("granted"))
    used = decoded.where("item_pos = -1").select(lister.alias("address"), F.lit(True).alias("listed"))
    accounts = pages.select(lister.alias("address"), F.lit(False).alias("listed")).unionByName(used).groupBy("address").agg(F.max("listed").alias("listed"))
    return (counts.join(accounts, "address", "full")
            .select("address", F.when(F.col("address").contains("@"), email_domain("address")).alias("domain"),
                    F.coalesce("listed", F.lit(False)).alias("listed"),
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("owned", "missed", "granted"))))


def grant_status(items: DataFrame, grants: DataFrame) -> DataFrame:
    """Each stored grant, and whether the latest listing of its file that shows grants still has it.

    ``status`` is 'confirmed', 'revoked', or 'unchecked' where no listed copy of
    the file has grants at all; ``checked_in`` is the deciding copy's run.
    """
    shown = F.struct("run_seq", F.expr("transform(permissions, g -> g.id)").alias("ids"))
    deciding = (items.filter(F.col("permissions").isNotNull()).groupBy(F.col("id").alias("file_id"))
                .agg(F.max_by(shown, ord_struct()).alias("_shown")))
    stored = grants.select("file_id", "id", "perm_type", "email_address", "domain", "role").dropDuplicates(["file_id", "id"])
    status = (F.when(F.col("_shown").isNull(), "unchecked").when(F.array_contains("_shown.ids", F.col("id")), "confirmed").otherwise("revoked"))
    return stored.join(deciding, "file_id", "left").select(*stored.columns, status.alias("status"), F.col("_shown.run_seq").alias("checked_in"))


def fully_listed_accounts(pages: DataFrame) -> DataFrame:
    """Accounts (``user_email``) whose every listing reached its last page, without a failed page or a break in its tokens."""
    status = materialize(page_status(pages), "page-status")
    whole = completeness_from_status(status).where("complete AND failed_pages = 0").select(*LISTING_KEY)
    whole = whole.join(chain_breaks_from_status(status), LISTING_KEY, "left_anti").withColumn("whole", F.lit(True))
    return (status.select("user_email", *LISTING_KEY).distinct().join(whole, LISTING_KEY, "left")
            .groupBy("user_email").agg(F.min(F.coalesce("whole", F.lit(False))).alias("whole")).where("whole").select("user_email"))


def file_presence(pages: DataFrame, files: DataFrame, views: DataFrame) -> DataFrame:
    """Whether a later crawl still finds each stored file: 'seen', 'gone' or 'unproven'.

    A file is gone only if accounts are known to have viewed it and the crawl listed all of
    them to the end.  ``viewers`` counts these accounts, ``unlisted`` those not fully listed.
    """
    seen = decode_items(pages, fields=["id"]).select("id", F.lit(True).alias("seen")).distinct()
    listed = fully_listed_accounts(pages).withColumn("listed", F.lit(True))
    viewers = (views.select("id", "user_email").distinct().join(listed, "user_email", "left")
               .groupBy("id").agg(F.count("user_email").alias("viewers"), F.count_if(F.col("listed").isNull()).alias("unlisted")))
    status = F.when(F.col("seen"), "seen").when((F.col("viewers") > 0) & (F.col("unlisted") == 0), "gone").otherwise("unproven")
    return (files.select("id", "name").dropDuplicates(["id"]).join(seen, "id", "left").join(viewers, "id", "left")
            .select("id", "name", status.alias("status"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("viewers", "unlisted"))))
