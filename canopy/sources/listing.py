"""Decode saved listing pages into one row per listed item.

A listing page is one fetched response: ``files[]`` plus an optional
``nextPageToken``, or an ``error``.  Pages are keyed by
``(run_seq, user_seq, page_seq)``; a key can be stored several times (exact
replays, and retries after failed fetches).  Per key only the earliest
fetched row whose body parses as JSON with a ``files`` array is used.

Decoding runs on Spark's VARIANT type: ``try_parse_json`` parses each body
once, and ``schema_of_variant`` checks JSON types strictly (a numeric ``id``
or ``"trashed": "yes"`` is rejected, where a typed ``from_json`` would
silently coerce).  Items that fail a check are kept with a reason so that
the quarantine report can list them; every other consumer filters them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.schemas import (
    FILE_BOOLEAN_KEYS,
    FILE_JSON_KEYS,
    FILE_STRING_KEYS,
    FILE_UNFILLED,
    GRANT_BOOLEAN_KEYS,
    GRANT_STRING_KEYS,
    PAGE_KEY,
    TYPED_BOOLEAN_KEYS,
    USER_BOOLEAN_KEYS,
    USER_JSON_KEYS,
    USER_STRING_KEYS,
)

PAGE_COLUMNS = ["run_seq", "user_seq", "page_seq", "user_email", "page_token", "fetched_at", "body"]

# Page-level reasons, in the order they are tested.
PAGE_REASONS = ("bad_json", "error_page", "no_files", "bad_token")
# Item-level reasons, first that applies wins.
ITEM_REASONS = ("no_id", "bad_id", "bad_type", "bad_permissions", "bad_parent")


def read_listing_pages(spark, path: str) -> DataFrame:
    """Read a stored table of listing pages (Parquet)."""
    return spark.read.parquet(path).select(*PAGE_COLUMNS)


def _get(doc: str, key: str) -> str:
    return f"variant_get({doc}, '$.{key}')"


def _type(doc: str, key: str) -> str:
    return f"schema_of_variant({_get(doc, key)})"


# Closes the array that a body is parsed in, so that text after the body's own value is noticed.
_BODY_END = "end of body"


def spread_pages(pages: DataFrame) -> DataFrame:
    """Hash-partition pages by page key before they are parsed.

    Parsing is the expensive step, and a table in few row groups would leave
    it to few tasks.  The later per-key window needs the same partitioning,
    so bodies are shuffled here instead of decoded items there.
    """
    spark = pages.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return pages.repartition(tasks, *PAGE_KEY)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page row once.

    Adds ``doc`` (VARIANT, NULL when the body is not one JSON value and nothing
    else), ``files`` (the ``files`` array as ARRAY<VARIANT>, NULL when absent or
    not an array), ``has_next`` (whether ``nextPageToken`` is there, of any type),
    ``next_page_token`` (NULL unless a JSON string), ``page_reason`` (why the
    row is bad, NULL when it is fine) and ``usable`` (parses and has a files
    array; such a row's items are ingested even when it is also reported).
    """
    whole = F.concat(F.lit("["), F.col("body"), F.lit(f', "{_BODY_END}"]'))
    parsed = (pages.withColumn("_values", F.try_variant_get(F.try_parse_json(whole), "$", "array<variant>"))
              .withColumn("doc", F.expr(f"CASE WHEN size(_values) = 2 AND try_variant_get(_values[1], '$', 'string') = "
                                        f"'{_BODY_END}' THEN _values[0] END")).drop("_values"))
    files = F.expr("try_variant_get(doc, '$.files', 'array<variant>')")
    token_type = F.expr(_type("doc", "nextPageToken"))
    has_error = F.expr(f"{_get('doc', 'error')} IS NOT NULL")
    reason = (
        F.when(F.col("doc").isNull(), F.lit("bad_json"))
        .when(has_error, F.lit("error_page"))
        .when(files.isNull(), F.lit("no_files"))
        .when(token_type.isNotNull() & (token_type != F.lit("STRING")), F.lit("bad_token"))
    )
    return (
        parsed
        .withColumn("files", files)
        .withColumn("has_next", F.coalesce(token_type.isNotNull(), F.lit(False)))
        .withColumn("next_page_token",
                    F.when(token_type == F.lit("STRING"),
                           F.expr("variant_get(doc, '$.nextPageToken', 'string')")))
        .withColumn("page_reason", reason)
        .withColumn("usable", F.col("doc").isNotNull() & files.isNotNull())
    )


def item_reason_sql(fields: list[str] | None = None) -> str:
    """SQL for the reason an item (VARIANT ``item``) cannot be decoded, or NULL.

    Written over the name ``item`` so it can also run inside a lambda over a
    page's ``files`` array.  With ``fields``, other keys count as absent and
    are not checked.
    """
    def asked(key: str) -> bool:
        return fields is None or key in fields

    booleans_ok = " AND ".join(
        ["true"] + [f"coalesce({_type('item', k)} IN ('BOOLEAN', 'VOID'), true)" for k in TYPED_BOOLEAN_KEYS if asked(k)])
    perms = _get("item", "permissions")
    perms_arr = "try_variant_get(item, '$.permissions', 'array<variant>')"
    perms_bad = (
        f"({perms} IS NOT NULL AND (is_variant_null({perms}) OR {perms_arr} IS NULL OR NOT "
        f"forall({perms_arr}, g -> coalesce(schema_of_variant(variant_get(g, '$.id')) = 'STRING', false))))"
    )
    parents_bad = (
        f"(coalesce(startswith({_type('item', 'parents')}, 'ARRAY'), false) AND NOT "
        f"forall(variant_get(item, '$.parents', 'array<variant>'), p -> schema_of_variant(p) = 'STRING'))"
    )
    return (
        "CASE "
        f"WHEN {_get('item', 'id')} IS NULL THEN 'no_id' "
        f"WHEN {_type('item', 'id')} <> 'STRING' THEN 'bad_id' "
        f"WHEN NOT ({booleans_ok}) THEN 'bad_type' "
        + (f"WHEN {perms_bad} THEN 'bad_permissions' " if asked("permissions") else "")
        + (f"WHEN {parents_bad} THEN 'bad_parent' " if asked("parents") else "")
        + "END"
    )


def valid_item_count() -> Column:
    """Number of decodable items in a parsed page's ``files`` (narrow, no explode)."""
    return F.coalesce(
        F.expr(f"size(filter(files, item -> ({item_reason_sql()}) IS NULL))"), F.lit(0))


def _string(key: str) -> Column:
    return F.expr(f"try_variant_get(item, '$.{key}', 'string')")


def _boolean(key: str) -> Column:
    return F.expr(f"try_variant_get(item, '$.{key}', 'boolean')")


def _json_text(key: str) -> Column:
    v = _get("item", key)
    return F.expr(f"CASE WHEN is_variant_null({v}) THEN NULL ELSE to_json({v}) END")


def _grants(columns: list[str] | None) -> Column:
    fields = ["'gpos', i"]
    fields += [f"'{col}', try_variant_get(g, '$.{key}', 'string')" for key, col in GRANT_STRING_KEYS if columns is None or col in columns]
    fields += [f"'{col}', try_variant_get(g, '$.{key}', 'boolean')" for key, col in GRANT_BOOLEAN_KEYS if columns is None or col in columns]
    return F.expr(
        "transform(try_variant_get(item, '$.permissions', 'array<variant>'), "
        f"(g, i) -> named_struct({', '.join(fields)}))")


def _parents() -> Column:
    return F.expr(
        f"CASE WHEN startswith({_type('item', 'parents')}, 'ARRAY') "
        "THEN try_variant_get(item, '$.parents', 'array<string>') END")


def item_columns(grant_columns: list[str] | None = None) -> list[Column]:
    """Typed item columns, decoded from the VARIANT column ``item``."""
    cols = [_string(k).alias(c) for k, c in FILE_STRING_KEYS]
    cols += [_boolean(k).alias(c) for k, c in FILE_BOOLEAN_KEYS]
    cols += [_json_text(k).alias(c) for k, c in FILE_JSON_KEYS]
    cols += [F.lit(None).cast(t).alias(c) for c, t in FILE_UNFILLED]
    cols += [_boolean(k).alias(c) for k, c in USER_BOOLEAN_KEYS]
    cols += [_string(k).alias(c) for k, c in USER_STRING_KEYS]
    cols += [_json_text(k).alias(c) for k, c in USER_JSON_KEYS]
    cols += [F.lit(None).cast("boolean").alias("modified_by_me")]
    cols += [_grants(grant_columns).alias("permissions"), _parents().alias("parents")]
    return cols


def decode_pages(pages: DataFrame, arrival_order: bool = False, grant_columns: list[str] | None = None,
                 fields: list[str] | None = None, mark_pages: bool = False) -> DataFrame:
    """Items of the chosen row of each page key, and one row per bad page row, from one parse.

    The chosen row is the earliest-fetched usable row.  Columns: the page key,
    ``item_pos`` (0-based position in ``files``, NULL on a bad page row),
    ``user_email``, ``fetched_at``, ``reason`` (NULL for a valid item) and the
    typed item columns of ``item_columns``.  Replays of a bad page row are
    reported once.  With ``arrival_order`` a page key is judged only on rows
    fetched up to its chosen row: earlier failed fetches are reported, later
    copies are not.  ``fields`` masks the items as ``select_fields`` does, before
    they are checked, so a bad value under another key does no harm.  With
    ``mark_pages`` every chosen page also gives a row without an item, at position -1.

    Rows are chosen before their items are exploded, in one window over the
    few stored copies of a page, which reuses the partitioning of ``spread_pages``.
    """
    earlier = (Window.partitionBy(*PAGE_KEY).orderBy("fetched_at", "_tie")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    used_at = F.min(F.when(F.col("usable"), F.col("fetched_at"))).over(earlier)
    bad_at = F.max(F.when(F.col("page_reason").isNotNull(), F.col("fetched_at"))).over(earlier)
    judged = (
        parse_pages(spread_pages(pages))
        .select(*PAGE_KEY, "user_email", "fetched_at", "files", "usable", "page_reason",
                F.xxhash64("body").alias("_tie"))
        .withColumns({"_used_at": used_at, "_bad_at": bad_at}))
    reported = "page_reason IS NOT NULL AND (_bad_at IS NULL OR _bad_at < fetched_at)"
    if arrival_order:
        reported += " AND (_used_at IS NULL OR _used_at = fetched_at)"
    marked = "_chosen" if mark_pages else "false"
    entries = judged.withColumns({"_chosen": F.expr("usable AND _used_at IS NULL"), "_reported": F.expr(reported)}).select(
        *PAGE_KEY, "user_email", "fetched_at", "page_reason", F.explode(F.expr(f"""
            concat(filter(array(named_struct('pos', CAST(NULL AS INT), 'item', CAST(NULL AS VARIANT))), x -> _reported),
                   filter(array(named_struct('pos', -1, 'item', CAST(NULL AS VARIANT))), x -> {marked}),
                   CASE WHEN _chosen THEN transform(files, (x, i) -> named_struct('pos', i, 'item', x))
                        ELSE filter(array(named_struct('pos', 0, 'item', CAST(NULL AS VARIANT))), x -> false) END)
            """)).alias("_entry"))
    decoded = (entries.select("*", F.col("_entry.pos").alias("item_pos"), F.col("_entry.item").alias("item"))
               .select(*PAGE_KEY, "item_pos", "user_email", "fetched_at",
                       F.when(F.col("item_pos").isNull(), F.col("page_reason"))
                       .when(F.col("item_pos") >= 0, F.expr(item_reason_sql(fields))).alias("reason"),
                       *item_columns(grant_columns)))
    return select_fields(decoded, fields)


def decode_items(pages: DataFrame, grant_columns: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """The valid items of ``decode_pages``, whose grants hold only ``grant_columns`` if given."""
    return (decode_pages(pages, grant_columns=grant_columns, fields=fields)
            .filter(F.col("item_pos").isNotNull() & F.col("reason").isNull()).drop("reason"))


def bad_rows(decoded: DataFrame) -> DataFrame:
    """The rows of ``decode_pages`` that belong in the quarantine."""
    return decoded.filter(F.col("reason").isNotNull()).select(*PAGE_KEY, "fetched_at", "item_pos", "reason")


def with_item_counts(items: DataFrame) -> DataFrame:
    """Add ``n_permissions`` and ``n_parents`` (0 when absent)."""
    return (
        items
        .withColumn("n_permissions", F.coalesce(F.size("permissions"), F.lit(0)).cast("int"))
        .withColumn("n_parents", F.coalesce(F.size("parents"), F.lit(0)).cast("int"))
    )


def listed_items(pages: DataFrame) -> DataFrame:
    """Valid items with their listing user, ingest position and child counts."""
    return with_item_counts(decode_items(pages)).select(
        *PAGE_KEY, "item_pos", "user_email", "id", "name", "mime_type",
        "n_permissions", "n_parents")


def listing_errors(pages: DataFrame) -> DataFrame:
    """Quarantine report: bad page rows and bad items of used pages.

    Page rows carry a NULL ``item_pos``; replays of one row are reported
    once.  A page row that is usable but has a non-string
    ``nextPageToken`` is reported as ``bad_token`` and its items still
    count.
    """
    return bad_rows(decode_pages(pages))


# Item columns controlled by each JSON key, for field selection.
_FIELD_COLUMNS = {
    **{k: [c] for k, c in FILE_STRING_KEYS},
    **{k: [c] for k, c in FILE_BOOLEAN_KEYS},
    **{k: [c] for k, c in FILE_JSON_KEYS},
    **{k: [c] for k, c in USER_BOOLEAN_KEYS},
    **{k: [c] for k, c in USER_STRING_KEYS},
    **{k: [c] for k, c in USER_JSON_KEYS},
    "permissions": ["permissions"],
    "parents": ["parents"],
}


def select_fields(items: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Keep the named item fields (JSON keys); every other field becomes NULL.

    ``id`` is always kept.  An omitted ``permissions`` or ``parents`` yields
    no child rows downstream.  ``None`` keeps everything.
    """
    if fields is None:
        return items
    keep = set(fields) | {"id"}
    unknown = keep - set(_FIELD_COLUMNS)
    if unknown:
        raise ValueError(f"unknown item fields: {sorted(unknown)}")
    out = items
    dtypes = dict(items.dtypes)
    for key, columns in _FIELD_COLUMNS.items():
        if key in keep:
            continue
        for c in columns:
            if c in dtypes:
                out = out.withColumn(c, F.lit(None).cast(dtypes[c]))
    return out


def filter_listing(items: DataFrame, condition: Column | str) -> DataFrame:
    """Limit ingest to items that satisfy ``condition``.

    A dropped item contributes to no table, so a dropped folder becomes a
    placeholder for its children when the hierarchy is rebuilt.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return items.filter(F.coalesce(cond, F.lit(False)))


def latest_resume_tokens(tokens: DataFrame) -> DataFrame:
    """Per ``(run_seq, user_email)`` the token recorded last (ties: smallest)."""
    order = F.struct(F.negative(F.unix_micros("recorded_at")), F.col("page_token"))
    return tokens.groupBy("run_seq", "user_email").agg(
        F.min_by("page_token", order).alias("page_token"))


def resume_starts(pages: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per token owner: the latest token and the first page fetched with it.

    ``start_page_seq`` is NULL when the token matches no stored page.
    """
    latest = latest_resume_tokens(tokens)
    found = (
        pages.select("run_seq", "user_email", "page_token", "page_seq")
        .join(latest, ["run_seq", "user_email", "page_token"], "inner")
        .groupBy("run_seq", "user_email").agg(F.min("page_seq").alias("start_page_seq"))
    )
    return latest.join(found, ["run_seq", "user_email"], "left")


def resume_listing(pages: DataFrame, tokens: DataFrame) -> DataFrame:
    """Keep each user's page fetched with their resume token and every later page.

    Users without a token keep all their pages; users whose token matches
    no page keep none.  The token side has one row per listing, so adaptive
    execution broadcasts it when its measured size allows and otherwise
    falls back to a shuffle join, splitting a hot user's partition.
    """
    starts = resume_starts(pages, tokens).select(
        "run_seq", "user_email", F.lit(True).alias("_has_token"), "start_page_seq")
    joined = pages.join(starts, ["run_seq", "user_email"], "left")
    keep = F.col("_has_token").isNull() | (
        F.col("start_page_seq").isNotNull() & (F.col("page_seq") >= F.col("start_page_seq")))
    return joined.filter(keep).select(*PAGE_COLUMNS)


def unmatched_resume_tokens(pages: DataFrame, tokens: DataFrame) -> DataFrame:
    """Latest tokens that match no stored page of their user's run."""
    return (resume_starts(pages, tokens)
            .filter(F.col("start_page_seq").isNull())
            .select("run_seq", "user_email", "page_token"))
