"""Catalog integrity: declared keys, references and lengths, orphans, compaction.

Parquet enforces none of the catalog's constraints, so they are checked as
queries: every check is a grouping or an anti-join, never a scan on the
driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.schemas import MAX_LENGTHS

# Key columns of each stored table.
TABLE_KEYS = {
    "drive_files": ["id"],
    "file_grants": ["file_id", "id"],
    "file_parents": ["file_id", "parent_id"],
    "user_file_views": ["id", "user_email"],
}
# Column that must name a stored file, per child table.
FILE_REFERENCES = {"file_grants": "file_id", "file_parents": "file_id", "user_file_views": "id"}


def key_text(keys: list[str]) -> F.Column:
    """Key values joined with '|' (a NULL value becomes an empty segment)."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def _violations(name: str, rule: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "key_text")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, key) for NULL keys, duplicate keys, missing
    files and over-long values.  ``tables`` maps stored table names to rows.
    """
    files = tables["drive_files"].select("id")
    parts = []
    for name, keys in TABLE_KEYS.items():
        df = tables[name]
        null_cond = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        parts.append(_violations(name, "null_key",
                                 df.filter(null_cond).select(key_text(keys).alias("key_text")).distinct()))
        dup = (df.filter(~null_cond).groupBy(*keys).count().filter(F.col("count") > 1)
               .select(key_text(keys).alias("key_text")))
        parts.append(_violations(name, "duplicate_key", dup))
        if name in FILE_REFERENCES:
            ref = FILE_REFERENCES[name]
            missing = (df.join(files.select(F.col("id").alias(ref)), ref, "left_anti")
                       .select(key_text(keys).alias("key_text")).distinct())
            parts.append(_violations(name, "missing_file", missing))
        long_cols = [c for c in MAX_LENGTHS if c in df.columns]
        if long_cols:
            too_long = reduce(lambda a, b: a | b,
                              [F.coalesce(F.char_length(c) > MAX_LENGTHS[c], F.lit(False)) for c in long_cols])
            parts.append(_violations(name, "too_long",
                                     df.filter(too_long).select(key_text(keys).alias("key_text")).distinct()))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(files: DataFrame, grants: DataFrame, parents: DataFrame, views: DataFrame) -> DataFrame:
    """Per child table and unknown file id: how many distinct rows point at it."""
    ids = files.select("id").distinct()
    parts = []
    for name, df, ref in (("file_grants", grants, "file_id"), ("file_parents", parents, "file_id"),
                          ("user_file_views", views, "id")):
        parts.append(
            df.distinct()
            .join(ids.select(F.col("id").alias(ref)), ref, "left_anti")
            .groupBy(F.col(ref).alias("file_id")).agg(F.count("*").alias("rows"))
            .select(F.lit(name).alias("table_name"), "file_id", "rows"))
    return reduce(DataFrame.unionByName, parts)


def compact_files(files: DataFrame) -> DataFrame:
    """One row per id: the row with the smallest ``db_id`` (copies count once)."""
    cols = [c for c in files.columns if c != "id"]
    return (files.groupBy("id").agg(F.min_by(F.struct(*cols), F.col("db_id")).alias("_w"))
            .select("id", *[F.col(f"_w.{c}").alias(c) for c in cols])
            .select(*files.columns))


def compact_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; any one of differing rows may stay."""
    return df.dropDuplicates(keys)


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its number of rows, and in how many the column isn't NULL.  One pass over the table."""
    columns = table.columns
    counted = table.agg(F.count("*").alias("_rows"), *(F.count(c).alias(c) for c in columns))
    filled = F.array(*(F.struct(F.lit(c.lower()).alias("column_name"), F.col("_rows").alias("rows"), F.col(c).alias("filled")) for c in columns))
    return counted.select(F.lit(name).alias("table_name"), F.explode(filled).alias("c")).select("table_name", "c.*")
