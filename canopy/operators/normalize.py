"""Turn decoded items into the four catalog tables, first copy winning.

Ingest order is ``ord = (run_seq, user_seq, page_seq, item_pos)``.  For
every table key the row from the lowest ``ord`` wins whole: a later copy
never updates it or fills its NULLs.  Child rows accumulate: every copy of a
file contributes its grants and parent links, not only the winning copy.

First-wins is a ``min_by`` aggregate, so Spark combines map-side before the
shuffle; a file listed by every user (a hot key) costs one partial row per
map task rather than one row per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions import first_owner_email
from canopy.schemas import (
    FILES_COLUMNS,
    ORD_COLS,
    PARENTS_COLUMNS,
    PERMISSIONS_COLUMNS,
    USER_FILES_COLUMNS,
)


def ord_struct(extra: list[str] | None = None) -> Column:
    return F.struct(*[F.col(c) for c in ORD_COLS + (extra or [])])


def first_wins(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``."""
    values = [c for c in columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*values), order).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])
    )


def last_wins(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order``, NULLs included."""
    values = [c for c in columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values]))


def extract_files(items: DataFrame, extra: list[str] | None = None, columns: list[str] = FILES_COLUMNS) -> DataFrame:
    """The files table: one row per id, from its lowest-ord copy.

    Name the ``columns`` needed: a winner is kept as one struct, out of which
    Spark can't prune fields.
    ``extra`` names further item columns to carry from the winning copy
    (``user_email`` as the first listing user, the ``ord`` columns, ...).
    """
    cols = [c for c in ["id", *columns] if c in items.columns]
    cols = list(dict.fromkeys(cols))
    cols += [c for c in (extra or []) if c not in cols]
    return first_wins(items, ["id"], ord_struct(), cols)


def extract_user_files(items: DataFrame) -> DataFrame:
    """The user_files table: one row per (id, listing user)."""
    return first_wins(items, ["id", "user_email"], ord_struct(), USER_FILES_COLUMNS)


def flatten_grants(items: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every grant of every item copy, with its ``ord`` and position ``gpos``.

    ``carry`` names further item columns to keep on each grant row.
    """
    keep = ORD_COLS + ["user_email"] + [c for c in (carry or []) if c not in ORD_COLS + ["user_email"]]
    return (
        items.select(*keep, F.col("id").alias("file_id"), F.explode("permissions").alias("g"))
        .select(*keep, "file_id", "g.*")
    )


def extract_permissions(items: DataFrame) -> DataFrame:
    """The permissions table, as far as decoded: one row per (grant id, file), first occurrence wins."""
    grants = flatten_grants(items)
    columns = [c for c in PERMISSIONS_COLUMNS if c in grants.columns]
    return first_wins(grants, ["id", "file_id"], ord_struct(["gpos"]), columns).select(*columns)


def extract_parents(items: DataFrame) -> DataFrame:
    """The parents table: distinct (file, parent) edges over every copy."""
    return (
        items.select(F.col("id").alias("file_id"), F.explode("parents").alias("parent_id"))
        .distinct()
        .select(*PARENTS_COLUMNS)
    )


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored yet (ON CONFLICT DO NOTHING).

    ``incoming`` must already hold one row per key.
    """
    return incoming.join(existing.select(*keys), keys, "left_anti")


def replace_stored(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming``, and those of ``existing`` whose key it lacks, once per key."""
    kept = existing.dropDuplicates(keys).join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)


def with_owner_email(files: DataFrame) -> DataFrame:
    return files.withColumn("owner_email", first_owner_email("owners"))
