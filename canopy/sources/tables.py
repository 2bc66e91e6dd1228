"""Readers for the stored catalog and crawl tables (Parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``{base}/{name}.parquet``, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


class Catalog:
    """Lazy handles on the tables under one folder.

    ``listing_pages`` and ``resume_tokens`` hold the raw crawl; ``drive_files``,
    ``file_grants``, ``file_parents`` and ``user_file_views`` hold the stored
    catalog.  Stored tables may contain replayed whole rows; the ``*_distinct``
    accessors drop them.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.base, name, columns)

    @property
    def listing_pages(self) -> DataFrame:
        from canopy.sources.listing import read_listing_pages
        return read_listing_pages(self.spark, table_path(self.base, "listing_pages"))

    @property
    def recrawl_pages(self) -> DataFrame:
        from canopy.sources.listing import read_listing_pages
        return read_listing_pages(self.spark, table_path(self.base, "recrawl_pages"))

    @property
    def resume_tokens(self) -> DataFrame:
        return self.table("resume_tokens")

    @property
    def drive_files(self) -> DataFrame:
        return self.table("drive_files")

    @property
    def file_grants(self) -> DataFrame:
        return self.table("file_grants")

    @property
    def file_parents(self) -> DataFrame:
        return self.table("file_parents")

    @property
    def user_file_views(self) -> DataFrame:
        return self.table("user_file_views")

    def files_distinct(self, columns: list[str] | None = None) -> DataFrame:
        """One row per stored file id (rows sharing an id are copies)."""
        df = self.drive_files
        if columns:
            df = df.select(*dict.fromkeys(["id"] + list(columns)))
        return df.dropDuplicates(["id"])

    def grants_distinct(self) -> DataFrame:
        return self.file_grants.distinct()

    def parents_distinct(self) -> DataFrame:
        return self.file_parents.select("file_id", "parent_id").distinct()

    def views_distinct(self) -> DataFrame:
        return self.user_file_views.distinct()
