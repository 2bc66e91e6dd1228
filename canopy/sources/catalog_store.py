"""A catalog stored as Parquet folders: append base rows, replace derived ones.

Base tables (``files``, ``user_files``, ``permissions``, ``parents`` and the
``quarantine`` report) only ever grow: new rows are appended after an
anti-join against what is stored, so replaying the same input adds nothing.
Derived tables (``paths``, ``labels``) are overwritten whole, and so is the
``history`` of files, which can't be rebuilt and so outlives every ``replace``.

A store can sit on top of a read-only base folder (for example an earlier
crawl's export): reads see the base rows plus everything appended here,
and writes go only to the store's own folder.

``replace`` swaps all base tables at once: they are written to a new
generation folder, which counts only once its marker file is there.  Until then
readers see the generation before, whatever part of the new one is written.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.schemas import STORED_NAMES

BASE_TABLES = ("files", "user_files", "permissions", "parents", "quarantine")
DERIVED_TABLES = ("paths", "labels")
HISTORY_TABLES = ("history",)
COMMITTED = "_COMMITTED"


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in whatever file system it names."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


class CatalogStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None,
                 base_names: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.base = base
        self.base_names = dict(STORED_NAMES if base_names is None else base_names)

    def path(self, name: str) -> str:
        return os.path.join(self.root if name in HISTORY_TABLES else self._generation() or self.root, name)

    def _generation(self) -> str | None:
        """The folder of the newest complete generation; None while the tables were never replaced."""
        hpath, fs = self._fs(os.path.join(self.root, "generations"))
        if not fs.exists(hpath):
            return None
        done = sorted(str(st.getPath()) for st in fs.listStatus(hpath) if self._exists(f"{st.getPath()}/{COMMITTED}"))
        return done[-1] if done else None

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Replace these base tables in one step for every reader; the others are carried over, derived ones must be built anew."""
        others = {name: self.read(name) for name in BASE_TABLES if name not in tables}
        tables = tables | {name: rows for name, rows in others.items() if rows is not None}
        folder = os.path.join(self.root, "generations", f"g{time.time_ns():020d}")
        for name, rows in tables.items():
            rows.write.mode("errorifexists").parquet(os.path.join(folder, name))
        marker, fs = self._fs(os.path.join(folder, COMMITTED))
        fs.create(marker, False).close()

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def has(self, name: str) -> bool:
        return self._exists(self.path(name)) or self._base_path(name) is not None

    def _base_path(self, name: str) -> str | None:
        if self.base is None or name not in self.base_names or self._generation():
            return None
        p = os.path.join(self.base, f"{self.base_names[name]}.parquet")
        return p if self._exists(p) else None

    def _fs(self, path: str):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _latest_version(self, name: str) -> str | None:
        hpath, fs = self._fs(self.path(name))
        if not fs.exists(hpath):
            return None
        versions = sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                          if st.isDirectory() and st.getPath().getName().startswith("v")
                          and self._exists(f"{st.getPath()}/_SUCCESS"))  # an interrupted write has none
        return os.path.join(self.path(name), versions[-1]) if versions else None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Stored rows of ``name`` (base rows first), or an empty frame / None.

        An overwritten table reads its newest version.
        """
        if name in DERIVED_TABLES + HISTORY_TABLES:
            latest = self._latest_version(name)
            if latest is not None:
                return self.spark.read.parquet(latest)
            return self.spark.createDataFrame([], schema) if schema is not None else None
        parts = []
        bp = self._base_path(name)
        if bp is not None:
            parts.append(self.spark.read.parquet(bp))
        if self._exists(self.path(name)):
            parts.append(self.spark.read.parquet(self.path(name)))
        if not parts:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, rows: DataFrame) -> str:
        """Replace a derived or history table by writing a new version beside the old ones.

        Nothing is deleted: readers switch to the newest complete version,
        and older versions stay until their owner removes them.
        """
        path = os.path.join(self.path(name), f"v{time.time_ns():020d}")
        rows.write.mode("errorifexists").parquet(path)
        return path

    def max_db_id(self) -> int:
        files = self.read("files")
        if files is None or "db_id" not in files.columns:
            return 0
        top = files.agg(F.max("db_id")).first()[0]
        return int(top or 0)

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every stored table as a temporary view for ad hoc SQL."""
        names = []
        for name in BASE_TABLES + DERIVED_TABLES + HISTORY_TABLES:
            df = self.read(name)
            if df is not None:
                df.createOrReplaceTempView(prefix + name)
                names.append(prefix + name)
        return names
