"""Jobs that keep a stored catalog in step with later crawls: paths, versions of files, and files that are gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import crawl as C
from canopy.operators import hierarchy as H
from canopy.operators.history import add_runs, run_states
from canopy.operators.upkeep import update_paths
from canopy.plans.ingest import ingest_pages
from canopy.plans.jobs import rebuild_hierarchy
from canopy.schemas import PAGE_KEY
from canopy.session import materialize, scratch_path
from canopy.sources import listing as L
from canopy.sources.catalog_store import CatalogStore
from canopy.sources.tables import Catalog


def update_hierarchy(store: CatalogStore) -> DataFrame:
    """Bring the store's paths and labels in step with its files and parent links; returns the paths that changed.

    The stored paths say what they were built from, so this also picks up changes
    of an earlier run that was cut off.  Without any change nothing is written.
    """
    files = store.read("files").dropDuplicates(["id"])
    parents = store.read("parents").select("file_id", "parent_id")
    nodes = materialize(H.hierarchy_nodes(files, parents), "upkeep-nodes")
    update = update_paths(store.read("paths"), nodes, materialize(H.hierarchy_edges(files, parents), "upkeep-edges"))
    changes = materialize(update.changes, "path-changes")
    if not changes.isEmpty():
        # Labels first: the next run starts from the paths, so it repeats this one if only labels were written.
        store.overwrite("labels", H.path_labels(update.paths))
        store.overwrite("paths", update.paths)
    return changes


def hierarchy_upkeep(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the saved pages into the stored catalog and update its paths; returns the paths that changed, with both labels."""
    store = CatalogStore(spark, target or scratch_path(spark, "hierarchy-upkeep"), base=base)
    if store.read("paths") is None:
        rebuild_hierarchy(store)
    ingest_pages(Catalog(spark, base).listing_pages, store)
    return update_hierarchy(store)


def record_history(pages: DataFrame, store: CatalogStore) -> DataFrame:
    """Add the runs of ``pages`` that are later than those in the store's history; returns all versions."""
    states = run_states(L.decode_items(pages, grant_columns=["id"]))
    return store.spark.read.parquet(store.overwrite("history", add_runs(store.read("history"), states)))


def catalog_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every file's versions over the runs of both crawls; a page that both hold is taken from the first."""
    c = Catalog(spark, base)
    pages = c.listing_pages.unionByName(c.recrawl_pages.join(c.listing_pages.select(*PAGE_KEY), PAGE_KEY, "left_anti"))
    return record_history(pages, CatalogStore(spark, target or scratch_path(spark, "history")))


def retire_files(pages: DataFrame, store: CatalogStore) -> DataFrame:
    """Take files out of the store that a later full crawl shows to be gone; returns the status of all (see ``file_presence``).

    Their grants, views and own parent links go with them, in one step.  What lay
    in a retired folder keeps its link to it, so the hierarchy shows a placeholder.
    """
    status = materialize(C.file_presence(pages, store.read("files"), store.read("user_files")), "file-presence")
    gone = status.where("status = 'gone'").select("id")
    if not gone.isEmpty():
        of_file = gone.withColumnRenamed("id", "file_id")
        store.replace({name: store.read(name).join(ids, ids.columns, "left_anti") for name, ids in
                       {"files": gone, "user_files": gone, "permissions": of_file, "parents": of_file}.items()})
    return status


def catalog_retirement(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Retire stored files that the later full crawl no longer finds; returns the status of every stored file."""
    store = CatalogStore(spark, target or scratch_path(spark, "retirement"), base=base)
    return retire_files(Catalog(spark, base).recrawl_pages, store)
