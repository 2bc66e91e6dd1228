"""Questions answered from the stored catalog and its rebuilt hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import SENSITIVE_KEYWORDS
from canopy.operators import above as A
from canopy.operators import hierarchy as H
from canopy.operators import quality as Q
from canopy.operators import reports as R
from canopy.operators.approx import distinct_estimate, percentiles_with_exact_max, top_parents
from canopy.operators.cycles import cycle_members as _cycle_members
from canopy.sources.tables import Catalog

DRIVE_ROOTS = ["0AqZr7TtVb31Uk9PVA"]
CUSTOM_KEYWORDS = ["password", "budget", "résumé"]
STALE_CUTOFF = "2024-01-01T00:00:00.000Z"
SEARCH_TERM = "budget"
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


class StoredHierarchy:
    """Nodes, edges and paths of one stored catalog, built once per instance."""

    def __init__(self, spark: SparkSession, base: str):
        self.catalog = Catalog(spark, base)
        self.files = self.catalog.files_distinct()
        self.parents = self.catalog.file_parents.select("file_id", "parent_id")
        self._paths = None

    @property
    def nodes(self) -> DataFrame:
        return H.hierarchy_nodes(self.files, self.parents)

    @property
    def edges(self) -> DataFrame:
        return H.hierarchy_edges(self.files, self.parents)

    @property
    def paths(self) -> DataFrame:
        if self._paths is None:
            self._paths = H.build_paths(self.nodes, self.edges)
        return self._paths

    @property
    def bare_paths(self) -> DataFrame:
        """The paths without names."""
        if self._paths is None:
            self._paths = H.build_paths(self.nodes, self.edges, names=False)
        return self._paths

    @property
    def labels(self) -> DataFrame:
        return H.path_labels(self.paths)


def dangling_parents(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return H.dangling_parents(h.files, h.parents)


def hierarchy_nodes(spark: SparkSession, base: str) -> DataFrame:
    return StoredHierarchy(spark, base).nodes.select("id", "name", "mime_type", "is_placeholder")


def root_nodes(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return H.root_nodes(h.nodes, h.edges).select("id", "name", "is_placeholder")


def file_paths(spark: SparkSession, base: str) -> DataFrame:
    return H.file_paths(StoredHierarchy(spark, base).bare_paths)


def path_segments(spark: SparkSession, base: str) -> DataFrame:
    return H.path_segments(StoredHierarchy(spark, base).paths)


def path_labels(spark: SparkSession, base: str) -> DataFrame:
    return StoredHierarchy(spark, base).labels


def ancestor_pairs(spark: SparkSession, base: str) -> DataFrame:
    return H.ancestor_pairs(StoredHierarchy(spark, base).bare_paths)


def descendants_of_drive_root(spark: SparkSession, base: str, ancestors: list[str] | None = None) -> DataFrame:
    return H.ancestor_pairs(StoredHierarchy(spark, base).bare_paths, ancestors=ancestors or DRIVE_ROOTS)


def subtree_sizes(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return H.subtree_sizes(h.bare_paths, h.nodes)


def largest_folders(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return R.largest_folders(H.subtree_sizes(h.paths, h.nodes), h.files, h.labels)


def owner_file_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.owner_counts(Catalog(spark, base).file_grants, distinct_keys=True)


def exposed_sensitive_files(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return R.exposed_files(h.files, h.catalog.file_grants, h.labels, SENSITIVE_KEYWORDS)


def exposed_files_custom_keywords(spark: SparkSession, base: str, keywords: list[str] | None = None) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return R.exposed_files(h.files, h.catalog.file_grants, h.labels, keywords or CUSTOM_KEYWORDS).select(
        "id", "perm_type", "domain", "owner", "label")


def trashed_but_shared_files(spark: SparkSession, base: str) -> DataFrame:
    c = Catalog(spark, base)
    return R.trashed_but_shared(c.files_distinct(), c.file_grants)


def stale_public_files(spark: SparkSession, base: str, cutoff: str = STALE_CUTOFF) -> DataFrame:
    c = Catalog(spark, base)
    return R.stale_public_files(c.files_distinct(), c.file_grants, cutoff)


def shared_drive_inventory(spark: SparkSession, base: str) -> DataFrame:
    c = Catalog(spark, base)
    return R.shared_drive_inventory(c.files_distinct(), c.file_grants)


def orphan_grants(spark: SparkSession, base: str) -> DataFrame:
    c = Catalog(spark, base)
    return Q.orphan_rows(c.drive_files, c.file_grants, c.file_parents, c.user_file_views)


def files_without_owner(spark: SparkSession, base: str) -> DataFrame:
    c = Catalog(spark, base)
    return R.files_without_owner(c.files_distinct(), c.file_grants)


def user_access_summary(spark: SparkSession, base: str) -> DataFrame:
    c = Catalog(spark, base)
    views = c.user_file_views.select("id", "user_email", "viewed_by_me", "shared_with_me_time")
    return R.user_access_summary(views.dropDuplicates(["id", "user_email"]), c.file_grants,
                                 c.drive_files.select("id").distinct())


def grant_type_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.grant_type_summary(Catalog(spark, base).file_grants)


def label_name_search(spark: SparkSession, base: str, term: str = SEARCH_TERM) -> DataFrame:
    return R.label_search(StoredHierarchy(spark, base).labels, term)


def unreachable_nodes(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return H.unreachable_nodes(h.files, h.parents)


def cycle_members(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return _cycle_members(h.edges)


def multi_parent_files(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return R.multi_parent_files(h.files, h.parents)


def node_depths(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return A.node_depths(h.nodes, h.edges)


def distinct_files_under_folder(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    return A.distinct_under_folder(A.nodes_above(h.edges), h.nodes, h.edges)


def inherited_public_exposure(spark: SparkSession, base: str) -> DataFrame:
    h = StoredHierarchy(spark, base)
    exposing = R.exposing_folders(h.files, h.catalog.file_grants)
    return R.inherited_public_exposure(A.nodes_above(h.edges, among=exposing), exposing)


def external_domain_shares(spark: SparkSession, base: str) -> DataFrame:
    c = Catalog(spark, base)
    return R.external_domain_shares(c.files_distinct(), c.file_grants)


def sampled_path_audit(spark: SparkSession, base: str, fraction: float = SAMPLE_FRACTION,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    return R.sample_paths(StoredHierarchy(spark, base).labels, fraction, seed)


def approx_children_count_percentiles(spark: SparkSession, base: str) -> DataFrame:
    sizes = subtree_sizes(spark, base)
    return percentiles_with_exact_max(sizes, "children_count", [0.5, 0.9, 0.99, 1.0])


def approx_top_parent_fanout(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return top_parents(Catalog(spark, base).file_parents, k)


def approx_grants_per_domain(spark: SparkSession, base: str) -> DataFrame:
    grants = Catalog(spark, base).file_grants.filter(
        (F.col("perm_type") == "domain") & F.col("domain").isNotNull())
    return distinct_estimate(grants.select(F.lower("domain").alias("domain"), "file_id"),
                             "domain", "file_id", "approx_files")


def permission_inheritance_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Files that lack the wide sharing of a folder somewhere above them."""
    h = StoredHierarchy(spark, base)
    exposing = R.exposing_folders(h.files, h.catalog.file_grants)
    return R.inheritance_gaps(h.files, h.catalog.file_grants, A.nodes_above(h.edges, among=exposing))


def effective_access(spark: SparkSession, base: str) -> DataFrame:
    """Who reaches each stored file, once sharing passes down from everything above it."""
    h = StoredHierarchy(spark, base)
    shared = h.catalog.file_grants.select(F.col("file_id").alias("id"))
    return R.effective_access(A.nodes_above(h.edges, among=shared), h.files, h.catalog.file_grants)


def owner_departure_impact(spark: SparkSession, base: str) -> DataFrame:
    """What is at stake when an owner's account is closed."""
    h = StoredHierarchy(spark, base)
    return R.owner_departure_impact(A.nodes_above(h.edges), h.files, h.catalog.file_grants)


def single_home_tree(spark: SparkSession, base: str) -> DataFrame:
    """The many-parent hierarchy as a plain tree with one home per file."""
    h = StoredHierarchy(spark, base)
    return H.single_home_tree(h.nodes, h.edges)


def dormant_folders(spark: SparkSession, base: str, cutoff: str = STALE_CUTOFF) -> DataFrame:
    """Whole folders that can be archived, because nothing in them has changed since ``cutoff``."""
    h = StoredHierarchy(spark, base)
    return A.dormant_folders(A.nodes_above(h.edges), h.nodes, h.edges, h.files, cutoff)
