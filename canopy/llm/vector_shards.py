"""Vectors dealt into shards of bounded size, each stored with its search graph."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import hnsw
from canopy.llm.shingles import mix
from canopy.session import materialize

SHARD_ROWS = 8192
MOST_TASKS = 20000  # beyond it, tasks take several searches each
FIELDS = "ids binary, vectors binary, width int, links array<binary>, beam int, copies binary"


def usable(rows: DataFrame, id_column: str, vector_column: str, *keys: str) -> DataFrame:
    """One row (id, vector, width, *keys) per id that has a vector fit for cosines.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    are left out.  Where an id is repeated, the smallest (keys, vector) counts.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    one = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), *keys)
    return (one.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(~bad & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min(F.struct(*keys, "vector")).alias("v"))
            .select("id", "v.*", F.size("v.vector").alias("width")))


def matrix(column, width: int) -> np.ndarray:
    """An Arrow list column of equally long vectors as a 2-D array."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _build(keys: list[str], audit: Callable[[hnsw.Graph], int]):
    def run(table: pa.Table) -> pa.Table:
        width = table.column("width")[0].as_py()
        ids = table.column("id").to_numpy()
        order = np.lexsort((ids, mix(ids.view(np.uint64))))  # random, yet the same in every run
        ids, vectors = ids[order], matrix(table.column("vector"), width)[order]
        graph = hnsw.build(hnsw.unit(vectors))
        beam = audit(graph)
        copies = table.column("copies").to_numpy()[order] if "copies" in table.column_names else np.ones(len(ids), np.int64)
        own = {k: table.column(k).slice(0, 1) for k in [*keys, "shard"]}
        return pa.table(own | {
            "ids": [ids.tobytes()], "vectors": [vectors.tobytes()], "width": pa.array([width], pa.int32()),
            "links": [[x.tobytes() for x in graph.layers]], "beam": pa.array([beam], pa.int32()),
            "copies": [copies.tobytes()]})
    return run


def build_shards(vectors: DataFrame, keys: list[str], audit: Callable[[hnsw.Graph], int], shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write one row per shard: ids, vectors and the graph's layers as flat arrays, and the beam that ``audit`` found.

    Vectors share a shard only if ``keys`` and their length are equal; a group
    takes as many shards as keep each near ``shard_rows``.  A column ``copies``
    (long), if there, is stored beside the ids.
    """
    by = [*keys, "width"]
    sizes = vectors.groupBy(*by).agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    total = int(sizes.agg(F.sum("shards")).first()[0] or 1)
    kinds = dict(vectors.dtypes)
    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), "shard long", FIELDS])
    built = (vectors.join(sizes, by).withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))
             .repartition(4 * total, *by, "shard").groupBy(*by, "shard")
             .applyInArrow(_build(keys, audit), schema))
    return materialize(built, "vector-shards")


def spread_searches(searches: DataFrame, count: int, *keys: str) -> DataFrame:
    """Deal searches, which are few and small but slow, to tasks of their own; adaptive merging goes by bytes."""
    return searches.repartition(min(4 * max(count, 1), MOST_TASKS), F.xxhash64(*keys))


def load(row: dict) -> tuple[np.ndarray, np.ndarray, hnsw.Graph]:
    """Ids, original vectors and graph of one stored shard."""
    ids = np.frombuffer(row["ids"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), row["width"])
    sizes = hnsw.levels(len(ids))
    layers = [np.frombuffer(x, np.int32).reshape(n, -1) for x, n in zip(row["links"], sizes, strict=True)]
    return ids, vectors, hnsw.Graph(hnsw.unit(vectors), layers)


def cosines(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Cosines in double precision of each row of ``one`` with the rows of ``many`` beside it."""
    dots = np.einsum("id,ijd->ij", one, many)
    return dots / (np.linalg.norm(one, axis=1)[:, None] * np.linalg.norm(many, axis=2))
