"""Near-duplicate vectors by cosine, found through sharded small-world graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import hnsw
from canopy.llm.graph import components
from canopy.llm.vector_shards import build_shards, load, spread_searches, usable
from canopy.session import materialize


def _audit(threshold: float):
    """The beam that finds 99.9 % of the links of vectors that lie just within ``threshold`` of sampled nodes."""
    def run(graph: hnsw.Graph) -> int:
        return hnsw.audited_beam(graph, hnsw.near_nodes(graph, min(threshold + 1e-4, 1.0)), lambda s: threshold - 1e-5, 0.999)
    return run


def _linked(shard, queries: np.ndarray, threshold: float, beam: int) -> np.ndarray:
    """Which of the shard's vectors (columns) each query (rows) links with, decided in double precision."""
    _, vectors, graph = shard
    linked = np.zeros((len(queries), len(vectors)), dtype=bool)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = threshold - 1e-5
    for rows, hits, score in hnsw.search_until(graph, hnsw.unit(queries), beam, lambda s: near):
        row, column = np.nonzero(score >= near)
        query, hit = rows[row], hits[row, column]
        for at in range(0, len(query), 1 << 16):
            q, h = query[at : at + (1 << 16)], hit[at : at + (1 << 16)]
            exact = np.einsum("ij,ij->i", queries[q], vectors[h]) / np.linalg.norm(queries[q], axis=1)
            linked[q[exact >= threshold], h[exact >= threshold]] = True
    return linked


def _smallest_linked(linked: np.ndarray, label: np.ndarray, other: np.ndarray) -> np.ndarray:
    found = label.copy()
    for at in range(0, len(linked), 512):
        block = np.where(linked[at : at + 512], other, np.iinfo(np.int64).max).min(axis=1)
        found[at : at + 512] = np.minimum(found[at : at + 512], block)
    return found


def _weighed(linked: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """How many vectors each row links with, when a column stands for several copies."""
    blocks = [linked[at : at + 512] @ copies.astype(float) for at in range(0, len(linked), 512)]
    return np.concatenate(blocks).astype(np.int64)


def _link_shards(threshold: float):
    """Links between two shards, or within one, as a count and a local group for each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                one, two = load(row["one"]), load(row["two"])
                same = row["one"]["shard"] == row["two"]["shard"]
                linked = _linked(two, one[1], threshold, max(row["one"]["beam"], row["two"]["beam"]))
                if same:
                    linked |= linked.T
                    np.fill_diagonal(linked, False)
                left, right, before = one[0], two[0], None
                while before is None or (left != before).any():
                    before = left
                    right = _smallest_linked(linked.T, right, left)
                    left = _smallest_linked(linked, left, right)
                    if same:
                        left = right = np.minimum(left, right)
                copies = [np.frombuffer(row[side]["copies"], np.int64) for side in ("one", "two")]
                sides = [(one[0], _weighed(linked, copies[1]), left)] + ([] if same else [(two[0], _weighed(linked.T, copies[0]), right)])
                for ids, count, label in sides:
                    some = count > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[some]), pa.array(count[some]), pa.array(label[some])],
                        names=["id", "links", "label"])
    return run


def embedding_components(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                         label_column: str = "label", threshold: float = 0.98) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``threshold``, directly or through others.

    Returns one row per input row: ``id_column``, ``n_links`` (vectors linked
    directly), ``component_id`` (smallest id in the group) and ``kept`` (whether
    the row is that id).  Vectors that are null, zero or hold null or non-finite
    components, and rows without a label, link with nothing.  Rows that repeat an
    id share one vector, the smallest.  Every shard is searched from every other
    shard of its label, with beams that passed a recall audit and widen while a
    vector still finds links; no link below the threshold is reported.  Equal
    vectors are searched as one.
    """
    vectors = usable(rows.where(F.col(label_column).isNotNull()), id_column, vector_column, label_column)
    vectors = materialize(vectors.withColumn("content", F.sha2(F.col("vector").cast("string"), 256)), "vectors")
    same = [label_column, "content"]
    distinct = vectors.groupBy(*same).agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"), F.any_value("width").alias("width"))
    shards = build_shards(distinct.withColumnRenamed("first", "id").drop("content"), [label_column], _audit(threshold))
    whole = F.struct(*shards.columns)
    one = shards.select(F.col(label_column).alias("label"), "width", "shard", whole.alias("one"))
    two = shards.select(F.col(label_column).alias("label"), "width", F.col("shard").alias("other"), whole.alias("two"))
    pairs = shards.groupBy(label_column, "width").count().agg(F.sum(F.expr("count * (count + 1) / 2"))).first()[0]
    tasks = spread_searches(one.join(two, ["label", "width"]).where("shard <= other"), int(pairs or 0),
                            "label", "width", "shard", "other").select("one", "two")
    found = materialize(tasks.mapInArrow(_link_shards(threshold), "id long, links long, label long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (vectors.select("id", *same).join(distinct.select(*same, "first", "copies"), same)
             .join(links.withColumnRenamed("id", "first"), "first", "left")
             .join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                     F.coalesce("component", "first").alias("component")))
    own = F.col(id_column).cast("long")
    return (rows.select(own.alias("own")).join(named, F.col("own") == F.col("id"), "left")
            .select(F.col("own").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "own").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))))
