"""Approximate nearest neighbours by cosine, over sharded small-world graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm import hnsw
from canopy.llm.vector_shards import build_shards, cosines, load, matrix, spread_searches, usable

QUERY_BLOCK = 1024


def _pack(table: pa.Table) -> pa.Table:
    width = table.column("width")[0].as_py()
    return pa.table({"width": pa.array([width], pa.int32()), "query_ids": [table.column("id").to_numpy().tobytes()],
                     "queries": [matrix(table.column("vector"), width).tobytes()]})


def _audit(nearest: int):
    """The beam that finds 98 % of the ``nearest`` nodes of sampled ones."""
    def run(graph: hnsw.Graph) -> int:
        last = min(nearest, len(graph.vectors)) - 1
        return hnsw.audited_beam(graph, hnsw.near_nodes(graph, 1.0, 64), lambda s: s[:, last] - 1e-6, 0.98)
    return run


def _search(nearest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, vectors, graph = load(row)
                own = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.float64).reshape(len(own), -1)
                last = min(nearest, len(ids) - 1)  # the query itself may be among the hits
                for rows, found, score in hnsw.search_until(
                        graph, hnsw.unit(queries), max(row["beam"], 2 * nearest), lambda s: s[:, last] - 1e-6):
                    for at in range(0, len(rows), 64):
                        part, hits = rows[at : at + 64], found[at : at + 64]
                        exact = cosines(queries[part], vectors[hits])
                        exact[(hits < 0) | (ids[hits] == own[part][:, None])] = -np.inf
                        order = np.lexsort((ids[hits], -exact), axis=1)[:, :nearest]
                        exact, hits = np.take_along_axis(exact, order, 1), np.take_along_axis(hits, order, 1)
                        real = np.isfinite(exact)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat(own[part], real.sum(axis=1))), pa.array(ids[hits[real]]), pa.array(exact[real])],
                            names=["query_id", "id", "score"])
    return run


def nearest_neighbours(rows: DataFrame, queries: DataFrame, id_column: str = "vec_id",
                       vector_column: str = "embedding", nearest: int = 5) -> DataFrame:
    """The ``nearest`` rows by cosine for each of ``queries``, which have the same two columns.

    Returns (query_id, rank, ``id_column``, score), rank from 1, ties to the
    smaller id; a row is never its own neighbour.  Scores are cosines of the
    original vectors in double precision.  Every row is indexed; the search is
    approximate, with a beam per shard that found at least 98 % of the
    neighbours of sampled rows.  Vectors without a direction (null, zero, null or
    non-finite components) take no part, and vectors of different lengths don't
    meet.  Queries travel in blocks, each to every shard.
    """
    index = build_shards(usable(rows, id_column, vector_column), [], _audit(nearest + 1))
    asked = usable(queries, id_column, vector_column)
    blocks = asked.groupBy("width").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    packed = (asked.join(blocks, "width").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .groupBy("width", "block").applyInArrow(_pack, "width int, query_ids binary, queries binary"))
    searches = blocks.join(index.groupBy("width").count(), "width").agg(F.sum(F.col("blocks") * F.col("count"))).first()[0]
    tasks = spread_searches(packed.join(index, "width"), int(searches or 0), "query_ids", "shard")
    hits = tasks.mapInArrow(_search(nearest), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
