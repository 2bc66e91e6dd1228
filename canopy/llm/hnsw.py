"""Hierarchical navigable small-world graphs over one shard of vectors, as flat arrays.

Positions are ordered so that the nodes of every upper layer come first: layer
k is an array of shape (nodes in the layer, links), whose row number is the
node's position and whose unused places hold -1.  Nodes are inserted and
searched in blocks, so that numpy works on many beams at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LINKS = 16  # per node; twice as many in the lowest layer
BUILD_BEAM = 48
_BLOCK = 256  # beams advanced together
_STEPS = 4  # nodes that a beam expands at a time, at least


@dataclass
class Graph:
    vectors: np.ndarray  # unit length, float32, by position
    layers: list[np.ndarray]  # lowest first


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, without overflow for large components."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def _beams(vectors, links, queries, entry, width):
    """Best ``width`` positions for each query, nearest first, walking one layer from ``entry``."""
    count = len(queries)
    seen = np.zeros((count, len(links) + 1), dtype=bool)  # the last column stands for -1
    seen[:, -1] = True
    ids = np.full((count, width), -1, dtype=np.int32)
    score = np.full((count, width), -np.inf, dtype=np.float32)
    done = np.ones((count, width), dtype=bool)
    live, found = np.arange(count), entry
    while len(live):
        found = np.sort(found, axis=1)
        new = ~seen[live[:, None], found]
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[live[:, None], found] = True
        near = np.matmul(vectors[found], queries[live][:, :, None])[:, :, 0]
        near[~new] = -np.inf
        all_ids = np.concatenate([ids[live], np.where(new, found, -1)], axis=1)
        all_score = np.concatenate([score[live], near], axis=1)
        all_done = np.concatenate([done[live], ~new], axis=1)
        best = np.argpartition(-all_score, width - 1, axis=1)[:, :width]
        all_ids, all_score, all_done = (np.take_along_axis(v, best, 1) for v in (all_ids, all_score, all_done))
        waiting = np.where(all_done, -np.inf, all_score)
        steps = min(max(_STEPS, width // 16), width)
        pick = np.argpartition(-waiting, steps - 1, axis=1)[:, :steps]
        usable = np.isfinite(np.take_along_axis(waiting, pick, 1))
        expand = np.where(usable, np.take_along_axis(all_ids, pick, 1), -1)
        np.put_along_axis(all_done, pick, True, 1)
        ids[live], score[live], done[live] = all_ids, all_score, all_done
        go = usable.any(axis=1)
        live, expand = live[go], expand[go]
        found = np.where(expand[:, :, None] >= 0, links[expand], -1).reshape(len(live), expand.shape[1] * links.shape[1])
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)


def _spread(vectors, score, ids, keep):
    """Choose ``keep`` links per row of candidates (nearest first): those not shadowed by a nearer one, then the nearest."""
    around = vectors[ids]
    between = np.matmul(around, around.transpose(0, 2, 1))
    chosen = np.zeros(ids.shape, dtype=bool)
    for k in range(ids.shape[1]):
        shadowed = (chosen & (between[:, k, :] > score[:, k, None])).any(axis=1)
        chosen[:, k] = ~shadowed & (ids[:, k] >= 0) & (chosen.sum(axis=1) < keep)
    order = np.argsort(~chosen * 2 + (ids < 0), axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, order, 1)


def _insert(vectors, links, start, end, ids, score):
    """Link the nodes start..end to their candidates, and those back to them."""
    keep = links.shape[1]
    chosen = _spread(vectors, score, ids, min(LINKS, keep))
    links[start:end, : chosen.shape[1]] = chosen
    source, target = np.repeat(np.arange(start, end), chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(first, counts)
    rows = np.repeat(np.arange(len(nodes)), counts)
    back = np.full((len(nodes), keep), -1, dtype=np.int32)
    back[rows[rank < keep], rank[rank < keep]] = source[rank < keep]
    for at in range(0, len(nodes), _BLOCK):
        block = nodes[at : at + _BLOCK]
        both = np.sort(np.concatenate([links[block], back[at : at + _BLOCK]], axis=1), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        near = np.matmul(vectors[both], vectors[block][:, :, None])[:, :, 0]
        near[both < 0] = -np.inf
        order = np.argsort(-near, axis=1, kind="stable")
        links[block] = _spread(vectors, np.take_along_axis(near, order, 1), np.take_along_axis(both, order, 1), keep)


def levels(count: int) -> np.ndarray:
    """Nodes in each layer, lowest first: a ``LINKS``-th of the layer below."""
    sizes = [count]
    while sizes[-1] > 4 * LINKS:
        sizes.append(-(-sizes[-1] // LINKS))
    return np.array(sizes)


def build(vectors: np.ndarray) -> Graph:
    """Graph of unit vectors given in random order; the first ones also form the upper layers."""
    graph = Graph(vectors, [])
    for depth, size in reversed(list(enumerate(levels(len(vectors))))):
        links = np.full((size, LINKS * (2 if depth == 0 else 1)), -1, dtype=np.int32)
        start = 0
        while start < size:
            end = min(size, start + min(_BLOCK, max(start, 4 * LINKS)))
            block = vectors[start:end]
            inside = block @ block.T
            np.fill_diagonal(inside, -np.inf)
            near = np.argsort(-inside, axis=1)[:, :BUILD_BEAM].astype(np.int32)
            score = np.take_along_axis(inside, near, 1)
            ids = np.where(np.isfinite(score), near + start, -1)
            if start:
                entry = _entries(graph, block, start)
                old, old_score = _beams(vectors, links, block, entry, BUILD_BEAM)
                ids, score = np.concatenate([ids, old], axis=1), np.concatenate([score, old_score], axis=1)
                order = np.argsort(-score, axis=1, kind="stable")[:, :BUILD_BEAM]
                ids, score = np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)
            _insert(vectors, links, start, end, ids, score)
            start = end
        graph.layers.insert(0, links)
    return graph


def _entries(graph: Graph, queries, below: int) -> np.ndarray:
    """Where to enter the next lower layer, of which the first ``below`` positions are usable."""
    spread = np.linspace(0, below - 1, 8).astype(np.int32)
    entry = np.broadcast_to(spread, (len(queries), 8))
    for links in reversed(graph.layers):
        found, _ = _beams(graph.vectors, links, queries, np.where(entry < len(links), entry, 0), 8)
        entry = np.concatenate([found, np.broadcast_to(spread, (len(queries), 8))], axis=1)
    return np.where(entry < below, entry, -1).astype(np.int32)


def search(graph: Graph, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and cosines of the best ``width`` nodes for each unit query, nearest first (-1: none).

    A beam as wide as the shard compares everything.
    """
    count = len(graph.vectors)
    ids = np.full((len(queries), min(width, count)), -1, dtype=np.int32)
    score = np.full(ids.shape, -np.inf, dtype=np.float32)
    upper = Graph(graph.vectors, graph.layers[1:])
    for at in range(0, len(queries), _BLOCK):
        block = queries[at : at + _BLOCK]
        if width >= count:
            near = block @ graph.vectors.T
            order = np.argsort(-near, axis=1, kind="stable")
            found = order, np.take_along_axis(near, order, 1)
        else:
            found = _beams(graph.vectors, graph.layers[0], block, _entries(upper, block, count), width)
        ids[at : at + _BLOCK], score[at : at + _BLOCK] = found
    return ids, score


def audited_beam(graph: Graph, queries: np.ndarray, floor, target: float, start: int = 64) -> int:
    """Smallest doubled beam that finds the share ``target`` of what a full scan finds, as a mean over ``queries``.

    Nodes count whose cosine reaches ``floor(cosines)``, given all nodes'
    cosines, nearest first.  Of more nodes than fit a beam, those that fit count.
    """
    count = len(graph.vectors)
    near = np.sort(queries @ graph.vectors.T, axis=1)[:, ::-1]
    least = np.broadcast_to(floor(near), len(queries))[:, None]
    wanted = (near >= least).sum(axis=1)
    width = start
    while width < count:
        _, score = search(graph, queries, width)
        if ((score >= least).sum(axis=1) / np.clip(wanted, 1, width)).mean() >= target:
            return width
        width *= 2
    return count


def near_nodes(graph: Graph, cosine: float, sample: int = 256) -> np.ndarray:
    """Queries that each have the given cosine with a sampled node."""
    nodes = graph.vectors[np.unique(np.linspace(0, len(graph.vectors) - 1, sample).astype(int))]
    aside = np.random.default_rng(0).standard_normal(nodes.shape)
    aside -= (aside * nodes).sum(axis=1, keepdims=True) * nodes
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    return (cosine * nodes + np.sqrt(1 - cosine * cosine) * aside).astype(np.float32)


def search_until(graph: Graph, queries: np.ndarray, width: int, floor) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Search, widening the beam of every query whose worst hit still reaches ``floor(cosines)``.

    Yields blocks (query rows, positions, cosines); so a query gets all nodes
    above its floor however many there are.  A beam whose links would lead to
    most of the shard gives way to a comparison with all of it.
    """
    left, count = np.arange(len(queries)), len(graph.vectors)
    while len(left):
        again = []
        for at in range(0, len(left), _BLOCK):
            rows = left[at : at + _BLOCK]
            ids, score = search(graph, queries[rows], width)
            worst = score[:, -1]  # infinite if fewer nodes can be reached than fit the beam
            full = ((worst >= floor(score)) | ~np.isfinite(worst)) & (width < count)
            yield rows[~full], ids[~full], score[~full]
            again.append(rows[full])
        left, width = np.concatenate(again), 4 * width if 4 * width * LINKS < count else count
