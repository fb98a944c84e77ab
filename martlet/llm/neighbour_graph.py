"""Nearest-neighbour graphs in numpy: one round of NN-descent, and greedy search.

A graph holds, for each of n vectors, the numbers of some near ones, best first.
Similarity is the inner product. All vectors are bounded by the caller's shard size.
"""

from __future__ import annotations

import numpy as np

#: Similarities computed at once, about.
_AT_ONCE = 1 << 20


def similarities(vectors: np.ndarray, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of each of ``nodes`` with its own row of ``others``."""
    found = np.empty(others.shape, dtype=vectors.dtype)
    step = max(1, _AT_ONCE // max(1, others.shape[1]))
    for a in range(0, len(nodes), step):
        found[a : a + step] = np.matmul(vectors[others[a : a + step]], vectors[nodes[a : a + step], :, None])[..., 0]
    return found


def best_first(candidates: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` best distinct candidates of each row; -1 where there are fewer.
    A negative candidate is none."""
    order = np.lexsort((-scores, candidates))
    candidates, scores = np.take_along_axis(candidates, order, 1), np.take_along_axis(scores, order, 1)
    repeated = np.zeros(candidates.shape, dtype=bool)
    repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
    scores = np.where(repeated | (candidates < 0), -np.inf, scores)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    return np.where(np.take_along_axis(scores, order, 1) > -np.inf, np.take_along_axis(candidates, order, 1), -1)


def with_reverse(vectors: np.ndarray, graph: np.ndarray, count: int) -> np.ndarray:
    """Each node's neighbours and those that it is a neighbour of, ``count`` at most,
    the nearest first."""
    n = len(graph)
    node, place = np.nonzero(graph >= 0)
    near = graph[node, place].astype(np.int64)
    pairs = np.unique(np.concatenate([node * n + near, near * n + node]))
    node, near = pairs // n, pairs % n
    score = np.einsum("ij,ij->i", vectors[node], vectors[near])
    order = np.lexsort((-score, node))
    node, near = node[order], near[order]
    rank = np.arange(len(node)) - np.searchsorted(node, np.arange(n))[node]
    both = np.full((n, count), -1, dtype=np.int64)
    kept = rank < count
    both[node[kept], rank[kept]] = near[kept]
    return both


def descend(vectors: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """The graph after each node has looked at the neighbours of its neighbours."""
    n, count = graph.shape
    around = with_reverse(vectors, graph, count + count // 2)
    better = np.empty_like(graph)
    step = max(1, _AT_ONCE // max(1, around.shape[1] * count))
    for a in range(0, n, step):
        nodes = np.arange(a, min(a + step, n))
        further = np.where(around[nodes][:, :, None] >= 0, graph[around[nodes]], -1).reshape(len(nodes), -1)
        seen = np.sort(np.concatenate([graph[nodes], around[nodes], further], axis=1), axis=1)
        seen[:, 1:][seen[:, 1:] == seen[:, :-1]] = -1
        seen[seen == nodes[:, None]] = -1
        scores = np.where(seen >= 0, similarities(vectors, nodes, seen), -np.inf)
        order = np.argpartition(-scores, min(count, seen.shape[1] - 1), axis=1)[:, :count]
        better[nodes] = best_first(np.take_along_axis(seen, order, 1), np.take_along_axis(scores, order, 1), count)
    return better


def greedy_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, in no order, and their
    similarities; -1 and minus infinity where there are fewer.

    From the starts, each query goes on to the neighbours of the best nodes that it
    hasn't visited yet, until the ``width`` best found so far have all been visited.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors)), dtype=bool)
    seen[:, starts] = True
    found, scores = np.tile(starts, (count, 1)), queries @ vectors[starts].T
    fresh = np.ones(found.shape, dtype=bool)
    at_once = max(1, width // 8)
    while True:
        if found.shape[1] > width:
            best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            found, scores, fresh = (np.take_along_axis(x, best, 1) for x in (found, scores, fresh))
        waiting = np.where(fresh, scores, -np.inf)
        if not (waiting > -np.inf).any():
            return np.where(scores > -np.inf, found, -1), scores
        next_ = np.argpartition(-waiting, min(at_once, found.shape[1]) - 1, axis=1)[:, :at_once]
        live = np.take_along_axis(waiting, next_, 1) > -np.inf
        np.put_along_axis(fresh, next_, False, 1)
        near = np.where(live[:, :, None], graph[np.take_along_axis(found, next_, 1)], -1).reshape(count, -1)
        near = np.sort(near, axis=1)
        new = near >= 0
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        new &= ~seen[rows, near]
        query, place = np.nonzero(new)
        node = near[query, place]
        seen[query, node] = True
        score = np.full(near.shape, -np.inf, dtype=vectors.dtype)
        score[query, place] = np.einsum("ij,ij->i", queries[query], vectors[node])
        found, scores, fresh = np.concatenate([found, near], 1), np.concatenate([scores, score], 1), np.concatenate([fresh, new], 1)
