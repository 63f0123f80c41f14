"""A directed neighbour graph over unit vectors: built by greedy search and robust pruning, searched by beam.

All steps work on many vectors at once. Distances are squared Euclidean ones.
"""

import numpy as np

DEGREE = 32        # edges that pruning leaves a node; it may grow to twice as many before it is pruned again
BEAM = 192
BUILD_BEAM = 96    # of the searches that propose neighbours
SPREAD = 1.2       # an edge is dropped when a kept neighbour is this many times closer to its end
BATCH = 1000


def beam_search(vectors, graph, start: int, queries, width: int = BEAM):
    """``(ids, distances)`` of the ``width`` nearest nodes that a beam search finds for each query; -1 fills up."""
    rows, n = np.arange(len(queries)), len(queries)
    ids = np.full((n, width), -1, dtype=np.int64)
    near = np.full((n, width), np.inf, dtype=np.float32)
    done = np.ones((n, width), dtype=bool)
    ids[:, 0], near[:, 0], done[:, 0] = start, 2 - 2 * queries @ vectors[start], False
    seen = np.zeros((n, len(vectors)), dtype=bool)
    seen[:, start] = True
    while True:
        open_ = np.where(done, np.inf, near)
        pick = open_.argmin(axis=1)
        live = np.flatnonzero(np.isfinite(open_[rows, pick]))
        if not len(live):
            return ids, near
        done[live, pick[live]] = True
        next_ = graph[ids[live, pick[live]]]
        fresh = (next_ >= 0) & ~seen[live[:, None], next_]
        row, column = np.nonzero(fresh)
        node = next_[row, column]
        seen[live[row], node] = True
        # Most neighbours were met before, so the new ones are gathered at the left of a narrow table.
        place = (np.cumsum(fresh, axis=1) - 1)[row, column]
        more = np.full((len(live), int(place.max(initial=-1)) + 1), -1, dtype=np.int64)
        far = np.full(more.shape, np.inf, dtype=np.float32)
        more[row, place] = node
        far[row, place] = 2 - 2 * np.einsum("nd,nd->n", vectors[node], queries[live[row]])
        all_near = np.concatenate([near[live], far], axis=1)
        keep = np.argpartition(all_near, width - 1, axis=1)[:, :width]
        at = np.arange(len(live))[:, None]
        near[live] = all_near[at, keep]
        ids[live] = np.concatenate([ids[live], more], axis=1)[at, keep]
        done[live] = np.concatenate([done[live], more < 0], axis=1)[at, keep]


def prune(vectors, nodes, candidates, degree: int = DEGREE):
    """At most ``degree`` diverse neighbours for each node, chosen from its row of ``candidates``; -1 fills up."""
    own = vectors[nodes]
    points = vectors[candidates]
    away = 2 - 2 * np.einsum("bcd,bd->bc", points, own)
    away[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    out, rows = np.full((len(nodes), degree), -1, dtype=np.int64), np.arange(len(nodes))
    left = away.copy()
    for i in range(degree):
        pick = left.argmin(axis=1)
        some = np.isfinite(left[rows, pick])
        if not some.any():
            break
        out[some, i] = candidates[rows, pick][some]
        between = 2 - 2 * np.einsum("bcd,bd->bc", points, points[rows, pick])
        left[SPREAD ** 2 * between <= away] = np.inf
        left[rows, pick] = np.inf
    return out


def build(vectors, seed: int = 0) -> tuple[np.ndarray, int]:
    """``(graph, start)``: each node's neighbours in a row filled up with -1, and where searches begin."""
    n = len(vectors)
    graph = np.full((n, 2 * DEGREE), -1, dtype=np.int64)
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    at = 1
    while at < n:
        batch = order[at:at + min(BATCH, max(at, 64))]
        found, _ = beam_search(vectors, graph, start, vectors[batch], BUILD_BEAM)
        mates = np.broadcast_to(batch[:64], (len(batch), min(64, len(batch)))) if at < BATCH else np.empty((len(batch), 0), dtype=np.int64)
        chosen = prune(vectors, batch, np.concatenate([found, mates], axis=1))
        graph[batch, :DEGREE] = chosen
        source, target = np.repeat(batch, DEGREE), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        # Back edges go into free places; a node without enough is pruned with all of them.
        free = (graph >= 0).sum(axis=1)[target] + place
        fits = free < 2 * DEGREE
        crowded = np.unique(target[~fits])
        inside = np.isin(target, crowded)
        graph[target[~inside], free[~inside]] = source[~inside]
        if len(crowded):
            more = np.full((len(crowded), int(place[inside].max()) + 1), -1, dtype=np.int64)
            more[np.searchsorted(crowded, target[inside]), place[inside]] = source[inside]
            for s in range(0, len(crowded), BATCH):
                own = crowded[s:s + BATCH]
                kept = prune(vectors, own, np.concatenate([graph[own], more[s:s + BATCH]], axis=1))
                graph[own] = -1
                graph[own, :DEGREE] = kept
        at += len(batch)
    return graph, start
