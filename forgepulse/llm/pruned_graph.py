"""Vamana nearest-neighbour graph for one shard of unit vectors (Subramanya et al., NeurIPS 2019).

Nodes are inserted in batches of increasing size (Manohar et al., PPoPP 2024), so that searches can
be vectorized. `edges` is an adjacency list with one row per node, padded with -1.
"""

import numpy as np

from forgepulse.llm.texts import positions_in_groups

_BATCH_SIZE = 256
_ENTRY_POINTS = 16


def build_graph(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build the search graph and return its edges and entry points.

    `vectors` must be unit vectors in random order. For each new node, `robust_prune` selects
    neighbours from the nodes expanded by a greedy search. Reverse edges are then added, subject to
    pruning. Every node is reachable from the entry points.
    """
    n_nodes = len(vectors)
    edges = np.full((n_nodes, max_degree), -1)
    n_inserted = 1
    while n_inserted < n_nodes:
        batch = np.arange(
            n_inserted, min(2 * n_inserted, n_inserted + n_nodes // 16 + 1, n_nodes)
        )
        entry_points = np.arange(min(n_inserted, _ENTRY_POINTS))
        for nodes in _split_into_batches(batch):
            _, expanded = _search(
                vectors, edges, entry_points, vectors[nodes], beam_width
            )
            edges[nodes] = robust_prune(vectors, nodes, expanded, max_degree, alpha)
        _add_reverse_edges(vectors, edges, batch, alpha)
        n_inserted += len(batch)
    return edges, _select_entry_points(edges)


def beam_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found for each query, nearest first, padded with -1."""
    return np.vstack(
        [
            _search(vectors, edges, entry_points, batch, beam_width)[0]
            for batch in _split_into_batches(queries)
        ]
    )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `max_degree` diverse neighbours for each node from its row of `candidates`.

    Candidates are selected nearest first, skipping any that are closer to a selected neighbour than
    to the node. A second pass fills the remaining slots, skipping only candidates that are at least
    `alpha` times closer to a selected neighbour.
    """
    rows = np.arange(len(nodes))[:, None]
    node_dist = np.where(
        candidates < 0,
        np.inf,
        1 - _cosine_similarities(vectors, candidates, vectors[nodes]),
    )
    order = np.argsort(node_dist, axis=1)[
        :, : max((candidates >= 0).sum(axis=1).max(), 1)
    ]
    candidates = candidates[rows, order]
    node_dist = node_dist[rows, order]
    candidate_vectors = vectors[candidates]
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    pairwise_dist = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), max_degree)
    min_selected_dist = np.full(candidates.shape, np.inf, vectors.dtype)
    for slack in (1, alpha**2):
        for rank in range(candidates.shape[1]):
            is_diverse = slack * min_selected_dist[:, rank] > node_dist[:, rank]
            accepted = np.flatnonzero(
                is_diverse & ~selected[:, rank] & (free_slots > 0)
            )
            selected[accepted, rank] = True
            free_slots[accepted] -= 1
            remaining = slice(rank + 1, None)
            min_selected_dist[accepted, remaining] = np.minimum(
                min_selected_dist[accepted, remaining],
                pairwise_dist[accepted, rank, remaining],
            )

    neighbours = np.full((len(nodes), max_degree), -1)
    neighbours[np.arange(max_degree) < max_degree - free_slots[:, None]] = candidates[
        selected
    ]
    return neighbours


def _search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    query_idx = np.arange(len(queries))
    rows = query_idx[:, None]
    # The extra last column is a sentinel for the padding index, -1.
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    beam = np.full((len(queries), beam_width), -1)
    distances = np.full(beam.shape, np.inf, vectors.dtype)
    unexpanded = np.zeros(beam.shape, bool)
    candidates = np.broadcast_to(entry_points, (len(queries), len(entry_points)))
    expanded = []
    while True:
        is_new = ~seen[rows, candidates]
        seen[rows, candidates] = True
        distances = np.hstack(
            [
                distances,
                np.where(
                    is_new, -_cosine_similarities(vectors, candidates, queries), np.inf
                ),
            ]
        )
        order = (
            np.argsort(distances, axis=1)[:, :beam_width] + rows * distances.shape[1]
        )
        distances = distances.take(order)
        beam = np.hstack([beam, np.where(is_new, candidates, -1)]).take(order)
        unexpanded = np.hstack([unexpanded, is_new]).take(order)
        if not unexpanded.any():
            return beam, np.column_stack(expanded)
        nearest_idx = unexpanded.argmax(axis=1)
        current_nodes = np.where(
            unexpanded[query_idx, nearest_idx], beam[query_idx, nearest_idx], -1
        )
        unexpanded[query_idx, nearest_idx] = False
        expanded.append(current_nodes)
        candidates = np.where(current_nodes[:, None] < 0, -1, edges[current_nodes])


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, batch: np.ndarray, alpha: float
) -> None:
    max_degree = edges.shape[1]
    sources, slots = np.nonzero(edges[batch] >= 0)
    targets = edges[batch[sources], slots]
    order = np.argsort(targets, kind="stable")
    sources = batch[sources][order]
    targets = targets[order]
    pass_ids, reverse_slots = np.divmod(
        positions_in_groups(np.bincount(targets)), max_degree
    )
    for in_pass in (pass_ids == pass_id for pass_id in range(pass_ids.max() + 1)):
        nodes, rows = np.unique(targets[in_pass], return_inverse=True)
        reverse_edges = np.full((len(nodes), max_degree), -1)
        reverse_edges[rows, reverse_slots[in_pass]] = sources[in_pass]
        candidates = -np.sort(-np.hstack([edges[nodes], reverse_edges]), axis=1)
        edges[nodes] = candidates[:, :max_degree]
        for overflow_rows in _split_into_batches(
            np.flatnonzero(candidates[:, max_degree] >= 0)
        ):
            edges[nodes[overflow_rows]] = robust_prune(
                vectors,
                nodes[overflow_rows],
                candidates[overflow_rows],
                max_degree,
                alpha,
            )


def _select_entry_points(edges: np.ndarray) -> np.ndarray:
    entry_points = frontier = np.arange(min(len(edges), _ENTRY_POINTS))
    visited = np.append(np.zeros(len(edges), bool), True)
    while True:
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(edges[frontier])
            frontier = frontier[~visited[frontier]]
        if visited.all():
            return entry_points
        frontier = np.array([visited.argmin()])
        entry_points = np.append(entry_points, frontier)


def _cosine_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (vectors.take(nodes, axis=0) @ queries[:, :, None])[..., 0]


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[start : start + _BATCH_SIZE]
        for start in range(0, len(values), _BATCH_SIZE)
    ]
