"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2018).

Insertions and searches are vectorized in batches, with one NumPy array row each. This code runs on executors.
"""

from dataclasses import dataclass

import numpy as np

from qrelmill.llm.words import indices_within_runs, split_ranges_by_weight

BATCH_SIZE = 512
NO_NODE = -1

_LINKS_PER_BATCH = 200_000
_FLOATS_PER_BATCH = 4_000_000


@dataclass
class Graph:
    """An HNSW index. `layers` are ordered top down, with one adjacency row per node, padded with `NO_NODE`.

    The vectors are in random order, and each layer holds a prefix of the nodes in the layer below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    _both_ways: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the index, linking each node to `degree` neighbours per layer, chosen from a search of width `beam`."""
        graph, sizes = cls(vectors, []), [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        for size in reversed(sizes):
            graph.layers.append(graph._new_layer(size, degree, beam))
        return graph

    def within(
        self,
        queries: np.ndarray,
        min_cosine: float,
        beam: int,
        query_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the (query, node) pairs found with cosine similarity of at least `min_cosine`, as a two-row array.

        A beam search finds the nearest neighbours. These, and each query's own node in `query_nodes`, seed a
        breadth-first search over undirected edges that expands matching nodes, so a cluster larger than the beam
        is still found in full. If the beam covers the whole shard, brute force is used instead.
        """
        if beam >= len(self.vectors):
            return np.array(np.nonzero(queries @ self.vectors.T >= min_cosine))
        nodes, cosines = self._search(
            self.layers[-1], queries, self._descend(queries, self.layers[:-1]), beam
        )
        size = len(self.vectors)
        is_match = cosines >= min_cosine
        frontier = np.nonzero(is_match)[0] * size + nodes[is_match]
        if query_nodes is not None:
            frontier = np.union1d(
                frontier, np.arange(len(queries)) * size + query_nodes
            )
        offsets, neighbours = self._undirected()
        visited = np.zeros(len(queries) * size, bool)
        matches = [frontier]
        visited[frontier] = True
        while len(frontier):
            node, next_frontier = frontier % size, []
            degrees = offsets[node + 1] - offsets[node]
            for start, stop in split_ranges_by_weight(degrees, _LINKS_PER_BATCH):
                batch_degrees = degrees[start:stop]
                candidates = neighbours[
                    np.repeat(offsets[node[start:stop]], batch_degrees)
                    + indices_within_runs(batch_degrees)
                ]
                pairs = (
                    np.repeat(frontier[start:stop] - node[start:stop], batch_degrees)
                    + candidates
                )
                new_pairs = np.unique(pairs[~visited[pairs]])
                visited[new_pairs] = True
                next_frontier.append(
                    new_pairs[
                        pair_cosines(queries, self.vectors, *np.divmod(new_pairs, size))
                        >= min_cosine
                    ]
                )
            matches.append(frontier := np.concatenate(next_frontier))
        return np.array(np.divmod(np.concatenate(matches), size))

    def _new_layer(self, size: int, degree: int, beam: int) -> np.ndarray:
        """Build a layer in batches. Nodes in the same batch are not linked yet, so they are compared pairwise."""
        layer = np.full((size, 2 * degree), NO_NODE, np.int32)
        start = 0
        upper_layer_size = len(self.layers[-1]) if self.layers else 0
        while start < size:
            batch = np.arange(
                start, min(start + min(max(start // 4, beam), BATCH_SIZE), size)
            )
            queries = self.vectors[batch]
            nodes = np.tile(batch, (len(batch), 1))
            cosines = queries @ queries.T
            np.fill_diagonal(cosines, -np.inf)
            if start:
                entry_points = self._descend(
                    queries, self.layers if start >= upper_layer_size else []
                )
                found_nodes, found_cosines = self._search(
                    layer, queries, entry_points, beam
                )
                nodes = np.hstack([nodes, found_nodes])
                cosines = np.hstack([cosines, found_cosines])
            nearest = np.argsort(-cosines, axis=1)[:, :beam]
            self._link(
                layer,
                batch,
                self._diverse(*_take_columns(nearest, nodes, cosines), degree),
            )
            start += len(batch)
        return layer

    def _link(self, layer: np.ndarray, batch: np.ndarray, selected: np.ndarray) -> None:
        """Add bidirectional edges, then prune the neighbours of any node that exceeds the maximum degree."""
        size, max_degree = layer.shape
        new_src, new_dst = _adjacency_to_pairs(batch, selected)
        affected = np.union1d(new_src, new_dst)
        old_src, old_dst = _adjacency_to_pairs(affected, layer[affected])
        edges = np.unique(
            np.concatenate(
                [
                    new_src * size + new_dst,
                    new_dst * size + new_src,
                    old_src * size + old_dst,
                ]
            )
        )
        node, neighbour = np.divmod(edges, size)
        edge_cosines = pair_cosines(self.vectors, self.vectors, node, neighbour)
        order = np.lexsort((-edge_cosines, node))
        row = np.searchsorted(affected, node)
        rank = indices_within_runs(np.bincount(row))
        in_bounds = rank < 2 * max_degree
        nodes = np.full((len(affected), 2 * max_degree), NO_NODE)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        (
            nodes[row[in_bounds], rank[in_bounds]],
            cosines[row[in_bounds], rank[in_bounds]],
        ) = (neighbour[order[in_bounds]], edge_cosines[order[in_bounds]])
        layer[affected] = nodes[:, :max_degree]
        rows_to_prune = np.flatnonzero(nodes[:, max_degree] != NO_NODE)
        for start in range(0, len(rows_to_prune), BATCH_SIZE):
            rows = rows_to_prune[start : start + BATCH_SIZE]
            layer[affected[rows]] = self._diverse(
                nodes[rows], cosines[rows], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, cosines: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to `limit` neighbours per row using the HNSW diversity heuristic.

        Candidates are taken nearest first, skipping any that is closer to a selected neighbour than to the row's node.
        """
        candidates = self.vectors[nodes]
        pairwise_cosines = candidates @ candidates.transpose(0, 2, 1)
        selected = np.full((len(nodes), limit), NO_NODE)
        counts = np.zeros(len(nodes), int)
        is_pruned = cosines == -np.inf
        for i in range(nodes.shape[1]):
            rows = np.flatnonzero(~is_pruned[:, i] & (counts < limit))
            selected[rows, counts[rows]] = nodes[rows, i]
            counts[rows] += 1
            is_pruned[rows] |= pairwise_cosines[rows, i] > cosines[rows]
        return selected

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        entry_points = np.zeros(len(queries), int)
        for layer in layers:
            entry_points = self._search(layer, queries, entry_points, beam=1)[0][:, 0]
        return entry_points

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple:
        """Search a layer until each query's top `beam` nodes are all expanded. Return those nodes and their cosines."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], cosines[:, 0] = entry_points, pair_cosines(
            queries, self.vectors, active, entry_points
        )
        pending_cosines = cosines.copy()
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[active, entry_points] = True
        while len(active):
            best = pending_cosines[active].argmax(axis=1)
            pending_cosines[active, best] = -np.inf
            neighbours = layer[nodes[active, best]]
            neighbour_cosines = (
                self.vectors.take(neighbours, axis=0) @ queries[active, :, None]
            )[:, :, 0]
            neighbour_cosines[visited[active[:, None], neighbours]] = -np.inf
            visited[active[:, None], neighbours] = True
            old_and_new = (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (pending_cosines, neighbour_cosines),
            )
            merged = [np.hstack([old[active], new]) for old, new in old_and_new]
            top_idx = np.argpartition(-merged[1], beam - 1, axis=1)[:, :beam]
            nodes[active], cosines[active], pending_cosines[active] = _take_columns(
                top_idx, *merged
            )
            active = active[pending_cosines[active].max(axis=1) > -np.inf]
        return nodes, cosines

    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bottom layer's undirected adjacency in CSR format, as (offsets, neighbours)."""
        if self._both_ways is None:
            size = len(self.vectors)
            node, neighbour = _adjacency_to_pairs(np.arange(size), self.layers[-1])
            node, neighbour = np.divmod(
                np.union1d(node * size + neighbour, neighbour * size + node), size
            )
            self._both_ways = np.searchsorted(node, np.arange(size + 1)), neighbour
        return self._both_ways


def pair_cosines(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each indexed pair of unit vectors, in the input precision."""
    cosines = np.empty(len(left_idx), left.dtype)
    batch_size = max(_FLOATS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(cosines), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_idx[batch], axis=0),
            right.take(right_idx[batch], axis=0),
        )
    return cosines


def _adjacency_to_pairs(
    nodes: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row, column = np.nonzero(adjacency != NO_NODE)
    return nodes[row], adjacency[row, column].astype(np.int64)


def _take_columns(column_idx: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    flat_idx = column_idx + np.arange(len(column_idx))[:, None] * arrays[0].shape[1]
    return [array.take(flat_idx) for array in arrays]
