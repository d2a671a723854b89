"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's vectors.

Similarity is the inner product. Searches traverse the graph in lockstep and nodes are inserted in small batches,
so each step takes only a few vectorized NumPy operations.
"""

from typing import Self

import numpy as np

from tapehouse.llm.arrays import splitmix64

NO_NODE = -1
_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_UPPER_LAYER_BEAM_WIDTH = 4


class HnswGraph:
    """HNSW index with nodes numbered by descending level, so each layer is a prefix and node 0 is the entry point.

    `layers[level][node]` is a node's adjacency list, padded with `NO_NODE`. The bottom layer has twice the
    degree of the upper layers.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.layers = layers
        # A shared scale preserves inner product ordering, and float32 suffices unless magnitudes vary widely.
        magnitudes = np.abs(vectors).max(axis=1)
        self._vectors = (vectors / magnitudes.max()).astype(
            np.float32 if magnitudes.min() > 1e-12 * magnitudes.max() else np.float64
        )

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> Self:
        """Build a graph from distinct, randomly ordered vectors. Each layer is 1/`degree` the size of the one below."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while (layer_size := len(layers[-1]) // degree) > 1:
            layers.append(np.full((layer_size, degree), NO_NODE, np.int32))
        graph, batch_start = cls(vectors, layers), 1
        while batch_start < len(vectors):
            nodes = np.arange(
                batch_start,
                min(batch_start + min(batch_start, _SEARCH_BATCH_SIZE), len(vectors)),
            )
            graph._insert(nodes, beam_width)
            batch_start += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` approximate nearest neighbours of each query, padded with `NO_NODE`."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        candidates = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            candidates = self._walk(
                self.layers[level],
                queries,
                candidates,
                _UPPER_LAYER_BEAM_WIDTH if level else beam_width,
            )
        return candidates

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        """Insert a batch of nodes into their layers, linking them to nearby existing nodes and to each other."""
        entry_points = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = nodes[nodes < len(layer)]
            entry_points = self._walk(
                layer,
                self._vectors[nodes],
                entry_points,
                beam_width if len(new_nodes) else _UPPER_LAYER_BEAM_WIDTH,
            )
            if len(new_nodes):
                new_vectors = self._vectors[new_nodes]
                candidates = entry_points[: len(new_nodes)]
                peers = np.where(new_nodes[:, None] == new_nodes, NO_NODE, new_nodes)
                scores = np.hstack(
                    [
                        self._scores(new_vectors, candidates),
                        np.where(
                            peers == NO_NODE, -np.inf, new_vectors @ new_vectors.T
                        ),
                    ]
                )
                nearest = np.take_along_axis(
                    np.hstack([candidates, peers]),
                    np.argsort(-scores, axis=1)[:, :beam_width],
                    axis=1,
                )
                layer[new_nodes] = self._diverse(new_nodes, nearest, layer.shape[1])
                self._link_back(layer, new_nodes)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with every node in the corresponding row of `nodes`."""
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            (self._vectors[nodes] @ queries[:, :, None])[:, :, 0],
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding nodes best-first until the top `beam_width` are all expanded."""
        nodes = np.full(
            (len(queries), max(beam_width, entry_points.shape[1])), NO_NODE, np.int32
        )
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._scores(queries, nodes)
        unexpanded = nodes != NO_NODE
        # NO_NODE indexes the extra last column, which is always marked as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[np.arange(len(queries))[:, None], nodes] = visited[:, NO_NODE] = True
        while len(active_idx := np.flatnonzero(unexpanded.any(axis=1))):
            rows = active_idx[:, None]
            expand_idx = np.argsort(~unexpanded[active_idx], axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ]
            neighbours = np.where(
                unexpanded[rows, expand_idx, None],
                layer[nodes[rows, expand_idx]],
                NO_NODE,
            )
            unexpanded[rows, expand_idx] = False
            neighbours = _mask_duplicates(neighbours.reshape(len(active_idx), -1))
            neighbours[visited[rows, neighbours]] = NO_NODE
            neighbours = np.sort(neighbours, axis=1)[:, ::-1][
                :, : (neighbours != NO_NODE).sum(axis=1).max()
            ]
            visited[rows, neighbours] = True
            neighbour_scores = self._scores(queries[active_idx], neighbours)
            top_idx = np.argsort(
                -np.hstack([scores[active_idx], neighbour_scores]),
                axis=1,
                kind="stable",
            )[:, : nodes.shape[1]]
            for current, new in (
                (nodes, neighbours),
                (scores, neighbour_scores),
                (unexpanded, neighbours != NO_NODE),
            ):
                current[active_idx] = np.take_along_axis(
                    np.hstack([current[active_idx], new]), top_idx, axis=1
                )
        return nodes

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select each node's neighbours from its row of candidates using the HNSW diversity heuristic.

        Candidates are considered nearest first and pruned if they are closer to a selected neighbour than to the
        node. This preserves edges leading out of dense clusters. The nearest pruned candidates fill any spare slots.
        """
        candidates = np.pad(
            candidates,
            ((0, 0), (0, max(degree - candidates.shape[1], 0))),
            constant_values=NO_NODE,
        )
        scores = self._scores(self._vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self._vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :degree], axis=1
        )

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add candidate reverse edges from the first half of each new node's neighbours, then reselect their edges."""
        degree = layer.shape[1]
        sources = np.repeat(nodes, degree // 2)
        targets = layer[nodes, : degree // 2].ravel()
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        sources, (targets, starts, counts) = sources[order], np.unique(
            targets[order], True, False, True
        )
        for batch in np.split(
            np.argsort(counts),
            range(_SEARCH_BATCH_SIZE, len(counts), _SEARCH_BATCH_SIZE),
        ):
            for offset in range(0, counts[batch].max(), degree):
                batch = batch[counts[batch] > offset]
                positions = np.arange(offset, min(counts[batch].max(), offset + degree))
                new_candidates = sources.take(
                    starts[batch, None] + positions, mode="clip"
                )
                new_candidates[positions >= counts[batch, None]] = NO_NODE
                candidates = _mask_duplicates(
                    np.hstack([layer[targets[batch]], new_candidates])
                )
                layer[targets[batch]] = self._diverse(
                    targets[batch], candidates, degree
                )


def insertion_order(n_nodes: int) -> np.ndarray:
    """Return a deterministic pseudorandom permutation for `HnswGraph.build`. It determines each node's level."""
    return np.argsort(splitmix64(np.arange(n_nodes)))


def _mask_duplicates(nodes: np.ndarray) -> np.ndarray:
    """Sort each row and replace duplicates with `NO_NODE`."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    return nodes
