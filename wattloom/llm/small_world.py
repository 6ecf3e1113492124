"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard, as flat arrays.

Nodes are numbered in insertion order, which is random, and each layer contains a prefix of the nodes in the layer
below. A layer's size therefore determines its nodes, and its links are one array with a fixed number of slots per node.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from wattloom.llm.arrays import lengths_to_offsets, concat_ranges

NO_NODE = -1
_EMPTY_SLOT = np.iinfo(np.int64).max
_NODES_PER_STEP, _GROWTH_PER_STEP = 256, 0.125
# Clipping components to this value keeps sums of squares from overflowing float32.
_MAX_COMPONENT_VALUE = 1e15


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW index. ``neighbours`` concatenates the layers, base layer first, with ``2 * degree`` slots per node."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, n_candidates: int) -> "SmallWorld":
        """Build the graph by inserting nodes in batches.

        Nodes in the same batch cannot link to each other, so each batch is kept small relative to the graph.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(-(-layer_sizes[-1] // degree))
        neighbours = np.full(sum(layer_sizes) * 2 * degree, NO_NODE, np.int32)
        graph = cls(
            _robust_scale_to_float32(vectors),
            np.array(layer_sizes, np.int32),
            neighbours,
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            batch_size = min(
                math.ceil(n_inserted * _GROWTH_PER_STEP),
                _NODES_PER_STEP,
                len(vectors) - n_inserted,
            )
            graph._insert(n_inserted + np.arange(batch_size), n_candidates)
            n_inserted += batch_size
        return replace(graph, vectors=vectors)

    @property
    def layers(self) -> list[np.ndarray]:
        """Per-layer views of ``neighbours``, base layer first, each with one row per node."""
        return np.split(
            self.neighbours.reshape(self.layer_sizes.sum(), -1),
            lengths_to_offsets(self.layer_sizes)[1:-1],
        )

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` approximate nearest neighbours of each query, nearest first, and their squared distances.

        The upper layers are searched greedily from node 0, and the base layer with the full beam width.
        """
        nodes = np.zeros((len(queries), 1), np.int64)
        for level, links in reversed(list(enumerate(self.layers))):
            nodes = self._walk(links, queries, nodes[:, 0], 1 if level else beam)
        distances = np.column_stack(
            [
                self._distances(queries, np.arange(len(queries)), column)
                for column in nodes.T
            ]
        )
        return nodes, np.where(nodes == NO_NODE, np.inf, distances)

    def _insert(self, nodes: np.ndarray, n_candidates: int) -> None:
        """Search top-down for each new node's neighbours and link to them in every layer that contains the node."""
        candidates = np.zeros((len(nodes), 1), np.int64)
        for links in reversed(self.layers):
            in_layer = nodes < len(links)
            candidates = self._walk(
                links,
                self.vectors[nodes],
                candidates[:, 0],
                n_candidates if in_layer.any() else 1,
            )
            if in_layer.any():
                _link(self.vectors, links, nodes[in_layer], candidates[in_layer])

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a vectorised best-first search, expanding each beam's nearest unexpanded node until none remain.

        Each beam entry is packed into one integer: the high bits of the distance, the node id, and a lowest bit that
        marks the node as expanded. A plain integer sort then keeps the beam ordered by distance.
        """
        low_bits_mask = (2 << len(links).bit_length()) - 1

        def pack_entries(query_indices: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return (
                self._distances(queries, query_indices, nodes).view(np.int64)
                & ~low_bits_mask
                | nodes << 1
            )

        all_query_indices = np.arange(len(queries))
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        beams[:, 0] = pack_entries(all_query_indices, entry_points)
        # The extra last column is a sentinel for lookups of empty slots (NO_NODE).
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = visited[all_query_indices, entry_points] = True
        while len(
            active := np.flatnonzero((is_unexpanded := beams & 1 == 0).any(axis=1))
        ):
            slot = is_unexpanded.argmax(axis=1)[active]
            beams[active, slot] |= 1
            neighbours = links[(beams[active, slot] & low_bits_mask) >> 1]
            unvisited = np.flatnonzero(
                ~visited.take(active[:, None] * visited.shape[1] + neighbours)
            )
            query_indices, nodes = active[
                unvisited // neighbours.shape[1]
            ], neighbours.take(unvisited)
            visited[query_indices, nodes] = True
            new_entries = np.full(neighbours.shape, _EMPTY_SLOT)
            new_entries.put(unvisited, pack_entries(query_indices, nodes))
            beams[active] = np.sort(np.hstack([beams[active], new_entries]))[:, :beam]
        return np.where(beams == _EMPTY_SLOT, NO_NODE, (beams & low_bits_mask) >> 1)

    def _distances(
        self, queries: np.ndarray, query_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance between each node and its corresponding query in ``query_indices``."""
        differences = self.vectors.take(nodes, axis=0)
        differences -= queries.take(query_indices, axis=0)
        return np.einsum("...i,...i", differences, differences).astype(np.float64)


def _robust_scale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Centre and scale by medians so that large outliers do not reduce the precision of the other vectors."""
    centred = vectors - np.median(vectors, axis=0)
    scale = np.median(np.abs(centred).max(axis=1)) or 1
    return np.clip(centred / scale, -_MAX_COMPONENT_VALUE, _MAX_COMPONENT_VALUE).astype(
        np.float32
    )


def _link(
    vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> None:
    """Fill half of each new node's slots from its candidates, add reverse links, and prune overflowing link lists."""
    n_slots = links.shape[1]
    selected = links[nodes, : n_slots // 2] = _select_diverse_neighbours(
        vectors, nodes, candidates, n_slots // 2
    )
    row, slot = np.nonzero(selected != NO_NODE)
    targets, target_indices, n_incoming = np.unique(
        selected[row, slot], return_inverse=True, return_counts=True
    )
    degrees = (links[targets] != NO_NODE).sum(axis=1)
    merged_links = np.pad(
        links[targets], ((0, 0), (0, n_incoming.max())), constant_values=NO_NODE
    )
    by_target = np.argsort(target_indices, kind="stable")
    merged_links[target_indices[by_target], concat_ranges(degrees, n_incoming)] = nodes[
        row[by_target]
    ]
    links[targets] = merged_links[:, :n_slots]

    new_degrees = degrees + n_incoming
    for degree in np.unique(new_degrees[new_degrees > n_slots]):
        overflow_nodes = targets[new_degrees == degree]
        neighbours = merged_links[new_degrees == degree, :degree]
        by_distance = (
            np.square(vectors[neighbours] - vectors[overflow_nodes, None])
            .sum(axis=2)
            .argsort(axis=1, kind="stable")
        )
        links[overflow_nodes] = _select_diverse_neighbours(
            vectors,
            overflow_nodes,
            np.take_along_axis(neighbours, by_distance, axis=1),
            n_slots,
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Select candidates closer to the node than to any already selected, then backfill with the nearest pruned ones."""
    candidates = np.pad(
        candidates,
        ((0, 0), (0, max(n_neighbours - candidates.shape[1], 0))),
        constant_values=NO_NODE,
    )
    differences = vectors[candidates] - vectors[nodes, None]
    dot_products = differences @ differences.transpose(0, 2, 1)
    is_pruned = candidates == NO_NODE
    for slot in range(candidates.shape[1] - 1):
        is_closer_to_candidate = (
            2 * dot_products[:, slot, slot + 1 :] > dot_products[:, slot, slot, None]
        )
        is_pruned[:, slot + 1 :] |= is_closer_to_candidate & ~is_pruned[:, slot, None]
    return np.take_along_axis(
        candidates,
        np.argsort(is_pruned, axis=1, kind="stable")[:, :n_neighbours],
        axis=1,
    )
