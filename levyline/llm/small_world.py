"""A hierarchical navigable small-world (HNSW) graph stored in flat arrays (Malkov and Yashunin, 2018).

Every node is on the bottom layer, and each layer above holds a random fraction of the one below. A search
descends greedily from the top and switches to beam search at the bottom. Queries are processed in batches, so
each step takes only a few vectorized operations. Insertions are batched in the same way.

Each beam entry is packed into one integer that sorts by distance: the bits of the float32 squared distance, the
node id, and a low bit that marks whether the node has been expanded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
_EMPTY_SLOT = np.iinfo(np.int64).max
_BATCH_SIZE = 256


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph over float32 ``points``, using Euclidean distance. Node 0, the entry point, is on every layer.

    A node's adjacency lists in ``neighbours`` start at ``offsets[node]``: ``2 * links`` slots for the bottom layer,
    then ``links`` slots for each higher layer that it is on. Unused slots hold ``NO_NODE``.
    """

    points: np.ndarray
    neighbours: np.ndarray
    offsets: np.ndarray
    links: int

    @classmethod
    def build(cls, points: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Build a graph from randomly ordered points, linking each to a subset of its ``beam`` nearest candidates."""
        levels = np.sort(
            np.random.default_rng(0).geometric(1 - 1 / links, len(points)) - 1
        )[::-1]
        offsets = np.append(0, np.cumsum((levels + 2) * links))
        graph = cls(points, np.full(offsets[-1], NO_NODE, np.int32), offsets, links)
        for batch_start in range(1, len(points), _BATCH_SIZE):
            graph._insert(
                batch_start,
                levels[batch_start : batch_start + _BATCH_SIZE],
                max(beam, links),
            )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return each query's ``beam`` approximate nearest neighbours, nearest first and padded with ``NO_NODE``."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(range(self._layers)):
            nearest = _nodes(
                self._search_layer(queries, nearest, layer, 1 if layer else beam)
            )
        return nearest

    @property
    def _layers(self) -> int:
        return self.offsets[1] // self.links - 1

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        layer_slots = np.arange(
            (layer + 1) * self.links if layer else 0, (layer + 2) * self.links
        )
        return self.offsets[nodes, None] + layer_slots

    def _relative(self, nodes: np.ndarray, origins: np.ndarray) -> np.ndarray:
        """Return each node's displacement from its row's origin, which keeps near-duplicates distinct in float32."""
        points = self.points.take(nodes, axis=0, mode="clip")
        points -= origins[:, None]
        return points

    def _entries(self, nodes: np.ndarray, origins: np.ndarray) -> np.ndarray:
        displacements = self._relative(nodes, origins)
        distance_bits = (
            np.einsum("ijk,ijk->ij", displacements, displacements)
            .view(np.int32)
            .astype(np.int64)
        )
        return np.where(nodes == NO_NODE, _EMPTY_SLOT, distance_bits << 32 | nodes << 1)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each beam's nearest unexpanded node until none remain."""
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        beams[:, : entry_points.shape[1]] = self._entries(entry_points, queries)
        # The extra column is the one that NO_NODE indexes.
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        active = np.arange(len(queries))
        results = np.empty_like(beams)
        visited[active[:, None], entry_points] = True
        while len(active):
            nearest_indices = np.arange(len(active)), (
                beams.astype(np.uint8) & 1
            ).argmin(axis=1)
            selected = beams[nearest_indices]
            beams[nearest_indices] |= 1
            if (done := selected & 1 == 1).any():
                results[active[done]] = beams[done]
                active = active[~done]
                beams = beams[~done]
                selected = selected[~done]
            neighbours = self.neighbours[self._slots(_nodes(selected), layer)]
            unvisited = np.where(
                visited[active[:, None], neighbours], NO_NODE, neighbours
            )
            visited[active[:, None], neighbours] = True
            beams = np.sort(
                np.hstack([beams, self._entries(unvisited, queries[active])])
            )[:, :beam_width]
        return results

    def _insert(self, batch_start: int, levels: np.ndarray, beam: int) -> None:
        """Link a batch of consecutive nodes to the existing graph and, as if inserted sequentially, to each other."""
        nodes = batch_start + np.arange(len(levels))
        entry_points = np.zeros((len(nodes), 1), np.int64)
        for layer in reversed(range(self._layers)):
            layer_nodes = nodes[levels >= layer]
            nearest = _nodes(
                self._search_layer(
                    self.points[nodes],
                    entry_points,
                    layer,
                    beam if len(layer_nodes) else 1,
                )
            )
            entry_points = nearest[:, :1]
            if len(layer_nodes):
                candidates = np.hstack(
                    [
                        nearest[: len(layer_nodes)],
                        self._earlier_mates(layer_nodes, beam),
                    ]
                )
                selected = self._diverse(layer_nodes, candidates, self.links, beam)
                self.neighbours[self._slots(layer_nodes, layer)[:, : self.links]] = (
                    selected
                )
                self._link_back(layer_nodes, selected, layer)

    def _earlier_mates(self, nodes: np.ndarray, max_neighbours: int) -> np.ndarray:
        """Return each node's nearest neighbours among the preceding nodes in its batch."""
        points = self.points[nodes].astype(np.float64)
        distances = np.square(points).sum(axis=1) - 2 * points @ points.T
        nearest = nodes[
            np.where(nodes < nodes[:, None], distances, np.inf).argsort(axis=1)[
                :, :max_neighbours
            ]
        ]
        return np.where(nearest < nodes[:, None], nearest, NO_NODE)

    def _link_back(self, nodes: np.ndarray, selected: np.ndarray, layer: int) -> None:
        """Add reverse edges from each node's selected neighbours, pruning adjacency lists that overflow."""
        order = selected.argsort(axis=None, kind="stable")[
            np.count_nonzero(selected == NO_NODE) :
        ]
        sources = nodes[order // selected.shape[1]]
        targets, starts, n_pending = np.unique(
            selected.ravel()[order], return_index=True, return_counts=True
        )
        # Most lists gain one or two nodes but a few gain very many, so add them in chunks that double in size.
        chunk_indices = np.arange(2)
        while len(targets):
            slots = self._slots(targets, layer)
            new_neighbours = np.where(
                chunk_indices < n_pending[:, None],
                sources.take(starts[:, None] + chunk_indices, mode="clip"),
                NO_NODE,
            )
            adjacency = -np.sort(-np.hstack([self.neighbours[slots], new_neighbours]))
            capacity = slots.shape[1]
            overflows = adjacency[:, capacity] != NO_NODE
            adjacency[overflows, :capacity] = self._diverse(
                targets[overflows], adjacency[overflows], capacity, adjacency.shape[1]
            )
            self.neighbours[slots] = adjacency[:, :capacity]
            has_more = n_pending > len(chunk_indices)
            targets = targets[has_more]
            starts = starts[has_more] + len(chunk_indices)
            n_pending = n_pending[has_more] - len(chunk_indices)
            chunk_indices = np.arange(2 * len(chunk_indices))

    def _diverse(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        max_neighbours: int,
        max_candidates: int,
    ) -> np.ndarray:
        """Select neighbours from the nearest candidates, preferring those closer to the node than to any already selected."""
        origins = self.points[nodes]
        candidates = _nodes(
            np.sort(self._entries(candidates, origins))[:, :max_candidates]
        )
        displacements = self._relative(candidates, origins)
        dot_products = displacements @ displacements.transpose(0, 2, 1).copy()
        distances = dot_products.diagonal(axis1=1, axis2=2)
        closer_to_origin = dot_products <= distances[:, :, None] / 2
        preferred = candidates != NO_NODE
        # Duplicate points would otherwise link only to each other and trap any search that reaches them.
        preferred[:, 1:] &= distances[:, 1:] > 0
        for rank in range(candidates.shape[1] - 1):
            preferred[:, rank + 1 :] &= (
                closer_to_origin[:, rank, rank + 1 :] | ~preferred[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(~preferred, axis=1, kind="stable")[:, :max_neighbours],
            axis=1,
        )


def _nodes(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_SLOT, NO_NODE, (entries & 0xFFFFFFFF) >> 1)
