"""Per-shard nearest-neighbour graph over unit vectors, built with Vamana (Subramanya et al., "DiskANN", 2019).

Points are searched and pruned in batches of a few hundred, so that each step is one vectorized NumPy operation.
"""

from dataclasses import dataclass

import numpy as np

from barflow.llm.arrays import concat_ranges, find_run_starts

POINTS_PER_BATCH = 256
N_ENTRY_POINTS = 16
_NO_EDGE = -1


@dataclass(frozen=True)
class PrunedGraph:
    """Vamana graph. `edges` holds each point's out-neighbours, padded with -1. All points are reachable from `entries`."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, max_degree: int, beam: int, alpha: float
    ) -> "PrunedGraph":
        """Initialize random edges and refine them in two passes: strict pruning, then pruning relaxed by `alpha`."""
        rng = np.random.default_rng(0)
        n_points = len(points)
        medoid = np.argmax(points @ points.mean(axis=0))
        entries = np.union1d(rng.permutation(n_points)[: N_ENTRY_POINTS - 1], [medoid])
        edges = np.full((n_points, max_degree), _NO_EDGE, np.int32)
        edges[:, : max_degree // 2] = rng.integers(
            n_points, size=(n_points, max_degree // 2)
        )
        graph = cls(points, edges, entries)
        for pass_alpha in (1.0, alpha):
            for batch in np.array_split(
                rng.permutation(n_points), -(-n_points // POINTS_PER_BATCH)
            ):
                _, visited = graph.search(points[batch], beam)
                edges[batch] = graph._pruned(
                    batch, np.hstack([visited, edges[batch]]), pass_alpha
                )
                graph._link_back(batch, pass_alpha)
        return cls(points, edges, graph._entries_reaching_all())

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, expanding each query's nearest unexpanded point until its `beam` nearest are expanded.

        Returns the `beam` nearest points, sorted by distance, and all expanded points. Both are padded with -1.
        """
        n_queries = len(queries)
        seen = np.zeros((n_queries, len(self.points) + 1), bool)
        seen[:, self.entries] = seen[:, _NO_EDGE] = True
        padding = np.full((n_queries, beam), _NO_EDGE)
        pool = _encode_sort_keys(padding, np.zeros(padding.shape, np.float32))
        pool = np.hstack(
            [
                pool,
                _encode_sort_keys(self.entries, queries @ self.points[self.entries].T),
            ]
        )
        pool, visited = np.sort(pool)[:, :beam], []
        while len(active := np.flatnonzero((pool & 1).any(axis=1))):
            next_idx = (pool[active] & 1).argmax(axis=1)
            pool[active, next_idx] -= 1
            visited.append(np.full(n_queries, _NO_EDGE))
            visited[-1][active] = _decode_point(pool[active, next_idx])
            neighbours = self.edges[visited[-1][active]]
            rows, cols = np.nonzero(~seen[active[:, None], neighbours])
            seen[active[:, None], neighbours] = True
            unseen = np.full(neighbours.shape, _NO_EDGE)
            similarity = np.zeros(neighbours.shape, np.float32)
            unseen[rows, cols] = neighbours[rows, cols]
            similarity[rows, cols] = np.einsum(
                "pd,pd->p", self.points[unseen[rows, cols]], queries[active[rows]]
            )
            pool[active] = np.sort(
                np.hstack([pool[active], _encode_sort_keys(unseen, similarity)])
            )[:, :beam]
        return _decode_point(pool), np.column_stack(visited)

    def _pruned(
        self, nodes: np.ndarray, candidates: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Apply RobustPrune: repeatedly select the nearest candidate, and drop any `alpha` times closer to it than to the node."""
        max_degree = self.edges.shape[1]
        all_rows = np.arange(len(nodes))
        candidates = np.sort(
            np.where(candidates == nodes[:, None], _NO_EDGE, candidates)
        )
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = _NO_EDGE
        vectors = self.points[candidates]
        # For unit vectors, one minus the dot product is half the squared distance.
        dist_to_node = np.maximum(
            1 - np.einsum("ncd,nd->nc", vectors, self.points[nodes]), 0
        )
        dist_to_node[candidates == _NO_EDGE] = np.inf
        similarities = vectors @ vectors.transpose(0, 2, 1)
        selected = np.zeros(candidates.shape, bool)
        dist_to_selected = np.full(candidates.shape, np.inf, np.float32)

        # Prune strictly first, so that a dense cluster cannot crowd out the long-range edges.
        for factor in sorted({1.0, alpha**2}):
            for _ in range(max_degree):
                eligible_dist = np.where(
                    ~selected & (factor * dist_to_selected > dist_to_node),
                    dist_to_node,
                    np.inf,
                )
                nearest = eligible_dist.argmin(axis=1)
                rows = np.flatnonzero(
                    np.isfinite(eligible_dist[all_rows, nearest])
                    & (selected.sum(axis=1) < max_degree)
                )
                if not len(rows):
                    break
                selected[rows, nearest[rows]] = True
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], 1 - similarities[rows, nearest[rows]]
                )
        return -np.sort(-np.where(selected, candidates, _NO_EDGE))[:, :max_degree]

    def _link_back(self, nodes: np.ndarray, alpha: float) -> None:
        """Add reverse edges for `nodes`, and prune any point that then exceeds the maximum degree."""
        max_degree = self.edges.shape[1]
        sources = np.repeat(nodes, max_degree)
        targets = self.edges[nodes].ravel()
        is_new = (targets != _NO_EDGE) & (self.edges[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        starts = find_run_starts(targets)
        counts = np.diff(starts, append=len(targets))
        targets = targets[starts]
        reverse_edges = np.full(
            (len(targets), counts.max(initial=0)), _NO_EDGE, np.int32
        )
        reverse_edges[
            np.repeat(np.arange(len(targets)), counts),
            concat_ranges(np.zeros_like(counts), counts),
        ] = sources
        merged_edges = -np.sort(-np.hstack([self.edges[targets], reverse_edges]))
        degrees = (merged_edges != _NO_EDGE).sum(axis=1)
        self.edges[targets] = merged_edges[:, :max_degree]
        rows_to_prune = np.flatnonzero(degrees > max_degree)
        rows_to_prune = rows_to_prune[np.argsort(degrees[rows_to_prune], kind="stable")]
        for start in range(0, len(rows_to_prune), POINTS_PER_BATCH):
            rows = rows_to_prune[start : start + POINTS_PER_BATCH]
            self.edges[targets[rows]] = self._pruned(
                targets[rows], merged_edges[rows, : degrees[rows].max()], alpha
            )

    def _entries_reaching_all(self) -> np.ndarray:
        """Return the entry points, adding more until every point is reachable, since pruning can disconnect points."""
        reached = np.zeros(len(self.points) + 1, bool)
        entries = list(self.entries)
        frontier = self.entries
        reached[_NO_EDGE] = True
        while True:
            reached[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~reached[frontier]]
            if not len(frontier):
                if reached.all():
                    return np.array(entries)
                frontier = np.array([reached.argmin()])
                entries += list(frontier)


def _encode_sort_keys(point_ids: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Pack distance, point id and an "unexpanded" flag (the lowest bit) into integers that sort nearest first."""
    distance = np.where(
        point_ids == _NO_EDGE, np.float32(np.inf), np.maximum(1 - similarity, 0)
    ).view(np.int32)
    return (
        distance.astype(np.int64) << 32 | (point_ids + 1) << 1 | (point_ids != _NO_EDGE)
    )


def _decode_point(sort_keys: np.ndarray) -> np.ndarray:
    return (sort_keys >> 1 & 0x7FFFFFFF) - 1
