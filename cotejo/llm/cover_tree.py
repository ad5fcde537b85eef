"""Exact maximum inner product search between two blocks of vectors, using a dual cover tree traversal.

The trees are built top-down (Beygelzimer, Kakade and Langford, 2006), and the traversal is the dual-tree max-kernel
search of Curtin and Ram (2014). If all queries under a node lie within distance a of its centre q, and all vectors
under another lie within distance b of its centre v, their inner products are at most q.v + a|v| + b|q| + ab. The
node pair is pruned when this bound is below the lowest current k-th best score among those queries.

In high dimensions a node can have thousands of children. Sibling query nodes are therefore processed in batches: a
boolean matrix tracks which (query node, data node) pairs are still *active*, and one matrix product gives all bounds.
"""

from dataclasses import dataclass, field

import numpy as np

from cotejo.llm.arrays import run_offsets, run_indices, positions_in_run

# Covering radii shrink by this factor at each level. The standard value of 2 produces flat trees in high dimensions.
BASE = 1.3
# Relative tolerance added to the bounds so that floating-point rounding never prunes a valid result.
EPSILON = 1e-9
# Rows in the first batch of leaves. Leaves are scored best-first in growing batches, pruning again after each.
FIRST_SCAN_ROWS = 256
# Maximum number of centres, query nodes or queries processed at once, which limits the height of every matrix.
BATCH_SIZE = 128
# Below this fraction of active pairs, inner products are computed individually instead of as a dense matrix.
DENSITY_THRESHOLD = 1 / 8
# Integer scores saturate at these limits. LOWEST_SCORE - 1 is the sentinel for an empty top-k slot.
LOWEST_SCORE, HIGHEST_SCORE = 2 - 2**63, 2**63 - 1


@dataclass
class Node:
    """A cover tree node. All `members` lie within `radius` of `centre`, which is itself a member."""

    centre: int
    radius: float
    members: np.ndarray
    children: list[int] = field(default_factory=list)


class CoverTree:
    """A cover tree rooted at node 0. A node's first child shares its centre. Child centres are more than
    radius / BASE apart and cover the node's members within that distance. A node is a leaf if it has at most
    `leaf_size` members or all its vectors are identical.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int):
        self.vectors = vectors
        self._points = vectors.astype(np.float64)
        self.nodes: list[Node] = []
        self._add(0, np.arange(len(vectors)))
        for node in self.nodes:
            if len(node.members) > leaf_size and node.radius > 0:
                node.children = [
                    self._add(centre, members) for centre, members in self._cover(node)
                ]
        self.centres = self._points[[node.centre for node in self.nodes]]
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.radii = np.array([node.radius for node in self.nodes])
        self.sizes = np.array([len(node.members) for node in self.nodes])
        self.is_leaf = np.array([not node.children for node in self.nodes])
        self._members = np.concatenate([node.members for node in self.nodes])
        self._starts = run_offsets(self.sizes)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the member indices of `nodes`, concatenated in the given order."""
        sizes = self.sizes[nodes]
        return self._members[
            np.repeat(self._starts[nodes], sizes) + positions_in_run(sizes)
        ]

    def _add(self, centre: int, members: np.ndarray) -> int:
        offsets = self._points[members] - self._points[centre]
        self.nodes.append(
            Node(centre, np.einsum("ij,ij->i", offsets, offsets).max() ** 0.5, members)
        )
        return len(self.nodes) - 1

    def _cover(self, node: Node) -> list[tuple[int, np.ndarray]]:
        """Select centres farthest-first until all members are covered, assigning each member to its nearest centre."""
        offsets = (self._points[node.members] - self._points[node.centre]) / node.radius
        squared_norms = np.einsum("ij,ij->i", offsets, offsets)
        # left[i] @ right[j] is the squared distance between members i and j.
        left = np.column_stack([offsets, squared_norms, np.ones(len(offsets))])
        right = np.column_stack([-2 * offsets, np.ones(len(offsets)), squared_norms])
        centres = [node.centre]
        nearest = np.zeros(len(offsets), np.intp)
        distances = squared_norms.copy()
        while len(uncovered := np.flatnonzero(distances > BASE**-2)):
            farthest = uncovered[
                np.argsort(-distances[uncovered], kind="stable")[
                    : min(len(centres), BATCH_SIZE)
                ]
            ]
            new_centres = farthest[
                _select_separated_points(left[farthest] @ right[farthest].T > BASE**-2)
            ]
            new_distances = left @ right[new_centres].T
            nearest_new = new_distances.argmin(axis=1)
            min_new_distances = new_distances[np.arange(len(nearest_new)), nearest_new]
            nearest = np.where(
                min_new_distances < distances, len(centres) + nearest_new, nearest
            )
            np.minimum(distances, min_new_distances, out=distances)
            centres.extend(node.members[new_centres])
        by_centre = node.members[np.argsort(nearest, kind="stable")]
        return list(
            zip(centres, np.split(by_centre, np.cumsum(np.bincount(nearest))[:-1]))
        )


def _select_separated_points(is_separated: np.ndarray) -> np.ndarray:
    """Return a mask of points selected greedily in order, skipping any that are too close to a selected point."""
    selected = np.ones(len(is_separated), bool)
    for point in range(len(is_separated)):
        if selected[point]:
            selected[point + 1 :] &= is_separated[point, point + 1 :]
    return selected


class DualTreeSearch:
    """Find the top `k` vectors in `data` for each query, excluding the query's own id and breaking ties by lowest id.

    `found` holds indices into the data, best first and padded with -1, and `scores` holds their inner products.
    `products` is the number of inner products computed.
    """

    def __init__(
        self,
        queries: CoverTree,
        query_ids: np.ndarray,
        data: CoverTree,
        data_ids: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._query_ids = query_ids
        self._data = data
        self._data_ids = data_ids
        dtype = data.vectors.dtype
        self._nothing = LOWEST_SCORE - 1 if dtype.kind == "i" else -np.inf
        self.scores = np.full((len(query_ids), k), self._nothing, dtype)
        self.found = np.full((len(query_ids), k), -1)
        self.products = 0
        # Matrix multiplication is much faster in float64, and integer sums remain exact below 2 ** 53.
        score_bound = (queries.norms[0] + queries.radii[0]) * (
            data.norms[0] + data.radii[0]
        )
        self._fits_doubles = dtype.kind == "i" and score_bound < 2.0**52
        self._may_overflow = dtype.kind == "i" and score_bound >= 2.0**62
        # _query_terms[i] @ _data_terms[j] is the upper bound for query node i and data node j.
        norm_bounds = (queries.norms + queries.radii) * (1 + EPSILON)
        self._query_terms = np.column_stack(
            [queries.centres, norm_bounds, -queries.norms]
        )
        self._data_terms = np.column_stack(
            [data.centres, data.norms + data.radii, data.norms]
        )
        self._walk()

    def _walk(self) -> None:
        root = np.zeros(1, np.intp)
        stack = [(root, root)]
        while stack:
            query_nodes, candidates = stack.pop()
            candidates, active = self._descend(query_nodes, candidates)
            is_leaf = self._queries.is_leaf[query_nodes]
            self._scan(query_nodes[is_leaf], candidates, active[is_leaf])
            for row in np.flatnonzero(~is_leaf & active.any(axis=1)):
                children = np.array(self._queries.nodes[query_nodes[row]].children)
                stack += [
                    (children[batch], candidates[active[row]])
                    for batch in _slices(len(children))
                ]

    def _promising(self, query_nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound is at least the query node's lowest k-th best score."""
        queries = self._queries
        min_scores = np.minimum.reduceat(
            self.scores[queries.members(query_nodes), -1],
            run_offsets(queries.sizes[query_nodes])[:-1],
        )
        thresholds = np.where(min_scores > self._nothing + 1, min_scores, -np.inf)
        return (
            self._query_terms[query_nodes] @ self._data_terms[candidates].T
            >= thresholds[:, None]
        )

    def _descend(
        self, query_nodes: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand candidate data nodes and return the new candidates with the mask of active pairs.

        A data node is expanded if its radius exceeds a query node's, or if that query node is a leaf. When a query
        node's best candidate is a leaf, it is scored immediately to establish a pruning threshold.
        """
        queries, data = self._queries, self._data
        query_radii = np.where(
            queries.is_leaf[query_nodes], 0, queries.radii[query_nodes]
        )
        active = self._promising(query_nodes, candidates)
        rows = np.arange(len(query_nodes))
        while True:
            best = np.where(
                active,
                queries.centres[query_nodes] @ data.centres[candidates].T,
                -np.inf,
            ).argmax(axis=1)
            best_is_leaf = active[rows, best] & data.is_leaf[candidates[best]]
            leaves, leaf_indices = np.unique(
                candidates[best[best_is_leaf]], return_inverse=True
            )
            self._score(
                query_nodes[best_is_leaf],
                leaves,
                leaf_indices[:, None] == np.arange(len(leaves)),
            )
            active[rows[best_is_leaf], best[best_is_leaf]] = False

            internal = np.flatnonzero(~data.is_leaf[candidates])
            active[:, internal] &= self._promising(query_nodes, candidates[internal])
            to_expand = internal[
                (
                    active[:, internal]
                    & (data.radii[candidates[internal]] > query_radii[:, None])
                ).any(axis=0)
            ]
            if not len(to_expand):
                return candidates, active
            keep_mask = active.any(axis=0)
            keep_mask[to_expand] = False
            child_lists = [data.nodes[node].children for node in candidates[to_expand]]
            children = np.concatenate(child_lists)
            parents = np.repeat(to_expand, list(map(len, child_lists)))
            candidates = np.concatenate([candidates[keep_mask], children])
            active = np.hstack(
                [
                    active.compress(keep_mask, 1),
                    active.take(parents, 1) & self._promising(query_nodes, children),
                ]
            )

    def _scan(
        self, query_nodes: np.ndarray, leaves: np.ndarray, active: np.ndarray
    ) -> None:
        pending = np.flatnonzero(active.any(axis=0))
        batch_rows = FIRST_SCAN_ROWS
        centre_scores = (
            self._queries.centres[query_nodes] @ self._data.centres[leaves[pending]].T
        )
        pending = pending[np.argsort(-centre_scores.max(axis=0, initial=-np.inf))]
        while len(pending):
            num_leaves = (
                np.searchsorted(
                    np.cumsum(self._data.sizes[leaves[pending]]), batch_rows
                )
                + 1
            )
            batch = pending[:num_leaves]
            pending = pending[num_leaves:]
            batch_rows = 4 * batch_rows
            self._score(
                query_nodes,
                leaves[batch],
                active.take(batch, 1) & self._promising(query_nodes, leaves[batch]),
            )

    def _score(
        self, query_nodes: np.ndarray, leaves: np.ndarray, active: np.ndarray
    ) -> None:
        """Score the members of each active node pair against each other and update the top-k results."""
        active_rows = np.flatnonzero(active.any(axis=1))
        members = self._queries.members(query_nodes[active_rows])
        member_rows = active_rows[
            run_indices(self._queries.sizes[query_nodes[active_rows]])
        ]
        for batch in _slices(len(members)):
            query_idx = members[batch]
            mask = active[member_rows[batch]]
            active_leaves = np.flatnonzero(mask.any(axis=0))
            data_idx = self._data.members(leaves[active_leaves])
            mask = mask.take(
                np.repeat(active_leaves, self._data.sizes[leaves[active_leaves]]), 1
            )
            left = self._queries.vectors[query_idx]
            right = self._data.vectors[data_idx]
            scores = self._products(left, right, mask)
            if self._may_overflow:
                _saturate(scores, left, right, mask)
            rows, columns = np.divmod(
                np.flatnonzero(mask & (scores >= self.scores[query_idx, -1:])),
                len(data_idx),
            )
            not_self = (
                self._query_ids[query_idx[rows]] != self._data_ids[data_idx[columns]]
            )
            rows, columns = rows[not_self], columns[not_self]
            self._merge(query_idx, rows, data_idx[columns], scores[rows, columns])

    def _products(
        self, left: np.ndarray, right: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute inner products between the rows of `left` and `right`. Entries outside `mask` may be skipped."""
        if np.count_nonzero(mask) < DENSITY_THRESHOLD * mask.size:
            scores = np.zeros(mask.shape, left.dtype)
            for row, columns in enumerate(mask):
                scores[row, columns] = np.einsum("k,jk->j", left[row], right[columns])
            self.products += np.count_nonzero(mask)
            return scores
        self.products += mask.size
        if self._fits_doubles:
            return (left.astype(np.float64) @ right.astype(np.float64).T).astype(
                left.dtype
            )
        return np.einsum("ik,jk->ij", left, right)

    def _merge(
        self,
        query_idx: np.ndarray,
        rows: np.ndarray,
        data_idx: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge the matches in `data_idx` into the top-k results. `rows` maps each match to an entry of `query_idx`."""
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[query_idx].ravel(), scores])
        data_idx = np.concatenate([self.found[query_idx].ravel(), data_idx])
        rows = np.concatenate([np.repeat(np.arange(len(query_idx)), k), rows])
        order = np.lexsort([self._data_ids[data_idx], -scores, rows])
        top_k = order[
            np.searchsorted(rows[order], np.arange(len(query_idx)))[:, None]
            + np.arange(k)
        ]
        self.scores[query_idx], self.found[query_idx] = scores[top_k], data_idx[top_k]


def _saturate(
    scores: np.ndarray, left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> None:
    """Recompute scores in `mask` that may have overflowed with arbitrary-precision integers, and clip them in place."""
    may_overflow = mask & (
        np.abs(left.astype(np.float64)) @ np.abs(right.astype(np.float64)).T >= 2.0**62
    )
    for row in np.flatnonzero(may_overflow.any(axis=1)):
        exact = right[may_overflow[row]].astype(object) @ left[row].astype(object)
        scores[row, may_overflow[row]] = exact.clip(LOWEST_SCORE, HIGHEST_SCORE)


def _slices(count: int) -> list[slice]:
    return [slice(start, start + BATCH_SIZE) for start in range(0, count, BATCH_SIZE)]
