"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Routing trees built from a sample partition the space into shards. Within a tree, a fingerprint is
indexed in one home shard and sent as a query to the others that its search radius overlaps. Each
shard builds a local tree to serve those queries. Both levels prune a branch only when the triangle
inequality rules it out, so the sample affects load balancing but never the resulting pairs.

A search of radius 2 follows both branches at about 40% of nodes, so a single deep tree over all
shards would replicate each fingerprint to dozens of them. But if the bits are split into
``max_distance + 1`` *bands*, two matching fingerprints must agree on at least one whole band. Each
band's values are therefore hashed to many shallow trees, which keeps replication low regardless of
the shard count. Only a band value shared by many fingerprints gets a deep tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from pitchpace.llm.batches import Batches, BatchTransform, map_batches, probe_shards
from pitchpace.llm.components import star_links

SHARD_FINGERPRINTS = 2_000_000
MIN_SHARDS = 16

# Approximate cap on the number of fingerprints collected to compute the shard boundaries.
MAX_SAMPLE = 4_000_000

_SAMPLE_PER_SHARD = 64
_SHARDS_PER_TREE = 2
_LEAF_SIZE = 128
_ROUTING_COLUMNS = ["shard", "fingerprint"]

# Fibonacci hashing constant: 2^64 divided by the golden ratio, an odd number that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeafNode:
    points: np.ndarray


@dataclass(frozen=True)
class InternalNode:
    """A split node. Points within ``radius`` of ``vantage`` belong to the ``inside`` subtree."""

    vantage: np.uint64
    radius: int
    inside: InternalNode | LeafNode
    outside: InternalNode | LeafNode


def build_tree(points: np.ndarray, leaf_size: int) -> InternalNode | LeafNode:
    """Build a vantage-point tree by median splits, with at most ``leaf_size`` points per leaf."""
    rng = np.random.default_rng(0)

    def build_subtree(points: np.ndarray) -> InternalNode | LeafNode:
        if len(points) <= leaf_size:
            return LeafNode(points)
        vantage = points[rng.integers(len(points))]
        distances = np.bitwise_count(points ^ vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        inside = distances <= radius
        return InternalNode(
            vantage,
            radius,
            build_subtree(points[inside]),
            build_subtree(points[~inside]),
        )

    return build_subtree(np.unique(points))


def find_candidate_leaves(
    tree: InternalNode | LeafNode, queries: np.ndarray, search_radius: int
) -> Iterator[tuple[LeafNode, np.ndarray]]:
    """Yield each leaf with the indices of queries that may be within ``search_radius`` of its points."""
    stack = [(tree, np.arange(len(queries)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, LeafNode):
            yield node, indices
        else:
            distances = np.bitwise_count(queries[indices] ^ node.vantage)
            stack.append(
                (node.inside, indices[distances <= node.radius + search_radius])
            )
            stack.append(
                (node.outside, indices[distances > node.radius - search_radius])
            )


class ShardRouter:
    """Routing trees for all bands, flattened into node arrays. A leaf's index is its shard id."""

    def __init__(self, sample: np.ndarray, n_shards: int, max_distance: int) -> None:
        bounds = pairwise(
            64 * band // (max_distance + 1) for band in range(max_distance + 2)
        )
        self._bands = np.array(
            [(1 << stop) - (1 << start) for start, stop in bounds], np.uint64
        )
        self._n_trees = -(-n_shards // _SHARDS_PER_TREE)
        points, roots = self._with_roots(sample)
        sizes = np.bincount(roots, minlength=len(self._bands) * self._n_trees)
        samples = np.split(points[np.argsort(roots)], np.cumsum(sizes)[:-1])

        # Flatten breadth-first: children are appended during iteration, inside then outside.
        nodes = [
            build_tree(subset, max(1, len(sample) // n_shards)) for subset in samples
        ]
        splits = []
        for node in nodes:
            is_internal = isinstance(node, InternalNode)
            splits.append(
                (node.vantage, node.radius, len(nodes)) if is_internal else (0, 0, 0)
            )
            nodes += [node.inside, node.outside] if is_internal else []
        self._forks = np.array(
            splits, [("vantage", "u8"), ("radius", "i8"), ("inside", "i8")]
        )

    def route(
        self, points: np.ndarray, search_radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replicate each point to the shards that may hold a match within ``search_radius`` bits.

        Returns parallel arrays of points and shard ids. A cross-shard pair is found in the
        higher-numbered shard, so a point is never routed to a shard below its home shard.
        """
        points, roots = self._with_roots(points)
        home_shards = np.empty(len(points), np.int64)
        indices, shards = self._descend(points, roots, 0)
        home_shards[indices] = shards
        indices, shards = self._descend(points, roots, search_radius)
        should_route = home_shards[indices] <= shards
        return points[indices[should_route]], shards[should_route]

    def _with_roots(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Repeat each point once per band, with the root of the tree its band value hashes to."""
        values = points[:, None] & self._bands
        hashes = (((values ^ (values >> 32)) * _HASH_MULTIPLIER) >> 32).view(np.int64)
        roots = hashes % self._n_trees + self._n_trees * np.arange(len(self._bands))
        return points.repeat(len(self._bands)), roots.ravel()

    def _descend(
        self, points: np.ndarray, nodes: np.ndarray, search_radius: int
    ) -> np.ndarray:
        """Return a two-row array of point indices and the leaves they reach from ``nodes``."""
        indices = np.arange(len(points))
        results = [np.empty((2, 0), np.int64)]
        while len(indices):
            is_leaf = self._forks["inside"][nodes] == 0
            results.append([indices[is_leaf], nodes[is_leaf]])
            indices = indices[~is_leaf]
            splits = self._forks[nodes[~is_leaf]]
            distances = np.bitwise_count(points[indices] ^ splits["vantage"])
            visit_inside = distances <= splits["radius"] + search_radius
            visit_outside = distances > splits["radius"] - search_radius
            indices = np.concatenate([indices[visit_inside], indices[visit_outside]])
            nodes = np.concatenate(
                [splits["inside"][visit_inside], splits["inside"][visit_outside] + 1]
            )
        return np.hstack(results)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    shard_fingerprints: int = SHARD_FINGERPRINTS,
    spanning_only: bool = False,
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of ``fingerprint`` values within ``max_distance`` bits.

    The input must be distinct, non-null and materialized. With ``spanning_only``, each task reduces
    its pairs to a few edges with the same connectivity, so a dense cluster does not emit every pair.
    """
    router = fingerprints.sparkSession.sparkContext.broadcast(
        _build_router(fingerprints, shard_fingerprints, max_distance)
    )

    def route_to_shards(search_radius: int) -> DataFrame:
        return map_batches(
            fingerprints.select("fingerprint"),
            lambda batches: _route_batches(router.value, search_radius, batches),
            "shard int, fingerprint long",
        )

    make_search = partial(_make_shard_search, max_distance, spanning_only)
    matches = probe_shards(
        route_to_shards(0), route_to_shards(max_distance), make_search, "a long, b long"
    )
    pairs = matches.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return pairs if spanning_only else pairs.distinct()


def _build_router(
    fingerprints: DataFrame, shard_fingerprints: int, max_distance: int
) -> ShardRouter:
    total = max(fingerprints.count(), 1)
    n_shards = max(MIN_SHARDS, -(-total // shard_fingerprints))
    sample_size = min(_SAMPLE_PER_SHARD * n_shards, MAX_SAMPLE, total / 4)
    sample = _fingerprints_as_uint64(
        fingerprints.select("fingerprint").sample(sample_size / total, seed=0).toArrow()
    )
    return ShardRouter(sample, n_shards, max_distance)


def _route_batches(
    router: ShardRouter, search_radius: int, batches: Batches
) -> Batches:
    for batch in batches:
        points, shards = router.route(_fingerprints_as_uint64(batch), search_radius)
        yield pa.record_batch(
            [shards.astype(np.int32), points.view(np.int64)], _ROUTING_COLUMNS
        )


def _make_shard_search(
    max_distance: int, spanning_only: bool, residents: pa.Table
) -> BatchTransform:
    tree = build_tree(_fingerprints_as_uint64(residents), _LEAF_SIZE)
    reduce_pairs = star_links if spanning_only else lambda pairs: pairs

    def search(query_batch: pa.RecordBatch) -> pa.RecordBatch:
        queries = _fingerprints_as_uint64(query_batch)
        matches = [np.empty((0, 2), np.uint64)]
        for leaf, indices in find_candidate_leaves(tree, queries, max_distance):
            distances = np.bitwise_count(queries[indices, None] ^ leaf.points)
            query_idx, point_idx = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(query_idx):
                matches.append(
                    reduce_pairs(
                        np.column_stack(
                            [queries[indices[query_idx]], leaf.points[point_idx]]
                        )
                    )
                )
        pairs = reduce_pairs(np.concatenate(matches)).view(np.int64)
        return pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})

    return search


def _fingerprints_as_uint64(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
