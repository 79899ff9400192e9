"""Exact Jaccard similarity self-join of documents on word shingles, using sharded prefix trees.

Each document is represented as its set of shingles of ``shingle_words`` ASCII-lowercased words. A
shorter text is a single shingle. A null text or one without words has an empty set and matches
nothing. Two documents match when their Jaccard similarity is at least ``threshold``. Shingles are
compared by 57-bit hashes, so for texts of 20,000 words a hash collision miscounts one shingle in
one pair out of a hundred million.

Identical sets are deduplicated first. Each distinct set is indexed in the tree of one size-bounded
shard, and probes only the shards that contain one of its rarest shingles at a position where the
threshold can still be met. This pruning never drops a true match.

Every row is treated as a document, even if its id is null or duplicated. A group or class is
identified by its smallest id, which is null only if all of its ids are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pitchpace.functions.numbers import integer_divide
from pitchpace.llm.batches import Batches, map_groups
from pitchpace.llm.components import find_connected_components
from pitchpace.llm.prefix_tree import PrefixTree, TokenSets
from pitchpace.llm.shingle_sets import BATCH_BYTES, HASH_MASK, build_ordered_sets
from pitchpace.operators.joins import broadcast_if_small, join_dimension
from pitchpace.scratch import saved

# Sharding keys: similar sets usually have the same minimum hash, and likewise the same maximum.
_ANCHORS = {"lowest": array_min, "highest": array_max}
_SET_COLUMNS = ("node", "group", "n_shingles", "tokens")

# Small inputs use smaller shards to maintain parallelism, down to this minimum.
_MIN_SHARD_TOKENS = 1 << 15


@dataclass(frozen=True)
class JaccardSettings:
    """Match criteria. ``shard_tokens`` and ``batch_bytes`` control task size and never affect results."""

    shingle_words: int = 5
    threshold: float = 0.8
    shard_tokens: int = 1 << 19
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.share <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as an exact fraction, e.g. 17/20 for 0.85."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class JaccardJoin:
    """Similarity queries over a corpus's ordered shingle sets, materialized in shared storage."""

    def __init__(
        self, docs: DataFrame, settings: JaccardSettings = JaccardSettings()
    ) -> None:
        self._share = settings.share
        self._rows = saved(
            build_ordered_sets(
                docs, settings.shingle_words, settings.share, settings.batch_bytes
            )
        )
        hashes = transform("tokens", lambda token: token.bitwiseAND(HASH_MASK))
        distinct_sets = self._rows.filter(col("tokens").isNotNull()).dropDuplicates(
            ["digest"]
        )
        self._sets = saved(
            distinct_sets.select(
                monotonically_increasing_id().alias("node"),
                "digest",
                "n_shingles",
                "tokens",
                F.size("tokens").alias("length"),
                *[
                    anchor_fn(hashes).alias(anchor)
                    for anchor, anchor_fn in _ANCHORS.items()
                ],
            )
        )
        n_tokens = self._sets.agg(F.sum("length")).first()[0] or 0
        tokens_per_task = n_tokens // int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._shard_tokens = min(
            settings.shard_tokens, max(tokens_per_task, _MIN_SHARD_TOKENS)
        )
        self._n_shards = n_tokens // self._shard_tokens + 1

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` for each row.

        A group is a connected component of the match graph. A shard-local pass for each anchor
        connects most of every component, however large. The exact search then only compares sets
        from different components.
        """
        find_edges = partial(_find_component_edges, self._share)
        singletons = self._sets.withColumn("group", col("node"))
        by_min_hash, by_max_hash = (
            self._sharded(singletons, anchor) for anchor in _ANCHORS
        )
        combined = by_min_hash.unionByName(
            by_max_hash.withColumn("shard", -1 - col("shard"))
        )
        self_join_input = combined.select(
            "shard", *_SET_COLUMNS, *_join_side_flags(stored=True, probe=True)
        )
        local_edges = map_groups(
            self_join_input, "shard", find_edges, "a long, b long", self._n_shards
        )
        roots = find_connected_components(local_edges)

        cross_group_edges = self._search(
            _assign_groups(by_min_hash, roots), find_edges, "a long, b long"
        )
        roots = find_connected_components(cross_group_edges.union(roots))
        digest_groups = _assign_groups(self._sets, roots).select("digest", "group")
        grouped = self._with_smallest_id(self._linkable_rows(digest_groups), "group")
        return grouped.toDF("doc_id", "n_shingles", "component_id", "group_size")

    def classes(self) -> DataFrame:
        """Label rows by identical set: ``doc_id``, ``n_shingles``, ``class_id``, ``class_size``."""
        classes = self._with_smallest_id(self._linkable_rows(), "digest")
        return classes.toDF("doc_id", "n_shingles", "class_id", "class_size")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of ``classes``: ``class_a``, ``class_b``, ``n_shared``, ``n_union``.

        The output is quadratic in the size of a near-duplicate cluster. ``groups`` avoids
        enumerating these pairs.
        """
        sharded = self._sharded(self._sets.withColumn("group", col("node")), "lowest")
        schema = "a long, b long, n_shared long, n_union long"
        matches = self._search(
            sharded, partial(_find_similar_pairs, self._share), schema
        ).distinct()
        members = self._linkable_rows(self._sets.select("digest", "node"))
        class_ids = saved(members.groupBy("node").agg(F.min("doc_id").alias("name")))
        for side in "ab":
            matches = join_dimension(
                matches, class_ids.toDF(side, f"class_{side}"), [side], "inner"
            )
        sorted_ids = array_sort(array("class_a", "class_b"))
        pair_columns = sorted_ids[0].alias("class_a"), sorted_ids[1].alias("class_b")
        return matches.select(*pair_columns, "n_shared", "n_union")

    def link_counts(self) -> DataFrame:
        """Count each row's matches with other rows: ``doc_id``, ``n_shingles``, ``class_id``, ``n_links``.

        Pairs are never materialized. Each set probes every candidate shard and gets one count: the
        total rows of the matching sets there, which each tree leaf sums for all its probes at once.
        """
        aggregates = F.min("doc_id").alias("class_id"), count("*").alias("n_rows")
        classes = saved(self._linkable_rows().groupBy("digest").agg(*aggregates))
        weighted = self._sets.join(classes, "digest").withColumn("group", col("node"))
        sharded = self._sharded(weighted, "lowest")
        count_fn = partial(_count_matches, self._share)
        counts = self._search(
            sharded,
            count_fn,
            "node long, n long",
            [*_SET_COLUMNS, "n_rows"],
            both_ways=True,
        )
        node_counts = counts.groupBy("node").agg(F.sum("n").alias("n_partners"))
        digest_counts = self._sets.select("digest", "node").join(node_counts, "node")
        n_links = col("n_rows") - 1 + zeroifnull("n_partners")
        class_counts = classes.join(digest_counts, "digest", "left").withColumn(
            "n_links", n_links
        )
        linkable = self._linkable_rows(class_counts)
        singletons = self._rows.filter(col("digest").isNull())
        return linkable.select("doc_id", "n_shingles", "class_id", "n_links").union(
            singletons.select(
                "doc_id", "n_shingles", col("doc_id").alias("class_id"), lit(0)
            )
        )

    def _sharded(self, sets: DataFrame, anchor: str) -> DataFrame:
        """Add a ``shard`` column that co-locates sets with the same anchor hash, salting skewed keys."""
        skewed_keys = self._crowded(
            sets.groupBy(anchor).agg(F.sum("length").alias("load"))
        )
        salt = pmod(xxhash64("digest", lit(anchor)), coalesce("n_parts", lit(1)))
        shard = pmod(shiftright(xxhash64(anchor), 1) + salt, lit(self._n_shards))
        return (
            sets.join(skewed_keys, anchor, "left")
            .withColumn("shard", shard)
            .drop("n_parts")
        )

    def _search(
        self,
        sharded: DataFrame,
        search_fn: Callable[[pa.Table], Batches],
        schema: str,
        columns: Sequence[str] = _SET_COLUMNS,
        both_ways: bool = False,
    ) -> DataFrame:
        """Co-locate candidate matches from different groups and apply ``search_fn`` to each shard.

        To limit skew, a shard with many probes is replicated and its probes split across the replicas.
        """
        routes = saved(self._routes(sharded, both_ways))
        loads = routes.groupBy("shard").agg(F.sum("length").alias("load"))
        replica_counts = broadcast_if_small(
            saved(loads.select("shard", self._n_parts()))
        )
        routed_sets = broadcast_if_small(routes).join(sharded.select(*columns), "node")
        probes = routed_sets.join(replica_counts, "shard").select(
            "shard",
            pmod(xxhash64("node"), "n_parts").alias("part"),
            *columns,
            *_join_side_flags(stored=False, probe=True),
        )
        stored = sharded.join(replica_counts, "shard").select(
            "shard",
            explode(sequence(lit(0), col("n_parts") - 1)).alias("part"),
            *columns,
            *_join_side_flags(stored=True, probe=False),
        )
        replica_id = col("part") * self._n_shards + col("shard")
        combined = stored.union(probes).withColumn("shard", replica_id)
        return map_groups(combined, "shard", search_fn, schema, self._n_shards)

    def _routes(self, sharded: DataFrame, both_ways: bool) -> DataFrame:
        """Return the shards that each set must probe, using prefix and positional filtering.

        Two similar sets share a token in their prefixes. The number of tokens remaining in one set
        from their first shared token bounds the size of the other; ``reach`` holds that upper bound.
        Only one set of a pair needs to probe, so the largest group for each token sends no probes,
        unless ``both_ways`` requests each match in both directions.
        """
        numerator = self._share.numerator
        denominator = self._share.denominator
        size = col("n_shingles")
        prefix_len = (
            col("length")
            - integer_divide(size * numerator + (denominator - 1), denominator)
            + 1
        )
        prefix_tokens = posexplode(F.slice("tokens", 1, prefix_len.cast("int")))
        n_remaining = (col("length") - col("place")).cast("long")
        postings = sharded.select(
            "node",
            "group",
            "shard",
            "n_shingles",
            "length",
            prefix_tokens.alias("place", "token"),
        ).withColumn(
            "reach",
            integer_divide(n_remaining * denominator, numerator) + n_remaining - size,
        )

        size_bounds = [
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("farthest"),
        ]
        within_bounds = (size <= col("farthest")) & (col("smallest") <= col("reach"))
        cross_group_tokens = saved(
            postings.groupBy("token", "group")
            .agg(count("*").alias("n_sets"), *size_bounds)
            .groupBy("token")
            .agg(
                max_by("group", "n_sets").alias("staying"),
                F.min("smallest").alias("smallest"),
                F.max("farthest").alias("farthest"),
                count("*").alias("n_groups"),
            )
            .filter(col("n_groups") > 1)
        )
        candidates = postings.join(
            broadcast_if_small(cross_group_tokens), "token"
        ).filter(within_bounds)
        candidates = saved(candidates.drop("smallest", "farthest", "n_groups", "place"))
        token_shards = candidates.groupBy("token", "shard").agg(
            *size_bounds,
            when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
        )
        probes = (
            candidates
            if both_ways
            else candidates.filter(col("group") != col("staying"))
        )
        return (
            join_dimension(probes.drop("shard"), token_shards, ["token"], "inner")
            .filter(within_bounds & ~col("group").eqNullSafe(col("only_group")))
            .select("node", "length", "shard")
            .distinct()
        )

    def _crowded(self, loads: DataFrame) -> DataFrame:
        skewed_keys = loads.filter(col("load") > self._shard_tokens).select(
            "*", self._n_parts()
        )
        return broadcast_if_small(saved(skewed_keys.drop("load")))

    def _n_parts(self) -> Column:
        return ceil(col("load") / self._shard_tokens).alias("n_parts")

    def _linkable_rows(self, by_digest: DataFrame | None = None) -> DataFrame:
        df = self._rows.filter(col("digest").isNotNull()).drop("tokens")
        return (
            df
            if by_digest is None
            else join_dimension(df, by_digest, ["digest"], "inner")
        )

    def _with_smallest_id(self, linkable: DataFrame, key: str) -> DataFrame:
        """Return every row with the minimum ``doc_id`` and the row count for its ``key``."""
        key_stats = linkable.groupBy(key).agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
        joined = join_dimension(linkable, key_stats, [key], "inner")
        singletons = self._rows.filter(col("digest").isNull())
        return joined.select("doc_id", "n_shingles", "first", "n").union(
            singletons.select(
                "doc_id", "n_shingles", col("doc_id").alias("first"), lit(1)
            )
        )


def _join_side_flags(stored: bool, probe: bool) -> list[Column]:
    return [lit(stored).alias("is_stored"), lit(probe).alias("is_probe")]


def _assign_groups(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(broadcast_if_small(roots), "node", "left")
    return joined.withColumn("group", coalesce("root", "node")).drop("root")


def _find_component_edges(share: Fraction, shard: pa.Table) -> Batches:
    (stored, stored_groups), (probes, probe_groups) = _split_join_sides(shard)
    components = list(
        PrefixTree(stored, share).connect(probes, probe_groups, stored_groups)
    )
    if components:
        sources = np.concatenate(
            [np.full(len(members) - 1, members[0]) for members in components]
        )
        yield pa.record_batch(
            {"a": sources, "b": np.concatenate([members[1:] for members in components])}
        )


def _find_similar_pairs(share: Fraction, shard: pa.Table) -> Batches:
    (stored, stored_nodes), (probes, probe_nodes) = _split_join_sides(shard)
    for probe_indices, stored_index, overlaps in PrefixTree(stored, share).pairs(
        probes
    ):
        pairs = {
            "a": np.minimum(probe_nodes[probe_indices], stored_nodes[stored_index]),
            "b": np.maximum(probe_nodes[probe_indices], stored_nodes[stored_index]),
            "n_shared": overlaps,
            "n_union": probes.sizes[probe_indices]
            + stored.sizes[stored_index]
            - overlaps,
        }
        yield pa.record_batch(pairs).filter(pairs["a"] != pairs["b"])


def _count_matches(share: Fraction, shard: pa.Table) -> Batches:
    (stored, stored_nodes), (probes, probe_nodes) = _split_join_sides(shard)
    weights = shard["n_rows"].filter(shard["is_stored"]).to_numpy()
    self_indices = (
        pc.index_in(probe_nodes, pa.array(stored_nodes)).fill_null(-1).to_numpy()
    )
    match_counts = PrefixTree(stored, share).partner_weights(
        probes, weights, self_indices
    )
    yield pa.record_batch({"node": probe_nodes, "n": match_counts}).filter(
        match_counts > 0
    )


def _split_join_sides(shard: pa.Table) -> list[tuple[TokenSets, np.ndarray]]:
    """Split a shard into its stored (build-side) sets and probe sets, each with their group ids."""
    sides = []
    for side_flag in ("is_stored", "is_probe"):
        rows = shard.filter(shard[side_flag])
        end_offsets = np.cumsum(pc.list_value_length(rows["tokens"]).to_numpy())
        tokens = np.split(pc.list_flatten(rows["tokens"]).to_numpy(), end_offsets)[:-1]
        sides.append(
            (TokenSets(tokens, rows["n_shingles"].to_numpy()), rows["group"].to_numpy())
        )
    return sides
