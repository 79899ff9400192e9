"""Connected components of an edge list, using alternating large-star and small-star steps.

Before each iteration, every task contracts a bounded subset of the edges into stars, which avoids
most iterations. The iteration count is logarithmic in the component size. Adjacency lists are never
collected: each node's minimum neighbour is aggregated and joined back, and Spark can split that
join if it is skewed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from pitchpace.llm.batches import Batches, map_batches
from pitchpace.operators.joins import join_dimension
from pitchpace.scratch import saved

EDGES_PER_TASK = 500_000


def find_connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to ``root``, its component's minimum node.

    Roots and isolated nodes are omitted from the result.
    """
    edges = _contract_edges(links.select("a", "b"), links_per_task)
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(saved(_large_star(edges))), links_per_task)
    return edges


def star_links(links: np.ndarray) -> np.ndarray:
    """Reduce a local (n, 2) edge array to a star forest with the same connected components."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[roots[endpoints[:, 0]] != roots[endpoints[:, 1]]]):
        np.minimum.at(roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.column_stack([nodes, nodes[roots]])[nodes != nodes[roots]]


def _contract_edges(links: DataFrame, links_per_task: int) -> DataFrame:
    materialized_df = saved(links)
    coalesced_df = materialized_df.coalesce(
        materialized_df.count() // links_per_task + 1
    )
    return saved(
        map_batches(
            coalesced_df,
            partial(_contract_partition, links_per_task),
            "node long, root long",
        )
    )


def _contract_partition(links_per_task: int, batches: Batches) -> Batches:
    batches = iter(batches)
    for first_batch in batches:
        buffer = [first_batch]
        while sum(map(len, buffer)) < links_per_task and (
            next_batch := next(batches, None)
        ):
            buffer.append(next_batch)
        stars = star_links(np.column_stack(pa.Table.from_batches(buffer).columns))
        yield pa.record_batch({"node": stars[:, 0], "root": stars[:, 1]})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = join_dimension(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"]
    )
    return joined_df.select("node", coalesce("smallest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined_df = join_dimension(edges, min_neighbours, ["node"], "inner")
    return joined_df.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("n"), F.min("is_root").alias("only_root")
    )
    return degrees.filter((col("n") > 1) & (col("only_root") == 0)).count() == 0
