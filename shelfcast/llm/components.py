"""Connected components by iterative graph contraction.

Each task contracts its partition's edges into stars. If a node gets different roots in different
partitions, those roots are connected, and the next round contracts that smaller graph. Edges are
range-partitioned on both endpoints to avoid skew from high-degree nodes. Roots are re-randomized
each round, which eliminates a constant fraction of the nodes even in a long chain.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_partitions
from shelfcast.llm.joins import broadcast_if_small
from shelfcast.llm.words import mix_hash64
from shelfcast.sources.workspace import materialize


def _contract_edges(round_no: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edges:
        return
    endpoints = np.concatenate(edges).ravel()
    hashes = mix_hash64(mix_hash64(endpoints.view(np.uint64)) + round_no)
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(first_indices))
    left, right = inverse[0::2], inverse[1::2]
    while not np.array_equal(left, right):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    yield {"node": nodes, "root": nodes[roots]}


def relabel_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Remap `component` values that match a `node` in `components_df` to that node's component."""
    mapping_df = components_df.select(
        F.col("node").alias("component"), F.col("component").alias("to")
    )
    joined_df = df.join(
        broadcast_if_small(mapping_df, row_bytes=48), "component", "left"
    )
    return joined_df.withColumn("component", F.coalesce("to", "component")).select(
        *df.columns
    )


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Assign a `component` to each `node` of an edge list with long columns `a` and `b`.

    The component ID is the ID of an arbitrary node in that component.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    levels = []
    while n_edges := edges_df.count():
        symmetric_df = edges_df.union(edges_df.select("b", "a"))
        partitioned_df = symmetric_df.repartitionByRange(
            math.ceil(2 * n_edges / links_per_task), "a", "b"
        )
        contract = partial(_contract_edges, len(levels))
        stars_df = materialize(
            map_partitions(partitioned_df, contract, "node long, root long")
        )
        levels.append(stars_df.groupBy("node").agg(F.min("root").alias("component")))
        conflicts_df = stars_df.join(levels[-1], "node").filter(
            F.col("root") != F.col("component")
        )
        edges_df = materialize(
            conflicts_df.select("root", "component").toDF("a", "b").distinct()
        )
    components_df = levels.pop() if levels else edges_df.toDF("node", "component")
    while levels:
        components_df = relabel_components(levels.pop(), components_df)
    return components_df
