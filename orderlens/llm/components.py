"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from orderlens.sources.scratch import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` in ``edges`` (long ``left`` and ``right``) with a ``component``, the ID of a member node.

    Each iteration merges every node into the neighbour with the lowest hash, which shrinks both chains and
    stars by a constant factor (Lacki et al., "Connected Components at Scale via Local Contractions", 2018).
    Iterations use only aggregations and joins, so node degree is not limited. Once at most ``edges_per_task``
    edges remain, a single task labels them. Every iteration is materialized in the shared scratch directory.
    """
    edges = materialize(edges.select("left", "right"))
    contractions = []
    while edges.count() > edges_per_task:
        contractions.append(
            materialize(_choose_representatives(edges, seed=len(contractions)))
        )
        edges = materialize(_contract_edges(edges, contractions[-1]))
    labels = edges.coalesce(1).mapInArrow(_label_nodes, "node long, component long")
    for representatives in reversed(contractions):
        joined = representatives.join(
            materialize(labels).withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return materialize(labels)


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes, nodes[parent]


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        labels = local_connected_components(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch(list(labels), names=["node", "component"])


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    left_has_lower_hash = xxhash64(lit(seed), "left") < xxhash64(lit(seed), "right")
    candidates = edges.select(
        when(left_has_lower_hash, col("left")).otherwise(col("right")).alias("leader"),
        explode(array("left", "right")).alias("node"),
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    joined = edges.join(representatives.toDF("left", "one"), "left").join(
        representatives.toDF("right", "other"), "right"
    )
    cross_edges = joined.filter(col("one") != col("other"))
    return cross_edges.select(
        least("one", "other").alias("left"), greatest("one", "other").alias("right")
    ).distinct()
