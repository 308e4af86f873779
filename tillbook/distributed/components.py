"""Connected components by randomised contraction.

Each iteration merges every node into the node with the lowest random priority reachable within one
batch of edges. The resulting self-loops are dropped, so the graph shrinks geometrically and even a
long chain converges in a few iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). No component has to fit in a single task. The final iteration runs once
the remaining edges fit in one batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.scratch import materialize

EDGES_PER_BATCH = 300_000


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return ``node, component`` for each connected node in a ``node, neighbour`` edge list.

    Node IDs are strings or numbers. Each component is labelled with an arbitrary member's ID.
    """
    leader_maps = []
    edges = materialize(edges.filter(F.col("node") != F.col("neighbour")).distinct())
    while edges.count() > edges_per_batch:
        candidates = _find_local_leaders(
            edges.hint("rebalance", "neighbour"), len(leader_maps), edges_per_batch
        )
        best_leader = F.min(F.struct("priority", "leader"))["leader"].alias("leader")
        leader_maps.append(materialize(candidates.groupBy("node").agg(best_leader)))
        edges = materialize(_contract_edges(edges, leader_maps[-1]))

    final_leaders = _find_local_leaders(
        edges.coalesce(1), len(leader_maps), edges_per_batch
    )
    labels = materialize(
        final_leaders.select("node", F.col("leader").alias("component"))
    )
    for leader_map in reversed(leader_maps):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = lookup_join(
            leader_map, leader_labels, ["leader"], spread_by=["node"]
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _find_local_leaders(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    """Return each node's ``leader`` within each edge batch, along with the leader's priority."""
    priorities = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_priority")
        for endpoint in edges.columns
    ]
    node_type = edges.schema["node"].dataType.simpleString()
    return edges.select("node", "neighbour", *priorities).mapInArrow(
        lambda batches: map(_find_batch_leaders, _rebatch(batches, edges_per_batch)),
        f"node {node_type}, leader {node_type}, priority long",
    )


def _contract_edges(edges: DataFrame, leader_map: DataFrame) -> DataFrame:
    for _ in edges.columns:
        edges = lookup_join(
            edges, leader_map, ["node"], "inner", spread_by=["neighbour"]
        ).select(F.col("neighbour").alias("node"), F.col("leader").alias("neighbour"))
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(
            F.greatest("node", "neighbour").alias("node"),
            F.least("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_batch_leaders(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["neighbour"].chunks
    ).dictionary_encode()
    endpoint_ids = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[endpoint_ids] = np.concatenate(
        [edges["node_priority"], edges["neighbour_priority"]]
    )

    sorted_ids = np.argsort(priority)
    rank = np.argsort(sorted_ids)
    leader_ids = sorted_ids[
        find_min_reachable_nodes(*np.split(rank[endpoint_ids], 2), len(rank))[rank]
    ]
    return pa.record_batch(
        [
            endpoints.dictionary,
            endpoints.dictionary.take(leader_ids),
            pa.array(priority[leader_ids]),
        ],
        names=["node", "leader", "priority"],
    )


def find_min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node ID connected to each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root
