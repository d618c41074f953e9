"""Join-based iterative graph algorithms. Iterations are checkpointed to shared storage to survive executor loss."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from varve.functions.columns import to_ddl
from varve.operators.joins import LookupJoin, lookup_join, repeated_join
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import MaterializedResult, keep
from varve.runtime.tasks import CHUNK_ROWS, register_pickle_by_value, rebatch

register_pickle_by_value(__name__)

_CHECKPOINT_INTERVAL = 4


def find_roots(edges: DataFrame, scratch: SharedPath) -> DataFrame:
    """Given one ``parent`` per ``node``, add its ``root`` and ``depth``; both are null if the chain ends in a cycle.

    Uses pointer jumping, so a chain of length n takes log n iterations. Every iteration resolves at least one node
    of each unresolved acyclic chain, so only cycles remain once an iteration makes no progress.
    """
    finished_count = count_if("at_root")
    initial = edges.select(
        "node",
        "parent",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("depth"),
    )
    state = keep(
        initial.withColumn("at_root", lit(False)), scratch, finished=finished_count
    )
    while state.measures["finished"] < state.count:
        ancestors = state.rows.select(
            "node", struct("ancestor", "depth", "at_root")
        ).toDF("ancestor", "up")
        joined = lookup_join(
            state.rows.where(~col("at_root")),
            replace(state, rows=ancestors),
            "ancestor",
            "left",
        )
        updated = joined.select(
            "node",
            "parent",
            coalesce("up.ancestor", "ancestor").alias("ancestor"),
            (col("depth") + coalesce("up.depth", lit(0))).alias("depth"),
            coalesce("up.at_root", lit(True)).alias("at_root"),
        )
        previous_state = state
        state = keep(
            state.rows.where("at_root").unionByName(updated),
            scratch,
            finished=finished_count,
        )
        previous_state.folder.discard()
        if state.measures == previous_state.measures:
            break
    return state.rows.select(
        "node",
        "parent",
        when(col("at_root"), col("ancestor")).alias("root"),
        when(col("at_root"), col("depth")).alias("depth"),
    )


def connected_components(
    edges: DataFrame, scratch: SharedPath, edge_count: int | None = None
) -> DataFrame:
    """Label each connected ``node`` with its ``component``, given edges between ``node`` and ``other``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its lowest-hash neighbour,
    which shrinks any graph by a constant fraction. The mappings are then composed in reverse order.
    Before each contraction, every task contracts its own edges locally, avoiding a long tail of small iterations.
    That works best on full partitions, so their number scales with the edge count, starting from ``edge_count`` if given.
    """
    graph = keep(_contract_partitions(edges, 0, edge_count), scratch)
    if not graph.count:
        return graph.rows.toDF("node", "component")
    mappings: list[MaterializedResult] = []
    while graph.count:
        representative = least(
            F.min(_node_priority("other", len(mappings))),
            _node_priority("node", len(mappings)),
        )
        mapping = keep(
            graph.rows.groupBy("node").agg(representative["name"].alias("component")),
            scratch,
        )
        # The graph is symmetric, so both endpoint columns have the same hot keys.
        join = LookupJoin.plan(graph.rows, "node", mapping.size)
        reversed_edges = (
            join(graph.rows, mapping.rows)
            .select("other", "component", "node")
            .toDF("node", "other", "origin")
        )
        contracted = join(reversed_edges, mapping.rows).select(
            col("component").alias("node"), "other"
        )
        mappings.append(mapping)
        previous_graph = graph
        graph = keep(
            _contract_partitions(contracted, len(mappings), graph.count // 2), scratch
        )
        previous_graph.folder.discard()
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = replace(labels, rows=labels.rows.toDF("component", "final"))
        joined = lookup_join(mapping.rows, final_labels, "component", "left")
        labels = keep(
            joined.select("node", coalesce("final", "component").alias("component")),
            scratch,
        )
    return labels.rows


def _node_priority(node: str, iteration: int) -> Column:
    return struct(xxhash64(lit(iteration), node).alias("lot"), col(node).alias("name"))


def _contract_partitions(
    edges: DataFrame, iteration: int, max_edges: int | None
) -> DataFrame:
    """Replace each task-local component with a symmetric star around its lowest-hash node, preserving connectivity.

    A retried task may batch its edges differently, so the result must be materialized before it is shuffled.
    """
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    unique_edges = (
        edges.where(col("node") != col("other")).select(*endpoints).distinct()
    )
    if max_edges is not None:
        unique_edges = unique_edges.coalesce(max_edges // CHUNK_ROWS + 1)
    hashed_edges = unique_edges.select(
        *(_node_priority(name, iteration).alias(name) for name in unique_edges.columns)
    )
    return hashed_edges.mapInArrow(
        lambda batches: map(_build_star_edges, rebatch(batches)),
        to_ddl(dict(unique_edges.dtypes)),
    )


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges.columns)
    nodes = pc.unique(
        endpoints.field("name").take(pc.sort_indices(endpoints.field("lot")))
    )
    pairs = pc.index_in(endpoints.field("name"), nodes).to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while (pairs[0] != pairs[1]).any():
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        pairs = parent[pairs]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    src = np.append(leaves, parent[leaves])
    dst = np.append(parent[leaves], leaves)
    return pa.record_batch({"node": nodes.take(src), "other": nodes.take(dst)})


def compute_authority_scores(
    edges: DataFrame, iterations: int, scratch: SharedPath
) -> DataFrame:
    """Compute each target's ``hubs`` count and HITS ``authority`` score (Kleinberg, 1999).

    Expects distinct edges from ``hub`` to ``target``. Hubs start with weight 1. Each iteration sets a target's
    authority to the sum of its hubs' weights, then a hub's weight to the sum of its targets' authorities. Scaling
    commutes with both steps, so authorities are normalized to sum to 1 only at checkpoints.
    """
    graph = keep(edges, scratch)
    total = F.sum("authority")
    in_degrees = graph.rows.groupBy("target").agg(count("*").alias("hubs"))
    scores = keep(
        in_degrees.withColumn("authority", col("hubs").cast("double")),
        scratch,
        total=total,
    )

    def normalize(checkpoint: MaterializedResult) -> DataFrame:
        return checkpoint.rows.withColumn(
            "authority", col("authority") / lit(checkpoint.measures["total"])
        )

    with repeated_join(graph, "target") as join_on_target, repeated_join(
        graph, "hub"
    ) as join_on_hub:

        def iterate(current: DataFrame) -> DataFrame:
            weights = (
                join_on_target(current.drop("hubs"))
                .groupBy("hub")
                .agg(total.alias("weight"))
            )
            weighted = join_on_hub(weights).groupBy("target")
            return weighted.agg(
                count("*").alias("hubs"), F.sum("weight").alias("authority")
            )

        for completed in range(1, iterations, _CHECKPOINT_INTERVAL):
            current = normalize(scores)
            for _ in range(min(_CHECKPOINT_INTERVAL, iterations - completed)):
                current = iterate(current)
            previous_scores, scores = scores, keep(current, scratch, total=total)
            previous_scores.folder.discard()
    return normalize(scores)
