"""Connected components by iterative contraction, for graphs of any size, diameter and skew.

In each iteration, every task finds the local components of its edge partition and labels each with
the member of lowest random rank. When a node belongs to different components in different
partitions, edges between those components form the next, smaller graph. Edges are range
partitioned: a typical node has all its neighbours in one partition, which shrinks the graph by a
constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020), while a high-degree node's edges span as many partitions as needed. Once the
remaining edges fit in one partition, a single task resolves them without another iteration.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertide.operators.kernels import local_roots
from advertide.workspace import staged

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its members.

    ``edges`` must have integer columns ``source`` and ``target``, and is treated as undirected.
    """
    endpoints = [F.col(name).cast("long") for name in ("source", "target")]
    remaining = staged(edges.select(*endpoints).filter("source != target"))
    mappings = []
    while (n_edges := remaining.count()) > edges_per_task:
        contracted = staged(
            _contract(
                remaining, math.ceil(n_edges / edges_per_task), seed=len(mappings)
            )
        )
        mappings.append(contracted.filter("root = leader").select("node", "leader"))
        cross_partition = contracted.filter("root != leader")
        remaining = (
            cross_partition.select("root", "leader").toDF("source", "target").distinct()
        )

    labels = staged(
        _find_local_roots(remaining.repartition(1), seed=len(mappings)).toDF(
            "node", "component"
        )
    )
    for mapping in reversed(mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = mapping.join(leader_labels, "leader", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked ``root`` it is connected to within each partition."""
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    return edges.withColumns(ranks).mapInArrow(local_roots, "node long, root long")


def _contract(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    """Return one row per node and local ``root``, with its lowest-ranked root as ``leader``."""
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    symmetric_edges = edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse_edge))
    )
    roots = _find_local_roots(
        symmetric_edges.repartitionByRange(n_partitions, "source", "target"), seed
    )
    # A node has at most one root per partition, regardless of its degree.
    rank_window = Window.partitionBy("node").orderBy(
        F.xxhash64(F.lit(seed), "root"), "root"
    )
    return roots.withColumn("leader", F.first("root").over(rank_window)).distinct()
