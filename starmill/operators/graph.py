"""Iterative graph algorithms using joins and aggregations, with salting of high-degree nodes and lineage truncation."""

from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from starmill.operators.frames import explode_records
from starmill.operators.joins import lookup, materialize_if_large, prepare_lookup
from starmill.sources.scratch import materialize

CHECKPOINT_INTERVAL = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns each ``node`` with its ``component``, identified by its smallest node, and that component's ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbour with the lowest hash, which removes a constant fraction of the nodes regardless of topology. The number
    of iterations is therefore logarithmic even on long chains, and each processes less data than the previous one.
    """
    label_maps = []
    remaining_edges = materialize(edges.select("a", "b"))
    for seed in count():
        label_map = materialize_if_large(_label_by_min_hash(remaining_edges, seed))
        label_maps.append(label_map)
        remaining_edges = materialize(_contract(remaining_edges, label_map))
        if remaining_edges.isEmpty():
            break

    labels = label_maps[-1]
    for next_map, prev_map in pairwise(reversed(label_maps)):
        resolved = prepare_lookup(prev_map, ["label"], "left", sized_like=next_map)(
            labels.toDF("label", "final_label")
        )
        labels = resolved.select(
            "node", coalesce("final_label", "label").alias("label")
        )
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels, components, ["label"]).drop("label")


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` and degree (``neighbours``) of each ``node``.

    Edges must be distinct and undirected, with columns ``a``, ``b`` and ``weight``. Scores are initialized uniformly
    and sum to 1. In each iteration, a node distributes its score in proportion to edge weight.
    """
    arcs = _symmetrize_edges(materialize(edges), "weight")
    nodes = materialize(
        arcs.groupBy("node").agg(
            F.sum("weight").alias("strength"), F.count("*").alias("neighbours")
        )
    )
    base_score = 1 / max(nodes.count(), 1)
    join_scores = prepare_lookup(arcs, ["node"], sized_like=nodes)

    scores = nodes.select("node", "strength", lit(base_score).alias("score"))
    contribs = F.sum(col("score") * col("weight") / col("strength"))
    for iteration in range(1, iterations + 1):
        scores = (
            join_scores(scores)
            .groupBy(col("neighbour").alias("node"))
            .agg(
                F.sum("weight").alias("strength"),
                ((1 - damping) * base_score + damping * contribs).alias("score"),
            )
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.join(scores.drop("strength"), "node").drop("strength")


def _symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    return edges.select(
        explode_records(
            [{"node": "a", "neighbour": "b"}, {"node": "b", "neighbour": "a"}]
        ),
        *columns,
    )


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    node_candidate, neighbour_candidate = (
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("label"))
        for name in ("node", "neighbour")
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(least(node_candidate, neighbour_candidate))["label"].alias("label"))
    )


def _contract(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = lookup(edges, label_map.toDF(endpoint, f"{endpoint}_label"), [endpoint])
    endpoints = (
        least("a_label", "b_label").alias("a"),
        greatest("a_label", "b_label").alias("b"),
    )
    return edges.filter(col("a_label") != col("b_label")).select(*endpoints).distinct()
