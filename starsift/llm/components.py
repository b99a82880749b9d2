"""Distributed connected components."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, xxhash64

from starsift.sources.scratch import stage_to_parquet

EDGES_IN_MEMORY = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def reduce_to_star_edges(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Reduce a batch of edges to one edge from each non-root node to its component's root."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def condensed(batches: Iterator[Edges]) -> Iterator[Edges]:
    """Compact a stream of edge batches in bounded memory, preserving connectivity."""
    buffer, num_edges = [], 0
    for edges in batches:
        buffer.append(edges)
        num_edges += len(edges[0])
        if num_edges > EDGES_IN_MEMORY:
            buffer = [reduce_to_star_edges(*np.hstack(buffer))]
            num_edges = len(buffer[0][0])
            if 2 * num_edges > EDGES_IN_MEMORY:
                yield buffer.pop()
                num_edges = 0
    if num_edges:
        yield reduce_to_star_edges(*np.hstack(buffer))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return stage_to_parquet(normalized.filter("one < other").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` in the (`one`, `other`) edges, ignoring self-loops.

    The label is a node in the component. Each round draws a new random ordering and contracts
    every node into the minimum of itself and its neighbours (Łącki, Mirrokni and Włodarczyk, 2018),
    so the graph shrinks by a constant factor even along chains. Minima are aggregated map-side
    before the shuffle, and adaptive query execution splits joins skewed by high-degree nodes.
    """
    edges, rounds = _deduplicate_edges(edges), []
    while not edges.isEmpty():
        round_labels = stage_to_parquet(
            edges.withColumn("node", explode(array("one", "other")))
            .withColumn("near", explode(array("one", "other")))
            .groupBy("node")
            .agg(min_by("near", xxhash64(lit(len(rounds)), "near")).alias("label"))
        )
        rounds.append(round_labels)
        for endpoint_col in ("one", "other"):
            joined = edges.withColumnRenamed(endpoint_col, "node").join(
                round_labels, "node"
            )
            edges = joined.drop("node").withColumnRenamed("label", endpoint_col)
        edges = _deduplicate_edges(edges)
    labels = rounds.pop() if rounds else edges.toDF("node", "label")
    for round_labels in reversed(rounds):
        merged = round_labels.join(labels.toDF("label", "later"), "label", "left")
        labels = merged.select("node", coalesce("later", "label").alias("label"))
    return labels
