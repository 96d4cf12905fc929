"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from voltyard.operators import joins
from voltyard.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it.

    ``pairs`` has two columns, the endpoints of each edge. Direction, duplicates, self-loops and null endpoints are
    ignored. The smallest node of each component has no output row. Each iteration aggregates the minima and joins them
    back, so node degree is unrestricted, and the number of iterations grows only logarithmically with graph size.
    """
    edges = materialize(_canonicalize_edges(pairs))
    while True:
        n_high_nodes, n_unconverged = _count_convergence_stats(edges)
        if not n_unconverged:
            return edges.toDF("node", "component")
        # Large-star leaves the high endpoints unchanged, so their count bounds the join table size in both steps.
        use_broadcast = n_high_nodes <= joins.MAX_BROADCAST_ROWS
        edges = materialize(
            _small_star(_large_star(edges, use_broadcast), use_broadcast)
        )


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("one", "other").filter(col("one") != col("other"))
    return edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    ).distinct()


def _min_neighbours(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    min_neighbour = F.min("low").alias("lowest")
    return (
        broadcast(edges.groupBy("high").agg(min_neighbour))
        if use_broadcast
        else joins.summary_to_join(edges, ["high"], min_neighbour)
    )


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges, use_broadcast).toDF("low", "lowest")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(
        edges.join(_min_neighbours(edges, use_broadcast), "high").select(
            source_node, "lowest"
        )
    )


def _count_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the nodes with a smaller neighbour, and how many of them have degree above 1 (none at convergence)."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return (
        degrees.filter("is_high = 1")
        .agg(count("*"), count_if(col("degree") > 1))
        .first()
    )
