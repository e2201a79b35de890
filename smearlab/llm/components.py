"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from smearlab.operators.joins import lookup_join
from smearlab.sources.workspace import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Return ``doc_id, component_id`` for every node except the smallest in each component.

    Edges must satisfy ``low < high``. Each iteration is materialized under ``folder``, which must be a new directory.
    Neighbours are reduced to their minimum by partial aggregation and never collected. To avoid skew, the edges of a
    high-degree node are distributed across tasks for the join that looks up that minimum.
    """
    for step in count():
        edges = materialize(edges.distinct(), f"{folder}/{step}/edges")
        if _is_star_forest(edges):
            return edges.select(
                col("high").alias("doc_id"), col("low").alias("component_id")
            )
        edges = _small_star(
            _large_star(edges, f"{folder}/{step}/large"), f"{folder}/{step}/small"
        )


def _with_min_neighbour(edges: DataFrame, join_key: str, folder: str) -> DataFrame:
    """Add ``smallest``, the minimum neighbour of each edge's ``join_key`` endpoint (``low`` or ``high``).

    The value is null if no neighbour is smaller than that endpoint.
    """
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "smallest"), folder
    )
    return lookup_join(
        edges,
        min_neighbours,
        join_key,
        spread_by="high" if join_key == "low" else "low",
    )


def _large_star(edges: DataFrame, folder: str) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low", folder)
    return joined.select(coalesce("smallest", "low").alias("low"), "high")


def _small_star(edges: DataFrame, folder: str) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, "high", folder)
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(col("smallest").alias("low"), new_high.alias("high"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return node_degrees.filter("is_high = 1 AND edges > 1").count() == 0
