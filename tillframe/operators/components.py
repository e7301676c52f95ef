"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest chain, the edge count never increases, and
no step collects all of a node's neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
)

from tillframe.operators.counts import count_by
from tillframe.operators.joins import skew_aware_join
from tillframe.session import materialize


def connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the component's minimum node. Roots get no row."""
    edges = links.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    edges = materialize(edges.filter("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _large_star(materialize(_small_star(edges), "edges")), "edges"
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def with_component_groups(
    df: DataFrame, roots: DataFrame, node_column: str, spread_by: str
) -> DataFrame:
    """Add each row's component as ``group_id`` and the component's row count as ``group_size``.

    ``roots`` is the output of :func:`connected_components`; a node missing from it is its own root.
    """
    labels = roots.withColumnRenamed("node", node_column)
    members = skew_aware_join(df, labels, node_column, "left", spread_by=spread_by)
    members = members.withColumn("group_id", coalesce("root", node_column)).drop("root")
    members = materialize(members, "group-members")
    sizes = count_by(members, "group_id", "group_size", spread_by=spread_by)
    joined = skew_aware_join(
        members, sizes.filter("group_size > 1"), "group_id", "left", spread_by=spread_by
    )
    return joined.fillna(1, ["group_size"])


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "high"), "high", spread_by="low"
    )
    new_high = expr("IF(low = lowest, high, low)")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "low"), "low", "left", spread_by="high"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
