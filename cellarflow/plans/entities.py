"""Store entity resolution: store numbers linked by a shared name or street address.

Links become a graph over store numbers. Each shared attribute links its store
numbers to the smallest one of the group (a star, so a name used by n stores gives
n - 1 edges, never all pairs). Connected components are then found by repeated
min-label propagation, a join and an aggregation per round, with the labels
checkpointed to the shared folder every few rounds to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.config import shared_dir


def _star_edges(stores: DataFrame, attributes: list[str]) -> DataFrame:
    """Edges from every store number to the smallest store number sharing all ``attributes``."""
    having = stores.where(F.col("store_number").isNotNull())
    for a in attributes:
        having = having.where(F.col(a).isNotNull())
    pairs = having.select("store_number", *attributes).distinct()
    hubs = pairs.groupBy(*attributes).agg(F.min("store_number").alias("hub"))
    return pairs.join(hubs, attributes).select(F.col("store_number").alias("src"), F.col("hub").alias("dst"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component, for string ids.

    Returns columns ``id`` and ``component``. Each round every vertex takes the
    smallest label among itself and its neighbours, then that label's own label, so that labels
    travel ever longer steps along a chain; the loop stops when no label changes.
    """
    spark = vertices.sparkSession
    shared_dir(spark)
    undirected = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = undirected.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select(F.col("id"), F.col("id").alias("component")).distinct().checkpoint()
    while True:
        offered = undirected.join(labels, undirected["src"] == labels["id"]).select(F.col("dst").alias("id"), "component")
        lowest = labels.unionByName(offered).groupBy("id").agg(F.min("component").alias("component")).checkpoint()
        onward = lowest.select(F.col("id").alias("component"), F.col("component").alias("__next"))
        updated = lowest.join(onward, "component").select("id", F.col("__next").alias("component")).checkpoint()
        before = labels.withColumnRenamed("component", "__old")
        if updated.join(before, "id").where(F.col("component") != F.col("__old")).isEmpty():
            return updated
        labels = updated


def store_entity_resolution(sales: DataFrame) -> DataFrame:
    """Each store number with its entity (smallest store number of its group) and the group size."""
    stores = sales.where(F.col("store_number").isNotNull()).select("store_number", "store_name", "address", "city")
    edges = _star_edges(stores, ["store_name"]).unionByName(_star_edges(stores, ["address", "city"]))
    vertices = stores.select(F.col("store_number").alias("id")).distinct()
    components = connected_components(vertices, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return components.join(sizes, "component").select(
        F.col("id").alias("store_number"), F.col("component").alias("entity_id"), "entity_size"
    )
