"""Parcels linked through shared street addresses, as connected components.

The graph is bipartite: parcels on one side, cleaned address texts on the
other, one edge per distinct (parcel, address) pair of staged sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.operators.components import connected_components
from deedstar.session import reliable_checkpoint


def parcel_clusters(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every ``property_id`` of ``nodes`` with the smallest id of its cluster.

    ``edges`` holds (property_id, address) pairs.
    """
    # The prefixes keep parcels and addresses apart, and parcels first.
    pairs = edges.select(F.concat(F.lit("0"), "property_id").alias("src"), F.concat(F.lit("1"), "address").alias("dst"))
    found = connected_components(pairs).where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("property_id"), F.expr("substring(component, 2)").alias("label")
    )
    return nodes.select("property_id").distinct().join(found, "property_id", "left").select(
        "property_id", F.coalesce("label", "property_id").alias("label")
    )


def address_building_clusters(staged: DataFrame) -> DataFrame:
    """One row per parcel: its cluster id, and the parcels and address texts of its cluster."""
    addr = F.col("property_address")
    edges = reliable_checkpoint(
        staged.where(addr.isNotNull() & (addr != F.lit(""))).select("property_id", addr.alias("address")).distinct()
    )
    labels = reliable_checkpoint(parcel_clusters(edges, staged))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_parcels"))
    addresses = edges.join(labels, "property_id").groupBy("label").agg(
        F.count_distinct("address").alias("cluster_addresses")
    )
    return (
        labels.join(sizes, "label")
        .join(addresses, "label", "left")
        .select(
            "property_id",
            F.col("label").alias("cluster_id"),
            "cluster_parcels",
            F.coalesce("cluster_addresses", F.lit(0)).cast("long").alias("cluster_addresses"),
        )
    )
