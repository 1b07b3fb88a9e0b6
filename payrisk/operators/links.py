"""Find shops linked by shared buyer phone numbers.

Shops and phone numbers form a bipartite graph, so a number shared by many shops produces one edge
per shop rather than one per pair of shops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.labels import BLACKLISTED
from payrisk.functions.parsing import phone_digits
from payrisk.operators import graph
from payrisk.operators.joins import lookup_join, null_safe_semi_join
from payrisk.sources.scratch import materialize_as_parquet

_HOPS_PER_LINK = 2


def build_shared_phone_edges(buyers: DataFrame, shops: DataFrame) -> DataFrame:
    """Build shop-to-phone edges for valid phone numbers shared by at least two of the given shops."""
    phones = buyers.select(
        F.col("businessid").alias("bid"),
        phone_digits(F.col("phonenumber")).alias("phone"),
    )
    shop_phones = null_safe_semi_join(phones.dropna(), shops, ["bid"]).distinct()
    # Anti-join unshared phones on (bid, phone). Joining to shared phones instead would skew on high-degree ones.
    phone_counts = shop_phones.groupBy("phone").agg(
        F.min("bid").alias("bid"), F.count("*").alias("holders")
    )
    shared = shop_phones.join(
        phone_counts.filter(F.col("holders") == 1), ["bid", "phone"], "left_anti"
    )
    return materialize_as_parquet(
        shared.select(
            _shop_node().alias("start"), F.concat(F.lit("p"), "phone").alias("end")
        )
    )


def find_shop_groups(shops: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each shop with its connected component's minimum ID, size, blacklisted shop count and bounce count."""
    members = materialize_as_parquet(
        shops.withColumn("node", _shop_node())
        .join(graph.connected_components(edges), "node", "left")
        .select(
            "bid",
            "exceptions",
            "everBouncedCount",
            F.coalesce("component", "node").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("bid").alias("group_id"),
        F.count("*").alias("group_shops"),
        F.count_if(F.col("exceptions") == BLACKLISTED).alias("group_blacklisted"),
        F.sum("everBouncedCount").alias("group_bounces"),
    )
    return lookup_join(members.select("bid", "component"), groups, ["component"]).drop(
        "component"
    )


def compute_blacklist_distance(shops: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest blacklisted shop and its distance in shop-to-shop hops for each shop connected to one."""
    nodes = shops.select("bid", "exceptions", _shop_node().alias("node"))
    nearest = graph.find_nearest_sources(
        edges, nodes.filter(F.col("exceptions") == BLACKLISTED)
    )
    return nodes.join(nearest, "node").select(
        "bid",
        "exceptions",
        (F.col("steps") / _HOPS_PER_LINK).cast("int").alias("hops"),
        F.substr("origin", F.lit(2)).alias("nearest_blacklisted"),
    )


def _shop_node() -> Column:
    return F.concat(F.lit("s"), "bid")
