"""Product entity resolution based on manufacturer and vendor part numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, struct

from shelfwatch.feed.items import get_keyed_rows, newest
from shelfwatch.functions.text import all_filled, folded
from shelfwatch.operators.graphs import connected_components, follow_links
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.ordered import OrderedGroups, distinct_rows
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.schemas import ARRIVAL_ORDER
from shelfwatch.storage.scratch import materialize_with_count, materialize


def cluster_product_identities(feed: DataFrame) -> DataFrame:
    """Cluster items that are transitively connected by any code they have ever shared.

    A code is a manufacturer or vendor part number. Each cluster is keyed by its minimum item key.
    """
    mfr_code = lit("maker"), folded("mfr_name"), folded("part_number")
    vendor_code = lit("vendor"), folded("vendor_name"), folded("vendor_part_number")
    code_cols = ("kind", "owner", "code")
    keyed_rows = get_keyed_rows(feed)
    codes, code_count = materialize_with_count(
        keyed_rows.select(
            "item_key", stack(lit(2), *mfr_code, *vendor_code).alias(*code_cols)
        )
        .where(all_filled("owner", "code"))
        .distinct()
    )
    # Linking each item to the minimum item key per code gives the same components as all pairs.
    min_keys = codes.groupBy(*code_cols).agg(F.min("item_key").alias("target"))
    linked = lookup_join(
        codes, min_keys, code_cols, profile=KeyProfile.of(codes, code_cols, code_count)
    )
    edges = linked.select(col("item_key").alias("node"), "target")
    roots = connected_components(edges).toDF("item_key", "cluster_key")

    cluster_sizes = roots.groupBy("cluster_key").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = (
        keyed_rows.select("item_key")
        .distinct()
        .join(roots, "item_key", "left")
        .withColumn("cluster_key", coalesce("cluster_key", "item_key"))
    )
    cluster_profile = KeyProfile.of(roots, ["cluster_key"], code_count)
    return (
        lookup_join(members, cluster_sizes, ["cluster_key"], "left", cluster_profile)
        .fillna(1, ["cluster_size"])
        .select("item_key", "cluster_key", "cluster_size")
    )


def get_latest_part_replacements(feed: DataFrame) -> DataFrame:
    """Return the latest ``next_part`` for each ``mfr`` and ``part`` ever replaced on an item."""
    item_parts = (
        get_keyed_rows(feed)
        .withColumns({"mfr": folded("mfr_name"), "part": folded("part_number")})
        .where(all_filled("mfr", "part"))
        .select("item_key", "mfr", "part", *ARRIVAL_ORDER)
    )
    return (
        OrderedGroups.of(item_parts, ["item_key", "mfr"], ARRIVAL_ORDER, distinct_rows)
        .previous("before", "part")
        .where(col("before.part") != col("part"))
        .rows()
        .withColumns({"next_part": col("part"), "part": col("before.part")})
        .groupBy("mfr", "part")
        .agg(newest("next_part").alias("next_part"))
    )


def resolve_replacement_chains(feed: DataFrame) -> DataFrame:
    """Resolve each replaced part to its current one. Chains that reach a cycle are ``endless``."""
    replacements = materialize(get_latest_part_replacements(feed)).withColumn(
        "node", struct("mfr", "part")
    )
    target = struct("mfr", col("next_part").alias("part")).alias("target")
    return replacements.join(
        follow_links(replacements.select("node", target)), "node"
    ).select(
        "mfr",
        "part",
        "next_part",
        col("root.part").alias("final_part"),
        col("hops").cast("int").alias("hops"),
        col("root").isNull().alias("endless"),
    )
