"""Route report rows to stores by prefix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from shelfwatch.operators.joins import dimension_join, is_broadcastable
from shelfwatch.operators.rows import with_row_index
from shelfwatch.schemas import LINEAGE


def filter_enabled_stores(stores: DataFrame) -> DataFrame:
    """Return the stores enabled for reports and messages. A null flag is treated as disabled."""
    return stores.where(col("enabled"))


def flatten_routes(stores: DataFrame) -> DataFrame:
    """Explode to one row per route, with 0-based ``route_idx``, ``vendor_label`` and ``prefix``."""
    routes = stores.select("*", posexplode("routes").alias("route_idx", "route"))
    return routes.select("*", "route.*").drop("routes", "route")


def enabled_routes(stores: DataFrame) -> DataFrame:
    return flatten_routes(filter_enabled_stores(stores)).select(
        "store_name", "route_idx", "prefix"
    )


def route(report: DataFrame, stores: DataFrame) -> DataFrame:
    """Join report rows to the routes of enabled stores on exact prefix. The result is unordered.

    A row can fan out to multiple stores, and a store that lists a prefix twice gets its rows twice.
    """
    routed = dimension_join(report, enabled_routes(stores), ["prefix"])
    return routed.select("store_name", *report.columns)


def route_in_order(report: DataFrame, stores: DataFrame) -> DataFrame:
    """Route a report with lineage columns like ``route``, adding each row's workbook ``row_no``.

    Each store's rows are numbered by route, file name, sheet row and status. To avoid sorting a
    whole store in one task, the report is indexed once in prefix order, and a per-route offset
    converts that global index to the store's row number.
    """
    routes = enabled_routes(stores)
    can_broadcast = is_broadcastable(routes)
    matched_rows = dimension_join(
        report, routes.select("prefix"), ["prefix"], "left_semi", can_broadcast
    )
    indexed_rows = with_row_index(
        matched_rows, ["prefix", *LINEAGE, "status"], "position"
    )

    prefix_ranges = indexed_rows.groupBy("prefix").agg(
        count("*").alias("row_count"), F.max("position").alias("last_position")
    )
    last_row_no = F.sum("row_count").over(
        Window.partitionBy("store_name").orderBy("route_idx")
    )
    route_offsets = routes.join(prefix_ranges, "prefix").withColumn(
        "shift", last_row_no - col("last_position")
    )
    row_no = (col("position") + col("shift")).alias("row_no")
    routed = dimension_join(
        indexed_rows, route_offsets, ["prefix"], small=can_broadcast
    )
    return routed.select("store_name", row_no, "route_idx", *report.columns)
