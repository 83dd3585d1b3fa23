"""Predefined routing queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.labels.report import change_report
from shelfwatch.routing import configs, coverage, delivery, routes, totals
from shelfwatch.schemas import LINEAGE
from shelfwatch.settings import RUN_DATE
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.scratch import create_scratch_dir


def _build_routed_report(tables: Tables, run_date: date) -> DataFrame:
    report = change_report(
        tables.feed, tables.history, tables.catalog, run_date, keep=LINEAGE
    )
    return routes.route_in_order(report, tables.stores)


def store_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report rows for each enabled store, unordered."""
    tables = Tables(spark, data_dir)
    report = change_report(tables.feed, tables.history, tables.catalog, run_date)
    return routes.route(report, tables.stores)


def route_to_stores(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report rows for each enabled store, numbered in workbook order."""
    return _build_routed_report(Tables(spark, data_dir), run_date).drop(*LINEAGE)


def workbook_row_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage (vendor file and sheet row) of each store workbook row."""
    routed = _build_routed_report(Tables(spark, data_dir), RUN_DATE)
    return routed.select("store_name", "row_no", "route_idx", *LINEAGE, "status")


def store_workbook_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each store's rows to a workbook and return control totals computed from the files."""
    routed = _build_routed_report(Tables(spark, data_dir), run_date)
    workbook_dir = output_dir or create_scratch_dir(spark)
    return delivery.export_store_workbooks(
        routed, workbook_dir, delivery.report_layout()
    )


def store_outbox(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one outgoing message per enabled store to an outbox table."""
    tables = Tables(spark, data_dir)
    counts = totals.count_rows_by_store(
        tables.feed, tables.history, tables.catalog, tables.stores
    )
    messages = delivery.build_outbox(tables.stores, counts, run_date)
    return delivery.publish_outbox(
        messages, output_dir or f"{create_scratch_dir(spark)}/outbox"
    )


def report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject and attachment name of each report expected for the feed's dates."""
    tables = Tables(spark, data_dir)
    return delivery.list_expected_reports(tables.feed, tables.stores)


def store_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adds, changes and deletes per store and vendor, with store and grand totals."""
    tables = Tables(spark, data_dir)
    return totals.store_status_rollup(
        tables.feed, tables.history, tables.catalog, tables.stores
    )


def all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all routes, including those of disabled stores, with matching feed row counts."""
    tables = Tables(spark, data_dir)
    flat_routes = routes.flatten_routes(
        tables.stores.select("store_name", "enabled", "routes")
    )
    return coverage.with_feed_row_counts(flat_routes, tables.feed)


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed coverage for each route of an enabled store."""
    tables = Tables(spark, data_dir)
    return coverage.route_coverage(tables.feed, tables.stores)


def routes_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled routes that match at least one feed row."""
    return route_coverage(spark, data_dir).where("present").drop("present")


def routes_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled routes that match no feed rows."""
    missing = route_coverage(spark, data_dir).where("not present")
    return missing.select("store_name", "route_idx", "prefix")


def enabled_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled stores, which each get a message, with their route and feed row counts."""
    tables = Tables(spark, data_dir)
    return coverage.compute_store_coverage(tables.feed, tables.stores)


def nonempty_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled stores that have matching feed rows and therefore get a workbook."""
    return enabled_stores(spark, data_dir).where("feed_rows > 0")


def prefix_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing outcome of each feed prefix, to identify unrouted or unlabelled rows."""
    tables = Tables(spark, data_dir)
    return coverage.prefix_coverage(tables.feed, tables.stores)


def recipient_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store count and routed feed row count for each recipient."""
    tables = Tables(spark, data_dir)
    return coverage.recipient_digest(tables.feed, tables.stores)


def routing_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each routing config."""
    return configs.check_configs(Tables(spark, data_dir).routing_configs)


def routing_config_diff(
    spark: SparkSession, data_dir: str, old: str = "previous", new: str = "active"
) -> DataFrame:
    """Return the differences between two routing configs, each with its feed row delta."""
    tables = Tables(spark, data_dir)
    return coverage.diff_routing_configs(tables.feed, tables.routing_configs, old, new)
