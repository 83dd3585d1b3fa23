"""Entry points for running matching queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.feed.workbooks import read_vendor_sheets
from shelfwatch.matching import headers, makers, names, products
from shelfwatch.sources.tables import Tables


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster item numbers that identify the same product, linked transitively by shared codes."""
    return products.cluster_product_identities(Tables(spark, data_dir).feed)


def part_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replaced manufacturer part number with its successor and current replacement."""
    return products.resolve_replacement_chains(Tables(spark, data_dir).feed)


def similar_item_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return pairs of items from the same manufacturer with near-duplicate names."""
    return names.similar_item_names(Tables(spark, data_dir).feed, threshold)


def manufacturer_name_resolution(
    spark: SparkSession, data_dir: str, min_length: int = 6
) -> DataFrame:
    """Map each manufacturer spelling in the feed to its canonical name."""
    return makers.resolve_manufacturer_names(
        Tables(spark, data_dir).feed, min_length=min_length
    )


def header_mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely expected column for each renamed workbook header."""
    tables = Tables(spark, data_dir)
    return headers.suggest_header_mappings(
        read_vendor_sheets(tables.workbook_files), tables.feed
    )


def recovered_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rows from workbooks with renamed headers, mapping those to the expected columns."""
    tables = Tables(spark, data_dir)
    return headers.recover_renamed_columns(tables.workbook_files, tables.feed).drop(
        "message_id"
    )
