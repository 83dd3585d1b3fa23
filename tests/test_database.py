"""These tests use the Derby database bundled with Spark, embedded in the test JVM."""

import uuid
from dataclasses import replace
from datetime import date

import pytest

from shelfwatch.errors import InputError
from shelfwatch.labels.classify import classify_items, count_labels
from shelfwatch.sources.database import DatabaseTable, ItemDatabase
from shelfwatch.sources.tables import Tables
from tests.builders import make_feed_rows, feed_row
from tests.compare import assert_same_rows, collect_rows

HISTORY_COLUMN_MAPPING = {
    "proj_code": "CODE",
    "item_no": "NUM",
    "process_date": "MOMENT",
    "action": "ACT",
}
CATALOG_COLUMN_MAPPING = {"part_no": '"4 part"', "catalog_date": "LISTED"}


@pytest.fixture
def load(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )

    def create_database(history_df, catalog_df):
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        history_df.toDF(*HISTORY_COLUMN_MAPPING.values()).write.jdbc(url, "item_log")
        catalog_df.toDF("4 part", "LISTED").write.jdbc(url, "item_list")
        return ItemDatabase(
            url,
            history=DatabaseTable(
                "item_log", HISTORY_COLUMN_MAPPING, "DAY(MOMENT)", connections=3
            ),
            catalog=DatabaseTable(
                "item_list", CATALOG_COLUMN_MAPPING, predicates=["1 = 1"]
            ),
        )

    return create_database


def test_partitioned_read_returns_each_row_once(spark, awkward_dir, load):
    file_tables = Tables(spark, awkward_dir)
    jdbc_tables = Tables(
        spark, awkward_dir, load(file_tables.history, file_tables.catalog)
    )
    assert jdbc_tables.history.rdd.getNumPartitions() == 3
    assert_same_rows(jdbc_tables.history, collect_rows(file_tables.history))
    assert_same_rows(jdbc_tables.catalog, collect_rows(file_tables.catalog))

    labels_df = classify_items(
        file_tables.feed, file_tables.history, file_tables.catalog
    )
    expected = collect_rows(labels_df.groupBy("item_number", "status").count())
    assert_same_rows(
        count_labels(jdbc_tables.feed, jdbc_tables.history, jdbc_tables.catalog),
        expected,
    )


def test_predicates_filter_rows_and_define_partitions(spark, awkward_dir, load):
    file_tables = Tables(spark, awkward_dir)
    predicates = ["YEAR(MOMENT) < 2024", "YEAR(MOMENT) >= 2024"]
    by_year = DatabaseTable("item_log", HISTORY_COLUMN_MAPPING, predicates=predicates)
    history_df = replace(
        load(file_tables.history, file_tables.catalog), history=by_year
    ).read_history(spark)
    assert history_df.rdd.getNumPartitions() == 2
    assert_same_rows(
        history_df, collect_rows(file_tables.history.dropna(subset="process_date"))
    )


def test_classifies_items_with_empty_history_and_date_typed_catalog(
    spark, make_tables, load
):
    tables = make_tables(feed=make_feed_rows(feed_row("V0001"), feed_row("V0002")))
    catalog_df = spark.createDataFrame(
        [("V0001", date(2024, 1, 1)), ("V0002", date(1900, 1, 1))]
    )
    database = load(tables.history, catalog_df)
    labels_df = classify_items(
        tables.feed, database.read_history(spark), database.read_catalog(spark)
    )
    assert_same_rows(labels_df, [("V0001", "Change"), ("V0002", "Add")])


def test_database_repr_omits_credentials():
    # The URL and password are dummy test values.
    settings = {
        "url": "jdbc:sqlserver://db.example.com;password=made-up",
        "options": {"password": "made-up"},
        "history": {"name": "item_log", "split_by": "id"},
        "catalog": {"name": "item_list", "split_by": "id"},
    }
    database = ItemDatabase.from_dict(settings)
    assert database.history.split_by == "id" and "made-up" not in repr(database)


def test_table_requires_partitioning_config():
    with pytest.raises(InputError, match="item_list needs split_by"):
        DatabaseTable("item_list")
