"""Test scans, shuffles and broadcasts in query plans, and recovery from lost shuffle output."""

import re
import threading
from contextlib import contextmanager
from datetime import date

import pytest

from shelfwatch.cli import discover_queries
from shelfwatch.history.sql import ITEM_ACTIVE_PERIODS_SQL
from shelfwatch.labels.classify import Labeller, build_item_facts
from shelfwatch.mail.pickup import search_messages
from shelfwatch.routing.sql import ROUTE_TO_STORES_SQL, STORE_WORKBOOK_EXPORT_SQL
from shelfwatch.session import configured
from shelfwatch.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_history_is_scanned_once_and_only_aggregated(spark, sample_dir, plan_of):
    tables = Tables(spark, sample_dir)
    plan = plan_of(build_item_facts(tables.history, tables.catalog))
    assert plan.count("item_history.parquet") == 1 and "IsNotNull(process_date)" in plan
    assert not re.search("Window|SortAggregate|Python|Arrow", plan)


def test_feed_is_broadcast_only_within_row_threshold(spark, sample_dir, plan_of):
    tables = Tables(spark, sample_dir)
    assert "LeftSemi" in plan_of(
        build_item_facts(tables.history, tables.catalog, feed=tables.feed)
    )
    with configured(
        spark, {"spark.shelfwatch.maxBroadcastRows": tables.feed.count() - 1}
    ):
        plan = plan_of(
            build_item_facts(tables.history, tables.catalog, feed=tables.feed)
        )
    assert "vendor_feed" not in plan


def test_small_batch_filters_large_facts_table_with_semi_join(
    spark, sample_dir, plan_of
):
    tables = Tables(spark, sample_dir)
    labeller = Labeller.of(tables)
    batch_df = tables.feed.where("source_row = 2")
    expected = collect_rows(labeller.label(batch_df))
    with configured(spark, {"spark.shelfwatch.maxBroadcastRows": batch_df.count()}):
        labelled_df = labeller.label(batch_df)
    assert "LeftSemi" in plan_of(labelled_df)
    assert_same_rows(labelled_df, expected)


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["change_report"](spark, sample_dir))
    assert "sell_price" in plan and not re.search(
        "cost_price|source_file|Python|Arrow", plan
    )


def test_mail_search_pushes_down_date_predicate(spark, sample_dir, plan_of):
    plan = plan_of(
        search_messages(Tables(spark, sample_dir).messages, date(2024, 1, 29))
    )
    assert "GreaterThanOrEqual(received_at,2024-01-26T00:00)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "change_report",
        "store_rows",
        "store_status_rollup",
        "top_price_moves",
        "deleted_item_substitutes",
        "similar_item_names",
        "approx_catalog_screen",
    ],
)
def test_plan_avoids_broadcast_cross_join_and_single_partition(
    spark, awkward_dir, at_scale, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_top_price_moves_applies_partial_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 20, Partial" in plan_of(
        QUERIES["top_price_moves"](spark, sample_dir)
    )


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering the first map output of each new shuffle.

    Yields a list that is populated on exit with the stages Spark had to retry.
    """
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    retried_stages = []
    existing_job_ids = set(status_tracker.getJobIdsForGroup())

    def get_shuffle_ids():
        return {
            int(key)
            for key in map_output_tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    def unregister_outputs(handled_ids):
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - handled_ids:
                if map_output_tracker.getNumAvailableOutputs(shuffle_id):
                    map_output_tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    handled_ids.add(shuffle_id)

    thread = threading.Thread(target=unregister_outputs, args=[get_shuffle_ids()])
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
    jobs = map(
        status_tracker.getJobInfo,
        set(status_tracker.getJobIdsForGroup()) - existing_job_ids,
    )
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    retried_stages += [
        stage for stage in stages if stage and stage.currentAttemptId > 0
    ]


def test_stage_retries_produce_same_result(spark, awkward_dir, at_scale):
    reference_sql = {
        "route_to_stores": ROUTE_TO_STORES_SQL,
        "store_workbook_export": STORE_WORKBOOK_EXPORT_SQL,
        "item_active_periods": ITEM_ACTIVE_PERIODS_SQL,
    }
    with losing_shuffle_output(spark) as retried_stages:
        for name, sql in reference_sql.items():
            assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, sql)
    assert retried_stages
