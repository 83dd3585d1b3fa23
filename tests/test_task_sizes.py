"""Tests that history jobs scale by adding tasks while keeping rows per task bounded."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from shelfwatch.history import assortment, lifecycle
from shelfwatch.operators.skew import MIN_SPLIT_ROWS, KeyProfile
from shelfwatch.session import configured
from tests.compare import assert_same_rows, collect_rows
from tests.stages import max_task_shuffle_read_rows, task_metrics

SMALL_TASKS_CONF = {"spark.shelfwatch.maxWindowRows": 1_000, MIN_SPLIT_ROWS: 2}


@pytest.fixture
def history(spark):
    """Skewed history: one item has 1,600 rows (under half a shuffle partition), the rest ten each."""
    return spark.range(21_600).selectExpr(
        "'V000' AS proj_code",
        "string(if(id < 1600, -1, id % 2000)) AS item_no",
        "timestampadd(MINUTE, id, timestamp_ntz'2024-01-01') AS process_date",
        "if(id % 7 = 0, 'D', 'A') AS action",
    )


def assert_runs_in_small_tasks(spark, job):
    expected = collect_rows(job())
    with configured(spark, SMALL_TASKS_CONF), task_metrics(spark) as metrics:
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            assert_same_rows(job(), expected)
    assert max_task_shuffle_read_rows(metrics) < 1_500


def test_key_over_task_row_limit_is_hot_despite_low_relative_frequency(spark):
    keys_df = spark.range(400_000).select(
        expr("if(id < 240000, id % 1200, id)").alias("key")
    )
    with configured(spark, {MIN_SPLIT_ROWS: 2}):
        profile = KeyProfile.of(keys_df, ["key"], task_rows=100)
    assert_same_rows(
        keys_df.where(profile.is_hot).distinct(), [(key,) for key in range(1_200)]
    )


def test_count_action_transitions_bounds_task_size(spark, history):
    assert_runs_in_small_tasks(
        spark, lambda: lifecycle.count_action_transitions(history)
    )


def test_item_active_periods_bounds_task_size(spark, history):
    assert_runs_in_small_tasks(spark, lambda: lifecycle.item_active_periods(history))


def test_count_active_items_by_day_bounds_task_size(spark, history):
    date_range = date(2024, 1, 1), date(2024, 1, 20)
    assert_runs_in_small_tasks(
        spark, lambda: assortment.count_active_items_by_day(history, *date_range)
    )
