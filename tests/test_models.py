"""Evaluate the models on held-out items."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from shelfwatch.feed.sql import CURRENT_ITEMS
from shelfwatch.history.sql import ACTIONS
from shelfwatch.models import categories, deletes, prices, queries, ridge
from shelfwatch.sources.tables import Tables
from tests.builders import make_feed_rows, feed_row, january
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.stages import task_metrics

CUTOFF = date(2024, 1, 22)
NEW_ITEMS_SQL = f"""
    WITH {CURRENT_ITEMS} SELECT item_key, {{}} FROM current_items WHERE received_at >= '{CUTOFF}'
"""
ACTIVE_ITEMS_SQL = f"""
    WITH {ACTIONS}
    SELECT item_key,
           bool_or(deleted AND process_date >= '2023-11-01' AND process_date < '2024-01-30')
    FROM item_events GROUP BY item_key
    HAVING NOT arg_max(deleted, process_date) FILTER (process_date < '2023-11-01')
"""


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def learnable_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_predictions_are_valid_and_cover_exactly_the_eligible_items(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    checks = [
        (queries.sin_prediction, NEW_ITEMS_SQL.format("sin") + " OR sin IS NULL", bool),
        (
            queries.sell_price_estimate,
            NEW_ITEMS_SQL.format("sell_price") + " OR coalesce(sell_price, 0) <= 0",
            lambda price: 0 < price < math.inf,
        ),
        (queries.delete_risk, ACTIVE_ITEMS_SQL, lambda risk: 0 <= risk <= 1),
    ]
    for query, sql, is_valid in checks:
        rows = collect_rows(query(spark, data_dir))
        assert_same_rows([row[:2] for row in rows], run_sql(data_dir, sql))
        assert all(is_valid(row[2]) for row in rows)


def test_category_accuracy_meets_threshold(spark, learnable_dir):
    rows = queries.sin_prediction(spark, learnable_dir).dropna().collect()
    assert mean(row.sin == row.predicted_sin for row in rows) >= 0.8


def test_price_model_halves_median_baseline_error(spark, learnable_dir):
    rows = (
        queries.sell_price_estimate(spark, learnable_dir)
        .where("sell_price > 0")
        .collect()
    )
    median_price = median(row.sell_price for row in rows)
    model_error = median(
        abs(math.log(row.estimated_price / row.sell_price)) for row in rows
    )
    assert model_error <= 0.5 * median(
        abs(math.log(median_price / row.sell_price)) for row in rows
    )


def test_rare_manufacturer_affects_price_despite_large_vocabulary(make_tables):
    def make_item_row(item_suffix, manufacturer, day, price=None, tokens=()):
        fields = {
            "item_name": " ".join(["bolt", *tokens]),
            "mfr_name": manufacturer,
            "sell_price": price,
        }
        return feed_row(f"V000{item_suffix}", received_at=january(day), **fields)

    # 70,000 tokens occur four times each; the expensive manufacturer has only three training rows.
    token_lists = [[f"w{i % 700}x{j}" for j in range(100)] for i in range(2800)]
    rows = [
        make_item_row(i, "Usual", 1, 10.0, tokens)
        for i, tokens in enumerate(token_lists)
    ]
    rows += [make_item_row(f"dear{i}", "Dear", 1, 1000.0) for i in range(3)]
    feed_df = make_tables(
        feed=make_feed_rows(
            *rows, make_item_row("a", "Usual", 25), make_item_row("b", "Dear", 25)
        )
    ).feed
    (*_, common_mfr_price), (*_, rare_mfr_price) = sorted(
        collect_rows(prices.estimate_prices(feed_df, CUTOFF))
    )
    assert rare_mfr_price > 5 * common_mfr_price


def test_term_weights_solve_the_normal_equations(spark):
    features = np.array([[1, 1, 0], [1, 0, 1], [1, 0, 0], [0, 1, 1]])
    targets = np.array([2.0, -1.0, 0.5, 1.0])
    rows = [
        (i, np.flatnonzero(vector).tolist(), float(targets[i]))
        for i, vector in enumerate(features)
    ]
    training_df = spark.createDataFrame(
        rows, "key int, terms array<int>, target double"
    )
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(3), features.T @ targets
    )
    assert_same_rows(
        ridge.fit_term_weights(training_df, 0.5, 1e-9), enumerate(expected)
    )


def test_fit_iterations_do_not_shuffle_training_data(spark, at_scale):
    row_count = 20_000
    training_df = spark.range(row_count).selectExpr(
        "id AS key",
        "array(id % 3, 3 + id % 5, 8 + id % 7) AS terms",
        "double(id % 3) AS target",
    )
    with task_metrics(spark) as tasks:
        weights_df = ridge.fit_term_weights(training_df, 1.0)
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < 2 * row_count
    )
    weight_by_term = dict(weights_df.collect())
    assert weight_by_term[2] - weight_by_term[0] == pytest.approx(2, abs=0.01)


def test_delete_risk_auc_meets_threshold(spark, learnable_dir):
    rows = queries.delete_risk(spark, learnable_dir).collect()
    negative_scores = sorted(row.risk for row in rows if not row.deleted_later)
    percentile_ranks = (
        (
            bisect_left(negative_scores, row.risk)
            + bisect_right(negative_scores, row.risk)
        )
        / 2
        / len(negative_scores)
        for row in rows
        if row.deleted_later
    )
    assert mean(percentile_ranks) >= 0.62


def test_models_have_no_target_leakage(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    is_new = col("received_at") >= lit(CUTOFF)
    altered_df = tables.feed.withColumn(
        "sin", when(is_new, "altered").otherwise(col("sin"))
    )
    before, after = (
        categories.predict_categories(df, CUTOFF) for df in (tables.feed, altered_df)
    )
    assert_same_rows(after.drop("sin"), collect_rows(before.drop("sin")))

    altered_df = tables.feed.withColumn("sell_price", when(~is_new, col("sell_price")))
    before, after = (
        prices.estimate_prices(df, CUTOFF) for df in (tables.feed, altered_df)
    )
    assert_same_rows(after.drop("sell_price"), collect_rows(before.drop("sell_price")))

    cutoff = date(2023, 11, 1)
    altered_df = tables.history.where(col("process_date") < lit(cutoff))
    before, after = (
        deletes.predict_delete_risk(df, cutoff) for df in (tables.history, altered_df)
    )
    assert_same_rows(
        after.drop("deleted_later"), collect_rows(before.drop("deleted_later"))
    )


@pytest.mark.parametrize(
    ("example_count", "sin", "price"), [(0, None, None), (1, "S1", 4.0)]
)
def test_predictions_with_zero_or_one_training_example(
    make_tables, example_count, sin, price
):
    examples = [
        feed_row("V0001", received_at=january(1), sin="S1", sell_price=4.0)
    ] * example_count
    feed_df = make_tables(
        feed=make_feed_rows(*examples, feed_row("V0002", item_name="bolt"))
    ).feed
    assert_same_rows(
        categories.predict_categories(feed_df, CUTOFF), [("v0002", None, sin)]
    )
    assert_same_rows(prices.estimate_prices(feed_df, CUTOFF), [("v0002", None, price)])
