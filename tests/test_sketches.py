"""Check that sketch estimates are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from shelfwatch.errors import InputError
from shelfwatch.history.sql import ACTIONS
from shelfwatch.sketches import profiles, queries
from shelfwatch.sketches.profiles import QUANTILES
from shelfwatch.sources.tables import Tables
from tests.compare import run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_items(spark, data_dir):
    sql = f"""
        WITH {ACTIONS}
        SELECT left(item_key, 4) AS prefix, date_trunc('month', process_date)::DATE AS start,
               count(*), count(DISTINCT item_key)
        FROM dated GROUP BY GROUPING SETS ((prefix, start), (prefix))
    """
    exact_counts = {row[:2]: row[2:] for row in run_sql(data_dir, sql)}
    result = queries.approx_distinct_items(spark, data_dir).collect()
    assert len(result) == len(exact_counts)
    for row in result:
        history_row_count, item_count = exact_counts[row.key_prefix, row.month_start]
        assert row.history_rows == history_row_count
        assert abs(row.approx_items - item_count) <= max(0.05 * item_count, 2)


def test_price_quantiles(spark, data_dir):
    sql = """
        SELECT sin, lower(trim(uom, ' ')), list(sell_price ORDER BY sell_price)
        FROM vendor_feed WHERE sell_price > 0 GROUP BY ALL
    """
    prices_by_group = {row[:2]: row[2] for row in run_sql(data_dir, sql)}
    result = queries.approx_price_quantiles(spark, data_dir).collect()
    assert len(result) == len(prices_by_group)
    for row in result:
        prices = prices_by_group[row.sin, row.unit]
        assert (
            row.price_count == len(prices) and row.p10 <= row.p50 <= row.p90 <= row.p99
        )
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            tolerance = 0.005 * len(prices) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )


def test_hot_keys(spark, data_dir):
    sql = """
        WITH mentions AS (
            SELECT 'history_item' AS dimension, concat(proj_code, item_no) AS text FROM item_history
            UNION ALL SELECT 'vendor', vendor_name FROM vendor_feed
            UNION ALL SELECT 'mfr', mfr_name FROM vendor_feed
        )
        SELECT dimension, lower(rtrim(text, ' ')) AS hot_value, count(*),
               sum(count(*)) OVER (PARTITION BY dimension)
        FROM mentions WHERE hot_value <> '' GROUP BY dimension, hot_value
    """
    hot_keys = {
        row[:2]: row for row in queries.approx_hot_keys(spark, data_dir).collect()
    }
    for dimension, value, count, total in run_sql(data_dir, sql):
        if row := hot_keys.pop((dimension, value), None):
            assert count >= 0.005 * total and row.total_rows == total
            assert abs(row.approx_rows - count) <= 0.002 * total
        else:
            assert count < 0.01 * total
    assert not hot_keys


def test_catalog_screen(spark, data_dir, tmp_path):
    sql = """
        SELECT DISTINCT lower(rtrim(item_number, ' ')) AS item_key,
               item_key IN (SELECT lower(rtrim(part_no, ' ')) FROM item_catalog) IS TRUE
        FROM vendor_feed WHERE item_key <> ''
    """
    in_catalog = dict(run_sql(data_dir, sql))
    result = queries.approx_catalog_screen(spark, data_dir, str(tmp_path)).collect()
    assert sorted(key for key, _ in result) == sorted(in_catalog)
    assert all(might_contain for key, might_contain in result if in_catalog[key])
    false_positive_flags = [
        might_contain for key, might_contain in result if not in_catalog[key]
    ]
    assert sum(false_positive_flags) <= 0.005 * len(false_positive_flags) + 1

    ((catalog_row_count,),) = run_sql(data_dir, "SELECT count(*) FROM item_catalog")
    stored_bytes = sum(
        path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
    )
    assert stored_bytes <= 2.5 * catalog_row_count + 16_000


def test_heavy_hitters_rejects_min_share_below_sketch_precision(spark, empty_dir):
    tables = Tables(spark, empty_dir)
    with pytest.raises(InputError, match="shares below"):
        profiles.find_heavy_hitters(tables.history, tables.feed, min_share=0.0005)
