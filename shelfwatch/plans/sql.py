"""The backfill stated plainly in DuckDB's SQL, for the tests to compare with."""

from shelfwatch.labels.sql import LABELS

REPORT_BACKFILL_SQL = f"""
    WITH {LABELS},
    runs AS (
        SELECT moment::DATE AS run_date, run_date - if(isodow(moment) = 1, 3, 1) AS since_date
        FROM generate_series(DATE '2023-11-02', DATE '2024-01-30', INTERVAL 1 DAY) AS days(moment)
        WHERE isodow(moment) <= 5
    )
    SELECT run_date, prefix, status, since_date AS status_date, count(*) AS row_count,
           count(DISTINCT item_number) AS item_count
    FROM report JOIN runs ON received_at >= since_date AND received_at < run_date GROUP BY ALL
"""
