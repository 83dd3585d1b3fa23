"""DuckDB SQL reference implementations of the history queries, used to verify results in tests."""

from shelfwatch.feed.sql import TRACKED_FEED_SQL, TRACKED_ITEM_NUMBERS_SQL

ACTIONS = """
    actions AS (
        SELECT *, lower(rtrim(concat(proj_code, item_no), ' ')) AS item_key,
               coalesce(lower(rtrim(action, ' ')), '') AS code, code = 'd' AS is_delete
        FROM item_history
    ),
    dated AS (SELECT * FROM actions WHERE item_key <> '' AND process_date IS NOT NULL),
    latest AS (
        SELECT * FROM actions QUALIFY process_date = max(process_date) OVER (PARTITION BY item_key)
    ),
    item_events AS (
        SELECT item_key, process_date, bool_or(is_delete) AS deleted,
               CASE WHEN deleted THEN 'D' WHEN bool_or(code = 'a') THEN 'A' ELSE 'C' END AS kind
        FROM dated GROUP BY item_key, process_date
    )
"""

KEYED_HISTORY_SQL = """
    SELECT *, concat(proj_code, item_no) AS item_number, lower(rtrim(item_number, ' ')) AS item_key
    FROM item_history
"""

FLAGGED_HISTORY_SQL = """
    SELECT *, CASE WHEN rtrim(action, ' ') IN ('D', 'd') THEN 'Delete' END AS delete_flag
    FROM item_history
"""

LATEST_HISTORY_ROWS_SQL = f"""
    WITH {ACTIONS}
    SELECT item_key, proj_code, item_no, process_date, action,
           CASE WHEN is_delete THEN 'Delete' END AS delete_flag
    FROM latest
"""

ACTION_TRANSITIONS_SQL = f"""
    WITH {ACTIONS},
    steps AS (
        SELECT item_key, lag(kind, 1, 'start') OVER item AS from_action, kind AS to_action,
               (epoch_us(process_date) - epoch_us(lag(process_date) OVER item)) / 86400e6 AS gap
        FROM item_events WINDOW item AS (PARTITION BY item_key ORDER BY process_date)
    )
    SELECT left(item_key, 4) AS key_prefix, from_action, to_action, count(*) AS transitions,
           count(DISTINCT item_key) AS item_count, avg(gap) AS mean_gap_days
    FROM steps GROUP BY ALL
"""

ITEM_ACTIVE_PERIODS_SQL = f"""
    WITH {ACTIONS},
    periods AS (
        SELECT item_key, closing.process_date AS active_to,
               min(event.process_date) AS active_from, count(*) AS event_count
        FROM (SELECT * FROM item_events WHERE NOT deleted) AS event
        ASOF LEFT JOIN (SELECT item_key AS closed, process_date FROM item_events WHERE deleted)
            AS closing ON item_key = closed AND event.process_date < closing.process_date
        GROUP BY ALL
    )
    SELECT item_key, row_number() OVER (PARTITION BY item_key ORDER BY active_from) AS period_no,
           active_from, active_to, event_count
    FROM periods
"""

ASSORTMENT_SNAPSHOT_DIFF_SQL = f"""
    WITH {ACTIONS},
    states AS (
        SELECT item_key,
            coalesce(arg_max(NOT deleted, process_date) FILTER (process_date < '2023-07-01'), false)
                AS at_start,
            arg_max(NOT deleted, process_date) FILTER (process_date < '2024-01-01') AS at_end
        FROM item_events GROUP BY item_key
    )
    SELECT item_key,
           if(at_start, if(at_end, 'Change', 'Delete'), if(at_end, 'Add', 'Inactive'))
               AS net_status,
           count(*) AS rows_between, max(process_date) AS last_process_date
    FROM dated JOIN states USING (item_key)
    WHERE process_date >= '2023-07-01' AND process_date < '2024-01-01' GROUP BY ALL
"""

ACTIVE_ITEMS_BY_DAY_SQL = f"""
    WITH {ACTIONS},
    calendar AS (
        SELECT 'v00' || digit AS key_prefix,
               unnest(generate_series(DATE '2020-12-31', DATE '2024-01-29', INTERVAL 1 DAY))::DATE
                   AS calendar_day
        FROM range(8) AS digits(digit)
    ),
    item_days AS (
        SELECT * FROM calendar
        LEFT JOIN (SELECT DISTINCT item_key FROM dated) ON left(item_key, 4) = key_prefix
    ),
    states AS (
        SELECT item_days.*, coalesce(NOT deleted, false) AS active
        FROM item_days ASOF LEFT JOIN item_events
            ON item_days.item_key = item_events.item_key
            AND (calendar_day + 1)::TIMESTAMP > process_date
    ),
    compared AS (
        SELECT *, lag(active) OVER (PARTITION BY key_prefix, item_key ORDER BY calendar_day) AS was
        FROM states
    )
    SELECT key_prefix, calendar_day, count(*) FILTER (active) AS active_items,
           count(*) FILTER (active AND NOT was) AS gained,
           count(*) FILTER (was AND NOT active) AS lost
    FROM compared WHERE calendar_day >= '2021-01-01' GROUP BY ALL
"""

MASS_DELETE_DAYS_SQL = f"""
    WITH {ACTIONS},
    per_day AS (
        SELECT left(item_key, 4) AS key_prefix, process_date::DATE AS calendar_day,
               count(DISTINCT item_key) AS deleted_items
        FROM dated WHERE is_delete GROUP BY ALL
    ),
    compared AS (
        SELECT *, (
            SELECT coalesce(sum(deleted_items), 0)::BIGINT FROM per_day AS prior
            WHERE prior.key_prefix = today.key_prefix
                AND today.calendar_day - prior.calendar_day BETWEEN 1 AND 28
        ) AS prior_deletes
        FROM per_day AS today
    )
    SELECT * FROM compared WHERE deleted_items >= 3 AND 28 * deleted_items > 5 * prior_deletes
"""

ITEM_LAST_PROCESSED_SQL = f"""
    WITH {ACTIONS}
    SELECT item_number, count(code) AS history_rows,
           count(code) - count(process_date) AS undated_rows,
           min(process_date) AS first_process_date, max(process_date) AS last_process_date
    FROM ({TRACKED_ITEM_NUMBERS_SQL}) LEFT JOIN actions USING (item_key) GROUP BY item_number
"""

POINT_IN_TIME_DELETES_SQL = f"""
    WITH {ACTIONS}
    SELECT source_file, source_row, item_number, process_date AS process_date_then,
           coalesce(deleted, false) AS deleted_then,
           sent.item_key IN (SELECT item_key FROM latest WHERE is_delete) AS deleted_now
    FROM (SELECT DISTINCT * FROM ({TRACKED_FEED_SQL})) AS sent
    ASOF LEFT JOIN item_events ON sent.item_key = item_events.item_key
        AND received_at >= process_date
"""

FEED_PROCESSING_LAG_SQL = f"""
    WITH {ACTIONS},
    lags AS (
        SELECT *, (
            SELECT min(process_date::DATE) FROM dated
            WHERE dated.item_key = sent.item_key AND process_date::DATE >= received_at::DATE
        ) - received_at::DATE AS days
        FROM (SELECT DISTINCT * FROM ({TRACKED_FEED_SQL})) AS sent
    )
    SELECT left(item_number, 4) AS prefix, date_trunc('week', received_at)::DATE AS week_start,
           count(*) AS submissions, count(*) - count(days) AS pending,
           count(*) FILTER (days = 0) AS same_day, avg(days) AS mean_lag_days,
           max(days)::INTEGER AS max_lag_days
    FROM lags GROUP BY ALL
"""

UNREPORTED_DELETES_SQL = f"""
    WITH {ACTIONS},
    last_sent AS (
        SELECT *, received_at::DATE + [1, 1, 1, 1, 3, 2, 1][isodow(received_at)] AS last_run_date
        FROM ({TRACKED_FEED_SQL})
        QUALIFY row_number() OVER (
            PARTITION BY item_key ORDER BY received_at DESC, source_file DESC, source_row DESC
        ) = 1
    ),
    since_report AS (
        SELECT item_key, bool_or(NOT deleted AND process_date >= last_run_date) AS was_back,
               arg_max(deleted, process_date) FILTER (process_date < last_run_date) AS said_delete
        FROM last_sent JOIN item_events USING (item_key) GROUP BY item_key
    )
    SELECT DISTINCT item_key, item_number, vendor_name, item_name, last_run_date,
           process_date AS deleted_at
    FROM last_sent JOIN latest USING (item_key) JOIN since_report USING (item_key)
    WHERE is_delete AND process_date >= last_run_date AND (was_back OR said_delete IS NOT TRUE)
"""
