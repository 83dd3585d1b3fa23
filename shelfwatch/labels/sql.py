"""DuckDB SQL reference implementations of the labelling queries, used by the tests."""

from shelfwatch.feed.sql import TRACKED_ITEM_NUMBERS_SQL
from shelfwatch.history.sql import ACTIONS

LABELS = f"""
    {ACTIONS},
    items AS ({TRACKED_ITEM_NUMBERS_SQL}),
    listings AS (SELECT *, lower(rtrim(part_no, ' ')) AS item_key FROM item_catalog),
    item_labels AS (
        SELECT item_key, item_number, process_date, action, catalog_date,
               CASE WHEN is_delete THEN 'Delete'
                    WHEN regexp_matches(catalog_date, '[^ ]') THEN 'Change'
                    ELSE 'Add' END AS status
        FROM items LEFT JOIN latest USING (item_key) LEFT JOIN listings USING (item_key)
    ),
    report AS (
        SELECT vendor_feed.*, status, left(item_number, 4) AS prefix,
               DATE '2024-01-26' AS status_date
        FROM vendor_feed LEFT JOIN item_labels USING (item_number)
    )
"""

REPORT_COLUMNS = """
    prefix, status_date, vendor_name, status, item_number, item_name, mfr_name, part_number, uom,
    vendor_part_number, sell_price
"""

CHANGE_REPORT_SQL = f"WITH {LABELS} SELECT {REPORT_COLUMNS} FROM report"

RESOLVED_CHANGE_REPORT_SQL = f"""
    WITH {LABELS}
    SELECT lower(rtrim(item_number, ' ')) AS item_key, status_date, status, item_number,
           vendor_name, item_name, uom, sell_price
    FROM report WHERE status IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_key
        ORDER BY received_at DESC, source_file DESC, source_row DESC, status DESC
    ) = 1
"""

CLASSIFY_ITEMS_SQL = f"WITH {LABELS} SELECT item_number, status FROM item_labels"

LABELLED_FEED_SQL = f"WITH {LABELS} SELECT * EXCLUDE (prefix, status_date) FROM report"

FEED_WITHOUT_CONTRACT_COLUMNS_SQL = """
    SELECT * EXCLUDE (contract_number, bpa_number, sin, price_category, sched_price, cost_price)
    FROM vendor_feed
"""

FEED_WITH_STATUS_DATE_SQL = (
    "SELECT *, DATE '2024-01-26' AS status_date FROM vendor_feed"
)

LABEL_FANOUT_AUDIT_SQL = f"""
    WITH {LABELS}
    SELECT item_number,
           (SELECT count(*) FROM vendor_feed WHERE item_number = items.item_number) AS feed_rows,
           (SELECT count(*) FROM latest WHERE item_key = items.item_key) AS latest_rows,
           (SELECT count(*) FROM listings WHERE item_key = items.item_key) AS catalog_rows,
           report_rows, statuses, conflicting
    FROM items JOIN (
        SELECT item_number, count(*) AS report_rows, count(DISTINCT status) > 1 AS conflicting,
               string_agg(DISTINCT status, ',' ORDER BY status) AS statuses
        FROM report GROUP BY item_number
    ) USING (item_number)
    WHERE item_number IN (SELECT item_number FROM item_labels GROUP BY ALL HAVING count(*) > 1)
"""

KEY_SPELLING_VARIANTS_SQL = """
    WITH mentions AS (
        SELECT item_number AS spelling, 'feed' AS source FROM vendor_feed
        UNION ALL SELECT concat(proj_code, item_no), 'history' FROM item_history
        UNION ALL SELECT part_no, 'catalog' FROM item_catalog
    ),
    keyed AS (SELECT *, lower(rtrim(spelling, ' ')) AS item_key FROM mentions WHERE item_key <> '')
    SELECT spelling, item_key, count(*) FILTER (source = 'feed') AS feed_rows,
           count(*) FILTER (source = 'history') AS history_rows,
           count(*) FILTER (source = 'catalog') AS catalog_rows
    FROM keyed
    WHERE item_key IN (SELECT item_key FROM keyed GROUP BY ALL HAVING count(DISTINCT spelling) > 1)
    GROUP BY ALL
"""

CATALOG_SPELLING_MATCHES_SQL = """
    SELECT DISTINCT item_number, part_no, item_number = part_no AS exact
    FROM vendor_feed
    JOIN item_catalog ON lower(rtrim(item_number, ' ')) = lower(rtrim(part_no, ' '))
"""

HISTORY_LOOKUP_SQL = f"""
    WITH {LABELS}
    SELECT item_number, item_key, process_date, action FROM items LEFT JOIN actions USING (item_key)
"""

LATEST_PROCESS_DATE_SQL = f"""
    SELECT item_number, item_key, max(process_date) AS process_date
    FROM ({HISTORY_LOOKUP_SQL}) GROUP BY ALL
"""

LATEST_ROW_LOOKUP_SQL = f"""
    WITH {ACTIONS}
    SELECT item_number, item_key, process_date, action
    FROM ({LATEST_PROCESS_DATE_SQL}) LEFT JOIN actions USING (item_key, process_date)
"""

CATALOG_LOOKUP_SQL = f"""
    WITH {LABELS}
    SELECT item_number, item_key, catalog_date FROM items LEFT JOIN listings USING (item_key)
"""

LABEL_EVIDENCE_SQL = f"""
    WITH {LABELS}
    SELECT item_number, item_key, process_date, action, catalog_date, status FROM item_labels
"""
