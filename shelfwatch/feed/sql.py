"""DuckDB reference SQL for the feed queries, used to verify results in tests."""

IS_TRACKED = "regexp_matches(item_number, '^V00[0-7]')"
ARRIVAL_ORDER = "ORDER BY received_at, source_file, source_row"

KEYED_FEED = """
    keyed_feed AS (
        SELECT *, lower(rtrim(item_number, ' ')) AS item_key FROM vendor_feed WHERE item_key <> ''
    )
"""

CURRENT_ITEMS = f"""
    {KEYED_FEED},
    current_items AS (
        SELECT *, lower(trim(mfr_name, ' ')) AS mfr, lower(trim(part_number, ' ')) AS part,
               lower(trim(uom, ' ')) AS unit, lower(trim(vendor_name, ' ')) AS vendor
        FROM keyed_feed
        QUALIFY row_number() OVER (
            PARTITION BY item_key ORDER BY received_at DESC, source_file DESC, source_row DESC
        ) = 1
    )
"""

PREFIXED_FEED_SQL = "SELECT *, left(item_number, 4) AS prefix FROM vendor_feed"

TRACKED_FEED_SQL = f"WITH {KEYED_FEED} SELECT * FROM keyed_feed WHERE {IS_TRACKED}"

TRACKED_ITEM_NUMBERS_SQL = (
    f"SELECT DISTINCT item_number, item_key FROM ({TRACKED_FEED_SQL})"
)

FEED_ROW_VALIDATION_SQL = """
    WITH sent AS (
        SELECT *, coalesce(trim(item_number, ' '), '') = '' AS blank,
               min(source_row) OVER (PARTITION BY source_file, lower(rtrim(item_number, ' ')))
                   AS first_row
        FROM (SELECT DISTINCT * FROM vendor_feed)
    ),
    broken AS (
        SELECT *, 'no_item_number' AS rule FROM sent WHERE blank
        UNION ALL SELECT *, 'odd_item_number' FROM sent
        WHERE NOT blank
            AND (length(item_number) < 5 OR item_number LIKE ' %' OR item_number LIKE '% ')
        UNION ALL SELECT *, 'no_name' FROM sent WHERE coalesce(trim(item_name, ' '), '') = ''
        UNION ALL SELECT *, 'bad_price' FROM sent WHERE coalesce(sell_price, 0) <= 0
        UNION ALL SELECT *, 'repeated_item' FROM sent WHERE NOT blank AND source_row > first_row
    )
    SELECT source_file, source_row, rule, item_number FROM broken
"""

VENDOR_SCORECARD_SQL = f"""
    WITH counted AS (SELECT *, count(*) AS copies FROM vendor_feed GROUP BY ALL),
    named AS (
        SELECT *, lower(trim(vendor_name, ' ')) AS vendor,
               nullif(lower(rtrim(item_number, ' ')), '') AS item_key
        FROM counted
    ),
    compared AS (
        SELECT *, item_key IS NOT NULL AND row_number() OVER item > 1
            AND item_name IS NOT DISTINCT FROM lag(item_name) OVER item
            AND uom IS NOT DISTINCT FROM lag(uom) OVER item
            AND sell_price IS NOT DISTINCT FROM lag(sell_price) OVER item AS unchanged
        FROM named WINDOW item AS (PARTITION BY vendor, item_key {ARRIVAL_ORDER})
    )
    SELECT vendor, date_trunc('month', received_at)::DATE AS month_start, count(*) AS row_count,
           sum(copies - 1)::BIGINT AS reloaded_rows, count(DISTINCT source_file) AS file_count,
           count(DISTINCT item_key) AS item_count,
           count(*) FILTER (item_key IS NULL OR item_name IS NULL OR sell_price IS NULL)
               AS incomplete_rows,
           count(*) FILTER (unchanged) AS unchanged_rows
    FROM compared GROUP BY ALL
"""

VENDOR_SILENT_GAPS_SQL = """
    WITH sending_days AS (
        SELECT DISTINCT lower(trim(vendor_name, ' ')) AS vendor, received_at::DATE AS last_sent
        FROM vendor_feed WHERE vendor <> ''
    ),
    gaps AS (
        SELECT *, lead(last_sent) OVER (PARTITION BY vendor ORDER BY last_sent) AS next_sent
        FROM sending_days
    ),
    silent_days AS (
        SELECT *, unnest(
            range(last_sent + 1, coalesce(next_sent, DATE '2024-01-30'), INTERVAL 1 DAY)
        ) AS silent_day
        FROM gaps
    )
    SELECT vendor, last_sent, next_sent, count(*)::INTEGER AS silent_weekdays
    FROM silent_days WHERE isodow(silent_day) <= 5 GROUP BY ALL HAVING count(*) >= 5
"""


def _build_field_changes_sql(field: str, value_exprs: str) -> str:
    return f"""
        SELECT source_file, source_row, '{field}' AS field, item_key, {value_exprs}
        FROM (
            SELECT *, lag({field}) OVER item AS earlier, {field} AS later,
                   row_number() OVER item AS position
            FROM sent WINDOW item AS (PARTITION BY item_key {ARRIVAL_ORDER})
        )
        WHERE position > 1 AND earlier IS DISTINCT FROM later
    """


_FIELD_CHANGE_QUERIES = [
    *(
        _build_field_changes_sql(field, "earlier AS old_text, later AS new_text")
        for field in (
            "item_name",
            "mfr_name",
            "part_number",
            "uom",
            "vendor_part_number",
        )
    ),
    _build_field_changes_sql("sell_price", "earlier AS old_price, later AS new_price"),
]

ITEM_FIELD_CHANGES_SQL = f"""
    WITH {KEYED_FEED}, sent AS (SELECT DISTINCT * FROM keyed_feed)
    {"UNION ALL BY NAME".join(_FIELD_CHANGE_QUERIES)}
"""
