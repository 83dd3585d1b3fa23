"""DuckDB reference SQL for the catalog queries, used to verify results in tests."""

from shelfwatch.labels.sql import LABELS

CATALOG_WITH_DATE_FLAG_SQL = """
    SELECT *, coalesce(regexp_matches(catalog_date, '[^ ]'), false) AS has_date FROM item_catalog
"""

CATALOG_HISTORY_RECONCILIATION_SQL = f"""
    WITH {LABELS},
    facts AS (
        SELECT item_key, max(process_date) AS last_process_date, bool_or(is_delete) AS deleted,
               count(part_no) AS catalog_rows
        FROM (SELECT * FROM latest UNION ALL BY NAME SELECT * FROM listings)
        WHERE item_key <> '' GROUP BY item_key
    )
    SELECT item_key,
           CASE WHEN last_process_date IS NULL THEN 'listed_without_history'
                WHEN deleted THEN 'deleted_but_listed' ELSE 'live_but_unlisted' END AS finding,
           last_process_date, catalog_rows
    FROM facts WHERE last_process_date IS NULL OR deleted = (catalog_rows > 0)
"""

# A date string is valid if it round-trips through parsing and formatting in a supported format.
_DATE_PARSE_EXPRS = ", ".join(
    f"if(strftime(try_strptime(text, '{fmt}'), '{fmt}') = text AND text NOT LIKE '%0000%' "
    f"AND length(text) IN (10, 19), try_strptime(text, '{fmt}')::DATE, NULL)"
    for fmt in ("%Y-%m-%d", "%Y/%m/%d", "%m-%d-%Y", "%m-%d-%Y %H:%M:%S")
)

CATALOG_CLEANUP_SQL = f"""
    WITH parsed AS (
        SELECT lower(rtrim(part_no, ' ')) AS item_key,
               coalesce(trim(catalog_date, ' '), '') AS text,
               coalesce({_DATE_PARSE_EXPRS}) AS parsed_date
        FROM item_catalog
    )
    SELECT item_key, count(*) AS catalog_rows, count(*) FILTER (text = '') AS blank_dates,
           count(*) FILTER (text <> '' AND parsed_date IS NULL) AS unreadable_dates,
           max(parsed_date) AS latest_date
    FROM parsed WHERE item_key <> '' GROUP BY item_key
"""

CATALOG_MERGE_SQL = f"""
    WITH {LABELS},
    removed AS (SELECT item_key FROM item_labels WHERE status = 'Delete')
    SELECT part_no,
           if(item_key IN (SELECT item_key FROM items), '2024-01-26', catalog_date) AS catalog_date
    FROM listings ANTI JOIN removed USING (item_key)
    UNION ALL
    SELECT min(item_number), '2024-01-26'
    FROM items ANTI JOIN removed USING (item_key) ANTI JOIN listings USING (item_key)
    GROUP BY item_key
"""
