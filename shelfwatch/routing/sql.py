"""DuckDB SQL reference implementations of the routing queries, used to verify results in tests."""

from shelfwatch.labels.sql import LABELS, REPORT_COLUMNS

ROUTES = """
    all_routes AS (
        SELECT store_name, enabled, (generate_subscripts(routes, 1) - 1)::INTEGER AS route_idx,
               unnest(routes, recursive := true)
        FROM stores
    ),
    enabled_routes AS (SELECT store_name, route_idx, prefix FROM all_routes WHERE enabled),
    prefixed AS (SELECT *, left(item_number, 4) AS prefix FROM vendor_feed)
"""

ROUTED = f"""
    {LABELS}, {ROUTES},
    routed AS (
        SELECT *, row_number() OVER (
            PARTITION BY store_name ORDER BY route_idx, source_file, source_row, status
        ) AS row_no
        FROM report JOIN enabled_routes USING (prefix)
    )
"""

STATUS_COUNTS = """
    count(*) FILTER (status = 'Add') AS adds, count(*) FILTER (status = 'Change') AS changes,
    count(*) FILTER (status = 'Delete') AS deletes, count(*) FILTER (status IS NULL) AS unlabelled
"""

STORE_ROWS_SQL = f"WITH {ROUTED} SELECT store_name, {REPORT_COLUMNS} FROM routed"

ROUTE_TO_STORES_SQL = f"""
    WITH {ROUTED} SELECT store_name, row_no, route_idx, {REPORT_COLUMNS} FROM routed
"""

WORKBOOK_ROW_ORIGINS_SQL = f"""
    WITH {ROUTED} SELECT store_name, row_no, route_idx, source_file, source_row, status FROM routed
"""

STORE_WORKBOOK_EXPORT_SQL = f"""
    WITH {ROUTED}
    SELECT store_name, store_name || '_2024-01-26.xlsx' AS attachment_name,
           ceil(count(*) / 1048576)::INTEGER AS sheet_count, count(*) AS row_count,
           {STATUS_COUNTS}, sum(sell_price) AS price_total
    FROM routed GROUP BY store_name
"""

STORE_OUTBOX_SQL = f"""
    WITH {ROUTED}
    SELECT store_name, from_reply_to AS sender, from_reply_to AS reply_to, mail_to, mail_cc,
           '' AS mail_bcc, store_name || ' Item Add/Change/Delete Report 2024-01-26 ' AS subject,
           body_html, if(size > 0, store_name || '_2024-01-26.xlsx', NULL) AS attachment_name,
           coalesce(size, 0) AS row_count
    FROM stores
    LEFT JOIN (SELECT store_name, count(*) AS size FROM routed GROUP BY ALL) USING (store_name)
    WHERE enabled
"""

REPORT_NAMES_SQL = f"""
    WITH {ROUTES}
    SELECT DISTINCT store_name,
           received_at::DATE - greatest(isodow(received_at) - 5, 0)::INTEGER AS status_date,
           store_name || ' Item Add/Change/Delete Report ' || status_date || ' ' AS subject,
           store_name || '_' || status_date || '.xlsx' AS attachment_name
    FROM prefixed JOIN enabled_routes USING (prefix)
"""

STORE_STATUS_ROLLUP_SQL = f"""
    WITH {ROUTED}
    SELECT CASE grouping(store_name, vendor_name)
               WHEN 0 THEN 'vendor' WHEN 1 THEN 'store' ELSE 'all' END AS level,
           store_name, vendor_name, {STATUS_COUNTS}, count(DISTINCT item_number) AS item_count
    FROM routed GROUP BY ROLLUP (store_name, vendor_name) HAVING count(*) > 0
"""

ALL_ROUTES_SQL = f"""
    WITH {ROUTES}
    SELECT all_routes.*, count(source_row) AS feed_rows
    FROM all_routes LEFT JOIN prefixed USING (prefix) GROUP BY ALL
"""

ROUTE_COVERAGE_SQL = f"""
    WITH {ROUTES}
    SELECT store_name, route_idx, prefix, count(source_row) AS feed_rows,
           max(received_at) AS last_received_at, count(source_row) > 0 AS present
    FROM enabled_routes LEFT JOIN prefixed USING (prefix) GROUP BY ALL
"""

ROUTES_PRESENT_SQL = (
    f"SELECT * EXCLUDE (present) FROM ({ROUTE_COVERAGE_SQL}) WHERE present"
)

ROUTES_MISSING_SQL = (
    f"WITH {ROUTES} SELECT * FROM enabled_routes ANTI JOIN prefixed USING (prefix)"
)

ENABLED_STORES_SQL = f"""
    WITH {ROUTES}
    SELECT store_name, coalesce(len(routes), 0) AS route_count, (
        SELECT count(*) FROM enabled_routes JOIN prefixed USING (prefix)
        WHERE store_name = stores.store_name
    ) AS feed_rows
    FROM stores WHERE enabled
"""

NONEMPTY_STORES_SQL = f"SELECT * FROM ({ENABLED_STORES_SQL}) WHERE feed_rows > 0"

PREFIX_COVERAGE_SQL = f"""
    WITH {ROUTES},
    found AS (
        SELECT prefix, count(*) AS feed_rows, count(DISTINCT item_number) AS item_count,
               coalesce(regexp_full_match(prefix, 'V00[0-7]'), false) AS tracked,
               (
                   SELECT count(DISTINCT store_name) FROM enabled_routes
                   WHERE prefix = prefixed.prefix
               ) AS store_count
        FROM prefixed GROUP BY prefix
    )
    SELECT *, if(
        store_count > 0, if(tracked, 'delivered', 'unlabelled'), if(tracked, 'unrouted', 'dropped')
    ) AS outcome
    FROM found
"""

RECIPIENT_DIGEST_SQL = f"""
    WITH {ROUTES},
    pieces AS (
        SELECT store_name, enabled, true AS is_to, unnest(split(mail_to, ',')) AS piece FROM stores
        UNION ALL SELECT store_name, enabled, false, unnest(split(mail_cc, ',')) FROM stores
    ),
    mentions AS (
        SELECT *, lower(trim(piece, ' ')) AS address FROM pieces WHERE enabled AND address <> ''
    ),
    followed AS (
        SELECT DISTINCT address, prefix FROM mentions JOIN enabled_routes USING (store_name)
    )
    SELECT address, count(*) AS times_listed, count(DISTINCT store_name) AS store_count,
           count(DISTINCT store_name) FILTER (is_to) AS to_count,
           (SELECT count(prefix) FROM followed WHERE address = mentions.address) AS prefix_count,
           (
               SELECT count(*) FROM followed JOIN prefixed USING (prefix)
               WHERE address = mentions.address
           ) AS feed_rows
    FROM mentions GROUP BY address
"""
