"""The price queries stated plainly in DuckDB's SQL, for the tests to compare with."""

from shelfwatch.feed.sql import CURRENT_ITEMS, KEYED_FEED, ARRIVAL_ORDER
from shelfwatch.history.sql import ACTIONS
from shelfwatch.routing.sql import ROUTES

CONTRACT_PRICE_COMPLIANCE_SQL = f"""
    WITH {CURRENT_ITEMS}
    SELECT contract_number, price_category, count(*) AS item_count,
           count(*) FILTER (sell_price > sched_price) AS above_schedule,
           coalesce(sum(sell_price - sched_price) FILTER (sell_price > sched_price), 0)
               AS excess_total,
           count(*) FILTER (sell_price < cost_price) AS below_cost,
           sum(sell_price - cost_price) / sum(sell_price) FILTER (cost_price IS NOT NULL)
               AS margin_rate
    FROM current_items WHERE sell_price > 0 GROUP BY ALL
"""

CROSS_VENDOR_PRICES_SQL = f"""
    WITH {CURRENT_ITEMS}
    SELECT mfr, part, unit, count(*) AS offer_count, count(DISTINCT vendor) AS vendor_count,
           min(sell_price) AS min_price, median(sell_price) AS median_price,
           max(sell_price) AS max_price,
           first(item_key ORDER BY sell_price, item_key) AS cheapest_item_key
    FROM current_items
    WHERE mfr <> '' AND part <> '' AND unit <> '' AND vendor <> '' AND sell_price > 0
    GROUP BY ALL HAVING vendor_count >= 2
"""

DELETED_ITEM_SUBSTITUTES_SQL = f"""
    WITH {CURRENT_ITEMS}, {ACTIONS},
    marked AS (
        SELECT *, item_key IN (SELECT item_key FROM latest WHERE is_delete) AS deleted
        FROM current_items
    ),
    offers AS (
        SELECT * FROM marked
        WHERE NOT deleted AND mfr <> '' AND part <> '' AND unit <> '' AND sell_price > 0
    )
    SELECT marked.item_key, count(offers.item_key) AS substitute_count,
           first(offers.item_key ORDER BY offers.sell_price, offers.item_key) AS substitute_key,
           min(offers.sell_price) AS substitute_price
    FROM marked LEFT JOIN offers USING (mfr, part, unit) WHERE marked.deleted GROUP BY ALL
"""

TOP_PRICE_MOVES_SQL = f"""
    WITH {KEYED_FEED}, {ROUTES},
    moves AS (
        SELECT store_name, item_key, first(sell_price {ARRIVAL_ORDER}) AS old_price,
               last(sell_price {ARRIVAL_ORDER}) AS new_price, new_price / old_price - 1 AS change_rate
        FROM keyed_feed JOIN enabled_routes ON prefix = left(item_number, 4)
        WHERE sell_price > 0 GROUP BY store_name, item_key HAVING old_price <> new_price
    )
    SELECT store_name, row_number() OVER (
               PARTITION BY store_name ORDER BY abs(change_rate) DESC, item_key
           )::INTEGER AS move_rank, item_key, old_price, new_price, change_rate
    FROM moves QUALIFY move_rank <= 20
"""

PRICE_SPIKES_SQL = f"""
    WITH {KEYED_FEED}
    SELECT source_file, source_row, item_key, lag(sell_price) OVER item AS price_before, sell_price,
           lead(sell_price) OVER item AS price_after
    FROM (SELECT DISTINCT * FROM keyed_feed WHERE sell_price > 0)
    WINDOW item AS (PARTITION BY item_key {ARRIVAL_ORDER})
    QUALIFY price_before <= 1.5 * price_after AND price_after <= 1.5 * price_before AND (
        (sell_price >= 10 * price_before AND sell_price >= 10 * price_after)
        OR (10 * sell_price <= price_before AND 10 * sell_price <= price_after)
    )
"""
