"""DuckDB SQL reference implementations of the matching queries, used to verify results in tests."""

from shelfwatch.feed.sql import CURRENT_ITEMS, KEYED_FEED, ARRIVAL_ORDER

PRODUCT_IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE {KEYED_FEED},
    codes AS (
        SELECT item_key, 'maker' AS kind, lower(trim(mfr_name, ' ')) AS owner,
               lower(trim(part_number, ' ')) AS code
        FROM keyed_feed
        UNION SELECT item_key, 'vendor', lower(trim(vendor_name, ' ')),
               lower(trim(vendor_part_number, ' '))
        FROM keyed_feed
    ),
    links AS (
        SELECT DISTINCT one.item_key AS reached, other.item_key AS neighbour
        FROM codes AS one JOIN codes AS other USING (kind, owner, code)
        WHERE owner <> '' AND code <> ''
    ),
    reach(item_key, reached) AS (
        SELECT item_key, item_key FROM keyed_feed
        UNION SELECT item_key, neighbour FROM reach JOIN links USING (reached)
    )
    SELECT item_key, min(reached) AS cluster_key, count(*) AS cluster_size
    FROM reach GROUP BY item_key
"""

PART_REPLACEMENT_CHAINS_SQL = f"""
    WITH RECURSIVE {KEYED_FEED},
    coded AS (
        SELECT DISTINCT *, lower(trim(mfr_name, ' ')) AS mfr, lower(trim(part_number, ' ')) AS code
        FROM keyed_feed WHERE mfr <> '' AND code <> ''
    ),
    steps AS (
        SELECT *, lag(code) OVER (PARTITION BY item_key, mfr {ARRIVAL_ORDER}) AS part FROM coded
    ),
    replaced AS (
        SELECT mfr, part, last(code {ARRIVAL_ORDER}) AS next_part
        FROM steps WHERE part <> code GROUP BY mfr, part
    ),
    walk(mfr, part, reached, passed) AS (
        SELECT mfr, part, next_part, [part] FROM replaced
        UNION ALL
        SELECT walk.mfr, walk.part, next_part, list_append(passed, reached)
        FROM walk JOIN replaced ON replaced.mfr = walk.mfr AND replaced.part = reached
        WHERE NOT list_contains(passed, reached)
    ),
    ends AS (
        SELECT walk.* FROM walk
        ANTI JOIN replaced ON replaced.mfr = walk.mfr AND replaced.part = reached
    )
    SELECT mfr, part, next_part, reached AS final_part, len(passed)::INTEGER AS hops,
           reached IS NULL AS endless
    FROM replaced LEFT JOIN ends USING (mfr, part)
"""

SIMILAR_ITEM_NAMES_SQL = rf"""
    WITH {CURRENT_ITEMS},
    named AS (
        SELECT item_key, mfr,
               list_distinct(regexp_extract_all(lower(item_name), '[\p{{L}}\p{{Nd}}]+')) AS words
        FROM current_items WHERE mfr <> '' AND len(words) > 0
    )
    SELECT a.item_key AS item_key_a, b.item_key AS item_key_b,
           len(list_intersect(a.words, b.words)) / list_unique(a.words || b.words) AS similarity
    FROM named AS a JOIN named AS b ON a.mfr = b.mfr AND a.item_key < b.item_key
    WHERE similarity >= 0.8
"""
