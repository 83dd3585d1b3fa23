"""DuckDB reference implementations of the corpus queries expressible in SQL, used by tests."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NUMBERED = "numbered AS (SELECT row_number() OVER () AS row_no, * FROM documents)"
_LINES = """
    lines AS (
        SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM numbered)
    )
"""

QUALITY_MEASURES_SQL = rf"""
    WITH {_NUMBERED}, {_LINES},
    split AS (SELECT *, {_WORDS} AS words FROM numbered),
    places AS (
        SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ),
    windows AS (
        SELECT row_no, place, string_agg(word, ' ') OVER ahead AS content FROM places
        WINDOW ahead AS (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
        )
        QUALIFY count(*) OVER ahead = 8
    ),
    repeats AS (
        SELECT row_no, count(DISTINCT covered) AS n FROM (
            SELECT row_no, unnest(range(place, place + 8)) AS covered
            FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, content) > 1)
        ) GROUP BY row_no
    ),
    doubled AS (
        SELECT row_no, count(*) - count(DISTINCT line) AS n
        FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words,
           length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           coalesce(doubled.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (row_no) LEFT JOIN doubled USING (row_no)
"""

DEDUPLICATED_LINES_SQL = f"""
    WITH {_NUMBERED}, {_LINES},
    filled AS (
        SELECT *, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content
        FROM lines WHERE content <> ''
    ),
    windows AS (
        SELECT row_no, doc_id, line_no AS first_line, lead(line_no, 2) OVER doc AS last_line,
               [content, lead(content) OVER doc, lead(content, 2) OVER doc] AS contents
        FROM filled WINDOW doc AS (PARTITION BY row_no ORDER BY line_no)
        QUALIFY last_line IS NOT NULL
    ),
    later AS (
        FROM windows QUALIFY rank() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
    ),
    kept AS (
        SELECT row_no, string_agg(line, chr(10) ORDER BY line_no) AS text
        FROM lines ANTI JOIN later
            ON lines.row_no = later.row_no AND line_no BETWEEN first_line AND last_line
        GROUP BY row_no
    )
    SELECT doc_id, CASE WHEN numbered.text IS NOT NULL THEN coalesce(kept.text, '') END AS text
    FROM numbered LEFT JOIN kept USING (row_no)
"""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT row_number() OVER () AS row_no, vec_id,
               [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
        FROM embeddings
        WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT asked.row_no, asked.vec_id AS query_id, offered.vec_id,
               list_inner_product(asked.weights, offered.weights)::BIGINT AS score
        FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id <> offered.vec_id
        WHERE asked.vec_id % 50 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INTEGER AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5
"""
