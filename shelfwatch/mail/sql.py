"""DuckDB SQL reference implementations of the mailbox queries, used to verify results in tests."""

_BASE64URL = "([A-Za-z0-9_-]{4})*([A-Za-z0-9_-]{2}(==)?|[A-Za-z0-9_-]{3}=?)?"

ENTRIES = f"""
    judged AS (
        SELECT *, translate(rtrim(data, '='), '-_', '+/') AS unpadded,
               CASE WHEN coalesce(data, '') = '' THEN 'empty'
                    WHEN regexp_full_match(data, '{_BASE64URL}') THEN 'ok'
                    ELSE 'invalid' END AS outcome
        FROM mail_attachments
    ),
    decoded AS (
        SELECT *, from_base64(
            if(outcome = 'ok', unpadded || repeat('=', (4 - length(unpadded) % 4) % 4), NULL)
        ) AS content
        FROM judged
    ),
    payloads AS (
        SELECT message_id, attachment_id, outcome, octet_length(content) AS size_bytes,
               sha256(content) AS sha256
        FROM decoded
    ),
    parts AS (
        SELECT message_id, received_at, subject,
               (generate_subscripts(mime_parts, 1) - 1)::INTEGER AS entry_idx,
               unnest(mime_parts, recursive := true)
        FROM mail_messages
    ),
    entries AS (
        SELECT * FROM parts LEFT JOIN payloads USING (message_id, attachment_id)
        WHERE filename <> ''
    )
"""

LATEST_FILES = """
    SELECT filename, message_id, received_at, size_bytes, sha256 FROM wanted WHERE outcome = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY filename ORDER BY received_at DESC, message_id DESC, entry_idx DESC
    ) = 1
"""

_SEARCH_PREDICATE = (
    "received_at >= '2024-01-26' AND contains(lower(subject), 'item updates')"
)

MESSAGE_SEARCH_SQL = f"SELECT message_id, received_at, subject FROM mail_messages WHERE {_SEARCH_PREDICATE}"

ATTACHMENT_ENTRIES_SQL = f"""
    WITH {ENTRIES} SELECT message_id, received_at, entry_idx, filename, attachment_id FROM entries
"""

DECODED_ATTACHMENTS_SQL = f"WITH {ENTRIES} SELECT * FROM payloads"

MAILBOX_ATTACHMENT_LANDING_SQL = f"""
    WITH {ENTRIES}, wanted AS (SELECT * FROM entries WHERE {_SEARCH_PREDICATE}) {LATEST_FILES}
"""

ATTACHMENT_AUDIT_SQL = f"""
    WITH {ENTRIES}
    SELECT message_id, entry_idx, filename, coalesce(outcome, 'missing') AS outcome, size_bytes,
           sha256, CASE WHEN sha256 IS NOT NULL THEN row_number() OVER (
               PARTITION BY sha256 ORDER BY received_at, message_id, entry_idx
           ) END AS copy_no
    FROM entries
"""

MAIL_PICKUP_OVERLAP_SQL = """
    WITH runs AS (
        SELECT moment::DATE AS run_date, run_date - if(isodow(moment) = 1, 3, 1) AS since_date
        FROM generate_series(DATE '2024-01-17', DATE '2024-01-30', INTERVAL 1 DAY) AS days(moment)
        WHERE isodow(moment) <= 5
    ),
    finds AS (
        SELECT *, run_date > min(run_date) OVER (PARTITION BY message_id) AS is_repeat
        FROM runs LEFT JOIN mail_messages
            ON received_at >= since_date AND received_at < run_date + INTERVAL 9 HOUR
            AND contains(lower(subject), 'item updates')
    )
    SELECT run_date, since_date,
           strftime(since_date, 'after: %Y/%m/%d subject: Item Updates') AS search_text,
           count(message_id) AS found, count(message_id) FILTER (is_repeat) AS repeated,
           coalesce(sum(len(list_filter(mime_parts, lambda it: it.filename <> ''))), 0)::BIGINT
               AS attachment_count
    FROM finds GROUP BY ALL
"""

MESSAGE_REPORT_DATES_SQL = """
    SELECT message_id,
           received_at::DATE + [1, 1, 1, 1, 3, 2, 1][isodow(received_at)] AS run_date,
           received_at::DATE - [0, 0, 0, 0, 0, 1, 2][isodow(received_at)] AS status_date
    FROM mail_messages
"""

MESSAGE_DATE_TEXTS_SQL = """
    SELECT message_id, strftime(received_at, '%Y-%m-%d') AS iso_date,
           strftime(received_at, '%Y/%m/%d') AS search_date,
           strftime(received_at, '%m-%d-%Y') AS cell_date,
           strftime(received_at, '%m-%d-%Y %H:%M:%S') AS cell_datetime
    FROM mail_messages
"""
