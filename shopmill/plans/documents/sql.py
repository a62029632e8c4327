"""DuckDB SQL for the expected results of the document queries that do not parse JSON."""

_FIELD_STATS = """
SELECT '{table}' AS collection_name, field, count(*) AS documents,
    count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (value = '') AS empty_values,
    count(DISTINCT value) AS distinct_values,
    coalesce(sum(length(value)), 0)::BIGINT AS total_length
FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
GROUP BY field
"""

COLLECTION_STATS = " UNION ALL ".join(
    _FIELD_STATS.format(table=table) for table in ("raw_products", "ip_locations")
)

MERGED_LINE_COUNTS = r"""
SELECT line AS line_text, count(*) AS copies
FROM (
    SELECT unnest(regexp_split_to_array(line_text || chr(10), '\r\n|\r|\n')[:-2]) AS line
    FROM event_documents
    WHERE starts_with(file_name, 'summary') AND ends_with(file_name, '.jsonl')
)
GROUP BY line
"""

EXPORTED_TIMESTAMPS = """
SELECT _id, replace(strftime(time_stamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text
FROM shop_events
"""

DAILY_ARCHIVE_STATS = """
    SELECT time_stamp::DATE AS event_date, collection, count(*) AS event_count,
        sum(copies - 1)::BIGINT AS copies_dropped, min(_id) AS first_id, max(_id) AS last_id,
        coalesce(sum(items), 0)::BIGINT AS cart_items
    FROM (
        SELECT _id, time_stamp, collection, len(cart_products) AS items, count(*) AS copies
        FROM shop_events GROUP BY ALL
    )
    GROUP BY ALL
"""
