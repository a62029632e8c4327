"""DuckDB reference SQL for the expected results of crawl queries that don't read page bodies."""

_URL = "'https://' || domain || '/catalog/product/view/id/' || product_id"

_CURRENT_STATUSES = """
SELECT domain, product_id, arg_max(status, entry_id) AS last_status FROM crawl_ledger GROUP BY ALL
"""

FRONTIER_PAIRS = f"""
SELECT domain, product_id, {_URL} AS url
FROM (
    SELECT unnest((SELECT list(domain) FROM crawl_hosts)) AS domain, product_id
    FROM (SELECT DISTINCT product_id FROM crawl_product_ids)
)
"""

PENDING_WORK = f"""
SELECT *
FROM ({FRONTIER_PAIRS}) LEFT JOIN ({_CURRENT_STATUSES}) USING (domain, product_id)
WHERE last_status IS DISTINCT FROM 'success'
"""

PENDING_PAIRS = f"SELECT domain, product_id FROM ({PENDING_WORK})"

REQUESTED_URLS = f"""
SELECT response_id, {_URL} AS url, domain || '_' || product_id || '.json' AS record_name
FROM page_responses
"""

RESOLVED_ATTEMPTS = """
WITH counted AS (SELECT * FROM page_responses WHERE attempt BETWEEN 0 AND 4)
SELECT domain, product_id,
    CASE http_status WHEN 200 THEN 'fetched' WHEN 404 THEN 'not_found'
        ELSE 'failed_all_attempts' END AS result,
    response_id, attempt::BIGINT AS attempt, http_status::BIGINT AS http_status
FROM (SELECT DISTINCT domain, product_id FROM counted)
LEFT JOIN (
    SELECT * FROM counted
    WHERE http_status IN (200, 404)
    QUALIFY row_number() OVER (PARTITION BY domain, product_id ORDER BY attempt, response_id) = 1
) USING (domain, product_id)
"""

_RUN_STATUSES = f"""
SELECT domain, product_id, if(response_id IS NULL, 'failed', 'success') AS run_status
FROM ({RESOLVED_ATTEMPTS}) JOIN ({PENDING_PAIRS}) USING (domain, product_id)
"""

RUN_SUMMARY = f"""
SELECT count(*) AS total_pairs, count(*) FILTER (last_status = 'success') AS skipped,
    count(*) FILTER (last_status = 'success' OR run_status = 'success') AS completed,
    count(*) FILTER (run_status = 'failed') AS failed,
    count(*) FILTER (last_status IS DISTINCT FROM 'success' AND run_status IS NULL) AS remaining
FROM ({FRONTIER_PAIRS})
LEFT JOIN ({_CURRENT_STATUSES}) USING (domain, product_id)
LEFT JOIN ({_RUN_STATUSES}) USING (domain, product_id)
"""

MERGED_LEDGER = f"""
SELECT domain, product_id, coalesce(run_status, last_status) AS status,
    last_status AS previous_status,
    CASE WHEN last_status IS NULL THEN 'inserted' WHEN run_status IS NULL THEN 'kept'
        ELSE 'updated' END AS merge_action
FROM ({_CURRENT_STATUSES}) FULL JOIN ({_RUN_STATUSES}) USING (domain, product_id)
"""

STATUS_COUNTS = f"""
SELECT last_status AS status, count(*) AS pair_count
FROM ({_CURRENT_STATUSES})
GROUP BY ROLLUP (last_status)
"""

RESET_BY_HOST = f"""
SELECT domain,
    (SELECT count(DISTINCT product_id) FROM crawl_ledger l WHERE l.domain = h.domain)
        AS cleared_pairs,
    coalesce(pending, 0) AS pending_before,
    if(domain IN (SELECT domain FROM crawl_hosts),
        (SELECT count(DISTINCT product_id) FROM crawl_product_ids), 0) AS pending_after
FROM (SELECT domain FROM crawl_hosts UNION SELECT domain FROM crawl_ledger) h
LEFT JOIN (SELECT domain, count(*) AS pending FROM ({PENDING_PAIRS}) GROUP BY domain) USING (domain)
"""
