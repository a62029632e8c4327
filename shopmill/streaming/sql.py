"""DuckDB reference queries for the expected output of streams with no batch equivalent."""

from shopmill.plans.behaviour.sql import (
    CART_ADDITIONS,
    EVENTS,
    PURCHASES,
    VISITOR_SESSIONS,
)
from shopmill.plans.discovery.sql import DISTINCT_PRODUCT_IDS

CRAWL_QUEUE = f"""
SELECT domain, product_id, 'https://' || domain || '/catalog/product/view/id/' || product_id AS url
FROM (
    SELECT unnest((SELECT list(domain) FROM crawl_hosts)) AS domain, product_id
    FROM ({DISTINCT_PRODUCT_IDS} EXCEPT SELECT product_id FROM crawl_product_ids)
)
"""

LEDGER_STATE = """
SELECT domain, product_id, entry_id, status, written_at, count(*) OVER pair AS entry_count,
    count(*) FILTER (status != 'success') OVER pair AS failure_count
FROM crawl_ledger
WINDOW pair AS (PARTITION BY domain, product_id)
QUALIFY entry_id = max(entry_id) OVER pair
"""

HOURLY_TRAFFIC = f"""
SELECT date_trunc('hour', time_stamp) AS hour_start, coalesce(collection, 'Unknown') AS collection,
    count(*) AS event_count, count(DISTINCT nullif(ip, '')) AS visitors
FROM ({EVENTS})
WHERE time_stamp IS NOT NULL
GROUP BY 1, 2
"""

SESSION_COUNTS = f"SELECT * EXCLUDE (entry_type, exit_type) FROM ({VISITOR_SESSIONS})"

CART_CONVERSIONS = f"""
SELECT a._id AS add_id, p._id AS checkout_id, product_key,
    (epoch_us(p.time_stamp) - epoch_us(a.time_stamp)) // 1000000 AS seconds_to_purchase
FROM ({CART_ADDITIONS}) a JOIN ({PURCHASES}) p USING (ip, product_key)
WHERE p.time_stamp BETWEEN a.time_stamp AND a.time_stamp + INTERVAL 60 MINUTE
"""
