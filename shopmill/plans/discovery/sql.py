"""DuckDB reference SQL for the expected results of the discovery queries and steps."""

from shopmill.functions.sql import is_storefront, url_host

_HOST_TYPES = """
    'view_product_detail', 'select_product_option', 'select_product_option_quality',
    'add_to_cart_action', 'product_detail_recommendation_visible'
"""

HOST_EVENTS = f"""
SELECT _id, collection, current_url FROM shop_events WHERE collection IN ({_HOST_TYPES})
"""

EVENT_HOSTS = f"""
SELECT _id, current_url, {url_host("current_url")} AS domain
FROM ({HOST_EVENTS})
WHERE domain IS NOT NULL
"""

DISTINCT_HOSTS = f"SELECT DISTINCT domain FROM ({EVENT_HOSTS}) ORDER BY domain"

DISTINCT_STOREFRONTS = (
    f"SELECT domain FROM ({DISTINCT_HOSTS}) WHERE {is_storefront('domain')}"
)

NUMBERED_STOREFRONTS = f"""
SELECT domain, row_number() OVER (ORDER BY domain) AS list_position FROM ({DISTINCT_STOREFRONTS})
"""

UNLISTED_HOSTS = f"({DISTINCT_HOSTS}) EXCEPT SELECT domain FROM crawl_hosts"

ALL_HOSTS = f"({DISTINCT_HOSTS}) UNION SELECT domain FROM crawl_hosts"

EXTENDED_HOST_LIST = f"{DISTINCT_STOREFRONTS} UNION SELECT domain FROM crawl_hosts"

MERGED_HOSTS = f"""
SELECT domain, saved.domain IS NULL AS is_new, batch.domain IS NOT NULL AS in_batch
FROM crawl_hosts saved FULL JOIN ({DISTINCT_HOSTS}) batch USING (domain)
"""

PRODUCT_EVENT_IDS = f"""
SELECT _id, product_id, viewing_product_id
FROM shop_events
WHERE collection IN (
    {_HOST_TYPES}, 'product_detail_recommendation_noticed', 'product_view_all_recommend_clicked'
)
"""

REFERENCED_PRODUCTS = f"""
SELECT *, coalesce(nullif(product_id, ''), nullif(viewing_product_id, '')) AS named_product
FROM ({PRODUCT_EVENT_IDS})
"""

DISTINCT_PRODUCT_IDS = f"""
SELECT DISTINCT named_product AS product_id FROM ({REFERENCED_PRODUCTS}) WHERE named_product IS NOT NULL
"""

_SHARDS = """
    product_id, (row_number() OVER (ORDER BY product_id) + 3499) // 3500 AS shard,
    (count(*) OVER () + 3499) // 3500 AS shard_count
"""

DISCOVERED_ID_SHARDS = f"SELECT {_SHARDS} FROM ({DISTINCT_PRODUCT_IDS})"

LISTED_ID_SHARDS = (
    f"SELECT {_SHARDS} FROM (SELECT DISTINCT product_id FROM crawl_product_ids)"
)

SHARD_SIZES = (
    f"SELECT shard, count(*) AS ids FROM ({DISCOVERED_ID_SHARDS}) GROUP BY shard"
)
