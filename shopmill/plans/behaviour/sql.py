"""DuckDB reference SQL that computes the expected results of the behaviour queries."""

from shopmill.functions.sql import (
    as_integer,
    ascii_lower,
    is_storefront,
    trimmed,
    url_host,
)
from shopmill.plans.warehouse.sql import DIM_PRODUCTS

EVENTS = f"""
SELECT DISTINCT ON (_id) *, {as_integer("product_id")} AS product_key FROM shop_events
"""

VISITS = f"SELECT * FROM ({EVENTS}) WHERE time_stamp IS NOT NULL AND ip != ''"

CART_ADDITIONS = f"""
SELECT * FROM ({VISITS}) WHERE collection = 'add_to_cart_action' AND product_key IS NOT NULL
"""

PURCHASES = f"""
SELECT _id, ip, time_stamp, item.product_id AS product_key,
    coalesce(sum(item.amount), 0)::BIGINT AS quantity
FROM (
    SELECT _id, ip, time_stamp, unnest(cart_products) AS item
    FROM ({VISITS})
    WHERE collection = 'checkout_success'
)
WHERE item.product_id IS NOT NULL
GROUP BY ALL
"""

EVENTS_IN_SESSIONS = f"""
SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
    PARTITION BY ip ORDER BY time_stamp, _id
) AS session
FROM (
    SELECT *, time_stamp - lag(time_stamp) OVER (PARTITION BY ip ORDER BY time_stamp, _id) AS pause
    FROM ({VISITS})
)
"""

VISITOR_SESSIONS = f"""
SELECT ip, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
    count(*) AS event_count, count(*) FILTER (collection = 'view_product_detail') AS product_views,
    count(*) FILTER (collection = 'add_to_cart_action') AS cart_adds,
    count(*) FILTER (collection = 'checkout_success') AS checkouts,
    first(collection ORDER BY time_stamp, _id) AS entry_type,
    last(collection ORDER BY time_stamp, _id) AS exit_type
FROM ({EVENTS_IN_SESSIONS})
GROUP BY ip, session
"""

PRODUCT_FUNNEL = f"""
WITH viewed AS (
    SELECT ip, product_key, min(time_stamp) AS viewed_at
    FROM ({VISITS})
    WHERE collection = 'view_product_detail' AND product_key IS NOT NULL
    GROUP BY ALL
),
added AS (
    SELECT ip, product_key, min(time_stamp) AS added_at
    FROM viewed JOIN ({CART_ADDITIONS}) USING (ip, product_key)
    WHERE time_stamp >= viewed_at
    GROUP BY ALL
),
bought AS (
    SELECT ip, product_key, min(time_stamp) AS bought_at
    FROM added JOIN ({PURCHASES}) USING (ip, product_key)
    WHERE time_stamp >= added_at
    GROUP BY ALL
)
SELECT product_key, count(*) AS viewers, count(added_at) AS adders, count(bought_at) AS buyers,
    count(bought_at) / count(*) AS conversion
FROM viewed LEFT JOIN added USING (ip, product_key) LEFT JOIN bought USING (ip, product_key)
GROUP BY product_key
"""

ABANDONED_CARTS = f"""
SELECT a._id AS event_id, a.ip, a.product_key, a.time_stamp AS added_at,
    min(p.time_stamp) AS next_purchase_at
FROM ({CART_ADDITIONS}) a
LEFT JOIN ({PURCHASES}) p
    ON p.ip = a.ip AND p.product_key = a.product_key AND p.time_stamp >= a.time_stamp
GROUP BY 1, 2, 3, 4
HAVING next_purchase_at IS NULL OR next_purchase_at > added_at + INTERVAL 24 HOUR
"""

RECOMMENDATION_ATTRIBUTION = f"""
SELECT p._id AS event_id, p.product_key, quantity, c._id AS click_id,
    c.viewing_product_id AS source_product,
    (epoch_us(p.time_stamp) - epoch_us(c.time_stamp)) // 1000000 AS seconds_to_purchase
FROM ({PURCHASES}) p
LEFT JOIN (SELECT * FROM ({VISITS}) WHERE collection = 'product_view_all_recommend_clicked') c
    ON c.ip = p.ip AND c.product_key = p.product_key
    AND c.time_stamp BETWEEN p.time_stamp - INTERVAL 168 HOUR AND p.time_stamp
QUALIFY 1 = row_number() OVER (
    PARTITION BY p._id, p.product_key ORDER BY c.time_stamp DESC, c._id DESC
)
"""

STOREFRONT_EVENTS = rf"""
SELECT regexp_replace({ascii_lower("host")}, '^www\.', '') AS storefront,
    time_stamp::DATE AS event_date, collection
FROM (SELECT *, {url_host("current_url")} AS host FROM ({EVENTS}))
WHERE time_stamp IS NOT NULL AND {is_storefront("host")}
"""

RECOMMENDATION_CLICK_THROUGH = f"""
SELECT storefront, event_date,
    count(*) FILTER (collection = 'product_detail_recommendation_visible') AS shown,
    count(*) FILTER (collection = 'product_detail_recommendation_noticed') AS noticed,
    count(*) FILTER (collection = 'product_view_all_recommend_clicked') AS clicked,
    noticed / nullif(shown, 0) AS notice_rate, clicked / nullif(shown, 0) AS click_rate
FROM ({STOREFRONT_EVENTS})
GROUP BY storefront, event_date
HAVING shown + noticed + clicked > 0
"""

OPTION_POPULARITY = f"""
SELECT category_name, option_label, value_label, count(*) AS choices,
    count(DISTINCT nullif(ip, '')) AS visitors,
    count(*) / sum(count(*)) OVER (PARTITION BY category_name, option_label) AS choice_share
FROM (
    SELECT ip, coalesce(category, 'Unknown') AS category_name,
        {ascii_lower(trimmed("choice.option_label"))} AS option_label,
        {ascii_lower(trimmed("choice.value_label"))} AS value_label
    FROM (SELECT *, unnest(option) AS choice FROM ({EVENTS}))
    LEFT JOIN (
        SELECT product_key, min(category_name) AS category FROM ({DIM_PRODUCTS}) GROUP BY ALL
    ) USING (product_key)
    WHERE collection IN ('select_product_option', 'select_product_option_quality')
)
WHERE option_label != '' AND value_label != ''
GROUP BY category_name, option_label, value_label
"""

BURST_IPS = f"""
SELECT ip, max(burst) AS peak_events, first(time_stamp ORDER BY burst DESC, time_stamp) AS peak_at,
    count(*) AS event_count, count(*) FILTER (collection = 'checkout_success') AS checkouts,
    count(DISTINCT {as_integer("user_id_db")}) AS accounts
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY ip ORDER BY epoch_us(time_stamp) RANGE 59999999 PRECEDING
    ) AS burst
    FROM ({VISITS})
)
GROUP BY ip
HAVING peak_events >= 20
"""
