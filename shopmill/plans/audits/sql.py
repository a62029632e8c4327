"""DuckDB reference queries that produce the expected audit results."""

from shopmill.functions.sql import (
    as_integer,
    as_local_number,
    as_number,
    date_key,
    trimmed,
)
from shopmill.plans.warehouse import sql as warehouse

PRICE_PARSING_COMPARISON = f"""
SELECT price AS price_text, count(*) AS item_count, {as_number("price")} AS strict_price,
    {as_local_number("price")} AS local_price
FROM ({warehouse.CART_ITEMS})
WHERE price IS NOT NULL
GROUP BY price
"""

CART_ITEM_FINDINGS = f"""
SELECT currency,
    CASE WHEN product_key IS NULL THEN 'no_product'
        WHEN places = 0 THEN 'unlocated'
        WHEN places > 1 THEN 'several_places'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN {as_number("price")} IS NULL THEN 'unreadable_price'
        WHEN rates = 0 THEN 'no_rate'
        WHEN rates > 1 THEN 'several_rates'
        ELSE 'clean' END AS finding,
    count(*) AS item_count, count(DISTINCT _id) AS event_count,
    coalesce(sum(amount), 0)::BIGINT AS quantity
FROM (
    SELECT *, (SELECT count(*) FROM ({warehouse.VALID_IP_ROWS}) p WHERE p.ip = i.ip) AS places,
        (
            SELECT count(DISTINCT exchange_rate_to_usd) FROM exchange_rates
            WHERE currency_symbol = currency
        ) AS rates
    FROM ({warehouse.CART_ITEMS}) i
)
GROUP BY ALL
"""

DUPLICATE_CHECKOUTS = f"""
SELECT ip, {trimmed("e.order_id")} AS order_id, count(*) AS row_count,
    count(DISTINCT _id) AS event_count, count(DISTINCT local_time) AS local_times,
    min(_id) AS first_event_id, min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM shop_events e
WHERE collection = 'checkout_success' AND ip IS NOT NULL AND {trimmed("e.order_id")} != ''
GROUP BY 1, 2
HAVING row_count > 1
"""

_DIMENSIONS = (
    ("dim_date", "date_key", warehouse.DIM_DATE),
    ("dim_ip_location", "location_key", warehouse.DIM_IP_LOCATION),
    ("dim_products", "product_key", warehouse.DIM_PRODUCTS),
    ("dim_user", "user_key", warehouse.DIM_USER),
)

ORPHAN_KEYS = " UNION ALL ".join(f"""
    SELECT '{name}' AS dimension, count(*) AS fact_rows, count(*) - count({key}) AS null_rows,
        count({key}) FILTER (found IS NULL) AS orphan_rows,
        count(*) FILTER (found = 1) AS matched_rows, count(*) FILTER (found > 1) AS multiplied_rows,
        count(DISTINCT {key}) FILTER (found IS NULL) AS orphan_keys
    FROM ({warehouse.FACT_SALES_ORDER})
    LEFT JOIN (SELECT {key}, count(*) AS found FROM ({dimension_sql}) GROUP BY {key}) USING ({key})
    """ for name, key, dimension_sql in _DIMENSIONS)

CONFLICTING_USERS = f"""
SELECT user_key, email_address, count(*) OVER (PARTITION BY user_key) AS address_count,
    count(DISTINCT _id) AS event_count
FROM ({warehouse.IDENTIFIED_EVENTS})
GROUP BY user_key, email_address
QUALIFY address_count > 1
"""

REVENUE_BY_CORRECTION = f"""
WITH places AS (
    SELECT ip, location_key, min(country_short) OVER (PARTITION BY ip, location_key) AS country
    FROM ({warehouse.VALID_IP_ROWS})
),
variants AS (
    SELECT unnest([
        'none', 'one_rate_per_symbol', 'keep_unlocated', 'weighted_total', 'localized_prices', 'all'
    ]) AS correction
),
items AS (
    SELECT *, coalesce(
        if(correction IN ('localized_prices', 'all'), {as_local_number("price")},
            {as_number("price")}),
        0
    ) AS unit_price
    FROM (
        SELECT *, unnest((SELECT list(correction) FROM variants)) AS correction
        FROM ({warehouse.CART_ITEMS})
        WHERE product_key IS NOT NULL
    )
),
lines AS (
    SELECT *, row_number() OVER () AS line
    FROM (
        SELECT correction, ip, coalesce({trimmed("order_id")}, '') AS order_text,
            coalesce({as_integer("user_id_db")}, -1) AS user_key,
            {date_key("time_stamp")} AS date_key, local_time, product_key, currency, location_key,
            country, sum(amount) AS units, avg(unit_price) AS mean_price,
            sum(amount * unit_price) AS weighted
        FROM items LEFT JOIN places USING (ip)
        WHERE location_key IS NOT NULL OR correction IN ('keep_unlocated', 'all')
        GROUP BY ALL
    )
),
priced AS (
    SELECT *, coalesce(exchange_rate_to_usd, 1) AS rate
    FROM (SELECT *, correction IN ('one_rate_per_symbol', 'all') AS one_rate FROM lines)
    LEFT JOIN exchange_rates
        ON currency = currency_symbol AND (exchange_rate_to_usd IS NOT NULL OR NOT one_rate)
    QUALIFY NOT one_rate OR 1 = row_number() OVER (
        PARTITION BY line
        ORDER BY coalesce(country_code = country, false) DESC, country_code, exchange_rate_to_usd
    )
),
facts AS (
    SELECT DISTINCT correction, ip, order_text, user_key, date_key, local_time, product_key,
        location_key, units, currency_symbol, mean_price * rate,
        if(correction IN ('weighted_total', 'all'), weighted, mean_price * units) * rate AS total
    FROM priced
)
SELECT correction, count(product_key) AS sales_lines, coalesce(sum(units), 0)::BIGINT AS quantity,
    coalesce(sum(total), 0) AS revenue_usd
FROM variants LEFT JOIN facts USING (correction)
GROUP BY correction
"""
