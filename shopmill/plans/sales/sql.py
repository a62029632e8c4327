"""DuckDB SQL queries that compute the expected results of the sales reports."""

from shopmill.functions.sql import as_local_number, clean_text
from shopmill.plans.warehouse.sql import (
    CART_ITEMS,
    DIM_IP_LOCATION,
    DIM_PRODUCTS,
    FACT_SALES_ORDER,
    VALID_IP_ROWS,
)

_QUANTITY_AND_REVENUE = """
    coalesce(sum(product_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(line_total_usd), 0) AS revenue_usd
"""

SALES_CALENDAR = f"""
WITH sales AS (
    SELECT *, strptime(date_key::VARCHAR, '%Y%m%d') AS day FROM ({FACT_SALES_ORDER})
),
days AS (
    SELECT day::DATE AS sales_date, count(DISTINCT order_key) AS order_count,
        {_QUANTITY_AND_REVENUE}
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM sales)
    LEFT JOIN sales USING (day)
    GROUP BY day
)
SELECT *, avg(revenue_usd) OVER (ORDER BY sales_date ROWS 6 PRECEDING) AS revenue_mean_7d,
    sum(revenue_usd) OVER (ORDER BY sales_date) AS revenue_to_date
FROM days
"""

LOCATION_ROLLUP = f"""
SELECT CASE grouping(country_name, region, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'total'
    END AS place_level,
    country_name, region, city, count(*) AS sales_lines, count(DISTINCT order_key) AS order_count,
    count(DISTINCT ip_address) AS buyers, coalesce(sum(line_total_usd), 0) AS revenue_usd
FROM ({FACT_SALES_ORDER})
JOIN (
    SELECT DISTINCT ON (location_key) * FROM ({DIM_IP_LOCATION}) ORDER BY country_name, region, city
) USING (location_key)
GROUP BY ROLLUP (country_name, region, city)
"""

PRODUCT_CUBE = f"""
SELECT sales_month, category AS category_name, gender AS product_gender, count(*) AS sales_lines,
    count(DISTINCT product_key) AS products, {_QUANTITY_AND_REVENUE}
FROM (
    SELECT *, date_key // 100 AS sales_month, coalesce(category_name, 'Unknown') AS category,
        coalesce(product_gender, 'Unknown') AS gender
    FROM ({FACT_SALES_ORDER})
    LEFT JOIN (
        SELECT DISTINCT ON (product_key) * FROM ({DIM_PRODUCTS})
        ORDER BY category_name, product_gender
    ) USING (product_key)
    WHERE date_key IS NOT NULL
)
GROUP BY CUBE (sales_month, category, gender)
HAVING sales_lines > 0
"""

TOP_PRODUCTS_BY_COUNTRY = f"""
SELECT country_name,
    row_number() OVER (
        PARTITION BY country_name ORDER BY round(revenue_usd::DECIMAL(30, 7), 2) DESC, product_key
    ) AS sales_rank,
    product_key, coalesce(name, 'Unknown') AS product_name, quantity, revenue_usd
FROM (
    SELECT country_name, product_key, {_QUANTITY_AND_REVENUE}
    FROM ({FACT_SALES_ORDER})
    JOIN (
        SELECT location_key, min(country_name) AS country_name FROM ({DIM_IP_LOCATION}) GROUP BY ALL
    ) USING (location_key)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT product_key, min(product_name) AS name FROM ({DIM_PRODUCTS}) GROUP BY ALL
) USING (product_key)
QUALIFY sales_rank <= 10
"""

# Exact values used to validate the approximate quantiles.
ORDER_VALUES = f"""
SELECT date_key // 100 AS sales_month, product_currency, sum(line_total_usd) AS value
FROM ({FACT_SALES_ORDER})
WHERE date_key IS NOT NULL AND line_total_usd IS NOT NULL AND order_key != -1
GROUP BY sales_month, product_currency, order_key
"""

CORRECTED_SALES_LINES = f"""
SELECT event_id, product_key, currency, country_short, coalesce(exchange_rate_to_usd, 1) AS rate,
    quantity, rate * total AS line_total_usd
FROM (
    SELECT _id AS event_id, ip, item.product_id AS product_key,
        {clean_text("item.currency")} AS currency, sum(item.amount)::BIGINT AS quantity,
        sum(item.amount * {as_local_number("item.price")}) AS total
    FROM (
        SELECT _id, ip, unnest(cart_products) AS item
        FROM (SELECT DISTINCT ON (_id) * FROM shop_events WHERE collection = 'checkout_success')
    )
    WHERE item.product_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT ip, min(country_short) AS country_short FROM ({VALID_IP_ROWS}) GROUP BY ip
) USING (ip)
LEFT JOIN exchange_rates ON currency = currency_symbol AND exchange_rate_to_usd IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id, product_key, currency
    ORDER BY coalesce(country_code = country_short, false) DESC, country_code NULLS LAST,
        exchange_rate_to_usd
)
"""

_BASKETS = f"""
WITH items AS (
    SELECT DISTINCT _id, product_key AS item FROM ({CART_ITEMS}) WHERE product_key IS NOT NULL
)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
{_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM items)
SELECT a.item AS product_key,
    row_number() OVER (PARTITION BY a.item ORDER BY count(*) DESC, b.item) AS partner_rank,
    b.item AS partner_key, count(*) AS basket_count, count(*) / a.baskets AS confidence,
    count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT _id) FROM items)) AS lift
FROM counted a JOIN counted b ON a._id = b._id AND a.item != b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY partner_rank <= 5
"""

FREQUENT_PRODUCT_SETS = f"""
{_BASKETS},
twos AS (
    SELECT _id, [a.item, b.item] AS members FROM items a JOIN items b USING (_id)
    WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY members) >= 3
),
threes AS (
    SELECT _id, list_append(twos.members, item) AS longer FROM twos JOIN items USING (_id)
    WHERE members[-1] < item
    QUALIFY count(*) OVER (PARTITION BY longer) >= 3
),
fours AS (
    SELECT _id, list_append(longer, item) FROM threes JOIN items USING (_id) WHERE longer[-1] < item
)
SELECT array_to_string(members, ',') AS product_set, len(members) AS set_size,
    count(*) AS basket_count, count(*) / (SELECT count(DISTINCT _id) FROM items) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
HAVING count(*) >= 3
"""
