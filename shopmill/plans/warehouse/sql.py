"""DuckDB reference SQL defining the expected results of the warehouse queries and steps."""

from shopmill.functions.sql import (
    as_integer,
    as_number,
    clean_text,
    date_key,
    surrogate_key,
    trimmed,
)

_DATE_PARTS = """
    day(time_stamp) AS day_of_month, dayofweek(time_stamp) + 1 AS day_of_week,
    dayofyear(time_stamp) AS day_of_year, month(time_stamp) AS month, year(time_stamp) AS year
"""

DATED_EVENTS = "SELECT _id, time_stamp FROM shop_events WHERE time_stamp IS NOT NULL"

EVENT_DATE_KEYS = f"SELECT _id, {date_key('time_stamp')} AS date_key FROM shop_events"

EVENT_DATE_PARTS = f"SELECT _id, {_DATE_PARTS} FROM ({DATED_EVENTS})"

DIM_DATE = f"""
SELECT DISTINCT {date_key("time_stamp")} AS date_key, day(time_stamp) AS date, {_DATE_PARTS}
FROM ({DATED_EVENTS})
"""

DISTINCT_IP_ROWS = "SELECT DISTINCT * FROM ip_locations"

VALID_IP_ROWS = f"""
SELECT *, {surrogate_key("country_name || city || region")} AS location_key
FROM (
    SELECT ip, {trimmed("country_short")} AS country_short,
        {trimmed("country_long")} AS country_name, {trimmed("region")} AS region,
        {trimmed("city")} AS city
    FROM ip_locations
)
WHERE country_short NOT IN ('', '-') AND country_name NOT IN ('', '-')
    AND region NOT IN ('', '-') AND city NOT IN ('', '-')
"""

DIM_IP_LOCATION = f"""
SELECT DISTINCT location_key, city, region, country_short, country_name FROM ({VALID_IP_ROWS})
"""

RAW_CATALOG = "SELECT * FROM raw_products"

CLEANED_PRODUCT_NAMES = f"""
SELECT product_id, name, coalesce({trimmed("name")}, 'Unknown') AS product_name FROM raw_products
"""

CLEANED_PRODUCT_ATTRIBUTES = f"""
SELECT product_id, {clean_text("category_name")} AS category_name,
    {clean_text("collection")} AS collection, {clean_text("product_type")} AS product_type,
    {clean_text("gender")} AS gender
FROM raw_products
"""

DIM_PRODUCTS = f"""
SELECT DISTINCT coalesce(product_id, -1) AS product_key,
    coalesce({trimmed("name")}, 'Unknown') AS product_name,
    {clean_text("category_name")} AS category_name, {clean_text("collection")} AS collection_name,
    {clean_text("product_type")} AS product_type, {clean_text("gender")} AS product_gender
FROM raw_products
"""

GENDERED_PRODUCTS = f"""
SELECT * FROM ({DIM_PRODUCTS}) WHERE product_gender NOT IN ('Unknown', 'false')
"""

UNAMBIGUOUS_PRODUCTS = f"""
SELECT * FROM ({DIM_PRODUCTS}) QUALIFY count(*) OVER (PARTITION BY product_key) = 1
"""

IDENTIFIED_EVENTS = f"""
SELECT _id, coalesce({as_integer("user_id_db")}, -1) AS user_key,
    {clean_text("e.email_address")} AS email_address
FROM shop_events e
WHERE user_id_db IS NOT NULL OR e.email_address IS NOT NULL
"""

USERS_WITH_MULTIPLE_EMAILS = f"""
SELECT user_key, count(DISTINCT email_address) AS address_count
FROM ({IDENTIFIED_EVENTS})
GROUP BY user_key
HAVING address_count > 1
"""

DIM_USER = f"""
SELECT DISTINCT user_key, email_address
FROM ({IDENTIFIED_EVENTS}) ANTI JOIN ({USERS_WITH_MULTIPLE_EMAILS}) USING (user_key)
"""

_CHECKOUTS = """
SELECT * FROM shop_events WHERE collection = 'checkout_success' AND cart_products IS NOT NULL
"""

CHECKOUTS = f"""
SELECT _id, ip, order_id, time_stamp, len(cart_products) AS cart_items FROM ({_CHECKOUTS})
"""

ORDER_HEADERS = f"""
SELECT _id AS event_id, ip AS ip_address, time_stamp AS ordered_at, local_time FROM ({_CHECKOUTS})
"""

ORDER_KEYS = f"""
SELECT _id, user_id_db, order_id, coalesce({as_integer("user_id_db")}, -1) AS user_key,
    coalesce({as_integer("order_id")}, -1) AS order_key
FROM ({_CHECKOUTS})
"""

LOCATED_CHECKOUTS = f"""
SELECT _id, ip, location_key, place_rows, country_short
FROM ({_CHECKOUTS})
JOIN (
    SELECT ip, location_key, count(*) AS place_rows, min(country_short) AS country_short
    FROM ({VALID_IP_ROWS})
    GROUP BY ALL
) USING (ip)
"""

CART_ITEMS = f"""
SELECT _id, ip, order_id, user_id_db, time_stamp, local_time, item.product_id AS product_key,
    item.amount, item.price, {clean_text("item.currency")} AS currency
FROM (SELECT *, unnest(cart_products) AS item FROM ({_CHECKOUTS}))
"""

_PRODUCT_ITEMS = f"SELECT * FROM ({CART_ITEMS}) WHERE product_key IS NOT NULL"

SOLD_ITEMS = f"SELECT _id, product_key, amount, price, currency FROM ({_PRODUCT_ITEMS})"

SOLD_ITEM_PRICES = f"""
SELECT _id, product_key, price, coalesce({as_number("price")}, 0) AS counted_price
FROM ({_PRODUCT_ITEMS})
"""

SALES_KEY_PARTS = f"""
SELECT _id, ip, order_id, product_key::VARCHAR AS product_key FROM ({_PRODUCT_ITEMS})
"""

_SALES_HASH_KEY = surrogate_key(
    f"concat({trimmed('ip')}, {trimmed('order_id')}, product_key)"
)

SALES_HASH_KEYS = (
    f"SELECT *, {_SALES_HASH_KEY} AS sales_hash_key FROM ({SALES_KEY_PARTS})"
)

_KEYED_ITEMS = f"""
SELECT ip, coalesce({trimmed("order_id")}, '') AS order_id,
    coalesce({as_integer("user_id_db")}, -1) AS user_key, {date_key("time_stamp")} AS date_key,
    local_time, product_key, currency, amount, coalesce({as_number("price")}, 0) AS price
FROM ({_PRODUCT_ITEMS})
"""

_LINE_GROUP_KEYS = "ip, order_id, user_key, date_key, local_time, product_key, currency"

CART_LINES = f"""
SELECT {_LINE_GROUP_KEYS}, sum(amount)::BIGINT AS quantity, avg(price) AS mean_price,
    sum(amount) * avg(price) AS line_total
FROM ({_KEYED_ITEMS})
GROUP BY ALL
"""

LINES_WITH_RATES = f"""
SELECT l.*, currency_symbol AS listed_symbol, coalesce(exchange_rate_to_usd, 1) AS rate
FROM ({CART_LINES}) l LEFT JOIN exchange_rates ON currency = currency_symbol
"""

LINES_IN_USD = f"""
SELECT {_LINE_GROUP_KEYS}, coalesce(listed_symbol, 'Unknown') AS product_currency,
    line_total * rate AS line_total_usd
FROM ({LINES_WITH_RATES})
"""

STAGED_SALES = f"""
SELECT {_SALES_HASH_KEY} AS sales_hash_key, product_key, user_key, location_key, date_key,
    coalesce({as_integer("order_id")}, -1) AS order_key, local_time, ip AS ip_address,
    quantity AS product_quantity, price * coalesce(exchange_rate_to_usd, 1) AS product_price_usd,
    coalesce(currency_symbol, 'Unknown') AS product_currency,
    product_price_usd * quantity AS line_total_usd
FROM (
    SELECT {_LINE_GROUP_KEYS}, location_key, sum(amount)::BIGINT AS quantity, avg(price) AS price
    FROM ({_KEYED_ITEMS}) JOIN ({VALID_IP_ROWS}) USING (ip)
    GROUP BY ALL
)
LEFT JOIN exchange_rates ON currency = currency_symbol
"""

FACT_SALES_ORDER = f"SELECT DISTINCT * FROM ({STAGED_SALES})"

SALES_WITH_PRODUCTS = f"""
SELECT * FROM ({FACT_SALES_ORDER}) JOIN ({DIM_PRODUCTS}) USING (product_key)
"""

SALES_WITH_DATES = (
    f"SELECT * FROM ({FACT_SALES_ORDER}) JOIN ({DIM_DATE}) USING (date_key)"
)

SALES_WITH_LOCATIONS = f"""
SELECT * FROM ({FACT_SALES_ORDER}) LEFT JOIN ({DIM_IP_LOCATION}) USING (location_key)
"""

SALES_TOTALS = f"""
SELECT sum(product_quantity)::BIGINT AS quantity, sum(line_total_usd) AS revenue_usd
FROM ({FACT_SALES_ORDER})
"""

TOTAL_REVENUE = f"SELECT revenue_usd AS total_revenue FROM ({SALES_TOTALS})"

DAILY_QUANTITIES = f"""
SELECT date, sum(product_quantity)::BIGINT AS total_quantity_per_day
FROM ({SALES_WITH_DATES})
GROUP BY date
"""

MEAN_DAILY_QUANTITY = f"""
SELECT avg(total_quantity_per_day) AS average_total_quantity_per_day FROM ({DAILY_QUANTITIES})
"""

DAILY_AVG_QUANTITY = f"""
SELECT *, avg(total_quantity_per_day) OVER () AS average_total_quantity_per_day
FROM ({DAILY_QUANTITIES})
"""

DAILY_ORDERS = f"""
SELECT date, count(DISTINCT order_key) AS total_orders_per_day
FROM ({SALES_WITH_DATES})
GROUP BY date
"""

DAILY_ORDERS_WITH_MEAN = f"""
SELECT *, avg(total_orders_per_day) OVER () AS avg_total_orders_per_day FROM ({DAILY_ORDERS})
"""

DAILY_AVG_ORDERS = f"""
SELECT avg(total_orders_per_day) AS avg_total_orders_per_day FROM ({DAILY_ORDERS})
"""

SALES_BY_GENDER = f"""
SELECT product_key, product_gender
FROM ({SALES_WITH_PRODUCTS})
WHERE product_gender NOT IN ('Unknown', 'false')
"""

SALES_BY_LOCATION = (
    f"SELECT location_key, region, city, ip_address FROM ({SALES_WITH_LOCATIONS})"
)

TOP_LINE_PER_PRODUCT = f"""
SELECT DISTINCT ON (product_key) product_key, product_price_usd, line_total_usd
FROM ({FACT_SALES_ORDER})
ORDER BY line_total_usd DESC NULLS LAST, product_price_usd DESC
"""

TOP_TEN_LINES = f"""
SELECT * FROM ({TOP_LINE_PER_PRODUCT}) ORDER BY line_total_usd DESC NULLS LAST, product_key LIMIT 10
"""

PRODUCT_TOP_TEN = f"""
SELECT product_key, product_name, product_price_usd, product_gender, line_total_usd
FROM ({SALES_WITH_PRODUCTS})
WHERE product_name != 'Unknown' AND product_gender != 'false'
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_key
    ORDER BY line_total_usd DESC NULLS LAST, product_price_usd DESC, product_name, product_gender
)
ORDER BY line_total_usd DESC NULLS LAST, product_key
LIMIT 10
"""

PRODUCT_VISITS = f"""
SELECT DISTINCT {as_integer("product_id")} AS product_key, ip
FROM shop_events
WHERE product_key IS NOT NULL AND ip IS NOT NULL
"""

RESOLVED_VISITS = f"""
SELECT DISTINCT product_key, ip, country_name || city || region AS place_text, location_key
FROM ({PRODUCT_VISITS})
JOIN ({DIM_PRODUCTS}) USING (product_key)
JOIN ({VALID_IP_ROWS}) USING (ip)
"""

DAILY_METRICS_BEFORE_AND_AFTER_MERGE = f"""
WITH early_events AS (SELECT * FROM shop_events WHERE _id < '65c00000'),
stored AS (
    SELECT *, false AS merged
    FROM (WITH shop_events AS (SELECT * FROM early_events) {FACT_SALES_ORDER})
    UNION ALL
    SELECT *, true FROM ({FACT_SALES_ORDER})
)
SELECT date_key, count(*) FILTER (NOT merged) AS lines_before,
    count(*) FILTER (merged) AS lines_after,
    coalesce(sum(product_quantity) FILTER (merged), 0)::BIGINT AS quantity_after,
    coalesce(sum(line_total_usd) FILTER (NOT merged), 0) AS revenue_before,
    coalesce(sum(line_total_usd) FILTER (merged), 0) AS revenue_after
FROM stored
GROUP BY date_key
"""

_MODELS = {
    "stg_date": ("staging", DIM_DATE),
    "stg_ip_location": ("staging", DIM_IP_LOCATION),
    "stg_products": ("staging", DIM_PRODUCTS),
    "stg_user": ("staging", DIM_USER),
    "stg_fact_sales_order": ("staging", STAGED_SALES),
    "dim_date": ("core", DIM_DATE),
    "dim_ip_location": ("core", DIM_IP_LOCATION),
    "dim_products": ("core", DIM_PRODUCTS),
    "dim_user": ("core", DIM_USER),
    "fact_sales_order": ("core", FACT_SALES_ORDER),
    "total_revenue": ("mart", TOTAL_REVENUE),
    "daily_avg_quantity": ("mart", DAILY_AVG_QUANTITY),
    "daily_avg_orders": ("mart", DAILY_AVG_ORDERS),
    "sales_by_gender": ("mart", SALES_BY_GENDER),
    "sales_by_location": ("mart", SALES_BY_LOCATION),
    "product_top_ten": ("mart", PRODUCT_TOP_TEN),
    "check_join": ("check", RESOLVED_VISITS),
}


def _sizes(*models: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{model}' AS model, '{_MODELS[model][0]}' AS layer,
            if(layer = 'staging', 'view', 'table') AS stored_as, count(*) AS row_count
        FROM ({_MODELS[model][1]})
        """ for model in models)


def _build_not_null_check(model: str, columns: str = "*") -> str:
    return f"""
    SELECT '{model}' AS model, column_name, 'not_null' AS check_name, failures
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {columns} FROM ({_MODELS[model][1]})))
    UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    """


def _build_unique_check(model: str, key: str) -> str:
    return f"""
    SELECT '{model}' AS model, '{key}' AS column_name, 'unique' AS check_name, count(*) AS failures
    FROM (SELECT {key} FROM ({_MODELS[model][1]}) GROUP BY {key} HAVING count({key}) > 1)
    """


MODEL_ROW_COUNTS = _sizes(*_MODELS)

SALES_MODEL_ROW_COUNTS = _sizes("stg_fact_sales_order", "fact_sales_order")

FACT_NULL_CHECKS = _build_not_null_check("fact_sales_order")

FACT_KEY_CHECK = _build_unique_check("fact_sales_order", "sales_hash_key")

QUALITY_REPORT = " UNION ALL ".join(
    [
        _build_unique_check("stg_date", "date_key"),
        _build_not_null_check("stg_date", "date_key"),
        _build_unique_check("stg_ip_location", "location_key"),
        _build_not_null_check("stg_ip_location"),
        _build_unique_check("stg_products", "product_key"),
        _build_not_null_check("stg_products"),
        _build_unique_check("stg_user", "user_key"),
        _build_not_null_check("stg_user"),
        _build_unique_check("stg_fact_sales_order", "sales_hash_key"),
        _build_not_null_check("stg_fact_sales_order", "* EXCLUDE (line_total_usd)"),
        _build_unique_check("dim_date", "date_key"),
        _build_not_null_check("dim_date", "date_key"),
        _build_unique_check("dim_ip_location", "location_key"),
        _build_not_null_check("dim_ip_location"),
        _build_unique_check("dim_user", "user_key"),
        _build_not_null_check("dim_user"),
        FACT_KEY_CHECK,
        _build_not_null_check("fact_sales_order", "* EXCLUDE (product_quantity)"),
        _build_not_null_check("total_revenue"),
        _build_not_null_check("daily_avg_quantity", "* EXCLUDE (date)"),
        _build_not_null_check("daily_avg_orders"),
        _build_not_null_check("sales_by_gender"),
        _build_not_null_check("sales_by_location"),
        _build_not_null_check("product_top_ten"),
    ]
)
