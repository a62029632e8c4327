"""DuckDB reference SQL that computes the expected results of the non-JSON catalog queries."""

from shopmill.functions.sql import WHITE_SPACE, as_integer, ascii_lower, trimmed
from shopmill.plans.discovery.sql import REFERENCED_PRODUCTS

CATALOG_COVERAGE = f"""
SELECT id AS product_id, event_count, count(p.product_id) AS catalog_rows,
    CASE WHEN any_value(number) IS NULL THEN 'bad_id'
        WHEN catalog_rows = 0 THEN 'missing'
        WHEN bool_and(coalesce({trimmed("name")}, '') IN ('', '-')) THEN 'nameless'
        ELSE 'covered' END AS coverage,
    id IN (SELECT product_id FROM crawl_product_ids) AS on_crawl_list
FROM (
    SELECT named_product AS id, {as_integer("named_product")} AS number,
        count(DISTINCT _id) AS event_count
    FROM ({REFERENCED_PRODUCTS})
    WHERE named_product IS NOT NULL
    GROUP BY named_product
)
LEFT JOIN raw_products p ON p.product_id = number
GROUP BY id, event_count
"""

NEAR_DUPLICATE_PRODUCTS = f"""
WITH names AS (
    SELECT product_id, min({trimmed("name")}) AS least_name
    FROM raw_products
    WHERE product_id IS NOT NULL AND {trimmed("name")} NOT IN ('', '-')
    GROUP BY product_id
),
words AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (
        SELECT DISTINCT product_id,
            unnest(regexp_split_to_array({ascii_lower("least_name")}, '[{WHITE_SPACE}]+')) AS word
        FROM names
    )
)
SELECT a.product_id AS product_key, b.product_id AS other_key,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING similarity >= 0.75
"""
