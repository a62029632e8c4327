"""DuckDB reference SQL for the expected results of the customer queries."""

from shopmill.functions.sql import as_integer, ascii_lower, trimmed
from shopmill.plans.warehouse.sql import FACT_SALES_ORDER

_ACCOUNT_EVENTS = f"""
SELECT DISTINCT _id, time_stamp, collection, {as_integer("user_id_db")} AS user_key,
    nullif({trimmed("email_address")}, '') AS address
FROM shop_events
WHERE user_key IS NOT NULL
"""

EMAIL_HISTORY = f"""
WITH flagged AS (
    SELECT *, address IS DISTINCT FROM lag(address) OVER (
        PARTITION BY user_key ORDER BY time_stamp, _id
    ) AS changed
    FROM ({_ACCOUNT_EVENTS})
    WHERE time_stamp IS NOT NULL AND address IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY user_key ORDER BY time_stamp, _id
    ) AS version
    FROM flagged
)
SELECT user_key, version, address AS email_address, min(time_stamp) AS valid_from,
    lead(min(time_stamp)) OVER (PARTITION BY user_key ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS event_count
FROM numbered
GROUP BY user_key, version, address
"""

COHORT_RETENTION = f"""
WITH weekly AS (
    SELECT *, date_trunc('week', time_stamp)::DATE AS week,
        date_trunc('week', min(time_stamp) OVER (PARTITION BY user_key))::DATE AS cohort_week
    FROM ({_ACCOUNT_EVENTS})
    WHERE time_stamp IS NOT NULL
)
SELECT cohort_week, (week - cohort_week) // 7 AS week_offset, cohort_size,
    count(DISTINCT user_key) AS active_users,
    count(DISTINCT user_key) FILTER (collection = 'checkout_success') AS buying_users,
    count(DISTINCT user_key) / cohort_size AS retention
FROM weekly
JOIN (
    SELECT cohort_week, count(DISTINCT user_key) AS cohort_size FROM weekly GROUP BY cohort_week
) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT user_key, {ascii_lower("address")} AS address FROM ({_ACCOUNT_EVENTS})
),
reach(user_key, other) AS (
    SELECT user_key, user_key FROM seen
    UNION
    SELECT reach.user_key, b.user_key
    FROM reach JOIN seen a ON a.user_key = reach.other JOIN seen b ON b.address = a.address
),
members AS (SELECT user_key, min(other) AS group_key FROM reach GROUP BY user_key)
SELECT *
FROM members
JOIN (
    SELECT group_key, count(DISTINCT user_key) AS group_users,
        count(DISTINCT address) AS group_addresses
    FROM members JOIN seen USING (user_key)
    GROUP BY group_key
) USING (group_key)
"""

BUYER_SCORES = f"""
WITH buyers AS (
    SELECT user_key, max(max(day)) OVER () - max(day) AS recency_days,
        count(DISTINCT order_key) AS order_count, coalesce(sum(line_total_usd), 0) AS revenue_usd
    FROM (SELECT *, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM ({FACT_SALES_ORDER}))
    WHERE day IS NOT NULL AND user_key != -1
    GROUP BY user_key
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY round(revenue_usd::DECIMAL(30, 7), 2)) - 1) // count(*) OVER ()
        AS spending_score
FROM buyers
"""
