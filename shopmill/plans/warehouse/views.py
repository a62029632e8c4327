"""SQL definitions of the staging models, needed because the catalog stores views as SQL.

The views return the same rows as the functions in `dimensions` and `fact.build_staged_sales`. Only
the joins and aggregations are handwritten; the SQL for parsing and cleaning values is generated
from the column expressions that those functions use.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shopmill.event_types import PAID_ORDER
from shopmill.functions.dates import date_key
from shopmill.functions.keys import integer_key, surrogate_key
from shopmill.functions.numbers import as_local_number, as_number
from shopmill.functions.text import UNKNOWN, clean_text, or_empty, trimmed
from shopmill.operators.columns import to_sql_select_list
from shopmill.plans.warehouse import dimensions
from shopmill.plans.warehouse.fact import LINE_GROUP_KEYS
from shopmill.plans.warehouse.rates import RATE_COLUMN
from shopmill.plans.warehouse.rules import Rules
from shopmill.sources.schemas import RAW_SCHEMAS
from shopmill.sources.tables import create_empty_table

_ITEM_SCHEMA = (
    f"{RAW_SCHEMAS['shop_events']}, price string, symbol string, product_key long"
)


@dataclass(frozen=True)
class StagingViews:
    """SQL builder for the staging models. `source` maps a raw table name to its SQL identifier."""

    spark: SparkSession
    source: Callable[[str], str]
    rules: Rules

    def stg_date(self) -> str:
        """Return the query for distinct event dates."""
        return f"""
            SELECT {self._columns("day date", *dimensions.get_date_columns())}
            FROM (SELECT DISTINCT to_date(time_stamp) AS day FROM {self.source("shop_events")})
            WHERE day IS NOT NULL
        """

    def stg_ip_location(self) -> str:
        """Return the query for distinct valid locations."""
        columns = "location_key, city, region, country_short, country_name"
        return f"SELECT DISTINCT {columns} FROM ({self._valid_places()})"

    def stg_products(self) -> str:
        """Return the query for the cleaned product catalog."""
        columns = self._columns(
            RAW_SCHEMAS["raw_products"], *dimensions.get_product_columns()
        )
        return f"SELECT DISTINCT {columns} FROM {self.source('raw_products')}"

    def stg_user(self) -> str:
        """Return the query for users with exactly one email address."""
        columns = self._columns(
            RAW_SCHEMAS["shop_events"], **dimensions.get_user_columns()
        )
        return f"""
            WITH spellings AS (
                SELECT DISTINCT user_id_db, email_address FROM {self.source("shop_events")}
                WHERE user_id_db IS NOT NULL OR email_address IS NOT NULL
            )
            SELECT user_key, min(email_address) AS email_address
            FROM (SELECT DISTINCT {columns} FROM spellings)
            GROUP BY user_key HAVING count(*) = 1
        """

    def stg_fact_sales_order(self) -> str:
        """Return the query for sales lines, each repeated once per matching exchange rate row."""
        rules = self.rules
        parse_price = as_local_number if rules.localized_prices else as_number
        item_columns = self._columns(
            _ITEM_SCHEMA,
            order_id=or_empty(trimmed("order_id")),
            user_key=integer_key("user_id_db"),
            date_key=date_key("time_stamp"),
            currency=clean_text("symbol"),
            price=F.coalesce(parse_price("price"), F.lit(0.0)),
        )
        hash_key = surrogate_key(
            "ip", "order_id", "product_key", separator=rules.key_separator
        )
        ip_fanout = "coalesce(place_rows, 1)"
        price_usd = "price_sum / item_count * coalesce(rate, 1D)"
        weighted_total = f"value_sum * {ip_fanout} * coalesce(rate, 1D)"
        total_usd = (
            weighted_total
            if rules.weighted_total
            else f"{price_usd} * (quantity * {ip_fanout})"
        )
        # The joins use null-safe equality against non-null keys; see `lookup_join` for the reason.
        return f"""
            WITH items AS (
                SELECT ip, local_time, product_key, amount, {item_columns}
                FROM {self.source("shop_events")}
                    LATERAL VIEW inline(cart_products) item AS product_key, amount, price, symbol
                WHERE collection = '{PAID_ORDER}' AND product_key IS NOT NULL
            ), cart_lines AS (
                SELECT {", ".join(LINE_GROUP_KEYS)}, sum(amount) AS quantity, sum(price) AS price_sum,
                    sum(amount * price) AS value_sum, count(*) AS item_count
                FROM items GROUP BY ALL
            ), places AS (
                SELECT ip AS place_ip, location_key,
                    count(*) AS place_rows, min(country_short) AS country_short
                FROM ({self._valid_places()}) WHERE ip IS NOT NULL GROUP BY ALL
            ), located AS (
                SELECT * FROM cart_lines
                {"LEFT" if rules.keep_unlocated else "INNER"} JOIN places ON ip <=> place_ip
            ), rates AS (
                SELECT * FROM {self.source("exchange_rates")} WHERE currency_symbol IS NOT NULL
            ), priced AS ({_PREFERRED_RATE_SQL if rules.one_rate_per_symbol else _ALL_RATES_SQL})
            SELECT {self._columns(_ITEM_SCHEMA, sales_hash_key=hash_key)},
                product_key, user_key, location_key, date_key,
                {self._columns(_ITEM_SCHEMA, order_key=integer_key("order_id"))},
                local_time, ip AS ip_address,
                quantity * {ip_fanout} AS product_quantity,
                {price_usd} AS product_price_usd,
                coalesce(listed_symbol, '{UNKNOWN}') AS product_currency,
                {total_usd} AS line_total_usd
            FROM priced
        """

    def _valid_places(self) -> str:
        columns = dimensions.get_location_columns(self.rules) | {
            "is_valid": dimensions.is_valid_location()
        }
        return f"""
            SELECT * FROM (
                SELECT ip, {self._columns(RAW_SCHEMAS["ip_locations"], **columns)}
                FROM {self.source("ip_locations")}
            ) WHERE is_valid
        """

    def _columns(self, schema: str, *columns: Column, **named_columns: Column) -> str:
        select_columns = [
            *columns,
            *(column.alias(name) for name, column in named_columns.items()),
        ]
        return to_sql_select_list(
            create_empty_table(self.spark, schema), *select_columns
        )


_ALL_RATES_SQL = f"""
    SELECT located.*, currency_symbol AS listed_symbol, {RATE_COLUMN} AS rate
    FROM located LEFT JOIN rates ON currency <=> currency_symbol
"""

_PREFERRED_RATE_SQL = f"""
    SELECT located.*, listed_symbol, coalesce(home_rate, other_rate) AS rate
    FROM located
    LEFT JOIN (
        SELECT currency_symbol, country_code, min({RATE_COLUMN}) AS home_rate
        FROM rates WHERE country_code IS NOT NULL GROUP BY ALL
    ) ON currency <=> currency_symbol AND country_short <=> country_code
    LEFT JOIN (
        SELECT currency_symbol AS listed_symbol,
            min_by({RATE_COLUMN}, struct(country_code IS NULL, country_code, {RATE_COLUMN})) AS other_rate
        FROM rates WHERE {RATE_COLUMN} IS NOT NULL GROUP BY ALL
    ) ON currency <=> listed_symbol
"""
