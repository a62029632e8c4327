"""The sales fact table: checkout lines enriched with location and converted to USD.

It is built in two stages. `cart_lines` pre-aggregates events into additive measures, so full
builds, incremental merges and streaming can all reuse it. `sales_lines` then joins locations and
exchange rates to the much smaller result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.event_types import PAID_ORDER
from shopmill.functions.dates import date_key
from shopmill.functions.keys import integer_key, surrogate_key
from shopmill.functions.numbers import as_local_number, as_number
from shopmill.functions.text import clean_text, or_empty, or_unknown, trimmed
from shopmill.operators.joins import lookup_join
from shopmill.plans.warehouse.dimensions import get_valid_locations
from shopmill.plans.warehouse.rates import join_all_rates, join_preferred_rate
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules

# Cart items with the same keys are aggregated into one line, even across duplicate checkout events.
LINE_GROUP_KEYS = (
    "ip",
    "order_id",
    "user_key",
    "date_key",
    "local_time",
    "product_key",
    "currency",
)
LINE_SUM_COLUMNS = ("quantity", "price_sum", "value_sum", "item_count")

FACT_COLUMNS = {
    "sales_hash_key": "long",
    "product_key": "long",
    "user_key": "long",
    "location_key": "long",
    "date_key": "long",
    "order_key": "long",
    "local_time": "string",
    "ip_address": "string",
    "product_quantity": "long",
    "product_price_usd": "double",
    "product_currency": "string",
    "line_total_usd": "double",
}
FACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FACT_COLUMNS.items()
)


def filter_paid_orders(events: DataFrame) -> DataFrame:
    """Keep only paid order events."""
    return events.filter(F.col("collection") == PAID_ORDER)


def checkouts(events: DataFrame) -> DataFrame:
    """Return paid orders with a non-null cart."""
    return filter_paid_orders(events).filter(F.isnotnull("cart_products"))


def cart_items(orders: DataFrame) -> DataFrame:
    """Explode carts into `product_key, amount, price, currency` rows, keeping null items."""
    items = orders.withColumn("item", F.explode("cart_products"))
    fields = {
        "product_key": F.col("item.product_id"),
        "amount": F.col("item.amount"),
        "price": F.col("item.price"),
        "currency": clean_text("item.currency"),
    }
    return items.withColumns(fields).drop("cart_products", "item")


def extract_product_items(orders: DataFrame) -> DataFrame:
    """Return cart items with a non-null `product_key`."""
    return cart_items(orders).filter(F.isnotnull("product_key"))


def cart_lines(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum sold items into `LINE_SUM_COLUMNS` by `LINE_GROUP_KEYS`. Unparsable prices count as 0."""
    orders = checkouts(events).select(
        "ip",
        or_empty(trimmed("order_id")).alias("order_id"),
        integer_key("user_id_db").alias("user_key"),
        date_key("time_stamp").alias("date_key"),
        "local_time",
        "cart_products",
    )
    parse_price = as_local_number if rules.localized_prices else as_number
    items = extract_product_items(orders).withColumn(
        "price", F.coalesce(parse_price("price"), F.lit(0.0))
    )
    return items.groupBy(*LINE_GROUP_KEYS).agg(
        F.sum("amount").alias("quantity"),
        F.sum("price").alias("price_sum"),
        F.sum(F.col("amount") * F.col("price")).alias("value_sum"),
        F.count("*").alias("item_count"),
    )


def join_locations(
    lines: DataFrame, ip_locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join locations on `ip`, producing one row per line and matching location.

    A sale counts once per matching row of the IP table. Duplicate rows are pre-aggregated into the
    `place_rows` count so that they do not fan out the join.
    """
    locations = get_valid_locations(ip_locations, rules).groupBy("ip", "location_key")
    locations = locations.agg(
        F.count("*").alias("place_rows"), F.min("country_short").alias("country_short")
    )
    return lookup_join(
        lines, locations, ["ip"], "left" if rules.keep_unlocated else "inner"
    )


def sales_lines(
    lines: DataFrame,
    ip_locations: DataFrame,
    rates: DataFrame,
    rules: Rules = DEFAULT_RULES,
    rate_repeats: bool = False,
) -> DataFrame:
    """Join locations to cart lines, convert amounts to USD and add the fact table columns."""
    with_locations = join_locations(lines, ip_locations, rules)
    if rules.one_rate_per_symbol:
        with_rates = join_preferred_rate(with_locations, rates)
    else:
        with_rates = join_all_rates(with_locations, rates, rate_repeats)
    ip_row_count = F.coalesce("place_rows", F.lit(1))
    quantity = F.col("quantity") * ip_row_count
    rate = F.col("rate")
    price = F.col("price_sum") / F.col("item_count") * rate
    total = (
        F.col("value_sum") * ip_row_count * rate
        if rules.weighted_total
        else price * quantity
    )
    hash_key = surrogate_key(
        "ip", "order_id", "product_key", separator=rules.key_separator
    )
    return with_rates.withColumns(
        {
            "sales_hash_key": hash_key,
            "order_key": integer_key("order_id"),
            "ip_address": F.col("ip"),
            "product_quantity": quantity,
            "product_price_usd": price,
            "product_currency": or_unknown("listed_symbol"),
            "line_total_usd": total,
        }
    )


def fact_rows(lines: DataFrame) -> DataFrame:
    """Select distinct fact rows. Lines in different unlisted currencies can become duplicates."""
    return lines.select(*FACT_COLUMNS).distinct()


def build_staged_sales(
    events: DataFrame,
    ip_locations: DataFrame,
    rates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build sales lines, repeated for each exchange rate row matching their currency symbol."""
    lines = sales_lines(
        cart_lines(events, rules), ip_locations, rates, rules, rate_repeats=True
    )
    return lines.select(*FACT_COLUMNS)


def fact_sales_order(
    events: DataFrame,
    ip_locations: DataFrame,
    rates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the distinct rows of `build_staged_sales` without generating its duplicates first."""
    return fact_rows(sales_lines(cart_lines(events, rules), ip_locations, rates, rules))
