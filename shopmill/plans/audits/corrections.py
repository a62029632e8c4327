"""Measure the impact of each optional sales fact correction before it is enabled."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.plans.warehouse import fact
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules
from shopmill.sources.scratch import materialise

_CORRECTIONS = (
    "one_rate_per_symbol",
    "keep_unlocated",
    "weighted_total",
    "localized_prices",
)

RULE_VARIANTS = {
    "none": DEFAULT_RULES,
    **{name: Rules(**{name: True}) for name in _CORRECTIONS},
    "all": Rules(**dict.fromkeys(_CORRECTIONS, True)),
}


def revenue_by_correction(
    events_df: DataFrame, ip_locations_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Compute fact row count, quantity and revenue with no corrections, each one alone, and all."""
    # Only price parsing affects the cart lines, so two scans of the events cover every variant.
    cart_lines_by_parsing_mode = {
        localized: materialise(
            fact.cart_lines(events_df, Rules(localized_prices=localized))
        )
        for localized in (False, True)
    }

    def compute_totals(name: str, rules: Rules) -> DataFrame:
        sales_df = fact.sales_lines(
            cart_lines_by_parsing_mode[rules.localized_prices],
            ip_locations_df,
            rates_df,
            rules,
        )
        return fact.fact_rows(sales_df).agg(
            F.lit(name).alias("correction"),
            F.count("*").alias("sales_lines"),
            sum_or_zero("product_quantity").alias("quantity"),
            sum_or_zero("line_total_usd").alias("revenue_usd"),
        )

    return reduce(
        DataFrame.union, (compute_totals(*variant) for variant in RULE_VARIANTS.items())
    )
