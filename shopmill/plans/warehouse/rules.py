"""Optional corrections to the warehouse's business logic."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Opt-in corrections, all disabled by default so that results match existing reports.

    one_rate_per_symbol: convert at a single rate, preferring the buyer's country, instead of
        emitting one row per distinct rate for the sale's currency symbol.
    keep_unlocated: keep sales whose IP address has no valid location, with a null `location_key`.
    weighted_total: compute line totals as sum(amount * price) instead of quantity * mean price.
    localized_prices: parse prices such as `1.234,50` instead of treating them as zero.
    calendar_days: group the daily marts by `date_key` instead of by day of the month.
    key_separator: delimiter between the parts of a hashed key, so that ("ab", "c") and
        ("a", "bc") do not collide.
    """

    one_rate_per_symbol: bool = False
    keep_unlocated: bool = False
    weighted_total: bool = False
    localized_prices: bool = False
    calendar_days: bool = False
    key_separator: str = ""


DEFAULT_RULES = Rules()
