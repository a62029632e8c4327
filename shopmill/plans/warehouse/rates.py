"""Load and join the exchange rate table, which is maintained manually with one row per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.numbers import as_number
from shopmill.functions.text import non_empty
from shopmill.operators.joins import lookup_join
from shopmill.plans.warehouse.publishing import Warehouse
from shopmill.sources.files import read_csv
from shopmill.sources.schemas import RAW_SCHEMAS

RATE_COLUMN = "exchange_rate_to_usd"


def read_rate_file(spark: SparkSession, path: str) -> DataFrame:
    """Read exchange rates from CSV. Empty fields become null; non-numeric rates raise an error."""
    df = read_csv(
        spark, path, RAW_SCHEMAS["exchange_rates"].replace("double", "string")
    )
    df = df.withColumns({name: non_empty(name) for name in df.columns})
    parse_error = F.raise_error(
        F.concat(F.lit("This exchange rate is not a number: "), RATE_COLUMN)
    )
    return df.withColumn(
        RATE_COLUMN,
        F.when(
            F.isnotnull(RATE_COLUMN), F.coalesce(as_number(RATE_COLUMN), parse_error)
        ),
    )


def load_exchange_rates(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the exchange rate table from a CSV file. An invalid file leaves it unchanged."""
    rates = read_rate_file(warehouse.spark, path)
    rates.write.format("noop").mode("overwrite").save()
    return warehouse.publish("exchange_rates", rates)


def join_all_rates(
    lines: DataFrame, rates: DataFrame, repeats: bool = False
) -> DataFrame:
    """Join each line to every distinct `rate` for its `currency`. `repeats` keeps duplicate rates.

    `listed_symbol` is null for a currency that is not in the rate table. A missing rate defaults to 1.
    """
    rate_lookup = rates.select(
        F.col("currency_symbol").alias("currency"),
        F.col("currency_symbol").alias("listed_symbol"),
        F.coalesce(RATE_COLUMN, F.lit(1.0)).alias("rate"),
    )
    joined = lookup_join(
        lines, rate_lookup if repeats else rate_lookup.distinct(), ["currency"]
    )
    return joined.withColumn("rate", F.coalesce("rate", F.lit(1.0)))


def join_preferred_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each line to a single `rate` for its `currency`, defaulting to 1 if there is none.

    Prefer the rate for the line's `country_short`, then fall back to the lowest country code. Ties
    are broken by the lowest rate. `listed_symbol` is null for a currency without a rate.
    """
    non_null_rates = rates.filter(F.isnotnull(RATE_COLUMN)).withColumnsRenamed(
        {"currency_symbol": "currency", "country_code": "country_short"}
    )
    country_rates = non_null_rates.groupBy("currency", "country_short").agg(
        F.min(RATE_COLUMN).alias("home_rate")
    )
    sort_key = F.struct(F.isnull("country_short"), "country_short", RATE_COLUMN)
    fallback_rates = non_null_rates.groupBy("currency").agg(
        F.min_by(RATE_COLUMN, sort_key).alias("rate")
    )
    joined = lookup_join(lines, country_rates, ["currency", "country_short"])
    joined = lookup_join(
        joined,
        fallback_rates.withColumn("listed_symbol", F.col("currency")),
        ["currency"],
    )
    return joined.withColumn("rate", F.coalesce("home_rate", "rate", F.lit(1.0))).drop(
        "home_rate"
    )
