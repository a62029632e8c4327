"""Declarative data quality checks for the published models."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import as_integer, sum_or_zero
from shopmill.operators.joins import lookup_join
from shopmill.operators.keyed import find_duplicate_keys
from shopmill.plans.warehouse.dimensions import get_valid_locations
from shopmill.plans.warehouse.publishing import Warehouse
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules
from shopmill.session import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelChecks:
    """Not-null checks on all columns except `nullable`, and a uniqueness check on `unique`."""

    unique: str | None = None
    nullable: Sequence[str] = ()


_DATE_ATTRIBUTES = (
    "date",
    "day_of_month",
    "day_of_week",
    "day_of_year",
    "month",
    "year",
)

DECLARED_CHECKS = {
    "stg_date": ModelChecks("date_key", _DATE_ATTRIBUTES),
    "stg_ip_location": ModelChecks("location_key"),
    "stg_products": ModelChecks("product_key"),
    "stg_user": ModelChecks("user_key"),
    "stg_fact_sales_order": ModelChecks("sales_hash_key", ["line_total_usd"]),
    "dim_date": ModelChecks("date_key", _DATE_ATTRIBUTES),
    "dim_ip_location": ModelChecks("location_key"),
    "dim_user": ModelChecks("user_key"),
    "fact_sales_order": ModelChecks("sales_hash_key", ["product_quantity"]),
    "total_revenue": ModelChecks(),
    "daily_avg_quantity": ModelChecks(nullable=["date"]),
    "daily_avg_orders": ModelChecks(),
    "sales_by_gender": ModelChecks(),
    "sales_by_location": ModelChecks(),
    "product_top_ten": ModelChecks(),
}

RESULT_COLUMNS = ("model", "column_name", "check_name", "failures")
FAILURE_COLUMNS = ("model", "column_name", "check_name", "failing_value", "occurrences")


@dataclass(frozen=True)
class QualityReport:
    """The `RESULT_COLUMNS` of every declared check, plus any extra per-model `totals`."""

    results: DataFrame
    passed: bool
    totals: dict[str, dict[str, float]]


def run_checks(
    model: str, rows: DataFrame, checks: ModelChecks, **totals: Column
) -> DataFrame:
    """Run all checks for a model in a single pass and return one row per check.

    `not_null` counts rows; `unique` counts the non-null values that occur more than once.
    `totals` are extra counts or sums computed in the same pass and added to every result row.
    """
    required_columns = [name for name in rows.columns if name not in checks.nullable]
    failures = {
        (name, "not_null"): F.count_if(F.isnull(name)) for name in required_columns
    }
    total_exprs = [total.alias(name) for name, total in totals.items()]
    if checks.unique:
        per_key_aggs = [
            count.alias(f"{name}_nulls") for (name, _), count in failures.items()
        ] + total_exprs
        rows = rows.groupBy(checks.unique).agg(
            F.count(checks.unique).alias("_uses"), *per_key_aggs
        )
        failures = {
            (name, "not_null"): sum_or_zero(f"{name}_nulls")
            for name in required_columns
        }
        failures[checks.unique, "unique"] = F.count_if(F.col("_uses") > 1)
        total_exprs = [sum_or_zero(name).alias(name) for name in totals]
    results = (F.struct(*map(F.lit, check), count) for check, count in failures.items())
    summary = rows.agg(F.array(*results).alias("results"), *total_exprs)
    return summary.select(F.lit(model), F.inline("results"), *totals).toDF(
        *RESULT_COLUMNS, *totals
    )


def check_warehouse(
    warehouse: Warehouse,
    copies: Mapping[str, str] | None = None,
    totals_of: Callable[[DataFrame], dict[str, Column]] = lambda rows: {},
) -> QualityReport:
    """Run every declared check on a built warehouse, continuing past failed checks.

    Duplicate `sales_hash_key` values are expected under the default rules: resent orders, currency
    symbols with multiple rates and IPs with multiple locations all add rows with the same key.

    `copies` maps a view to an up-to-date materialised table, which is read instead.
    `totals_of` returns the extra counts or sums to compute for a model alongside its checks.
    """

    def check_model(model: str) -> tuple[pa.Table, dict[str, float]]:
        rows = warehouse.read((copies or {}).get(model, model))
        total_exprs = totals_of(rows)
        table = run_checks(model, rows, DECLARED_CHECKS[model], **total_exprs).toArrow()
        return table.select(RESULT_COLUMNS), {
            name: table[name][0].as_py() for name in total_exprs
        }

    check_tasks = (partial(check_model, model) for model in DECLARED_CHECKS)
    tables, totals = zip(*run_concurrently(warehouse.spark, check_tasks))
    results = pa.concat_tables(tables, promote_options="default")
    failed_checks = [result for result in results.to_pylist() if result["failures"]]
    for result in failed_checks:
        log.warning(
            "%(model)s.%(column_name)s fails %(check_name)s %(failures)d times", result
        )
    return QualityReport(
        warehouse.spark.createDataFrame(results),
        passed=not failed_checks,
        totals=dict(zip(DECLARED_CHECKS, totals)),
    )


def failing_rows(model: str, rows: DataFrame, checks: ModelChecks) -> DataFrame:
    """Return each failing row once per failed check, with the `FAILURE_COLUMNS` prepended.

    `failing_value` and `occurrences` are populated only for the `unique` check.
    """

    def build_failure(
        column_name: str, check_name: str, value: Column, occurrences: Column
    ) -> Column:
        fields = F.lit(model), F.lit(column_name), F.lit(check_name), value, occurrences
        return F.struct(*map(Column.alias, fields, FAILURE_COLUMNS))

    columns = rows.columns
    null_long = F.lit(None).cast("long")
    required_columns = (name for name in columns if name not in checks.nullable)
    failures = [
        F.when(F.isnull(c), build_failure(c, "not_null", null_long, null_long))
        for c in required_columns
    ]
    if key := checks.unique:
        rows = lookup_join(rows, find_duplicate_keys(rows, [key], "_uses"), [key])
        key_count = F.col("_uses")
        failures.append(
            F.when(key_count > 1, build_failure(key, "unique", F.col(key), key_count))
        )
    return rows.select(F.inline(F.array_compact(F.array(*failures))), *columns)


def store_failing_rows(warehouse: Warehouse) -> DataFrame:
    """Overwrite a built warehouse's `failing_rows` table, which unions all models' columns."""
    model_failures = (
        failing_rows(model, warehouse.read(model), checks)
        for model, checks in DECLARED_CHECKS.items()
    )
    all_failures = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), model_failures
    )
    return warehouse.publish("failing_rows", all_failures)


def extract_product_visits(events: DataFrame) -> DataFrame:
    """Return the distinct `(product_key, ip)` pairs from events with an integer product ID."""
    visits = events.filter("product_id IS NOT NULL AND ip IS NOT NULL")
    return (
        visits.select(as_integer("product_id").alias("product_key"), "ip")
        .dropna()
        .distinct()
    )


def resolve_product_visits(
    events: DataFrame,
    ip_locations: DataFrame,
    products: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return visits that match both a product and a location, one row per matching location."""
    location_text = F.concat_ws(rules.key_separator, "country_name", "city", "region")
    locations = get_valid_locations(ip_locations, rules)
    locations = locations.select(
        "ip", location_text.alias("place_text"), "location_key"
    ).distinct()
    product_keys = products.select("product_key").distinct()
    visits = lookup_join(
        extract_product_visits(events), product_keys, ["product_key"], "left_semi"
    )
    return lookup_join(visits, locations, ["ip"], "inner")
