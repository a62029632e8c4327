"""Build the full warehouse from the four raw tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmill.plans.warehouse import fact, marts
from shopmill.plans.warehouse.publishing import (
    LAYERS,
    MODELS_BY_LAYER,
    Warehouse,
    stored_as,
)
from shopmill.plans.warehouse.quality import resolve_product_visits
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules
from shopmill.plans.warehouse.views import StagingViews
from shopmill.session import run_concurrently
from shopmill.sources.files import write_table
from shopmill.sources.filesystem import discover_partition_columns
from shopmill.sources.schemas import RAW_SCHEMAS
from shopmill.sources.tables import read_collection

# Staging views that a build materialises unchanged, mapped to their target tables.
STAGING_VIEW_TO_TABLE = {
    "stg_date": "dim_date",
    "stg_ip_location": "dim_ip_location",
    "stg_products": "dim_products",
    "stg_user": "dim_user",
}


@dataclass(frozen=True)
class RawTables:
    """The warehouse's source tables. `locations` holds the paths of those stored as Parquet."""

    shop_events: DataFrame
    ip_locations: DataFrame
    exchange_rates: DataFrame
    raw_products: DataFrame
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse: Warehouse | None = None,
        **elsewhere: str,
    ) -> "RawTables":
        """Read the raw tables from `data_dir`, with per-table path overrides in `elsewhere`.

        Exchange rates already loaded into the warehouse take precedence.
        """
        names = ("shop_events", "ip_locations", "exchange_rates", "raw_products")
        locations = {name: f"{data_dir}/{name}.parquet" for name in names} | elsewhere
        if warehouse and warehouse.has("exchange_rates"):
            locations["exchange_rates"] = warehouse.folder_of("exchange_rates")
        tables = (
            read_collection(spark, locations[name], RAW_SCHEMAS[name]) for name in names
        )
        return cls(*tables, locations)


def publish_staging(
    raw: RawTables,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    models: Sequence[str] = MODELS_BY_LAYER["staging"],
) -> dict[str, DataFrame]:
    """Publish lazily evaluated staging views over the registered raw tables.

    A raw table is first written to the warehouse unless all its columns are in Parquet data files.
    """

    @cache
    def register_source(table: str) -> str:
        df = getattr(raw, table)
        location = raw.locations.get(table)
        schema_columns = set(StructType.fromDDL(RAW_SCHEMAS[table]).names)
        if not location or schema_columns.intersection(
            discover_partition_columns(warehouse.spark, location)
        ):
            location = warehouse.folder_of(f"src_{table}")
            write_table(df, location)
        return warehouse.register(f"src_{table}", RAW_SCHEMAS[table], location)

    views = StagingViews(warehouse.spark, register_source, rules)
    return {
        model: warehouse.publish_view(model, getattr(views, model)())
        for model in models
    }


def build_warehouse(
    raw: RawTables, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Publish staging, then the star schema, then the marts; return every published model.

    Each table is fully overwritten, so an interrupted build is safe to rerun. The marts read the
    core tables written by this run.
    """
    staging = publish_staging(raw, warehouse, rules)
    sales = fact.fact_sales_order(
        raw.shop_events, raw.ip_locations, raw.exchange_rates, rules
    )
    dimensions = {table: staging[view] for view, table in STAGING_VIEW_TO_TABLE.items()}
    core = _publish_tables(warehouse, fact_sales_order=sales, **dimensions)
    sales = core["fact_sales_order"]
    products = core["dim_products"]
    reports = _publish_tables(
        warehouse,
        check_join=resolve_product_visits(
            raw.shop_events, raw.ip_locations, products, rules
        ),
        total_revenue=marts.total_revenue(sales),
        daily_avg_quantity=marts.daily_avg_quantity(sales, rules),
        daily_avg_orders=marts.daily_avg_orders(sales, rules),
        sales_by_gender=marts.sales_by_gender(sales, products),
        sales_by_location=marts.sales_by_location(sales, core["dim_ip_location"]),
        product_top_ten=marts.product_top_ten(sales, products),
    )
    return staging | core | reports


def count_model_rows(models: dict[str, DataFrame]) -> DataFrame:
    """Return one row per model with its layer, materialisation and row count."""
    counts = (
        df.agg(
            F.lit(model).alias("model"),
            F.lit(LAYERS[model]).alias("layer"),
            F.lit(stored_as(model)).alias("stored_as"),
            F.count("*").alias("row_count"),
        )
        for model, df in models.items()
    )
    return reduce(DataFrame.union, counts)


def _publish_tables(warehouse: Warehouse, **models: DataFrame) -> dict[str, DataFrame]:
    write_tasks = (
        partial(warehouse.publish, model, df) for model, df in models.items()
    )
    return dict(zip(models, run_concurrently(warehouse.spark, write_tasks)))
