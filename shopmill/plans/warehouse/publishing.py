"""Publish warehouse models as catalog tables and views."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shopmill.sources.filesystem import exists, qualify_path
from shopmill.sources.scratch import create_scratch_dir

MODELS_BY_LAYER = {
    "source": (
        "src_shop_events",
        "src_ip_locations",
        "src_exchange_rates",
        "src_raw_products",
    ),
    "seed": ("exchange_rates",),
    "staging": (
        "stg_date",
        "stg_ip_location",
        "stg_products",
        "stg_user",
        "stg_fact_sales_order",
    ),
    "core": (
        "dim_date",
        "dim_ip_location",
        "dim_products",
        "dim_user",
        "fact_sales_order",
    ),
    "mart": (
        "total_revenue",
        "daily_avg_quantity",
        "daily_avg_orders",
        "sales_by_gender",
        "sales_by_location",
        "product_top_ten",
    ),
    "check": ("check_join", "failing_rows"),
}
LAYERS = {model: layer for layer, models in MODELS_BY_LAYER.items() for model in models}


def stored_as(model: str) -> str:
    """Return `view` for staging models and `table` for all others."""
    return "view" if LAYERS[model] == "staging" else "table"


@dataclass(frozen=True)
class Warehouse:
    """Views and tables in the session catalog. Tables are stored at `<location>/<schema>/<model>`.

    `schemas` maps a model or a layer to a schema name, which is used exactly as given; all other
    models use `default_schema`.
    """

    spark: SparkSession
    location: str
    default_schema: str = "shop"
    schemas: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    @contextmanager
    def in_scratch(cls, spark: SparkSession, *layers: str) -> Iterator["Warehouse"]:
        """Yield a temporary warehouse with a dedicated schema for each of the given layers.

        Its schemas are dropped when the `with` block exits. DataFrames read from it stay readable.
        """
        location = create_scratch_dir(spark)
        default_schema = f"scratch_{uuid.uuid4().hex}"
        schemas = {layer: f"{default_schema}_{layer}" for layer in layers}
        try:
            yield cls(spark, location, default_schema, schemas)
        finally:
            for schema in (default_schema, *schemas.values()):
                spark.sql(f"DROP SCHEMA IF EXISTS {_quote_identifier(schema)} CASCADE")

    def schema_of(self, model: str) -> str:
        """Return the name of the schema that a model belongs to."""
        return (
            self.schemas.get(model)
            or self.schemas.get(LAYERS[model])
            or self.default_schema
        )

    def name_of(self, model: str) -> str:
        """Return the model's schema-qualified SQL name."""
        return f"{_quote_identifier(self.schema_of(model))}.{model}"

    def folder_of(self, model: str) -> str:
        """Return the qualified table path, as the catalog resolves relative paths differently."""
        return f"{self._schema_folder(model)}/{model}"

    def publish(self, model: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the model's table and return it as a DataFrame."""
        self._create_schema(model)
        writer = df.write.option("path", self.folder_of(model))
        writer.saveAsTable(self.name_of(model), "parquet", "overwrite")
        return self.spark.table(self.name_of(model))

    def publish_view(self, model: str, query: str) -> DataFrame:
        """Create or replace the model's view and return it as a DataFrame."""
        self._create_schema(model)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(model)} AS {query}")
        return self.spark.table(self.name_of(model))

    def register(self, source: str, schema_ddl: str, location: str) -> str:
        """Register Parquet files, unmodified, as an external table and return its SQL name."""
        self._create_schema(source)
        name = self.name_of(source)
        sql_args = {"path": qualify_path(self.spark, location)}
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION :path", sql_args)
        else:
            storage_clause = (
                "USING parquet OPTIONS (recursiveFileLookup true) LOCATION :path"
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) {storage_clause}", sql_args
            )
        return name

    def has(self, model: str) -> bool:
        """Return True if a table has been written for the model."""
        return exists(self.spark, self.folder_of(model))

    def read(self, model: str) -> DataFrame:
        """Read a published model. Tables registered in another catalog are read by path."""
        if stored_as(model) == "view" or self.spark.catalog.tableExists(
            self.name_of(model)
        ):
            return self.spark.table(self.name_of(model))
        return self.spark.read.parquet(self.folder_of(model))

    def _create_schema(self, model: str) -> None:
        # Dropping a schema deletes its location, so keep it separate from the table directories.
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema_of(model))} LOCATION :path",
            {"path": f"{self._schema_folder(model)}/_managed"},
        )

    def _schema_folder(self, model: str) -> str:
        return qualify_path(self.spark, f"{self.location}/{self.schema_of(model)}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
