"""Helpers for building raw tables from Python rows. Omitted columns default to null."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopmill.sources.schemas import RAW_SCHEMAS

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_CART_ITEM_TYPE = pa.struct(
    {"product_id": _LONG, "amount": _LONG, "price": _TEXT, "currency": _TEXT}
)
_OPTION_TYPE = pa.struct({"option_label": _TEXT, "value_label": _TEXT})


def _build_schema(columns, **types):
    return pa.schema({name: types.get(name, _TEXT) for name in columns.split()})


SCHEMAS = {
    "shop_events": _build_schema(
        "_id collection time_stamp local_time ip user_id_db email_address order_id current_url"
        " product_id viewing_product_id cart_products option",
        time_stamp=_TIME,
        cart_products=pa.list_(_CART_ITEM_TYPE),
        option=pa.list_(_OPTION_TYPE),
    ),
    "event_documents": _build_schema("line_id file_name line_text", line_id=_LONG),
    "ip_locations": _build_schema("ip country_short country_long region city"),
    "raw_products": _build_schema(
        "product_id name sku price gold_weight category_name collection product_type gender",
        product_id=_LONG,
    ),
    "exchange_rates": _build_schema(
        "country_name country_code currency_symbol currency_name exchange_rate_to_usd",
        exchange_rate_to_usd=pa.float64(),
    ),
    "crawl_hosts": _build_schema("domain"),
    "crawl_product_ids": _build_schema("product_id"),
    "crawl_ledger": _build_schema(
        "entry_id domain product_id status written_at", entry_id=_LONG, written_at=_TIME
    ),
    "page_responses": _build_schema(
        "response_id domain product_id attempt http_status fetched_at html",
        response_id=_LONG,
        attempt=pa.int32(),
        http_status=pa.int32(),
        fetched_at=_TIME,
    ),
    "page_files": _build_schema("file_name file_text"),
}

START_TIME = datetime(2024, 1, 1)
_event_ids = count()


def make_arrow_table(table_name, rows):
    """Build an Arrow table with a raw table's schema from dicts or tuples in column order."""
    schema = SCHEMAS[table_name]
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from `rows` using the named raw table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), RAW_SCHEMAS[table_name]
    )


def write_tables(output_dir, **tables):
    """Write all raw tables to `output_dir` as Parquet. Omitted tables are written empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir, table_name):
    """Read a raw table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_event(collection, seconds=0, ip="192.0.2.1", cart=None, **overrides):
    """Build an event with a unique ID. Cart items are `(product_id, amount, price, currency)`."""
    items = cart and [item and dict(zip(_CART_ITEM_TYPE.names, item)) for item in cart]
    return {
        "_id": f"{next(_event_ids):024x}",
        "collection": collection,
        "time_stamp": START_TIME + timedelta(seconds=seconds),
        "ip": ip,
        "cart_products": items,
    } | overrides


def read_part_file_lines(directory, pattern="part-*"):
    """Return a list of lines for each part file under `directory`, ordered by file path."""
    files = sorted(Path(directory).rglob(pattern))
    return [file.read_bytes().decode().split("\n")[:-1] for file in files]
