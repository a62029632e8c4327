"""Plain Python reference implementations of the document and record jobs, for expected results."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime
from functools import cache

from tests.support.tables import read_rows

_INVALID = object()
_MAIN_FIELDS = ("product_id", "name", "price", "status")


def parse_json(text):
    """Parse standard JSON text, returning the `_INVALID` sentinel if parsing fails."""
    try:
        return json.loads(text, parse_constant=int)
    except (ValueError, TypeError):
        return _INVALID


def to_json_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_integer(text):
    int_match = re.fullmatch(r"[+-]?[0-9]+", (text or "").strip())
    return (
        int(int_match[0])
        if int_match and -(2**63) <= int(int_match[0]) < 2**63
        else None
    )


def parse_number(text):
    number_match = re.fullmatch(
        r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip()
    )
    return (
        float(number_match[0])
        if number_match and math.isfinite(float(number_match[0]))
        else None
    )


def walk_json(value, path="$"):
    """Recursively yield `(path, value)` for every value nested in a JSON value."""
    if isinstance(value, dict):
        children = [(f"{path}.{name}", item) for name, item in value.items()]
    else:
        children = (
            [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
        )
    for child_path, child in children:
        yield child_path, child
        yield from walk_json(child, child_path)


def count_values(document, target):
    return sum(value == target for _, value in walk_json(document))


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@cache
def dumped_documents(data_dir):
    """Return the JSON objects in the event dump, keyed by `line_id`."""
    parsed = {
        r["line_id"]: parse_json(r["line_text"])
        for r in read_rows(data_dir, "event_documents")
    }
    return {
        line_id: value for line_id, value in parsed.items() if isinstance(value, dict)
    }


def transform_values(value, transform, field=None):
    """Apply `transform(value, field)` to every value bottom-up, using the nearest field name."""
    if isinstance(value, dict):
        value = {
            name: transform_values(item, transform, name)
            for name, item in value.items()
        }
    elif isinstance(value, list):
        value = [transform_values(item, transform, field) for item in value]
    return transform(value, field)


@cache
def normalised_documents(data_dir):
    def normalise_value(value, field):
        if value == "" and field in ("option", "cart_products"):
            return []
        if isinstance(value, dict) and list(value) == ["$date"]:
            timestamp = _parse_timestamp(value["$date"], r"(\.\d+)?Z")
            return timestamp.isoformat() if timestamp else value
        return value

    documents = {
        key: transform_values(value, normalise_value)
        for key, value in dumped_documents(data_dir).items()
    }
    for document in documents.values():
        match document.get("_id"):
            case {"$oid": str(text), **others} if not others:
                document["_id"] = text
    return documents


@cache
def typed_events(data_dir):
    """Convert the normalised documents to typed event log rows, including `line_id`."""

    def to_string(value):
        return str(value) if type(value) in (str, int) else None

    def to_integer(value):
        return parse_integer(to_string(value))

    def to_struct_array(value, **converters):
        def to_struct(entry):
            return {
                name: convert(entry.get(name)) for name, convert in converters.items()
            }

        if not isinstance(value, list):
            return None
        return [
            to_struct(entry) if isinstance(entry, dict) else None for entry in value
        ]

    string_fields = "_id collection local_time ip user_id_db email_address order_id current_url product_id"
    return [
        {
            "line_id": line_id,
            **{
                name: to_string(document.get(name))
                for name in [*string_fields.split(), "viewing_product_id"]
            },
            "time_stamp": _parse_timestamp(document.get("time_stamp"), r"(\.\d{6})?"),
            "cart_products": to_struct_array(
                document.get("cart_products"),
                product_id=to_integer,
                amount=to_integer,
                price=to_string,
                currency=to_string,
            ),
            "option": to_struct_array(
                document.get("option"), option_label=to_string, value_label=to_string
            ),
        }
        for line_id, document in normalised_documents(data_dir).items()
    ]


def read_page_files(data_dir):
    return {
        row["file_name"]: row["file_text"] for row in read_rows(data_dir, "page_files")
    }


def load_records(files):
    """Return records in load order from a mapping of file names to file contents."""
    rows = []
    for file_name in sorted(name for name in files if name.endswith(".json")):
        content = parse_json(files[file_name])
        records = content if isinstance(content, list) else [content]
        if all(isinstance(record, dict) for record in records):
            rows += [
                {
                    "file_name": file_name,
                    "record_index": index,
                    "field_count": len(record),
                }
                | {key: to_json_text(record.get(key)) for key in _MAIN_FIELDS}
                | {"record": record}
                for index, record in enumerate(records)
            ]
    return rows


def deduplicate_records(records):
    groups = group_by(records, "product_id").values()
    return [group[0] | {"group_records": len(group)} for group in groups]


def _parse_timestamp(text, suffix_pattern):
    if not isinstance(text, str) or not re.fullmatch(
        r"[\d-]{10}T[\d:]{8}" + suffix_pattern, text
    ):
        return None
    try:
        return datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return None
