"""Arrow UDFs for the few transformations that have no built-in Spark expression.

They traverse arbitrarily nested JSON with an unknown schema, or decode HTML entities. Numbers are
kept as their source text, so rewriting a document never changes them.
"""

import html
import json
import re
import sys
from collections import Counter, deque
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UTC_TIMESTAMP = re.compile(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)Z", re.ASCII)
_BRACKET_OR_REST = re.compile(
    r'[{}\[\]]|(?:"(?:[^"\\]++|\\.)*+"?|[^"{}\[\]]++)++', re.DOTALL
)
_OVERLONG_DECIMAL_ENTITY = re.compile(r"&#0*(\d{8})\d*", re.ASCII)


class _RawNumber(str):
    """A JSON number stored as its source text."""


_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    type(None): "null",
}
_CONSTANTS = {None: "null", True: "true", False: "false"}


def normalise_document(
    line: Column | str, array_fields: Sequence[str] = (), unwrap_dates: bool = True
) -> Column:
    """Convert Extended JSON to plain JSON, or null if the line is not a single JSON object.

    The `$oid` wrapper of `_id` is removed, `""` becomes `[]` where the nearest enclosing field is
    one of `array_fields`, and with `unwrap_dates` the `$date` wrappers become ISO 8601 strings.
    """

    def normalise(document: dict) -> str:
        if (object_id := _unwrap_string(document.get("_id"), "$oid")) is not None:
            document["_id"] = object_id
        return _serialise_json(document, array_fields, unwrap_dates)

    return _make_document_udf(normalise)(line)


def compact_document(
    text: Column | str, only: Sequence[str] | None = None, without: Sequence[str] = ()
) -> Column:
    """Minify a JSON object, optionally filtering its fields. Non-ASCII text is unescaped."""

    def compact(document: dict) -> str:
        fields = (
            name
            for name in only or document
            if name in document and name not in without
        )
        return _serialise_json({name: document[name] for name in fields})

    return _make_document_udf(compact)(text)


def verbatim_fields(text: Column | str, field_names: Sequence[str]) -> Column:
    """Extract top-level fields of a JSON object as an array of strings, for exports.

    Unlike `text_fields`, this matches names case-sensitively and does not escape non-ASCII text.
    """

    def format_value(value: object) -> str | None:
        if value is None:
            return None
        return _escape_surrogates(
            str(value) if isinstance(value, str) else _serialise_json(value)
        )

    def extract_fields(texts: pa.Array) -> pa.Array:
        documents = (
            document or {}
            for document in map(_make_document_parser(), texts.to_pylist())
        )
        rows = [
            [format_value(doc.get(name)) for name in field_names] for doc in documents
        ]
        return pa.array(rows, pa.list_(pa.string()))

    return F.arrow_udf(extract_fields, ArrayType(StringType()))(text)


def decode_entities(text: Column | str) -> Column:
    """Decode named, decimal and hexadecimal HTML entities once (not recursively)."""

    def decode(values: pa.Array) -> pa.Array:
        # Truncate to eight digits, which is already outside the Unicode range, because Python
        # refuses to parse integers with thousands of digits.
        texts = (
            v and _OVERLONG_DECIMAL_ENTITY.sub(r"&#\1", v) for v in values.to_pylist()
        )
        return pa.array(
            [value and html.unescape(value) for value in texts], pa.string()
        )

    return F.arrow_udf(decode, StringType())(text)


TYPE_COUNTS_SCHEMA = "field_path string, json_type string, occurrences long, documents long, first_line_id long"


def count_value_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count JSON values by path and type within each batch of `(line_id, line_text)`."""
    parse = _make_document_parser()
    for batch in batches:
        totals = {}
        for line_id, line in zip(
            batch["line_id"].to_pylist(), batch["line_text"].to_pylist()
        ):
            for key, count in Counter(_typed_paths(parse(line) or {})).items():
                occurrences, doc_count, first_line_id = totals.get(key, (0, 0, line_id))
                totals[key] = (
                    occurrences + count,
                    doc_count + 1,
                    min(first_line_id, line_id),
                )
        if totals:
            rows = [
                (_escape_surrogates(path), json_type, *stats)
                for (path, json_type), stats in totals.items()
            ]
            names = [column.split()[0] for column in TYPE_COUNTS_SCHEMA.split(",")]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], names=names
            )


def _make_document_udf(
    transform: Callable[[dict], str],
) -> Callable[[Column | str], Column]:
    def transform_batch(lines: pa.Array) -> pa.Array:
        documents = map(_make_document_parser(), lines.to_pylist())
        texts = [
            None if doc is None else _escape_surrogates(transform(doc))
            for doc in documents
        ]
        return pa.array(texts, pa.string())

    # Marked as non-deterministic only so that a filter on the result does not run the UDF twice.
    return F.arrow_udf(transform_batch, StringType()).asNondeterministic()


def _make_document_parser() -> Callable[[str | None], dict | None]:
    # NaN is a placeholder for an already parsed value. An extra NaN exhausts the queue, so the
    # line is rejected as invalid JSON.
    parsed_values: deque = deque()
    decode = json.JSONDecoder(
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=lambda _: parsed_values.popleft(),
    ).decode

    def decode_iteratively(line: str) -> object:
        stack = [([], [])]
        for token in _BRACKET_OR_REST.findall(line):
            if token in ("{", "["):
                stack.append(([], []))
            stack[-1][0].append(token)
            if token in ("}", "]"):
                value = decode_level(*stack.pop())
                stack[-1][0].append("NaN")
                stack[-1][1].append(value)
        (root_level,) = stack
        return decode_level(*root_level)

    def decode_level(tokens: list[str], values: list) -> object:
        parsed_values.extend(values)
        return decode("".join(tokens))

    def parse(line: str | None) -> dict | None:
        try:
            try:
                value = decode(line or "")
            except RecursionError:
                value = decode_iteratively(line)
        except (ValueError, IndexError):
            parsed_values.clear()
            return None
        return value if type(value) is dict else None

    return parse


def _serialise_json(
    root: object, array_fields: Sequence[str] = (), unwrap_dates: bool = False
) -> str:
    """Serialise a value as compact JSON, using an explicit stack instead of recursion."""
    parts, stack = [], []
    members, closing, field = iter([root]), "", ""
    while True:
        for value in members:
            if closing == "}":
                field, value = value
                parts += encode_basestring(field), ":"
            value_type = type(value)
            if value_type is str:
                text = (
                    "[]"
                    if not value and field in array_fields
                    else encode_basestring(value)
                )
            elif value_type is not dict and value_type is not list:
                text = value if value_type is _RawNumber else _CONSTANTS[value]
            elif not value:
                text = repr(value)
            elif unwrap_dates and closing and (timestamp := _unwrap_timestamp(value)):
                text = f'"{timestamp}"'
            else:
                stack.append((members, closing, field))
                opening, closing = "{}" if value_type is dict else "[]"
                members = iter(value.items() if value_type is dict else value)
                parts.append(opening)
                break
            parts += text, ","
        else:
            parts[-1] = closing
            if not stack:
                return "".join(parts)
            members, closing, field = stack.pop()
            parts.append(",")


def _unwrap_string(value: object, wrapper_key: str) -> str | None:
    inner = value.get(wrapper_key) if type(value) is dict and len(value) == 1 else None
    return inner if type(inner) is str else None


def _unwrap_timestamp(value: object) -> str | None:
    text = _unwrap_string(value, "$date")
    match = text and _UTC_TIMESTAMP.fullmatch(text)
    try:
        return match and datetime.fromisoformat(match[1]).isoformat()
    except ValueError:
        return None


def _typed_paths(document: dict) -> Iterator[tuple[str, str]]:
    stack = [(f"$.{name}", value) for name, value in document.items()]
    while stack:
        path, value = stack.pop()
        value_type = type(value)
        yield path, "empty_string" if value == "" else _JSON_TYPES[value_type]
        if value_type is dict:
            stack += [(f"{path}.{name}", item) for name, item in value.items()]
        elif value_type is list:
            stack += [(f"{path}[]", item) for item in value]


def _escape_surrogates(text: str) -> str:
    """Re-escape unpaired surrogates, which are valid in JSON but not in UTF-8."""
    return text if text.isascii() else text.encode("utf-8", "backslashreplace").decode()
