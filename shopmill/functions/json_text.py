"""Strict JSON parsing on the JVM that supports any nesting depth and preserves number literals.

Spark's parser rejects deeply nested values and very long keys and numbers, and it rewrites
fractional numbers as doubles. To work around this, fractional numbers are parsed as marked strings,
and for rejected input only the top level is passed to the parser.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopmill.operators.columns import evaluate_once

_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = _UNLIMITED_JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# Shorter input cannot exceed the parser's depth and number limits or its key limit, respectively.
_SAFE_PARSE_BYTES = 1_000
_MAX_FIELD_NAME_LENGTH = 50_000

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_TOKEN = rf'{_STRING}|[{{}}\[\],:]|[^\s"{{}}\[\],:]++'
_NAME_OR_VALUE_START = rf'{_STRING}\s*+:|({_STRING}|[{{\[]|[^\s"{{}}\[\],:]++)'
# Captures everything before the next number that is not a plain integer, then the number itself.
_NEXT_FRACTION = rf'\G((?:[^"\d-]++|{_STRING}|(?!-0)-?\d++(?![.eE]))*+)([\d.eE+-]++)'
# A control character with only one valid JSON representation.
_NUMBER_MARKER = r"\u0001"
_UNMARK_NUMBERS_SQL = r"""regexp_replace({}, r'\A\x01|"\\u0001([^"]++)"', '$1')"""

# Splits tokens at the outermost brackets and at top-level commas and colons.
_SPLIT_TOP_LEVEL_SQL = """
    tokens -> aggregate(
        tokens,
        named_struct('depth', 0, 'place', 1, 'cuts', CAST(array() AS array<int>)),
        (state, token) -> named_struct(
            'depth', state.depth + int(token IN ('{', '[')) - int(token IN ('}', ']')),
            'place', state.place + 1,
            'cuts', if(
                state.depth = 0 OR state.depth = 1 AND token IN ('}', ']', ',', ':'),
                array_append(state.cuts, state.place),
                state.cuts
            )
        ),
        state -> filter(
            zip_with(
                state.cuts,
                slice(state.cuts, 2, size(state.cuts)),
                (cut, next_cut) -> array_join(slice(tokens, cut + 1, next_cut - cut - 1), '')
            ),
            part -> part != ''
        )
    )
"""
# Encodes `part` as a JSON string. Strings and null are left unchanged.
_TO_STRING_SQL = r"""
    if(left(part, 1) IN ('"', 'n'), part, '"' || regexp_replace(part, r'["\\]', r'\\$0') || '"')
"""
_TO_FLAT_ARRAY_SQL = f"parts -> '[' || array_join(transform(parts, part -> {_TO_STRING_SQL}), ',') || ']'"
_TO_FLAT_OBJECT_SQL = f"""
    parts -> '{{' || array_join(transform(parts, (part, place) -> CASE
        WHEN place % 2 = 1 AND length(get(parts, place - 1)) < {_MAX_FIELD_NAME_LENGTH}
        THEN parts[place - 1] || ':' || {_TO_STRING_SQL}
    END), ',') || '}}'
"""

_STRING_TAG = "="
# Matches the opening quote of a string value after a key, or any unescaped quote before a brace.
_STRING_VALUE_START = r'"(?:(?<=\w")\s*+:\s*+"|(?<!\\")(?=\{))'


def is_json(text: Column | str) -> Column:
    """Return true if the text is exactly one standard JSON value. Null input returns false.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is parsed once inside brackets and once inside braces: no trailing content can close both.
    """
    with_empty_strings = F.regexp_replace(text, _VALID_STRING, '""')
    value = F.coalesce(
        F.when(F.octet_length(text) > _MAX_FIELD_NAME_LENGTH, with_empty_strings),
        text,
        F.lit(""),
    )

    def is_valid_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(F.lit(prefix), value, F.lit(suffix))
        return F.from_json(wrapped, "malformed string", _STRICT_JSON_OPTIONS)[
            "malformed"
        ].isNull()

    return is_valid_when_wrapped('{"v":', "}") & is_valid_when_wrapped('{"v":[', "]}")


def starts_with_brace(text: Column | str) -> Column:
    """Return true if the first character after JSON whitespace is an opening brace."""
    return F.rlike(text, F.lit(r"\A[ \t\r\n]*+\{"))


def is_json_object(text: Column | str) -> Column:
    """Return true if the text is exactly one JSON object. Null input returns false."""
    return starts_with_brace(text) & is_json(text)


def json_items(json_array: Column | str) -> Column:
    """Extract the elements of a JSON array as strings, using the same rules as `text_fields`."""
    marked_items = F.from_json(
        _mark_numbers(json_array), "array<string>", _UNLIMITED_JSON_OPTIONS
    )
    return F.when(
        _needs_fallback_parser(json_array), _decode_values(_split_top_level(json_array))
    ).otherwise(
        _apply_sql_lambda(
            f"items -> transform(items, item -> {_UNMARK_NUMBERS_SQL.format('item')})",
            marked_items,
        )
    )


def json_records(text: Column | str) -> Column:
    """Return one JSON string per record of an object or array of objects; null for other input."""
    all_parsed_as_objects = F.forall(F.from_json(text, "array<struct<>>"), F.isnotnull)
    is_object_array = F.rlike(text, F.lit(r"\A\s*+\[")) & F.when(
        _needs_fallback_parser(text),
        F.forall(_split_top_level(text), lambda item: item.startswith("{")),
    ).otherwise(all_parsed_as_objects)
    records = F.when(starts_with_brace(text), F.array(text)).when(
        is_object_array, json_items(text)
    )
    return F.when(is_json(text), records)


def field_names(document: Column | str) -> Column:
    """Return the distinct top-level keys of a JSON object, including keys with null values."""
    keys = F.filter(_split_top_level(document), lambda _, index: index % 2 == 0)
    return F.array_distinct(
        F.coalesce(F.json_object_keys(document), _decode_values(keys))
    )


def text_fields(document: Column | str, names: Sequence[str]) -> Column:
    """Extract top-level fields of a JSON object as a struct of strings.

    Strings are decoded, missing and null fields become null, and other values are returned as
    compact JSON with their number literals preserved. For duplicate keys, the last value is used.
    """
    schema = _string_schema(names)
    fallback_fields = F.from_json(
        _apply_sql_lambda(_TO_FLAT_OBJECT_SQL, _split_top_level(document)),
        schema,
        _UNLIMITED_JSON_OPTIONS,
    )
    marked_fields = F.from_json(
        _mark_numbers(document), schema, _UNLIMITED_JSON_OPTIONS
    )
    unmark_sql = ", ".join(
        _UNMARK_NUMBERS_SQL.format(f"fields.`{name}`") for name in names
    )
    parsed_fields = _apply_sql_lambda(
        f"fields -> struct({unmark_sql})", marked_fields
    ).cast(schema)
    return F.when(_needs_fallback_parser(document), fallback_fields).otherwise(
        parsed_fields
    )


def value_counts(document: Column | str) -> Column:
    """Count values, nulls and characters below the root of a JSON object with no duplicate keys.

    Returns a struct of `value_count`, `null_count` and `text_length` (total decoded string length).
    """

    def compute_counts(tokens: Column) -> Column:
        strings = _decode_values(F.filter(tokens, lambda token: token.startswith('"')))
        metrics = {
            "value_count": F.size(tokens) - 1,
            "null_count": F.size(F.filter(tokens, lambda token: token == "null")),
            "text_length": F.length(F.array_join(strings, "")),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    value_tokens = F.regexp_extract_all(document, F.lit(_NAME_OR_VALUE_START), 1)
    return evaluate_once(F.array_remove(value_tokens, ""), compute_counts)


def tag_strings(document: Column | str) -> Column:
    """Prefix string values in valid JSON with a tag to preserve their type when read as text.

    As text, `"true"` and `true` are identical; tagging lets `untag_string` distinguish them. Covers
    values whose key ends in a letter or digit, and elements that could be mistaken for objects.
    """
    return F.regexp_replace(document, _STRING_VALUE_START, f"$0{_STRING_TAG}")


def untag_string(text: Column) -> Column:
    """Strip the tag from a field of tagged JSON, or return null if the field was not a string."""
    return F.when(text.startswith(_STRING_TAG), F.substr(text, F.lit(2)))


def string_fields(document: Column | str, names: Sequence[str]) -> Column:
    """Extract top-level fields of a JSON object as a struct, with null for non-string values."""
    tagged_fields = text_fields(tag_strings(document), names)
    strings = evaluate_once(
        tagged_fields,
        lambda fields: F.struct(*(untag_string(fields[name]) for name in names)),
    )
    return strings.cast(_string_schema(names))


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _needs_fallback_parser(text: Column | str) -> Column:
    """Return true for valid JSON that Spark rejects or that already contains the number marker."""
    is_rejected = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).isNull()
    may_exceed_limits = F.octet_length(text) > _SAFE_PARSE_BYTES
    return (may_exceed_limits & is_rejected) | F.contains(text, F.lit(_NUMBER_MARKER))


def _mark_numbers(text: Column | str) -> Column:
    return F.regexp_replace(text, _NEXT_FRACTION, rf'$1"\{_NUMBER_MARKER}$2"')


def _split_top_level(text: Column | str) -> Column:
    """Split the top level into compact JSON: array elements, or alternating keys and values."""
    return _apply_sql_lambda(
        _SPLIT_TOP_LEVEL_SQL, F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    )


def _decode_values(values: Column) -> Column:
    return F.from_json(
        _apply_sql_lambda(_TO_FLAT_ARRAY_SQL, values),
        "array<string>",
        _UNLIMITED_JSON_OPTIONS,
    )


def _apply_sql_lambda(lambda_sql: str, value: Column) -> Column:
    """Apply a SQL lambda to a value. Building the lambda takes one JVM call regardless of size."""
    return F.call_function("transform", F.array(value), F.expr(lambda_sql))[0]
