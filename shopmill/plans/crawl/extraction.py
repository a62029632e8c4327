"""Extract the product JSON payload from a page's inline scripts."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.json_text import field_names, is_json, text_fields
from shopmill.functions.markup import javascript_bodies, title_source
from shopmill.functions.rewriting import decode_entities
from shopmill.functions.text import or_empty, trimmed
from shopmill.operators.columns import array_constant, with_column_no_pushdown
from shopmill.plans.crawl.attempts import HTTP_OK

# The top-level payload fields that make up a catalog record.
CATALOG_FIELDS = (
    "product_id",
    "name",
    "sku",
    "attribute_set_id",
    "attribute_set",
    "type_id",
    "price",
    "min_price",
    "max_price",
    "min_price_format",
    "max_price_format",
    "gold_weight",
    "none_metal_weight",
    "fixed_silver_weight",
    "material_design",
    "qty",
    "collection",
    "collection_id",
    "product_type",
    "product_type_value",
    "category",
    "category_name",
    "store_code",
    "platinum_palladium_info_in_alloy",
    "bracelet_without_chain",
    "show_popup_quantity_eternity",
    "visible_contents",
    "gender",
)

# Regexes for embedded payloads, in priority order; the capture group is the candidate. A
# candidate must also contain one of the keywords in PAYLOAD_WORDS.
PAYLOAD_PATTERNS = (
    r"var\s+react_data\s*=\s*(\{.*?\});",
    r"window\.react_data\s*=\s*(\{.*?\});",
    r'"product_id":\s*"?\d+"?.*?(\{[^}]*"product_id"[^}]*\})',
    r'(\{[^}]*"product_id"[^}]*"name"[^}]*\})',
    r'var\s+\w+\s*=\s*(\{.*?"product_id".*?\});',
    r'window\.\w+\s*=\s*(\{.*?"product_id".*?\});',
    r'=\s*(\{.*?"attribute_set_id".*?\});',
    r'=\s*(\{.*?"price".*?"sku".*?\});',
)
PAYLOAD_WORDS = ("product_id", "sku", "name", "price", "attribute_set_id")

# The fallback matches braces nested up to two levels deep. A match must exceed the length
# threshold and contain one of the keywords in FALLBACK_WORDS.
FALLBACK_PATTERN = r"\{[^{}]*+(?:\{[^{}]*+\}[^{}]*+)*+\}"
FALLBACK_LONGER_THAN = 100
FALLBACK_WORDS = ("product", "sku", "price", "name")

NO_TITLE = "No title"

_MATCH_TYPE = "struct<script_index: long, pattern_number: long, payload: string>"


def filter_fetched_pages(responses: DataFrame) -> DataFrame:
    """Filter to HTTP 200 responses, replacing a null body with an empty string."""
    return responses.filter(F.col("http_status") == HTTP_OK).withColumn(
        "html", or_empty("html")
    )


def extract_page_scripts(responses: DataFrame) -> DataFrame:
    """Explode each fetched page into one row per inline JavaScript block, indexed from 0."""
    bodies = F.posexplode(javascript_bodies("html")).alias("script_index", "body")
    scripts = filter_fetched_pages(responses).select("response_id", bodies)
    return scripts.withColumn("script_index", F.col("script_index").cast("long"))


def extract_pattern_payloads(responses: DataFrame) -> DataFrame:
    """Return the payload, script index and pattern number for pages where a pattern matches."""
    pages = with_column_no_pushdown(
        filter_fetched_pages(responses),
        "found",
        _pattern_match(javascript_bodies("html")),
    )
    return pages.filter(F.isnotnull("found")).select("response_id", "found.*")


def extract_fallback_payloads(responses: DataFrame) -> DataFrame:
    """Return the payload for pages where only the fallback finds one."""
    pages = filter_fetched_pages(responses).withColumn(
        "scripts", javascript_bodies("html")
    )
    fallback = F.when(_pattern_match("scripts").isNull(), _fallback_match("scripts"))
    return (
        with_column_no_pushdown(pages, "payload", fallback)
        .select("response_id", "payload")
        .dropna()
    )


def with_payload(pages: DataFrame) -> DataFrame:
    """Add `payload` from `html`, trying the patterns and then the fallback; null if none match."""
    payload = F.coalesce(
        _pattern_match("scripts")["payload"], _fallback_match("scripts")
    )
    pages = pages.withColumn("scripts", javascript_bodies("html"))
    return with_column_no_pushdown(pages, "payload", payload).drop("scripts")


def extract_product_fields(
    responses: DataFrame, exact_field_count: bool = False
) -> DataFrame:
    """Extract each payload's catalog fields as strings, with extracted and total field counts."""
    payloads = with_payload(filter_fetched_pages(responses)).filter(
        F.isnotnull("payload")
    )
    parsed = payloads.select(
        "response_id",
        text_fields("payload", CATALOG_FIELDS).alias("fields"),
        field_names("payload").alias("names"),
    )
    return parsed.select(
        "response_id",
        "fields.*",
        *build_field_count_columns("names", exact_field_count),
    )


def build_field_count_columns(
    payload_keys: Column | str, exact_field_count: bool = False
) -> list[Column]:
    """Build the `fields_extracted` and `total_fields_available` columns from a payload's keys.

    Saved records have always undercounted catalog fields by one. This off-by-one is preserved so
    that old and new records stay comparable, unless `exact_field_count` is set.
    """
    extracted_count = F.size(
        F.array_intersect(payload_keys, array_constant(CATALOG_FIELDS, "string"))
    ).cast("long")
    return [
        (extracted_count if exact_field_count else extracted_count - 1).alias(
            "fields_extracted"
        ),
        F.size(payload_keys).cast("long").alias("total_fields_available"),
    ]


def extract_page_titles(responses: DataFrame) -> DataFrame:
    """Return the title and page size in characters for each fetched page."""
    pages = filter_fetched_pages(responses).withColumn(
        "page_size", F.length("html").cast("long")
    )
    with_titles = with_column_no_pushdown(pages, "title", title_source("html"))
    return with_titles.select(
        "response_id", clean_title("title").alias("page_title"), "page_size"
    )


def clean_title(title_col: str) -> Column:
    """Decode HTML entities in a raw title column and trim it, replacing null with `No title`."""
    with_entities = F.when(F.contains(title_col, F.lit("&")), F.col(title_col))
    decoded = F.coalesce(decode_entities(with_entities), title_col)
    return F.coalesce(trimmed(decoded), F.lit(NO_TITLE))


def remove_backtracking(pattern: str) -> str:
    """Rewrite a payload regex to find the same candidates in time linear in the script length.

    Removes three kinds of backtracking that can never succeed: trying a later occurrence of a
    quoted key, trying a later `{` before the same `}`, and restarting at a later prefix within the
    span that just failed. For the last, an alternative consumes the span with an empty capture.
    """
    prefix, wildcard = re.match(r"(.*?)(\.\*|\[\^\}\]\*)", pattern).groups()
    rewritten = re.sub(r'(\.|\[\^\}\])\*\??("\w+")', r"(?>\1*?\2)", pattern)
    rewritten = re.sub(
        r"\.\*\?\((\\\{.*)\)$", r"(?:[^{]++|(?!\1)\\{[^}]*+)*+(\1)", rewritten
    )
    return f"{rewritten}|{prefix.replace('(', '')}{wildcard}"


def _pattern_match(scripts: Column | str) -> Column:
    """Return the first valid candidate, ordered by script, pattern and position."""

    def match_pattern(script: Column, pattern_number: Column) -> Column:
        payloads = F.filter(_candidates(script["body"], pattern_number), _is_payload)
        return F.get(
            F.transform(
                payloads, lambda text: F.struct(script["index"], pattern_number, text)
            ),
            0,
        )

    def search_script(script: Column) -> Column:
        pattern_numbers = F.sequence(F.lit(1), F.lit(len(PAYLOAD_PATTERNS)))
        return _first_match(
            pattern_numbers, lambda n: match_pattern(script, n).cast(_MATCH_TYPE)
        )

    indexed_scripts = F.transform(
        scripts, lambda body, i: F.struct(i.alias("index"), body.alias("body"))
    )
    return _first_match(indexed_scripts, search_script)


def _first_match(items: Column, search: Callable[[Column], Column]) -> Column:
    """Return the first non-null result of `search`, short-circuiting the remaining items."""
    no_match = F.lit(None).cast(_MATCH_TYPE)
    return F.aggregate(items, no_match, lambda acc, item: F.coalesce(acc, search(item)))


def _candidates(script: Column, pattern_number: Column) -> Column:
    # Use one branch per pattern so each regex is a literal, which Spark compiles only once.
    branches = F.when(F.lit(False), None)
    for position, pattern in enumerate(PAYLOAD_PATTERNS, 1):
        matches = F.regexp_extract_all(
            script, F.lit(f"(?sU){remove_backtracking(pattern)}")
        )
        branches = branches.when(pattern_number == position, matches)
    return branches


def _is_payload(text: Column) -> Column:
    return _contains_any(text, PAYLOAD_WORDS) & is_json(text)


def _fallback_match(scripts: Column | str) -> Column:
    candidates = F.regexp_extract_all(
        F.array_join(scripts, " "), F.lit(FALLBACK_PATTERN), 0
    )
    return F.get(F.filter(candidates, _is_fallback_payload), 0)


def _is_fallback_payload(text: Column) -> Column:
    return (
        (F.length(text) > FALLBACK_LONGER_THAN)
        & _contains_any(text, FALLBACK_WORDS)
        & is_json(text)
        & F.arrays_overlap(field_names(text), array_constant(CATALOG_FIELDS, "string"))
    )


def _contains_any(text: Column, keywords: tuple[str, ...]) -> Column:
    return text.rlike(f"(?i){'|'.join(keywords)}")
