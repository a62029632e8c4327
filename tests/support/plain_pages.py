"""Python reference implementation of the crawl, using an HTML parser and unoptimised regexes."""

import re
from functools import cache
from html.parser import HTMLParser

from shopmill.plans.crawl.sql import PENDING_PAIRS, RESOLVED_ATTEMPTS
from tests.support.compare import fetch_sql_rows
from tests.support.plain_json import to_json_text, parse_json
from tests.support.tables import read_rows

# Deliberately duplicate the extraction fields, patterns and keywords so tests catch any changes.
CATALOG_FIELDS = """
    product_id name sku attribute_set_id attribute_set type_id price min_price max_price
    min_price_format max_price_format gold_weight none_metal_weight fixed_silver_weight
    material_design qty collection collection_id product_type product_type_value category
    category_name store_code platinum_palladium_info_in_alloy bracelet_without_chain
    show_popup_quantity_eternity visible_contents gender
""".split()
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
PAYLOAD_KEYWORDS = ("product_id", "sku", "name", "price", "attribute_set_id")
FALLBACK_PATTERN = r"\{[^{}]*(?:\{[^{}]*\}[^{}]*)*\}"
FALLBACK_WORDS = ("product", "sku", "price", "name")


class ParsedPage(HTMLParser):
    """Parser that extracts a page's title, properly closed JavaScript blocks and JSON payload."""

    def __init__(self, html):
        super().__init__()
        self.size = len(html)
        self.scripts = []
        self._titles = []
        self._open = None
        self._text = ""
        self.feed(html)
        self.title = self._titles[0].strip() if self._titles else "No title"
        self.match = next(self._pattern_matches(), None)
        self.payload = (
            self.match[2] if self.match else next(self._fallback_matches(), None)
        )
        self.content = parse_json(self.payload) if self.payload else {}
        self.kept = {k: v for k, v in self.content.items() if k in CATALOG_FIELDS}

    def handle_starttag(self, tag, attrs):
        if tag == "title" or (tag, dict(attrs).get("type")) == (
            "script",
            "text/javascript",
        ):
            self._open, self._text = tag, ""

    def handle_data(self, data):
        self._text += data if self._open else ""

    def handle_endtag(self, tag):
        if tag == self._open == "title":
            self._titles.append(self._text)
        elif tag == self._open and self._text:
            self.scripts.append(self._text)
        self._open = None

    def _pattern_matches(self):
        return (
            (script_index, pattern_number, text)
            for script_index, script in enumerate(self.scripts)
            for pattern_number, pattern in enumerate(PAYLOAD_PATTERNS, 1)
            for text in re.findall(pattern, script, re.DOTALL)
            if _is_json_object_with_keywords(text, PAYLOAD_KEYWORDS)
        )

    def _fallback_matches(self):
        return (
            text
            for text in re.findall(FALLBACK_PATTERN, " ".join(self.scripts))
            if len(text) > 100
            and _is_json_object_with_keywords(text, FALLBACK_WORDS)
            and set(parse_json(text)) & set(CATALOG_FIELDS)
        )


@cache
def fetched_pages(data_dir):
    """Return the parsed pages of HTTP 200 responses, keyed by response ID."""
    responses = (
        r for r in read_rows(data_dir, "page_responses") if r["http_status"] == 200
    )
    return {
        response["response_id"]: ParsedPage(response["html"] or "")
        for response in responses
    }


@cache
def pair_outcomes(data_dir):
    """Return the crawl outcome and main `record` fields for each fetched domain/product pair."""
    rows = []
    for pair in fetch_sql_rows(data_dir, RESOLVED_ATTEMPTS):
        page = fetched_pages(data_dir).get(pair["response_id"])
        outcome = (
            ("payload" if page.payload else "no_react_data") if page else pair["result"]
        )
        succeeded = outcome != "failed_all_attempts"
        missing_payload = outcome == "no_react_data"
        status_record = {"product_id": pair["product_id"], "status": outcome}
        record = page.kept if outcome == "payload" else status_record
        details = {
            "outcome": outcome,
            "ledger_status": "success" if succeeded else "failed",
            "record_name": (
                "{domain}_{product_id}.json".format(**pair) if succeeded else None
            ),
            "record": record,
            "page_title": page.title if missing_payload else None,
            "page_size": page.size if missing_payload else None,
        }
        rows.append(
            pair
            | details
            | {k: to_json_text(record.get(k)) for k in ("name", "sku", "price")}
        )
    return rows


def decided_pairs(data_dir):
    return [pair for pair in pair_outcomes(data_dir) if pair["record_name"]]


def run_outcomes(data_dir):
    """Return the crawl outcomes for pending domain/product pairs."""
    pending = {tuple(pair.values()) for pair in fetch_sql_rows(data_dir, PENDING_PAIRS)}
    return [
        row
        for row in pair_outcomes(data_dir)
        if (row["domain"], row["product_id"]) in pending
    ]


def _is_json_object_with_keywords(text, keywords):
    return isinstance(parse_json(text), dict) and any(
        keyword in text.lower() for keyword in keywords
    )
