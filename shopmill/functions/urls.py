"""Column expressions for hosts and product page URLs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmill.functions.text import ascii_lower, full_match, non_empty

DEFAULT_BRAND = "acme"

# Product page URL template. The placeholders are the host and the product id, in that order.
PRODUCT_URL_FORMAT = "https://%s/catalog/product/view/id/%s"

_AUTHORITY = r"\A *+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//([^/?#]*+)"


def url_host(url: Column | str) -> Column:
    """Extract a URL's authority, preserving case, user info and port; null if it has none.

    Browsers report URLs with spaces and other characters that Spark's `parse_url` rejects.
    """
    return non_empty(
        F.regexp_extract(F.regexp_replace(url, r"[\t\r\n]", ""), _AUTHORITY, 1)
    )


def is_storefront(host: Column | str, brand: str = DEFAULT_BRAND) -> Column:
    """Check for a brand storefront, such as `www.brand.de` or `brand.com.au`, ignoring case."""
    return full_match(
        host, rf"(?i)(?:www\.)?{re.escape(brand)}(?:\.[a-z]{{2,}}){{1,2}}"
    )


def normalise_host(host: Column | str) -> Column:
    """Normalise a host by lowercasing it and removing the `www.` prefix."""
    return F.regexp_replace(ascii_lower(host), r"\Awww\.", "")


def product_url(
    host: Column | str, product_id: Column | str, url_format: str = PRODUCT_URL_FORMAT
) -> Column:
    """Build the product page URL for a storefront. Values are not URL-encoded."""
    return F.format_string(url_format, host, product_id)


def record_name(host: Column | str, product_id: Column | str) -> Column:
    """Build the file name for a saved product page record."""
    return F.concat(host, F.lit("_"), product_id, F.lit(".json"))
