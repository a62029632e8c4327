"""DuckDB SQL equivalents of this package's parsing rules, used in expected-result queries."""

WHITE_SPACE = r"\pZ\t-\r\x85"


def trimmed(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def clean_text(text: str) -> str:
    """Return SQL that trims text and replaces null or blank values with `Unknown`."""
    return f"coalesce(nullif({trimmed(text)}, ''), 'Unknown')"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def as_integer(text: str) -> str:
    """Return SQL that parses text as a 64-bit integer, or null if invalid."""
    return f"try_cast(regexp_extract({trimmed(text)}, '^[+-]?[0-9]+$') AS BIGINT)"


def as_number(text: str) -> str:
    """Return SQL that parses text as a finite double, or null if invalid."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    number = f"try_cast(regexp_extract({trimmed(text)}, '{pattern}') AS DOUBLE)"
    return f"nullif(nullif({number}, 'inf'::DOUBLE), '-inf'::DOUBLE)"


def as_local_number(text: str) -> str:
    """Return SQL that parses a number in any storefront's locale format, or null if invalid."""
    stripped = f"regexp_replace({text}, '[''{WHITE_SPACE}]', '', 'g')"
    validated = f"regexp_extract({stripped}, '^-?[0-9]+([.,][0-9]+)*$')"
    decimal_marked = rf"regexp_replace({validated}, '[.,]([0-9][0-9]?)$', 'd\1')"
    return f"coalesce({as_number(text)}, try_cast(translate({decimal_marked}, 'd.,', '.') AS DOUBLE))"


def surrogate_key(text: str) -> str:
    """Return SQL for the first 64 bits of the text's MD5 hash as a signed integer."""
    unsigned = f"('0x' || md5({text})[:16])::UBIGINT::HUGEINT"
    return f"(({unsigned} + {2**63}) % {2**64} - {2**63})::BIGINT"


def date_key(timestamp: str) -> str:
    """Return SQL that converts a timestamp to an integer yyyymmdd date key."""
    return f"strftime({timestamp}, '%Y%m%d')::BIGINT"


def url_host(url: str) -> str:
    """Return SQL that extracts the authority of a URL, or null if it has none."""
    cleaned = rf"ltrim(regexp_replace({url}, '[\t\r\n]', '', 'g'), ' ')"
    return f"nullif(regexp_extract({cleaned}, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2), '')"


def is_storefront(host: str) -> str:
    """Return SQL that checks whether the host is a storefront of the default brand."""
    return (
        rf"regexp_full_match({ascii_lower(host)}, '(www\.)?acme(\.[a-z][a-z]+){{1,2}}')"
    )
