"""Detect credentials in documents by regex matching and by decoding and parsing candidates.

Long base64 or hex strings are mostly harmless, so they are reported as keys or tokens only after
their decoded structure is validated. Each pattern first runs over a whole Arrow batch as a
vectorised prefilter, so Python processes only the matching texts. No shuffle is needed.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_format,
)

# Kinds detected by regex alone, in the order they are reported when spans have the same start.
PATTERN_KINDS = ("assign", "access", "hex")

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Maps each of those kinds to a regex that captures the secret, and the secret's minimum length.
_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Every encoded key or token contains a match for this pattern.
_ENCODED_PREFILTER = r"[\w+/-]{40}|-----BEGIN "
_CANDIDATE = re.compile(
    r"""
      -----BEGIN\ [A-Z0-9 ]++----- (?P<armoured> (?:[^-]++|-(?!-))*+ ) -----END\ [A-Z0-9 ]++-----
    | (?<![\w-]) (?P<header> e[wy][\w-]{8,}+ ) \. [\w-]*+ \. (?P<signature> [\w-]{40,}+ )
    """,
    re.ASCII | re.VERBOSE,
)
_BARE_BASE64 = re.compile(
    r"(?<![\w+/-])[\w+/-]{40,}+(?:\r?\n[ \t]*+[\w+/-]++)*+={0,2}", re.ASCII
)
_LINE = re.compile(r"\S+")
# Separators between the lines of a PEM key, including one embedded in string literals.
_BREAKS = re.compile(r"""\\[nr]|[\s"',]""")
_CIPHER_HEADERS = re.compile(
    r"Proc-Type: *4,ENCRYPTED(?:\s|\\[nr])+DEK-Info: *[\w-]+,[0-9A-F]{16,32}"
)
_CIPHER_BLOCK_BYTES = 8
# Maximum number of nested encodings, as in a PEM file stored as base64.
_MAX_DECODE_DEPTH = 3

_Span = tuple[str, int, int]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and secret `spans` as `(kind, start, end)`, ordered by start.

    Offsets are in code points, and the end is exclusive. Spans of different kinds may overlap.

    - `assign`: six or more characters assigned to a password, secret, token or API key. The
      span is the whole assignment, from that name to the end of the value.
    - `access`: an AWS access key id. `hex`: 24 or more lower-case hex digits.
    - `rsa_key`, `dsa_key`, `ec_key`, `pkcs8_key`, `encrypted_key`, `openssh_key`: a private key
      with consistent nested length fields, encoded as PEM, bare base64, hex or a combination.
    - `signed_token`: a JWT whose header parses and is consistent with its signature length.

    A null or empty text has no spans. Duplicate rows and null ids are scanned like any other row,
    and other columns are ignored.
    """
    scan_udf = F.arrow_udf(
        _scan_texts, "array<struct<kind string, start long, end long>>"
    )
    return docs.select(F.col("doc_id").cast("long"), scan_udf("text").alias("spans"))


def _scan_texts(texts: pa.Array) -> pa.Array:
    def find_matching_rows(pattern: str) -> Iterator[tuple[int, str]]:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()
        return (
            (row, texts[row].as_buffer().to_pybytes().decode(errors="replace"))
            for row in rows
        )

    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _PATTERNS.items():
        for row, text in find_matching_rows(pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            spans_by_row[row] += [
                (kind, *match.span())
                for match in matches
                if len(match[1]) >= min_length
            ]
    for row, text in find_matching_rows(_ENCODED_PREFILTER):
        spans_by_row[row] += _find_validated_spans(text, _MAX_DECODE_DEPTH)
    return pa.array(
        [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
        _SPANS_ARROW_TYPE,
    )


def _find_validated_spans(text: str, max_depth: int) -> Iterator[_Span]:
    """Yield the spans of valid PEM keys and signed tokens, and of encoded secrets between them."""
    cursor = 0
    for match in _CANDIDATE.finditer(text):
        if match["armoured"] is not None:
            kind = _classify_armoured_key(match["armoured"])
        else:
            parts = map(decode_base64, match.group("header", "signature"))
            kind = "signed_token" if is_signed_token(*parts) else None
        if kind:
            yield from _find_bare_spans(text, cursor, match.start(), max_depth)
            yield kind, *match.span()
            cursor = match.end()
    yield from _find_bare_spans(text, cursor, len(text), max_depth)


def _classify_armoured_key(body: str) -> str | None:
    body, n_cipher_headers = _CIPHER_HEADERS.subn("", body)
    data = decode_base64(_BREAKS.sub("", body))
    if n_cipher_headers:
        return (
            "encrypted_key" if data and len(data) % _CIPHER_BLOCK_BYTES == 0 else None
        )
    return detect_private_key_format(data)


def _find_bare_spans(
    text: str, start: int, end: int, max_depth: int
) -> Iterator[_Span]:
    """Yield the spans of secrets encoded as bare base64 or hex.

    A candidate may be wrapped at a fixed width, so it is tried whole and then line by line.
    """
    for match in _BARE_BASE64.finditer(text, start, end):
        lines = [line.span() for line in _LINE.finditer(text, *match.span())]
        width = lines[0][1] - lines[0][0]
        n_full_lines = next(
            (n for n, (a, b) in enumerate(lines) if b - a != width), len(lines)
        )
        multiline_spans = (
            [(match.start(), stop)]
            for _, stop in lines[max(n_full_lines - 1, 1) : n_full_lines + 1]
        )
        for spans in (*multiline_spans, lines):
            classified = [
                (_classify_bare_encoding("".join(text[a:b].split()), max_depth), a, b)
                for a, b in spans
            ]
            if validated := [span for span in classified if span[0]]:
                yield from validated
                break


def _classify_bare_encoding(encoded: str, max_depth: int) -> str | None:
    try:
        data = bytes.fromhex(encoded.removeprefix("0x"))
    except ValueError:
        data = decode_base64(encoded)
    if max_depth > 1 and data.isascii():
        return next(
            (kind for kind, *_ in _find_validated_spans(data.decode(), max_depth - 1)),
            None,
        )
    return detect_private_key_format(data)
