"""All keys, tokens and passwords in this module are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

from shopmill.llm import queries
from shopmill.llm.secret_scan import PATTERN_KINDS, find_secrets
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def compute_expected_spans(text):
    text = text or ""
    spans = [
        (*m.span(), 0)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    sorted_spans = sorted(spans, key=lambda span: (span[0], span[2]))
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, end, kind in sorted_spans
    ]


def make_random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *members):
    content = b"".join(members)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def integer(value):
    return encode_der(0x02, value.to_bytes(value.bit_length() // 8 + 1))


def rsa_key(error=0):
    p, q = 2**521 - 1, 2**607 - 1
    return encode_der(
        0x30, *map(integer, [0, p * q + error, 65537, 2**1000, p, q, 3, 5, 7])
    )


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data, headers=""):
    body = "\n".join(textwrap.wrap(encode_base64(data), 64))
    return f"-----BEGIN {label}-----\n{headers}{body}\n-----END {label}-----"


def make_jwt(header, signature_size):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        make_random_bytes(signature_size),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
PKCS8_KEY = encode_der(
    0x30,
    integer(0),
    ED25519_ALGORITHM_ID,
    encode_der(0x04, encode_der(0x04, make_random_bytes(32))),
)
EC_KEY = encode_der(
    0x30,
    integer(1),
    encode_der(0x04, make_random_bytes(32)),
    encode_der(0xA0, encode_der(0x06, bytes.fromhex("2b8104000a"))),
)
DSA_KEY = encode_der(
    0x30, *map(integer, [0, (2**127 - 1) * 2**300 + 1, 2**127 - 1, 2, 2**200, 2**100])
)
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))
)
ENCRYPTED_PKCS8_KEY = encode_der(
    0x30, PBES2_ALGORITHM_ID, encode_der(0x04, make_random_bytes(64))
)
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
OPENSSH_HEADER += encode_ssh_strings(make_random_bytes(51), make_random_bytes(136))
PEM_ENCRYPTION_HEADERS = (
    f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"
)

SECRETS = [
    ("rsa_key", encode_pem("RSA PRIVATE KEY", rsa_key())),
    ("rsa_key", encode_pem("RSA PRIVATE KEY", rsa_key()).replace("\n", "\\n")),
    ("rsa_key", encode_base64(rsa_key())),
    ("rsa_key", "\n".join(textwrap.wrap(encode_base64(rsa_key()), 76))),
    ("dsa_key", encode_pem("DSA PRIVATE KEY", DSA_KEY).replace("\n", "\r\n  ")),
    ("ec_key", EC_KEY.hex()),
    ("ec_key", EC_KEY.hex().upper()),
    ("pkcs8_key", encode_base64(PKCS8_KEY)),
    ("pkcs8_key", encode_base64(encode_pem("PRIVATE KEY", PKCS8_KEY).encode())),
    ("encrypted_key", encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED_PKCS8_KEY)),
    (
        "encrypted_key",
        encode_pem("RSA PRIVATE KEY", make_random_bytes(320), PEM_ENCRYPTION_HEADERS),
    ),
    ("openssh_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH_HEADER)),
    ("signed_token", make_jwt({"alg": "HS256", "typ": "JWT"}, 32)),
    ("signed_token", make_jwt({"kid": "1", "alg": "RS256"}, 256)),
]
NON_SECRETS = [
    encode_pem("RSA PRIVATE KEY", rsa_key()[:-1]),
    encode_pem("RSA PRIVATE KEY", rsa_key() + b"\0"),
    encode_pem("RSA PRIVATE KEY", rsa_key(error=2)),
    encode_pem("RSA PRIVATE KEY", make_random_bytes(600)),
    encode_pem(
        "PUBLIC KEY",
        encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(0x03, make_random_bytes(33))),
    ),
    encode_pem("OPENSSH PRIVATE KEY", OPENSSH_HEADER[:-3]),
    "-----BEGIN PRIVATE KEY-----\nyour key goes here\n-----END PRIVATE KEY-----",
    encode_base64(
        encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(0x04, make_random_bytes(32)))
    ),
    encode_base64(make_random_bytes(3_000)),
    encode_base64(b"Plain words that were encoded for no good reason."),
    make_jwt({"alg": "HS256"}, 33),
    make_jwt({"alg": ["HS256"]}, 32),
    make_jwt({"typ": "JWT"}, 32),
    "A" * 300_000,
    "-----BEGIN X----- " * 20_000,
    "eyJ." * 50_000,
]


def find_spans_by_id(spark, rows):
    results = collect_rows(
        find_secrets(with_conflicting_columns(documents(spark, rows)))
    )
    return [
        (row["doc_id"], [tuple(span.values()) for span in row["spans"]])
        for row in results
    ]


def test_confirms_only_well_formed_secrets(spark):
    texts = [text for _, text in SECRETS] + NON_SECRETS
    spans_by_id = dict(
        find_spans_by_id(
            spark, [(n, f"é😀 key={text}\nmore") for n, text in enumerate(texts)]
        )
    )
    confirmed = [
        [s for s in spans_by_id[n] if s[0] not in PATTERN_KINDS]
        for n in range(len(texts))
    ]
    assert confirmed[: len(SECRETS)] == [
        [(kind, 7, 7 + len(text))] for kind, text in SECRETS
    ]
    assert not any(confirmed[len(SECRETS) :])
    assert spans_by_id[5][0] == ("hex", 7, 7 + len(EC_KEY.hex()))


def test_patterns_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"=:'\" \n😀",
        "ToKen",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "passwd",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "abc", "token="]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(100, 600)
    ]
    expected = [(row[0], compute_expected_spans(row[1])) for row in rows]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(PATTERN_KINDS)
    assert sorted(map(repr, find_spans_by_id(spark, rows))) == sorted(
        map(repr, expected)
    )
    assert find_spans_by_id(spark, []) == []


def test_assignment_span_includes_name_and_requires_min_value_length(spark):
    texts = ['é😀 API_Key" : "abcdef"', "password = abcde", f"token={'0a' * 12}"]
    assert dict(find_spans_by_id(spark, enumerate(texts))) == {
        0: [("assign", 3, 21)],
        1: [],
        2: [("assign", 0, 30), ("hex", 6, 30)],
    }


def test_sample_report(spark, sample_dir):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = compute_expected_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised.encode()).hexdigest(),
                serialised,
                0,
            )
        )
    assert_rows(queries.secret_report(spark, sample_dir), expected)
