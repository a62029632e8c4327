"""Detect secret key material by its structure.

Public keys, certificates and bytes that merely look random are not secrets and return None.
"""

import base64
import json
import re

# Member tags of the DER sequence for each private key format: 02 is an integer, 04 an octet
# string, 30 a sequence, and a0, a1 and 81 are optional fields (RFC 8017, 5958 and 5915).
_DER_LAYOUTS = {
    "rsa_key": re.compile("(02){9}(30)?"),
    "dsa_key": re.compile("(02){6}"),
    "ec_key": re.compile("0204(a0)?(a1)?"),
    "pkcs8_key": re.compile("023004(a0)?(81|a1)?"),
    "encrypted_key": re.compile("3004"),
}
_SEQUENCE, _OBJECT_ID = 0x30, 0x06
# OID prefixes of the password-based ciphers in PKCS #5 and PKCS #12.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_MIN_KEY_BYTES = 16

_OPENSSH_SIGNATURE = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each JWT signing algorithm (RFC 7518 and 8037).
_RSA_SIZES = range(128, 1025, 32)
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "RS256": _RSA_SIZES,
    "RS384": _RSA_SIZES,
    "RS512": _RSA_SIZES,
    "PS256": _RSA_SIZES,
    "PS384": _RSA_SIZES,
    "PS512": _RSA_SIZES,
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if the whole of `data` is a private key, otherwise None."""
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_SIGNATURE)
            else _detect_der_format(data)
        )
    except (ValueError, IndexError):
        return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return True if the header is a JSON object whose `alg` matches the signature size."""
    try:
        return len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _detect_der_format(data: bytes) -> str | None:
    if data[0] != _SEQUENCE:
        return None
    ((_, content),) = _parse_der_members(data)
    tags, values = zip(*_parse_der_members(content))
    layout = bytes(tags).hex()
    kind = next(
        (kind for kind, pattern in _DER_LAYOUTS.items() if pattern.fullmatch(layout)),
        None,
    )
    if kind is None or max(map(len, values)) < _MIN_KEY_BYTES:
        return None
    if kind == "encrypted_key":
        (tag, cipher_oid), *_ = _parse_der_members(values[0])
        return (
            kind
            if tag == _OBJECT_ID and cipher_oid.startswith(_PASSWORD_CIPHERS)
            else None
        )
    version, *numbers = map(int.from_bytes, values)
    validators = {
        "rsa_key": lambda: numbers[0] == numbers[3] * numbers[4],
        "dsa_key": lambda: 0 < numbers[4] < numbers[1] and numbers[0] % numbers[1] == 1,
        "ec_key": lambda: version == 1,
        "pkcs8_key": lambda: (
            _parse_der_members(values[1])[0][0] == _OBJECT_ID
            and len(_parse_der_members(values[2])) == 1
        ),
    }
    return kind if version in (0, 1) and validators[kind]() else None


def _parse_der_members(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER values into `(tag, content)` pairs. The values must span `data` exactly."""
    members, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        size = data[offset + 1]
        offset = offset + 2
        if size >= 0x80:
            num_octets = size - 0x80
            size = int.from_bytes(data[offset : offset + num_octets])
            offset = offset + num_octets
        members.append((tag, data[offset : offset + size]))
        offset += size
    if offset != len(data):
        raise ValueError("A value runs past the end of what holds it.")
    return members


def _detect_openssh_format(data: bytes) -> str | None:
    """Check the layout: cipher, KDF, KDF options, key count, public keys, private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(min(count, len(data))):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(len(_OPENSSH_SIGNATURE), 3)
    num_keys = int.from_bytes(data[offset : offset + 4])
    return (
        "openssh_key"
        if num_keys and skip_strings(offset + 4, num_keys + 1) == len(data)
        else None
    )
