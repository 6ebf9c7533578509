"""Detect private keys and signed tokens by validating their structure."""

import base64
import json
import re

# The DER tags of the members of each private key structure (RFC 8017, 5915 and 5958):
# 02 integer, 04 octet string, 30 sequence, and 81, A0 and A1 for optional members.
_DER_LAYOUTS = {
    "rsa_key": rb"\x02{9}\x30?",
    "dsa_key": rb"\x02{6}",
    "ec_key": rb"\x02\x04\xA0?\xA1?",
    "pkcs8_key": rb"\x02\x30\x04\xA0?[\x81\xA1]?",
    "encrypted_key": rb"\x30\x04",
}
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_OBJECT_ID = b"\x06"
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths in bytes for each algorithm (RFC 7518 and 8037).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{padding}{bits}": range(128, 1025)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, padded or not. Raises `ValueError` for an invalid length."""
    text = text.rstrip("=")
    return base64.urlsafe_b64decode(text + "=" * (-len(text) % 4))


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if `data` is exactly one private key, else None (e.g. public keys, certificates)."""
    try:
        return (
            _detect_openssh_key_type(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key_type(data)
        )
    except ValueError:
        return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that the JSON header names a known algorithm and the signature length is valid for it."""
    try:
        decode_base64(payload)
        algorithm = json.loads(decode_base64(header))["alg"]
        return len(decode_base64(signature)) in _SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _detect_der_key_type(data: bytes) -> str | None:
    ((tag, body),) = _der_members(data)
    if tag != _SEQUENCE:
        return None
    tags, values = zip(*_der_members(body))
    key_type = next(
        (
            name
            for name, layout in _DER_LAYOUTS.items()
            if re.fullmatch(layout, bytes(tags))
        ),
        None,
    )
    if key_type == "encrypted_key":
        return key_type if values[0][2:].startswith(_PASSWORD_CIPHERS) else None
    is_algorithm_valid = key_type != "pkcs8_key" or values[1].startswith(_OBJECT_ID)
    return key_type if values[0] in (b"\0", b"\1") and is_algorithm_valid else None


def _der_members(data: bytes, max_depth: int = 8) -> list[tuple[int, bytes]]:
    """Parse DER into (tag, value) pairs. Raises `ValueError` on invalid lengths, down to `max_depth`."""
    members, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            length_octets = length - 0x80
            length = int.from_bytes(data[offset : offset + length_octets])
            offset = offset + length_octets
        if offset + length > len(data):
            raise ValueError("a member is longer than what holds it")
        members.append((tag, data[offset : offset + length]))
        if tag & _CONSTRUCTED and max_depth:
            _der_members(members[-1][1], max_depth - 1)
        offset += length
    return members


def _detect_openssh_key_type(data: bytes) -> str | None:
    """Match the OpenSSH layout: cipher, KDF, KDF options, a key count of 1, public key, private key."""

    def skip_field(offset: int) -> int:
        return offset + 4 + int.from_bytes(data[offset : offset + 4])

    count_offset = skip_field(skip_field(skip_field(len(_OPENSSH_MAGIC))))
    has_one_key = data[count_offset : count_offset + 4] == b"\0\0\0\1"
    return (
        "openssh_key"
        if has_one_key and skip_field(skip_field(count_offset + 4)) == len(data)
        else None
    )
