"""Secret scanner tests. All keys, tokens and passwords are fake: valid formats filled with dummy bytes."""

import base64
import json
import random
import re
from hashlib import sha256

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import collect_dicts, physical_plan, rows
from tradeflow.llm.key_formats import detect_private_key_type
from tradeflow.llm.plans import secret_report
from tradeflow.llm.secret_scan import find_secrets


def random_bytes(length):
    return random.Random(length).randbytes(length)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_fields(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(data):
    return base64.b64encode(data).decode()


def token(header, signature_length):
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_length),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(60 + n)) for n in range(8))
)
EC = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
PKCS8 = encode_der(
    0x30,
    encode_der(2, b"\0"),
    encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
    encode_der(4, encode_der(4, random_bytes(32))),
)
ENCRYPTED = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, random_bytes(64)),
)
PUBLIC = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
    encode_der(3, random_bytes(33)),
)
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_fields(random_bytes(51), random_bytes(136))
)
WRAPPED_RSA_BASE64 = base64.encodebytes(RSA).decode().strip()


def spelled_spans(text):
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_regex, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, confirmed):
    results = sorted(
        collect_dicts(find_secrets(documents(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    spans_per_doc = [[tuple(span.values()) for span in row["spans"]] for row in results]
    return [
        [span[:3] for span in spans if span[3] == confirmed] for spans in spans_per_doc
    ]


def test_plan_reports_all_pattern_matches(spark, large_dir):
    expected = []
    for doc_id, text in read_sample_rows(large_dir, "documents", "doc_id", "text"):
        spans = spelled_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    result = secret_report(spark, large_dir)
    assert physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result)
    assert rows(result) == rows(expected)


def test_patterns_handle_boundary_cases(spark):
    texts = [
        "\U0001f600é PassWord' : 'abcdef and api_key=abcde",
        "token:token:abcdefgh toKen=abcdefgh ſecret=abcdefgh",
        "AKIA" + "X" * 15 + " AKIA" + "7" * 24 + " " + "a" * 23,
        random_text(1, 100_000) + " apikey=" + "0f" * 12,
        "a" * 300_000 + " " + "eyJ." * 50_000,
    ]
    actual = scan(spark, texts, confirmed=False)
    assert actual == list(map(spelled_spans, texts))
    assert actual[:3] == [
        [("assign", 3, 22)],
        [],
        [("access", 20, 48), ("hex", 24, 48)],
    ]


def test_encoded_keys_are_confirmed_with_exact_spans(spark):
    cases = [
        ("rsa_key", "-----BEGIN X-----\n", WRAPPED_RSA_BASE64, "\n-----END X-----"),
        (
            "rsa_key",
            '"key": "-----\\n',
            WRAPPED_RSA_BASE64.replace("\n", "\\n"),
            '\\n-----"',
        ),
        (
            "rsa_key",
            "é ",
            b64(f"-----BEGIN X-----\n{WRAPPED_RSA_BASE64}\n".encode()),
            "",
        ),
        ("ec_key", "0x", EC.hex().upper(), "."),
        ("pkcs8_key", "\U0001f600=", b64(PKCS8), " next words"),
        (
            "pkcs8_key",
            b64(random_bytes(48)) + "\n",
            b64(PKCS8),
            "\n" + b64(random_bytes(51)),
        ),
        ("encrypted_key", "", b64(ENCRYPTED), ""),
        ("openssh_key", " ", b64(OPENSSH), "\n"),
        ("signed_token", "Bearer v1.", token({"alg": "HS256"}, 32), ". Next"),
        ("signed_token", "", token({"typ": "JWT", "alg": "RS256"}, 256), ""),
    ]
    actual = scan(spark, ["".join(case[1:]) for case in cases], confirmed=True)
    assert actual == [
        [(kind, len(prefix), len(prefix + secret))] for kind, prefix, secret, _ in cases
    ]


def test_lookalikes_are_not_confirmed(spark):
    malformed_der = encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, b"\x06\x20" + random_bytes(8)),
    )
    payloads = [
        random_bytes(300),
        PUBLIC,
        RSA[:-1],
        RSA + b"\0",
        OPENSSH[:-3],
        malformed_der,
        b"plain text " * 9,
    ]
    tokens = [
        token({"alg": "HS256"}, 31),
        token({"alg": "none"}, 32),
        token(["alg"], 32),
        token({}, 32),
    ]
    assert not any(
        scan(
            spark,
            [*map(b64, payloads), *tokens, random_bytes(64).hex(), "x" * 41],
            confirmed=True,
        )
    )


def test_key_detection_handles_corrupted_and_truncated_keys():
    rng = random.Random(0)
    for key in [RSA, EC, PKCS8, ENCRYPTED, OPENSSH] * 2000:
        corrupted = bytearray(key)
        corrupted[rng.randrange(20)] = rng.randrange(256)
        detect_private_key_type(bytes(corrupted))
        assert detect_private_key_type(key[: rng.randrange(len(key))]) is None


def test_edge_cases_have_no_spans_and_empty_input_returns_no_rows(spark):
    assert rows(find_secrets(documents(spark, EDGE_CASE_DOCUMENTS))) == rows(
        [(doc[0], []) for doc in EDGE_CASE_DOCUMENTS]
    )
    assert find_secrets(documents(spark, [])).collect() == []
