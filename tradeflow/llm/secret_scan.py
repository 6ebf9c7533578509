"""Detect credentials in text by regex matching and structural validation of decoded payloads."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, transform

from tradeflow.llm.corpus import doc_id, sanitised_text
from tradeflow.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_type,
)

Span = tuple[str, int, int]


class SecretPattern(NamedTuple):
    """A detection rule that reports matches whose capture group `group` has at least `min_length` characters.

    `pattern` must be valid in both RE2, which prefilters the texts, and Python's `re`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Base64 may be wrapped with whitespace or, inside a quoted string, with escaped newlines.
_LINE_BREAK = r"(?:\s|\\[nr])+"
_BASE64_LINE = r"[A-Za-z0-9+/]{40,}"
_BASE64_RUN = rf"(?:\\n)?({_BASE64_LINE}(?:{_LINE_BREAK}{_BASE64_LINE})*)({_LINE_BREAK}[A-Za-z0-9+/]+)?={{0,2}}"
_HEX_RUN = r"[0-9a-fA-F]{64,}"
_DOTTED_RUN = r"[A-Za-z0-9_.-]{60,}"
_ENCODED_PREFILTER = r"[A-Za-z0-9+/_-]{40}"
_MAX_DECODE_DEPTH = 3
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretPattern] = SECRET_PATTERNS
) -> DataFrame:
    """Find the secrets in each document (`doc_id`, `text`) in a single pass, without a shuffle.

    Returns one row per input row: `doc_id` and `spans`, a list of (`kind`, `start`, `end`,
    `confirmed`) in code points, end exclusive. Each rule's leftmost non-overlapping matches are
    reported. A base64 or hex string is added as `confirmed` only if it decodes to a complete private
    key, a signed token, or text that contains one.

    Spans may overlap. They are sorted by start, then by the order of `rules`, with confirmed spans
    last. Null or empty texts have no spans, and long texts are scanned in full. Null ids and duplicate
    rows pass through. Empty input produces empty output.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule in rules:
            for row, text in _iter_matching_texts(texts, rule.pattern):
                spans_by_row[row] += _find_pattern_matches(text, rule)
        for row, text in _iter_matching_texts(texts, _ENCODED_PREFILTER):
            spans_by_row[row] += _find_confirmed_secrets(text)
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            pa.list_(_SPAN_TYPE),
        )

    rule_kinds = [rule.kind for rule in rules]
    annotated_spans = transform(
        "spans",
        lambda span: span.withField("confirmed", ~span["kind"].isin(rule_kinds)),
    )
    return docs.select(doc_id(), scan(sanitised_text()).alias("spans")).withColumn(
        "spans", annotated_spans
    )


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for matching texts, without converting the others to Python strings."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def _find_pattern_matches(text: str, rule: SecretPattern) -> Iterator[Span]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        if len(match[rule.group]) >= rule.min_length:
            yield rule.kind, *match.span()


def _find_confirmed_secrets(
    text: str, max_depth: int = _MAX_DECODE_DEPTH
) -> Iterator[Span]:
    yield from _find_signed_tokens(text)
    for match in re.finditer(_HEX_RUN, text):
        if len(match[0]) % 2 == 0 and (
            kind := _detect_secret_type(bytes.fromhex(match[0]), max_depth)
        ):
            yield kind, *match.span()
    for match in re.finditer(_BASE64_RUN, text, re.ASCII):
        # A short last line may just be the next word of the text, and each full line may be a separate key.
        start = match.start(1)
        candidates = dict.fromkeys(
            [(start, match.end()), (start, match.start(2) if match[2] else match.end())]
        )
        if full_span := next(
            filter(
                None, (_base64_span(text, *bounds, max_depth) for bounds in candidates)
            ),
            None,
        ):
            yield full_span
        else:
            lines = re.compile(_BASE64_LINE + "={0,2}").finditer(
                text, start, match.end()
            )
            unchecked_lines = (
                line.span() for line in lines if line.span() not in candidates
            )
            yield from filter(
                None, (_base64_span(text, *line, max_depth) for line in unchecked_lines)
            )


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for match in re.finditer(_DOTTED_RUN, text):
        parts, start = match[0].split("."), match.start()
        for token_parts in zip(parts, parts[1:], parts[2:]):
            if is_signed_token(*token_parts):
                yield "signed_token", start, start + len(".".join(token_parts))
            start += len(token_parts[0]) + 1


def _base64_span(text: str, start: int, end: int, max_depth: int) -> Span | None:
    try:
        data = decode_base64(re.sub(_LINE_BREAK, "", text[start:end]))
    except ValueError:
        return None
    kind = _detect_secret_type(data, max_depth)
    return (kind, start, end) if kind else None


def _detect_secret_type(data: bytes, max_depth: int) -> str | None:
    """Detect the secret type of decoded bytes. Text is rescanned, since key files are often double-encoded."""
    if kind := detect_private_key_type(data):
        return kind
    nested_spans = (
        _find_confirmed_secrets(data.decode(), max_depth - 1)
        if max_depth > 1 and data.isascii()
        else ()
    )
    return next((kind for kind, _, _ in nested_spans), None)
