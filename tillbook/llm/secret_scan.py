"""Detect and redact secrets: known patterns, and hard-to-guess values in credential contexts.

The *base* kinds are detected by pattern alone: a long value assigned to a name such as
``password`` (``assign``), an access key id (``access``) and a long hexadecimal string (``hex``).
In addition, any value found in a credential context is scored by
:class:`~tillbook.llm.guesses.GuessCostEstimator` and reported as a ``credential`` if its guess cost
is high. This distinguishes ``k7#Qz!9w`` from ``changeme``, ``YOUR_API_KEY`` and ``xxxxxxxx``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame

from tillbook.llm.guesses import COMMON_WORDS, GuessCostEstimator
from tillbook.llm.spans import Span, redact_spans, with_rewritten_text, with_spans

BASE_KINDS = ("assign", "access", "hex")

# About four billion guesses.
MIN_BITS = 32.0

_ASSIGNMENT = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

# For each base kind, a pattern that captures the value, and the value's minimum length.
_BASE_PATTERNS = (
    (_ASSIGNMENT, 12),
    (re.compile("(AKIA[A-Z0-9]+)"), 18),
    (re.compile("([0-9a-f]{16,})"), 16),
)

_CREDENTIAL_NAME_PATTERN = (
    "(?:pass(?:word|wd|wort|phrase|code)|pwd|secret|token|credentials?"
    "|(?:api|access|auth|private|secret)[_-]?key)"
)

# Credential contexts: quoted and unquoted assignments, command-line options, prose,
# Authorization headers and URLs.
_CONTEXT_PATTERNS = [
    re.compile(pattern, re.ASCII | re.IGNORECASE)
    for pattern in (
        rf"""{_CREDENTIAL_NAME_PATTERN}["']? *(?:=>|:=|[:=]) *(["'])(?P<value>[^"'\n]+)\1""",
        rf"""{_CREDENTIAL_NAME_PATTERN}["']? *[:=] *(?P<bare>[^\s"',;&=>][^\s"',;&]*)""",
        rf"""(?:--{_CREDENTIAL_NAME_PATTERN}|pass(?:word|phrase|code) is) +["']?(?P<bare>[^\s"',;]+)""",
        r"authorization: *(?:bearer|basic) +(?P<value>[A-Za-z0-9+/_.=~-]+)",
        r"://[^\s/:@]*:(?P<value>[^\s/@]+)@",
    )
]

# Variable references and template placeholders are not secrets themselves.
_PLACEHOLDER_PATTERN = re.compile(r"\$[{(].*|\$[A-Z_]+|\{\{.*|<.*>|%\w+%|\[[A-Z]+\]\W*")

# For unquoted values, also exclude plain words, function calls and dotted names.
_PROSE_OR_CODE = re.compile(
    r"[^\W\d][^\W\dA-Z]*[.!?:)]*|[A-Za-z_.]{3,}[(\[].*|[a-z_]+\.[A-Za-z_.]+"
)

_PREFILTER_PATTERN = (
    f"(?i:{_CREDENTIAL_NAME_PATTERN}|authorization)|://|AKIA|[0-9a-f]{{16}}"
)


def find_secret_spans(
    text: str, estimator: GuessCostEstimator, min_bits: float = MIN_BITS
) -> list[Span]:
    """Return secret spans sorted by start, then kind, scored by the value's guess cost in bits."""
    estimate_bits = cache(lambda value: round(estimator.bits(value), 2))
    spans = [
        Span(kind, *match.span(), estimate_bits(match[1]), True)
        for kind, (pattern, min_length) in zip(BASE_KINDS, _BASE_PATTERNS)
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    for start, end in sorted(_find_credential_offsets(text)):
        if estimate_bits(text[start:end]) >= min_bits:
            spans.append(
                Span("credential", start, end, estimate_bits(text[start:end]), False)
            )
    return sorted(spans, key=lambda span: span.start)


def _find_credential_offsets(text: str) -> set[tuple[int, int]]:
    offsets = set()
    for pattern in _CONTEXT_PATTERNS:
        [group] = pattern.groupindex
        for match in pattern.finditer(text):
            is_prose_or_code = group == "bare" and _PROSE_OR_CODE.fullmatch(
                match[group]
            )
            if not is_prose_or_code and not _PLACEHOLDER_PATTERN.fullmatch(
                match[group]
            ):
                offsets.add(match.span(group))
    return offsets


def find_secrets(
    docs: DataFrame, min_bits: float = MIN_BITS, words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end``, ``score`` and ``base`` of each secret.

    An ``assign`` span covers the name as well as the value. Spans of different kinds may overlap.
    Long texts are never truncated, and null or empty text has no spans. Rows are scanned
    independently, so duplicate rows get the same spans and empty input produces empty output.
    Other columns are preserved, including nulls, but an existing ``spans`` column is overwritten.
    """
    estimator = GuessCostEstimator(words)
    return with_spans(
        docs,
        lambda text: find_secret_spans(text, estimator, min_bits),
        _PREFILTER_PATTERN,
    )


def redact_secrets(
    docs: DataFrame,
    min_bits: float = MIN_BITS,
    words: Sequence[str] = COMMON_WORDS,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Redact the values that :func:`find_secrets` detects in ``text``. Null text stays null."""
    estimator = GuessCostEstimator(words)

    def redact(text: str) -> str:
        value_spans = [
            _trim_span_to_value(text, span)
            for span in find_secret_spans(text, estimator, min_bits)
        ]
        return redact_spans(text, value_spans, placeholder)

    return with_rewritten_text(docs, redact, _PREFILTER_PATTERN)


def _trim_span_to_value(text: str, span: Span) -> Span:
    if span.kind != "assign":
        return span
    return span._replace(start=_ASSIGNMENT.match(text, span.start).start(1))
