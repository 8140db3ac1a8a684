"""Detect and redact PII using regex patterns, validators and context-based scoring.

Email and IPv4 addresses, long card numbers and international phone numbers are *base* kinds, which
are reported whenever they are valid. Other kinds are more prone to false positives and are reported
only if their score reaches a threshold. All patterns run in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame

from tillbook.llm.spans import Span, redact_spans, with_rewritten_text, with_spans

THRESHOLD = 0.5

# Context window in characters before and after a span, and the score adjustment for a context word.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
CONTEXT_WEIGHT = 0.35

# Context words that suggest a number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = "order invoice serial sku isbn tracking version build release"

_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class Recognizer:
    """Pattern-based recognizer for one kind of PII.

    ``confirm`` returns the length of a match's valid prefix, or 0. ``score`` is the initial score of
    a validated span, before adjusting for the ``supporting`` and ``opposing`` context words (both
    lowercase and space-separated). ``trigger`` is an RE2 pattern that occurs in every match.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[str], int] = len
    supporting: str = ""
    opposing: str = _NON_PII_CONTEXT_WORDS
    base: bool = False
    trigger: str = "[0-9]"

    def spans(self, text: str) -> Iterator[Span]:
        """Yield validated, non-overlapping matches as scored spans, from left to right."""
        pattern, pos = regex.compile(self.pattern), 0
        while match := pattern.search(text, pos):
            start = match.start()
            length = self.confirm(match[0])
            pos = start + length if length else max(match.end(), start + 1)
            if length:
                yield Span(
                    self.kind, start, pos, self._score(text, start, pos), self.base
                )

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
        words = set(_WORD.findall(context.lower()))
        has_supporting = not words.isdisjoint(self.supporting.split())
        has_opposing = not words.isdisjoint(self.opposing.split())
        return round(
            min(
                max(self.score + CONTEXT_WEIGHT * (has_supporting - has_opposing), 0.0),
                1.0,
            ),
            4,
        )


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN, given without spaces, has valid check digits."""
    rotated = iban[4:] + iban[:4]
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _validate_ipv4(value: str) -> int:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return (
        len(value)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else 0
    )


def _validate_long_card(value: str) -> int:
    digits = _extract_digits(value)
    return len(value) if 16 <= len(digits) <= 19 and passes_luhn(digits) else 0


def _validate_short_card(value: str) -> int:
    digits = _extract_digits(value)
    has_issuer = 13 <= len(digits) <= 15 and digits[0] in "34"
    return len(value) if has_issuer and passes_luhn(digits) else 0


def _validate_phone(value: str) -> int:
    return len(value) if 8 <= len(_extract_digits(value)) <= 15 else 0


def _validate_iban(value: str) -> int:
    # The match may include trailing uppercase words, so drop groups from the end until it is valid.
    while len(iban := value.replace(" ", "")) >= 15:
        if len(iban) <= 34 and passes_mod_97(iban):
            return len(value)
        value = value.rpartition(" ")[0]
    return 0


def _validate_ssn(value: str) -> int:
    area = value[:3]
    group = value[4:6]
    serial = value[7:]
    never_issued = (
        area in ("000", "666") or area >= "900" or group == "00" or serial == "0000"
    )
    return 0 if never_issued else len(value)


def _validate_routing_number(value: str) -> int:
    checksum = sum(weight * int(digit) for weight, digit in zip((3, 7, 1) * 3, value))
    return len(value) if checksum and checksum % 10 == 0 else 0


def _validate_ipv6(value: str) -> int:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return 0
    return len(value) if sum(map(bool, value.split(":"))) >= 3 else 0


_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
_CARD_WORDS = "card credit debit visa mastercard amex payment karte carte tarjeta"
_PHONE_WORDS = "phone tel telephone mobile cell call fax telefon téléphone teléfono"
_HOST_WORDS = "ip address host client server login"

RECOGNIZERS = (
    Recognizer(
        "email",
        # Anchor at the search position or the start of a local-part run to keep matching linear.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting="email mail contact courriel correo",
        opposing="",
        base=True,
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        _validate_ipv4,
        _HOST_WORDS,
        base=True,
    ),
    Recognizer("card", _DIGIT_RUN, 0.7, _validate_long_card, _CARD_WORDS, base=True),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _validate_phone,
        _PHONE_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.85,
        _validate_iban,
        "iban account bank transfer konto compte cuenta",
    ),
    Recognizer("short_card", _DIGIT_RUN, 0.4, _validate_short_card, _CARD_WORDS),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        0.4,
        _validate_ssn,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        0.2,
        _validate_routing_number,
        "routing aba bank wire",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}+(?!\w|[ .-][0-9])",
        0.25,
        _validate_phone,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        0.6,
        _validate_ipv6,
        _HOST_WORDS,
        trigger=":[0-9A-Fa-f]{0,4}:",
    ),
)


def find_pii_spans(
    text: str,
    threshold: float = THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> list[Span]:
    """Return the PII spans in ``text``, ordered by recognizer and then by start offset."""
    candidates = (span for recognizer in recognizers for span in recognizer.spans(text))
    return [span for span in candidates if span.base or span.score >= threshold]


def find_pii(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end``, ``score`` and ``base`` of each PII match.

    Spans of different kinds may overlap. Text is never truncated, and null or empty text has no
    spans. Rows are processed independently, so duplicates get the same spans and empty input returns
    an empty result. An existing ``spans`` column is overwritten; other columns are preserved,
    including nulls.
    """
    return with_spans(
        docs,
        lambda text: find_pii_spans(text, threshold, recognizers),
        _build_trigger_pattern(recognizers),
    )


def redact_pii(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    placeholder: str = "[{kind}]",
) -> DataFrame:
    """Redact the spans that :func:`find_pii` detects in ``text``. Null text stays null."""

    def redact(text: str) -> str:
        return redact_spans(
            text, find_pii_spans(text, threshold, recognizers), placeholder
        )

    return with_rewritten_text(docs, redact, _build_trigger_pattern(recognizers))


def _build_trigger_pattern(recognizers: Sequence[Recognizer]) -> str:
    return "|".join(sorted({recognizer.trigger for recognizer in recognizers}))
