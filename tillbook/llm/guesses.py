"""Estimate password strength from a value's minimum-cost segmentation into guessable patterns.

Based on Wheeler, "zxcvbn: low-budget password strength estimation", USENIX Security 2016. Costs
are in bits (log2 of the number of guesses), so segment costs are additive. Each pattern type
yields a bounded number of segments per character, which keeps the running time linear. Segments
are scored as a stream, so memory use stays low even for a multi-megabyte hex dump.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise, product
from math import inf, log2
from operator import attrgetter
from typing import NamedTuple

# Common passwords and words used in documentation placeholders, most likely first.
COMMON_WORDS = tuple("""
    password admin secret test example changeme your token key api here default none null true
    false root user guest login pass welcome letmein master hello dummy sample demo placeholder
    redacted hidden required optional string value empty undefined insert enter replace change
    this the new old my me with goes access auth client private public local dev server
    database service account config env get set name todo foo bar baz dragon monkey love you
    iloveyou sunshine princess football baseball shadow superman batman trust freedom whatever
    summer winter spring autumn correct horse battery staple super strong secure random
    """.split())

# Per-segment penalty for guessing its start position and pattern type.
SEGMENT_BITS = 1.0

_MAX_REPEAT_UNIT_LENGTH = 32
_YEARS = range(1900, 2050)
_LEET_SUBSTITUTIONS = str.maketrans("4@3105$7", "aaeiosst")
_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_ALPHABETS = (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^A-Za-z0-9]", 33))

# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: (row, indent + 2 * column)
    for row, (unshifted, shifted, indent) in enumerate(_KEYBOARD)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, shifted, _ in _KEYBOARD))
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19[0-9]|20[0-4])[0-9]"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), len(_YEARS))] + [
    (re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"), 3 * 366 * num_years)
    for year, num_years in ((_YEAR, len(_YEARS)), ("[0-9][0-9]", 100))
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]


class Segment(NamedTuple):
    """A ``pattern`` match from ``start`` to ``end`` (exclusive), with its guess cost in ``bits``."""

    pattern: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimate guess cost from built-in patterns and a list of ``words``, most likely first."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        ranked_words = dict.fromkeys(word.translate(_LOWER_CASE) for word in words)
        self._ranks = {word: rank for rank, word in enumerate(ranked_words, 1)}
        self._lengths = sorted({len(word) for word in ranked_words if word})

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost in bits, or 0 for an empty value."""
        return sum(segment.bits + SEGMENT_BITS for segment in self.segmentation(value))

    def segmentation(self, value: str) -> list[Segment]:
        """Find the minimum-cost segmentation of ``value`` by dynamic programming over prefixes."""
        bits_per_char = brute_force_bits(value)
        matches = self.patterns(value)
        match = next(matches, None)
        # For each prefix, track its cost and the start and pattern of its last segment.
        costs = array("d", [0])
        starts = array("q", [0])
        patterns = [""]
        brute_force_start, brute_force_cost = 0, inf
        for end in range(1, len(value) + 1):
            # The best brute-force span ending here either extends the previous span or starts a new one.
            if costs[end - 1] < brute_force_cost:
                brute_force_start = end - 1
                brute_force_cost = costs[end - 1]
            brute_force_cost += bits_per_char
            pattern = "brute_force"
            start = brute_force_start
            cost = brute_force_cost
            while match and match.end == end:
                if costs[match.start] + match.bits < cost:
                    pattern = match.pattern
                    start = match.start
                    cost = costs[match.start] + match.bits
                match = next(matches, None)
            costs.append(cost + SEGMENT_BITS)
            starts.append(start)
            patterns.append(pattern)

        segments, end = [], len(value)
        while end:
            bits = costs[end] - costs[starts[end]] - SEGMENT_BITS
            segments.append(Segment(patterns[end], starts[end], end, bits))
            end = starts[end]
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield all word, date, repeat, keyboard walk and sequence matches, ordered by end offset."""
        lowercased = value.translate(_LOWER_CASE)
        variants = dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_SUBSTITUTIONS)]
        )
        variant_length_pairs = product(variants, self._lengths)
        unit_lengths = range(1, min(len(value) // 2, _MAX_REPEAT_UNIT_LENGTH) + 1)
        return heapq.merge(
            *(
                self._words(value, variant, length)
                for variant, length in variant_length_pairs
            ),
            *(
                _match_dates(value, regex, num_guesses)
                for regex, num_guesses in _DATE_PATTERNS
            ),
            *(self._repeats(value, length) for length in unit_lengths),
            _match_keyboard_walks(value),
            *(_match_sequences(value, step) for step in (1, -1)),
            key=attrgetter("end"),
        )

    def _words(self, value: str, variant: str, length: int) -> Iterator[Segment]:
        for start in range(len(value) - length + 1):
            end = start + length
            if rank := self._ranks.get(word := variant[start:end]):
                original = value[start:end]
                substitutions = sum(
                    a != b for a, b in zip(original.translate(_LOWER_CASE), word)
                )
                yield Segment(
                    "word",
                    start,
                    end,
                    log2(rank) + substitutions + _capitalization_bits(original),
                )

    def _repeats(self, value: str, length: int) -> Iterator[Segment]:
        for match in re.finditer(rf"(?s)(.{{{length}}})\1+", value):
            unit = match[1]
            if unit not in (unit + unit)[1:-1]:
                bits = self.bits(unit) + log2(len(match[0]) / length)
                yield Segment("repeat", *match.span(), bits)


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in ``value``."""
    return log2(
        sum(size for char_class, size in _ALPHABETS if re.search(char_class, value))
        or 1
    )


def _capitalization_bits(word: str) -> int:
    if word == word.lower():
        return 0
    return 1 if word in (word.upper(), word.capitalize()) else len(word)


def _match_dates(value: str, regex: re.Pattern, num_guesses: int) -> Iterator[Segment]:
    for match in regex.finditer(value):
        separator_bits = 0 if match[1].isdigit() else 2
        yield Segment("date", *match.span(1), log2(num_guesses) + separator_bits)


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    for start, end in _find_runs(
        value, lambda a, b: _key_offset(a, b) in _ADJACENT_KEY_OFFSETS
    ):
        keys = value[start:end]
        straight_runs = len(list(groupby(_key_offset(a, b) for a, b in pairwise(keys))))
        shift_changes = len(list(groupby(key in _SHIFTED_KEYS for key in keys))) - 1
        path_bits = straight_runs * log2(
            len(_ADJACENT_KEY_OFFSETS) * len(keys) / straight_runs
        ) + shift_changes * log2(len(keys))
        yield Segment(
            "keyboard_walk", start, end, log2(len(_KEY_POSITIONS)) + path_bits
        )


def _key_offset(key: str, next_key: str) -> tuple[int, int] | None:
    pos = _KEY_POSITIONS.get(key)
    next_pos = _KEY_POSITIONS.get(next_key)
    return (next_pos[0] - pos[0], next_pos[1] - pos[1]) if pos and next_pos else None


def _match_sequences(value: str, step: int) -> Iterator[Segment]:
    for start, end in _find_runs(value, lambda a, b: ord(b) - ord(a) == step):
        bits = brute_force_bits(value[start]) + log2(2 * (end - start))
        yield Segment("sequence", start, end, bits)


def _find_runs(
    value: str, predicate: Callable[[str, str], bool]
) -> Iterator[tuple[int, int]]:
    """Yield maximal spans of three or more characters whose adjacent pairs satisfy ``predicate``."""
    start = 0
    for is_run, steps in groupby(predicate(a, b) for a, b in pairwise(value)):
        count = sum(1 for _ in steps)
        if is_run and count >= 2:
            yield start, start + count + 1
        start += count
