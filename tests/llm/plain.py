"""Naive reference implementations that compute expected results for the corpus operators."""

import itertools
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from tillbook.llm.tokens import get_tokenizer_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(name, text, end_id):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def split_into_chunks(ids, capacity):
    """Return ``(index, start, ids)`` for each chunk. Only the first chunk may be partial."""
    bounds = itertools.pairwise(
        [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
    )
    return [(index, start, ids[start:end]) for index, (start, end) in enumerate(bounds)]


def is_luhn_valid(digits):
    values = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def extract_digits(match):
    return re.sub("[^0-9]", "", match[0])


PII_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    (
        "card",
        "[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(extract_digits(m)) <= 15),
]


SECRET_PATTERNS = [
    (
        "assign",
        """(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 12,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16),
]


def spans(patterns, text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in patterns
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


def compute_quality_signals(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        sum(not any(map(str.isalpha, word)) for word in words),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def brute_force_top_k(points, query_index, k):
    scores = (points * points[query_index]).cumsum(axis=1)[:, -1]
    order = np.argsort(-scores, kind="stable")
    return {int(index): scores[index] for index in order[order != query_index][:k]}


def brute_force_remove_repeats(texts, window):
    """Deduplicate substrings in input order, yielding each text's removed spans and remaining bytes."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        bounds = [
            i
            for i, (a, b) in enumerate(itertools.pairwise([0, *removed_mask, 0]))
            if a != b
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield list(zip(bounds[::2], bounds[1::2])), remaining


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
