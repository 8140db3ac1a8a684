"""Text quality signals computed using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_remove,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.columns import bind_once

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to in is that it for was with as be by this are from have
    der die und das den von zu mit ist nicht sich auf für ein eine dem
    le la les de des du et un une est dans qui pas pour au
    el los las y en que del se por con para no su al
    """.split())

_SPACE = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3

# A window's hash and position are packed into one long, so a plain sort groups equal windows.
_POSITION_BITS = 30


def compute_text_signals(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, ``n_repeat_words`` the words covered by repeated word trigrams,
    and ``n_stop_words`` the distinct stop words.
    """

    def tokenize(full_text: Column) -> Column:
        return struct(
            full_text.alias("text"),
            array_remove(split(full_text, f"[{_SPACE}]+"), "").alias("words"),
            F.filter(
                split(full_text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ).alias("lines"),
            # Prose is mostly lowercase letters, so stripping them makes the counts below cheap.
            regexp_replace(full_text, "[a-z ]+", "").alias("marks"),
        )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        letterless_pattern = lit(rf"[{_SPACE}][^\p{{L}}{_SPACE}]++(?![^{_SPACE}])")
        char_patterns = {
            "n_symbols": "[#*$%&|<>]",
            "n_capitals": r"\p{Lu}",
            "n_digits": "[0-9]",
            "n_non_letters": rf"[^\p{{L}}\p{{M}}{_SPACE}]",
            "n_exclamations": "!",
            "n_sentence_ends": "[.?!。]",
        }
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_distinct_words": size(array_distinct(words)),
            "n_stop_words": size(array_intersect(words, lit(list(stop_words)))),
            "n_letterless_words": regexp_count(
                concat(lit(" "), parts["text"]), letterless_pattern
            ),
            "n_repeat_words": bind_once(
                _find_repeated_windows(words), _count_covered_words
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{
                name: regexp_count(parts["marks"], lit(pattern))
                for name, pattern in char_patterns.items()
            },
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return bind_once(bind_once(text, tokenize), compute_counts)


def _find_repeated_windows(words: Column) -> Column:
    """Return the sorted start positions of the windows that occur more than once.

    Hashing selects a few candidates, whose words are then compared to rule out hash collisions.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def get_window(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(_WINDOW_WORDS)]

    def pack_window(_: Column, position: Column) -> Column:
        return shiftleft(xxhash64(*get_window(position)), _POSITION_BITS).bitwiseOR(
            position
        )

    def unpack_window(packed: Column) -> Column:
        position = packed.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_window(position)).alias("words"),
            position.alias("place"),
        )

    starts = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    candidates = _keep_duplicates_by_key(
        transform(starts, pack_window),
        lambda packed: shiftright(packed, _POSITION_BITS),
    )
    repeated = _keep_duplicates_by_key(
        transform(candidates, unpack_window), lambda window: window["words"]
    )
    return sort_array(repeated["place"])


def _keep_duplicates_by_key(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements with a non-unique ``key``, which must be their primary sort key."""

    def keep_duplicates(sorted_elements: Column) -> Column:
        def is_duplicate(element: Column, index: Column) -> Column:
            prev_element = get(sorted_elements, index - 1)
            next_element = get(sorted_elements, index + 1)
            return (key(element) == key(prev_element)) | (
                key(element) == key(next_element)
            )

        return F.filter(sorted_elements, is_duplicate)

    return bind_once(sort_array(elements), keep_duplicates)


def _count_covered_words(places: Column) -> Column:
    def count_new_words(position: Column, index: Column) -> Column:
        return least(position - get(places, index - 1), lit(_WINDOW_WORDS))

    return aggregate(transform(places, count_new_words), lit(0), lambda acc, x: acc + x)
