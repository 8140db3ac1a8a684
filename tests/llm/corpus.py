"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()
_FUNCTION_WORDS = "the of and to in is that it for was with as".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
row node group component component_id text_hash digest count size start end length offset piece ids
anchor bytes removed rest spans shard slot arc position number run tiebreak _place kept quality
n_words signals cell uniform probability selected tokens n_tokens topic language described document
draw sequence_id score rank query_id votes
""".split()


def generate_words(rng, count):
    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(count)]


def generate_prose(seed, word_count=120):
    """Generate sentences and paragraphs that should pass every quality rule."""
    rng = random.Random(seed)
    remaining = generate_words(rng, word_count)
    parts = []
    while remaining:
        length = rng.randint(8, 18)
        parts += [
            " ".join(remaining[:length]).capitalize(),
            rng.choice([". ", ". ", ".\n"]),
        ]
        remaining = remaining[length:]
    return "".join(parts).rstrip()


def make_edge_case_rows():
    """Return edge cases: null/blank/long texts, duplicate rows and ids, null/negative/large ids."""
    return [
        (-5, generate_prose("negative")),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE "),
        (9006, "\U0001f600 naïve\u00a0café 中文\x00 \u2028 ß"),
        (9007, generate_prose("long", 30_000)),
        (9008, generate_prose("twice")),
        (9008, generate_prose("twice")),
        (9009, generate_prose("first of an id")),
        (9009, generate_prose("second of an id")),
        (None, generate_prose("no id")),
        (None, None),
        (2**62, "x" * 5000),
    ]


def create_documents_df(spark, rows, clashing=False):
    """Create a multi-partition documents DataFrame from ``(doc_id, text)`` pairs."""
    document_rows = [
        (doc_id, text, ("en", "de", None)[index % 3], (None, "web")[index % 2], None)
        for index, (doc_id, text) in enumerate(rows)
    ]
    docs = create_df(spark, document_rows, DOCUMENT_SCHEMA)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df):
    extra_columns = [
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    ]
    return df.selectExpr("*", *extra_columns, "map(1, 2) AS a_map")


def assert_extra_columns_preserved(df, replaced=()):
    """Assert that the extra columns are unchanged, except that those in ``replaced`` are overwritten."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.first().asDict()
    preserved = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in replaced
    ]
    assert {row[name] for name in preserved} == {"extra"} and row["a_map"] == {1: 2}
    assert "extra" not in [row[name] for name in replaced]
