"""Small test corpora. All text is synthetic."""

import random

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "digest",
    "size",
    "row",
    "document",
    "slot",
    "draw",
    "rate",
    "key",
    "score",
    "chunks",
    "spans",
    "a.b`c",
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly".split(),
    "de": "sch ein ich ung keit ä ö ü ß ver zu lich".split(),
    "fr": "eau é è ê ç oi eux aux ment que ier elle".split(),
}


def random_words(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def random_text(seed, num_words, lang="en"):
    return " ".join(random_words(seed, num_words, lang))


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text, ...) rows, adding extra columns to test for name collisions."""
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)
    return docs.select(
        "*",
        *(
            docs["doc_id"].cast("string").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def edge_case_rows(first_id=1000):
    """Return edge cases: null IDs, a duplicate row, an ID with two texts, and null, empty, wordless or long texts."""
    duplicate_row = (first_id + 3, random_text("repeated", 60), "en", "web")
    return [
        (first_id, None, "en", "web"),
        (first_id + 1, "", None, None),
        (first_id + 2, " \n\t?! ", "en", "web"),
        duplicate_row,
        duplicate_row,
        (first_id + 4, random_text("one", 50), "en", None),
        (first_id + 4, random_text("other", 50), None, "books"),
        (None, random_text("unnamed", 50), "en", "books"),
        (None, random_text("unnamed too", 50), "en", "books"),
        (None, None, None, None),
        (first_id + 5, random_text("long", 30_000) + " 😀\x00", "en", "books"),
    ]
