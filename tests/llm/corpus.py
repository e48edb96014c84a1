"""Small test corpora. All texts, credentials and licence notices here are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from mostrador.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï cödé   😀 \x00 İ",
    "a\x0bb\x0cc  d\n\ne ",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key doc anchor variant words place mask hits draw label lines features quota cut whole node weight group digest "
    "cell count first trigram rules notice passages directory reach copy vote shape salt units odd.name"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentence-like text from random pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        syllables[word_id % 70] + syllables[word_id // 70 % 70] * (word_id % 3)
        for word_id in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else "web", None) for row in rows
    ]
    return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Assign ids from 0 to the texts, then add the edge-case texts, a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, random_text(901, 60)),
        (None, random_text(902, 60)),
        (None, None),
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, regardless of value types."""
    return sorted(map(tuple, rows), key=repr)
