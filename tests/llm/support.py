"""Helpers for building small test corpora. All text is synthetic."""

import random

from riskloom.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random pseudo-words with few duplicates."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéö"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    replacements = dict(
        zip(
            rng.sample(range(len(words)), n_edits),
            generate_words(rng, n_edits),
            strict=True,
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def make_corpus(spark, texts):
    """Create a document DataFrame with IDs 0, 1, ... from strings or word lists."""
    joined = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return table(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(joined)],
        DOCUMENT_SCHEMA,
    )


def table(spark, rows, schema):
    """Create a DataFrame from ``rows`` with at most three partitions."""
    return create_local_df(spark, rows, schema).coalesce(3)


def collect_by_id(df):
    """Collect rows into a dict keyed by ``doc_key.doc_id``."""
    return {row.doc_key.doc_id: row for row in df.collect()}
