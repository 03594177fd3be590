"""Small synthetic corpora shared across tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Ünï ÇÖDÉ\xa0stays\u2003whole 😀",
    "nul\x00inside",
    "\n\nx\n",
]

# Names that operators use for intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = """
    bucket content copies count draw fingerprint first host ids kept key line lines listed lost node
    origin page position rank row score size slot target template version word
    """.split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in _CONFLICTING_COLUMN_NAMES})


def prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words mixed with common stop words."""
    rng, words = random.Random(seed), []
    for index in range(num_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "a", "in"])
            if rng.random() < 0.3
            else synthetic_word
        )
        words.append({0: word.capitalize(), 9: f"{word}."}.get(index % 10, word))
    return " ".join(words)
