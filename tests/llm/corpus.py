"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: str = ""
) -> DataFrame:
    """Create a documents DataFrame.

    To test column name collisions, each word in ``clashing`` adds a column with that word as its name and value.
    """
    return table(spark, DOCUMENTS_SCHEMA, rows).select(
        "*", *(lit(name).alias(name) for name in clashing.split())
    )


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words. Two such texts are very unlikely to share word sequences."""
    return " ".join(
        "".join(rng.choices("bdgkptaeioué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
