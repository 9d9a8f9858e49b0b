"""Helpers for building small corpora."""

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "words",
    "digest",
    "text_id",
    "key",
    "key_hash",
    "n_words",
    "blob_id",
    "a.b",
)


def create_docs_df(
    spark: SparkSession, docs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    df = create_df(spark, docs, "doc_id long, text string")
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=6)) for _ in range(count)
    ]


def sha256(text: str) -> str:
    """Return the lowercase SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()
