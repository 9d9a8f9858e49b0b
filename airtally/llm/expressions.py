"""Column expressions shared by the corpus operators."""

import json
import string
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    from_json,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    translate,
    unhex,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of a word pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, treating null as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_or_empty(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def json_literal(value: list | dict, sql_type: str) -> Column:
    """Build a large literal, sent to the JVM as one JSON string and constant-folded by the optimizer."""
    return from_json(_json_text(value), sql_type)


def unfolded_json_literal(value: list | dict, sql_type: str) -> Column:
    """Like `json_literal`, but parsed per row to keep the query plan small. Suits few, large rows."""
    return let(_json_text(value), lambda text: from_json(text, sql_type))


def _json_text(value: list | dict) -> Column:
    return lit(json.dumps(value, separators=(",", ":")))


def literal_map(entries: Mapping[str, int]) -> Column:
    """Build a constant map for use with `lookup_literal_map`.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(len(entries) // 3 + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return json_literal(buckets, "array<map<string, int>>")


def lookup_literal_map(buckets: Column, key: Column) -> Column:
    """Look up a key in a `literal_map`, returning null if it is missing."""
    return buckets[(crc32(key) % size(buckets)).cast("int")][key]
