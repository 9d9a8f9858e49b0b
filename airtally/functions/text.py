"""Line formatting and splitting for cleaned and result files, and file name glob matching."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    left,
    length,
    lit,
    split,
    substring_index,
    translate,
)

from airtally.functions.codes import ASCII_WHITESPACE, SPACE_PLACEHOLDER

FIELD_TERMINATOR = " "


def format_cleaned_line(*fields: Column) -> Column:
    """Serialize to a cleaned line of space-terminated fields, writing NULL as an empty field."""
    encoded_fields = (
        translate(
            coalesce(field.cast("string"), lit("")), FIELD_TERMINATOR, SPACE_PLACEHOLDER
        )
        for field in fields
    )
    return concat_ws(FIELD_TERMINATOR, *encoded_fields, lit(""))


def split_cleaned_line(line: Column, num_fields: int) -> Column:
    """Split a cleaned line into `num_fields` fields, including empty ones, plus the remainder."""
    return split(line, FIELD_TERMINATOR, num_fields + 1)


def split_on_whitespace(text: Column, limit: int = -1) -> Column:
    """Split on runs of ASCII whitespace, ignoring leading and trailing whitespace."""
    return split(btrim(text, lit(ASCII_WHITESPACE)), r"\s+", limit)


def split_at_last(text: Column, separator: str) -> tuple[Column, Column]:
    """Split on the last separator into (prefix, suffix), or ("", text) if there is none."""
    suffix = substring_index(text, separator, -1)
    return left(text, length(text) - length(suffix) - len(separator)), suffix


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether a name matches a case-sensitive glob pattern with * and ? wildcards."""
    escaped_pattern = re.sub(r"[\\%_]", r"\\\g<0>", pattern)
    return name.like(escaped_pattern.replace("*", "%").replace("?", "_"))
