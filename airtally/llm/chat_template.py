"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    zip_with,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `turn_open`, role, `role_close`, text, `turn_close` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker. No marker remains intact, so content cannot inject a turn. Use
    `unescape` to reverse the escaping.
    """

    turn_open: str = "### "
    role_close: str = ":\n"
    turn_close: str = "</turn>"

    def __post_init__(self):
        for marker in (self.turn_open, self.role_close, self.turn_close):
            overlaps = any(
                marker.endswith(marker[:size]) for size in range(1, len(marker))
            )
            if len(marker) < 2 or "\\" in marker or overlaps:
                raise ValueError(
                    f"{marker!r} is too short, has a backslash or overlaps itself"
                )

    def parts(self, turn: Column) -> Column:
        """Render a turn as a struct of `head`, escaped `body` and `tail`."""
        markers = [self.turn_open, self.turn_close]
        role = _escape(turn["role"], [*markers, self.role_close])
        return struct(
            concat(lit(self.turn_open), role, lit(self.role_close)).alias("head"),
            _escape(turn["text"], markers).alias("body"),
            lit(f"{self.turn_close}\n").alias("tail"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns (role, text)."""

        def parse_turn(segment: Column) -> Column:
            content = substr(segment, lit(len(self.turn_open) + 1))
            role, text = (
                split(content, re.escape(self.role_close), 2)[i] for i in (0, 1)
            )
            return struct(unescape(role).alias("role"), unescape(text).alias("text"))

        segments = split(formatted, re.escape(f"{self.turn_close}\n"))
        return transform(array_remove(segments, ""), parse_turn)


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Replace the `turns` column with the `formatted` text and its `loss_spans`.

    Each span is a half-open range [`start`, `end`) of code points covering the escaped text of one
    turn whose role is in `trained_roles`. Empty `turns` yields empty text and null `turns` yields
    nulls. Null roles and texts are treated as empty. Other columns are preserved, but existing
    `formatted` and `loss_spans` columns are overwritten.
    """
    parts = transform("turns", lambda turn: template.parts(turn))

    def measure_turn(turn: Column, part: Column) -> Column:
        lengths = (length(part[name]) for name in ("head", "body", "tail"))
        return array(*lengths, turn["role"].isin(*trained_roles).cast("int"))

    texts = transform(
        parts, lambda part: concat(part["head"], part["body"], part["tail"])
    )
    spans_udf = arrow_udf(_spans, "array<struct<start: int, end: int>>")
    formatted = array_join(texts, "")
    loss_spans = spans_udf(zip_with("turns", parts, measure_turn))
    return chats.withColumns({"formatted": formatted, "loss_spans": loss_spans}).drop(
        "turns"
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each span of the loss mask."""
    return transform(
        arrow_udf(_extract_spans, "array<string>")(formatted, loss_spans), unescape
    )


def unescape(text: Column) -> Column:
    """Reverse template escaping by collapsing double backslashes and removing single ones."""
    return regexp_replace(text, r"\\(\\?)", "$1")


def _escape(text: Column, markers: Sequence[str]) -> Column:
    pattern = "|".join(map(re.escape, ["\\", *markers]))
    return regexp_replace(coalesce(text, lit("")), f"(?s)(?={pattern}).", r"$0\\")


# With Spark's built-in functions, cumulative sums and code point slicing would be quadratic in
# conversation length, so these two functions run as Python UDFs.


def _spans(conversations: pa.Array) -> pa.Array:
    def compute_spans(turns: list[list[int]]) -> list[tuple[int, int]]:
        spans, offset = [], 0
        for head_len, body_len, tail_len, is_trained in turns:
            if is_trained:
                spans.append((offset + head_len, offset + head_len + body_len))
            offset += head_len + body_len + tail_len
        return spans

    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        [turns and compute_spans(turns) for turns in conversations.to_pylist()],
        pa.list_(span_type),
    )


def _extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
    substrings = [
        spans and [text[span["start"] : span["end"]] for span in spans]
        for text, spans in zip(texts.to_pylist(), masks.to_pylist())
    ]
    return pa.array(substrings, pa.list_(pa.string()))
