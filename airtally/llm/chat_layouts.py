"""Normalize chat records from different JSON layouts into canonical turns by schema fingerprint.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. Each distinct
fingerprint is resolved once to the first layout whose required paths are all present, and that
layout defines how to extract the turns. To support a new dataset, add a `ChatLayout`;
`profile_schemas` shows which fingerprints have no matching layout yet.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    isnull,
    lit,
    map_entries,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from airtally.llm.corpus import materialize_to_storage
from airtally.llm.expressions import array_or_empty
from airtally.operators.joins import broadcast_if_small

# Maximum object and array nesting depth of a field path. Anything deeper is treated as a leaf.
MAX_PATH_DEPTH = 5


@dataclass(frozen=True)
class TurnSpec:
    """A single turn with a fixed role, whose text is its non-empty fields joined by blank lines."""

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def read(self, record: Column) -> Column:
        """Extract the turn as a one-element array, or an empty one if optional and without text."""
        parts = (
            nullif(_get_variant_field(record, name, "string"), lit(""))
            for name in self.fields
        )
        turns = F.array(_turn_struct(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnListSpec:
    """An array of turns. If `part` is set, each turn's text is an array of objects with that field."""

    array: str
    role: str
    text: str
    part: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        """Extract the turns in order, mapping their roles through `role_names`."""

        def parse_turn(item: Column) -> Column:
            role = _get_variant_field(item, self.role, "string")
            role_cases = (
                when(role == old, new) for old, new in self.role_names.items()
            )
            return _turn_struct(coalesce(*role_cases, role), self._text(item))

        return transform(
            array_or_empty(_get_variant_field(record, self.array, "array<variant>")),
            parse_turn,
        )

    def _text(self, item: Column) -> Column:
        plain_text = _get_variant_field(item, self.text, "string")
        if not self.part:
            return plain_text
        parts = _get_variant_field(item, self.text, "array<variant>")
        texts = transform(
            parts, lambda part: _get_variant_field(part, self.part, "string")
        )
        return coalesce(array_join(texts, ""), plain_text)


@dataclass(frozen=True)
class ChatLayout:
    """Turn extraction rules for records that contain all of the required `paths`."""

    name: str
    paths: tuple[str, ...]
    turns: tuple[TurnSpec | TurnListSpec, ...]


_SYSTEM_TURN = TurnSpec("system", ("system",), optional=True)

LAYOUTS = (
    ChatLayout(
        "message_parts",
        ("messages[].role", "messages[].content[].text"),
        (_SYSTEM_TURN, TurnListSpec("messages", "role", "content", part="text")),
    ),
    ChatLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        (_SYSTEM_TURN, TurnListSpec("messages", "role", "content")),
    ),
    ChatLayout(
        "from_value",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            TurnListSpec(
                "conversations",
                "from",
                "value",
                role_names={"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    ChatLayout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_TURN,
            TurnSpec("user", ("instruction", "input")),
            TurnSpec("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        ("prompt", "completion"),
        (
            _SYSTEM_TURN,
            TurnSpec("user", ("prompt",)),
            TurnSpec("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "question_answer",
        ("question", "answer"),
        (
            _SYSTEM_TURN,
            TurnSpec("user", ("context", "question")),
            TurnSpec("assistant", ("answer",)),
        ),
    ),
)


def profile_schemas(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return each distinct `fingerprint` with its `paths`, `n_records` and `layout` (null if none)."""
    layout_cases = (
        when(size(array_except(lit(list(layout.paths)), "paths")) == 0, layout.name)
        for layout in layouts
    )
    schemas = _with_schema_fingerprint(records).groupBy("fingerprint", "paths")
    return schemas.agg(count("*").alias("n_records")).withColumn(
        "layout", coalesce(*layout_cases)
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record` into `conv_id`, `fingerprint`, `layout` and `turns` (role, text).

    Field order, extra fields and extra columns are ignored. Null roles and texts become empty
    strings. Records that are null, are malformed JSON or match no layout get a null layout and null
    turns. Null and duplicate ids are preserved, long texts are not truncated, and empty input
    returns no rows.
    """
    layout_lookup = materialize_to_storage(
        profile_schemas(records, layouts).select("fingerprint", "layout"), "layouts"
    )
    record = col("parsed")
    turn_cases = (
        when(
            col("layout") == layout.name,
            concat(*(spec.read(record) for spec in layout.turns)),
        )
        for layout in layouts
    )
    joined = _with_schema_fingerprint(records).join(
        broadcast_if_small(layout_lookup), "fingerprint"
    )
    return joined.select(
        "conv_id", "fingerprint", "layout", coalesce(*turn_cases).alias("turns")
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into canonical `turns` per `conv_id`.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept.
    Null roles and texts become empty strings, and rows with a null `conv_id` form one conversation.
    Each conversation becomes a single row, so, like a document, it must fit in a task's memory.
    """
    turn = _turn_struct(col("role"), col("text")).alias("said")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", turn)))
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def _with_schema_fingerprint(records: DataFrame) -> DataFrame:
    return (
        records.select("conv_id", try_parse_json("record").alias("parsed"))
        .withColumn("paths", explode(F.array(_extract_field_paths(col("parsed")))))
        .withColumn("fingerprint", sha2(to_json("paths"), 256))
    )


def _extract_field_paths(record: Column) -> Column:
    """Return a variant's sorted, distinct leaf paths using a breadth-first traversal."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        prefix = when(path != "", path)
        fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        items = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda x: make_node(concat_ws(".", prefix, x["key"]), x["value"]),
            ),
            transform(items, lambda item: make_node(concat(path, lit("[]")), item)),
            F.array(make_node(path, lit(None).cast("variant"))),
        )

    nodes = F.array(make_node(lit(""), record))
    for _ in range(MAX_PATH_DEPTH):
        nodes = flatten(transform(nodes, expand_node))
    return sort_array(array_remove(array_distinct(nodes["path"]), ""))


def _get_variant_field(value: Column, path: str, sql_type: str) -> Column:
    return try_variant_get(value, f"$.{path}", sql_type)


def _turn_struct(role: Column, text: Column) -> Column:
    role, text = (coalesce(value, lit("")) for value in (role, text))
    return struct(role.alias("role"), text.alias("text"))
