"""Corpus-wide substring deduplication with a count-min sketch prefilter.

Grouping every word window would shuffle many times the corpus size, even though most windows are
unique. Instead, the first pass counts windows in merged per-partition sketches (see `count_min`),
and the second pass groups only those flagged as repeated. The sketch never underestimates, so no
duplicates are missed. Windows are grouped by a 128-bit fingerprint of their words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    conv,
    equal_null,
    inline,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from airtally.llm.batches import slice_batches, build_list_array, lengths_to_offsets
from airtally.llm.corpus import (
    Materializer,
    deduplicate_texts,
    materialize_to_storage,
    select_texts,
    working_tables,
)
from airtally.llm.count_min import (
    REPEAT_FLAGS_SCHEMA,
    HASH_PARTITION_SCHEMA,
    CountMinSketch,
)
from airtally.llm.expressions import content_digest, array_or_empty
from airtally.llm.words import Words
from airtally.operators.joins import lookup_join
from airtally.session import get_shuffle_partitions

_TEXT_ID_COLUMNS = ["text_id", "doc_id", "digest"]
_CANDIDATE_SCHEMA = "text_id long, doc_id long, digest binary, starts array<int>, high array<long>, low array<long>"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: int, end: int>>"
)
_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class PrefilterConfig:
    """Sketch sizing and partitioning settings. These do not affect the result.

    The defaults give a false positive rate of about 4% on prose and suit executors with a few
    hundred megabytes per Python worker. With more memory, increase `partition_bytes` and
    `slice_bits`, since one message is shuffled per (partition, slice) pair.
    """

    counters_per_byte: float = 0.75
    depth: int = 2
    partition_bytes: int = 8 * 2**20
    slice_bits: int = 24


def deduplicate_substrings(
    docs: DataFrame,
    window_words: int = 50,
    prefilter: PrefilterConfig = PrefilterConfig(),
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window in the corpus.

    Earlier means a smaller `doc_id`, or a smaller start position in the same text. Words are runs
    of characters other than space, tab and line breaks. Windows are compared on the original input.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_words`, `n_removed` and
    `removed_spans` as word positions. Whitespace after a removed span is also removed; everything
    else is preserved. Null text is treated as empty, text shorter than a window is unchanged, and
    long text is processed in full. Null IDs sort last. Rows with the same ID and text get the same
    result, and different texts with the same ID are ordered by their SHA-256.
    """
    with working_tables() as materialize:
        candidates = _find_candidate_repeats(
            deduplicate_texts(docs, materialize), window_words, prefilter, materialize
        )
        duplicates = materialize_to_storage(
            _find_duplicate_windows(materialize(candidates, "suspect-windows")),
            "repeated-windows",
        )

    texts = select_texts(docs).withColumn("digest", content_digest(col("text")))
    is_copy = (~equal_null("doc_id", "first_id")).alias("is_copy")
    joined = lookup_join(texts, duplicates, ["digest"]).select(
        "doc_id", "text", "starts", is_copy
    )
    return joined.mapInArrow(
        partial(_remove_duplicate_spans, window_words), _RESULT_SCHEMA
    )


def _find_candidate_repeats(
    texts: DataFrame, width: int, prefilter: PrefilterConfig, materialize: Materializer
) -> DataFrame:
    """Return each text's `starts` and fingerprints for windows the sketch flags as repeated."""
    n_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 1
    n_counters = math.ceil(n_bytes * prefilter.counters_per_byte)
    sketch = CountMinSketch(n_counters, prefilter.depth, prefilter.slice_bits)
    partition_id = pmod(
        xxhash64("text_id"), math.ceil(n_bytes / prefilter.partition_bytes)
    )
    keyed_texts = texts.select(
        partition_id.cast("int").alias("partition"), *_TEXT_ID_COLUMNS, "text"
    )
    partitions = _group_round_robin(keyed_texts, "partition")

    def count_windows(rows: pa.Table) -> pa.Table:
        return sketch.partition_parts(
            rows["partition"][0].as_py(), _fingerprint_windows(rows, width)[0]
        )

    def merge_slice(parts: pa.Table) -> pa.Table:
        return sketch.merge_slice(parts)

    def select_candidates(rows: pa.Table, repeat_flags: pa.Table) -> pa.Table:
        fingerprints, offsets = _fingerprint_windows(rows, width)
        candidate_indices = np.flatnonzero(
            sketch.estimated_repeats(fingerprints, repeat_flags)
        )
        bounds = candidate_indices.searchsorted(offsets)
        starts = (candidate_indices - np.repeat(offsets[:-1], np.diff(bounds))).astype(
            np.int32
        )
        high, low = fingerprints.take(candidate_indices, axis=1).view(np.int64)
        columns = {"starts": starts, "high": high, "low": low}
        list_columns = {
            name: build_list_array(bounds, values) for name, values in columns.items()
        }
        return pa.table({name: rows[name] for name in _TEXT_ID_COLUMNS} | list_columns)

    slices = _group_round_robin(
        partitions.applyInArrow(count_windows, HASH_PARTITION_SCHEMA), "slice"
    )
    repeat_flags = materialize(
        slices.applyInArrow(merge_slice, REPEAT_FLAGS_SCHEMA), "sketch-answers"
    )
    return partitions.cogroup(
        _group_round_robin(repeat_flags, "partition")
    ).applyInArrow(select_candidates, _CANDIDATE_SCHEMA)


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by consecutive IDs, distributed round-robin to avoid skew from hash partitioning."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), id_col).groupBy(
        id_col
    )


def _find_duplicate_windows(candidates: DataFrame) -> DataFrame:
    """Return each text's `digest`, `first_id` and the `starts` of previously seen windows."""
    candidates = candidates.withColumnRenamed("doc_id", "first_id")
    windows = candidates.select(
        "text_id",
        coalesce("first_id", lit(2**63 - 1)).alias("order"),
        conv(F.hex(substring("digest", 1, 7)), 16, 10).cast("long").alias("tie_break"),
        inline(arrays_zip(col("starts").alias("start"), "high", "low")),
    )
    first_occurrences = (
        windows.groupBy("high", "low")
        .agg(F.min(struct("order", "tie_break", "text_id", "start")).alias("first"))
        .groupBy("first.text_id")
        .agg(collect_list("first.start").alias("firsts"))
    )
    duplicate_starts = array_except("starts", array_or_empty(col("firsts"))).alias(
        "starts"
    )
    return candidates.join(first_occurrences, "text_id", "left").select(
        "digest", "first_id", duplicate_starts
    )


def _fingerprint_windows(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return both 64-bit halves of all window fingerprints, and each text's offset into them."""
    fingerprints, counts = [], []
    for batch in slice_batches(rows.to_batches(), "text", _SLICE_BYTES):
        words = Words.split(batch["text"])
        is_full_window = words.remaining() >= width
        fingerprints.append(
            words.window_hashes(width, lanes=2).compress(is_full_window, axis=1)
        )
        counts.append(np.maximum(np.diff(words.offsets) - width + 1, 0))
    return np.concatenate(fingerprints, axis=1), lengths_to_offsets(
        np.concatenate(counts)
    )


def _remove_duplicate_spans(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = Words.split(batch["text"])
        deduped_texts, removed_spans = [], []
        for row, is_copy in enumerate(batch["is_copy"].to_pylist()):
            word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
            starts = batch["starts"][row].values.to_numpy()
            spans = _merge_windows(
                np.arange(len(word_starts) - width + 1) if is_copy else starts, width
            )
            deduped_texts.append(
                _remove_spans(
                    batch["text"][row].as_buffer().to_pybytes(), word_starts, spans
                )
            )
            removed_spans.append(spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
                "n_words": np.diff(words.offsets),
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed_spans
                ],
                "removed_spans": pa.array(removed_spans, pa.list_(span_type)),
            }
        )


def _merge_windows(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word spans. `starts` must be ascending."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > width)
    first_starts = starts[np.append(0, gaps + 1)]
    last_starts = starts[np.append(gaps, -1)]
    return list(zip(first_starts.tolist(), (last_starts + width).tolist()))


def _remove_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    segments, cursor = [], 0
    for start, end in spans:
        segments.append(text[cursor : word_starts[start]])
        cursor = word_starts[end] if end < len(word_starts) else len(text)
    return b"".join([*segments, text[cursor:]])
