"""Single-pass Bloom filter prefilter for corpus passages that may match a benchmark probe.

A window that matches a probe contains many benchmark shingles close together. Shingles are looked
up in a bounded-size Bloom filter, so false positives are possible but false negatives are not.
The downstream join can then process candidate passages instead of every shingle in the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    floor,
    log2,
    pmod,
    size,
    xxhash64,
)

from airtally.llm.batches import slice_batches, build_list_array, lengths_to_offsets
from airtally.llm.corpus import select_texts
from airtally.llm.expressions import content_digest
from airtally.llm.words import Words

# In lowercased text, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())

MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_SHINGLE = 64
_SLICE_BYTES = 2 * 2**20
_SPANS_PER_PASSAGE = 8
_SCREENED_SCHEMA = (
    "doc_id long, digest binary, n_words long, "
    "passages array<struct<offset: int, n_starts: int, words: array<string>>>"
)


@dataclass(frozen=True)
class _ProbeShape:
    """Match criteria for similar-sized probes: `required` `gram`-word shingles in `span` words."""

    salt: int
    gram: int
    span: int
    required: int


def find_candidate_passages(docs: DataFrame, probes: DataFrame) -> DataFrame:
    """Return one row per document: `doc_id`, text `digest`, `n_words` and candidate `passages`.

    Each probe has `shingles` of `gram` words, of which `required` must occur within `span` words.
    Each passage has its `words` and their `offset` in the text. Long passages are split into
    overlapping chunks, each covering the windows that start in its first `n_starts` words.
    """
    size_buckets = (floor(log2(name)) for name in ("span", "required"))
    probes = probes.withColumn(
        "salt", pmod(xxhash64("gram", *size_buckets), MAX_FILTER_BITS)
    )
    # Safe to collect: at most one shape per shingle length and pair of power-of-two buckets.
    aggs = F.max("span"), F.min("required"), F.sum(size("shingles"))
    stats = probes.groupBy("salt", "gram").agg(*aggs).collect()
    shapes = [_ProbeShape(*row[:4]) for row in stats]
    n_bits = min(
        _FILTER_BITS_PER_SHINGLE * (1 + sum(row[4] for row in stats)), MAX_FILTER_BITS
    )

    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(probes, n_bits)
    )
    texts = select_texts(docs).withColumn("digest", content_digest(col("text")))
    return texts.mapInArrow(partial(_screen_batches, shapes, bloom), _SCREENED_SCHEMA)


def _build_bloom_filter(probes: DataFrame, n_bits: int) -> np.ndarray:
    def compute_bit_flags(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingle", _SLICE_BYTES):
            words = Words.split(batch["shingle"])
            (hashes,) = words.window_hashes(int(np.diff(words.offsets).max()))
            bits = _bloom_bit_positions(
                hashes[words.offsets[:-1]], batch["salt"].to_numpy(), n_bits
            )
            yield pa.record_batch({"slot": bits >> 6, "flag": 1 << (bits & 63)})

    shingles = probes.select("salt", explode("shingles").alias("shingle"))
    flags = shingles.mapInArrow(compute_bit_flags, "slot long, flag long")
    slots = flags.groupBy("slot").agg(bit_or("flag").alias("flags")).toArrow()
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[slots["slot"].to_numpy()] = slots["flags"].to_numpy()
    return bloom


def _bloom_bit_positions(
    hashes: np.ndarray, salt: np.ndarray | int, n_bits: int
) -> np.ndarray:
    return ((hashes >> 32).view(np.int64) ^ (salt << 4)) * n_bits >> 32


def _screen_batches(
    shapes: list[_ProbeShape], bloom: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_span = max((shape.span for shape in shapes), default=1)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = Words.split(batch["text"], _SEPARATORS, lower=True)
        hashes = {
            gram: words.window_hashes(gram)[0]
            for gram in {shape.gram for shape in shapes}
        }
        candidates = [
            _find_dense_ranges(words, hashes[shape.gram], shape, bloom.value)
            for shape in shapes
        ]
        ranges = _merge_overlapping_ranges(
            np.concatenate([np.empty((2, 0), np.int64), *candidates], axis=1)
        )
        starts, n_starts, stops = (
            np.array([*_split_ranges(*ranges, max_span)], np.int64).reshape(-1, 3).T
        )

        bounds = lengths_to_offsets(stops - starts)
        word_indices = np.arange(bounds[-1]) + np.repeat(
            starts - bounds[:-1], stops - starts
        )
        offsets = (starts - words.offsets[words.owners[starts]]).astype(np.int32)
        passage_words = build_list_array(
            bounds, words.values.take(word_indices).view(pa.string())
        )
        passages = pa.StructArray.from_arrays(
            [offsets, n_starts.astype(np.int32), passage_words],
            ["offset", "n_starts", "words"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "n_words": np.diff(words.offsets),
                "passages": build_list_array(
                    starts.searchsorted(words.offsets), passages
                ),
            }
        )


def _find_dense_ranges(
    words: Words, hashes: np.ndarray, shape: _ProbeShape, bloom: np.ndarray
) -> np.ndarray:
    """Return starts and stops of word ranges covering all windows with enough Bloom filter hits."""
    bits = _bloom_bit_positions(hashes, shape.salt, 64 * len(bloom))
    hits = np.flatnonzero(bloom[bits >> 6] >> (bits & 63) & 1)
    last = hits[shape.required - 1 :]
    first, end = hits[: len(last)], last + shape.gram
    text_indices = words.owners[first]
    text_start = words.offsets[text_indices]
    text_stop = words.offsets[text_indices + 1]
    ranges = [
        np.maximum(end - shape.span, text_start),
        np.minimum(first + shape.span, text_stop),
    ]
    return np.array(ranges)[:, end <= ranges[1]]


def _merge_overlapping_ranges(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges and return their starts and stops."""
    starts, stops = np.sort(ranges, axis=1)
    is_new_range = starts >= np.append(0, stops)[:-1]
    return starts[is_new_range], stops[np.roll(is_new_range, -1)]


def _split_ranges(
    starts: np.ndarray, stops: np.ndarray, span: int
) -> Iterator[tuple[int, int, int]]:
    """Split ranges into bounded-length chunks, yielding (start, number of window starts, stop)."""
    step = _SPANS_PER_PASSAGE * span
    for start, stop in zip(starts.tolist(), stops.tolist()):
        while stop - start >= step + span:
            yield start, step, start + step + span - 1
            start += step
        yield start, stop - start, stop
