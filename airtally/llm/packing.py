"""Pack token sequences into fixed-width matrices using best-fit-decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer
than a row are split, into full rows and a remainder; no tokens are truncated or dropped. Segments
are placed longest first, each into the fullest row with enough capacity.

A shard is a bounded run of consecutive documents within a task, so there is no shuffle and no skew
from ids or sources. Each shard is written as three NumPy files that can be memory-mapped:

- `<shard>.input_ids.npy`: rows x width token ids, right-padded;
- `<shard>.position_ids.npy`: the same shape, with positions reset to 0 for each segment;
- `<shard>.cu_seqlens.npy`: cumulative segment lengths over the flattened matrix, as expected by
  variable-length attention. Padding counts as a separate segment here and in the position ids.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.llm.batches import slice_batches, lengths_to_offsets
from airtally.llm.corpus import select_texts
from airtally.llm.expressions import array_or_empty
from airtally.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from airtally.sources import filesystem

_INDEX_SCHEMA = (
    "shard string, row int, n_tokens int, doc_ids array<long>, doc_offsets array<long>, "
    "cu_seqlens array<int>, ids_sha256 string"
)
_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class PackingLayout:
    """Row and shard settings for sequence packing.

    Each row holds `width` ids below `vocabulary_size`, and `shard_tokens` is the approximate token
    limit per shard. `end_id`, if given, is appended to every non-empty document.
    """

    width: int
    vocabulary_size: int
    pad_id: int
    end_id: int | None = None
    shard_tokens: int = 2**23

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("A row must hold at least one token")
        if not all(
            0 <= token < self.vocabulary_size
            for token in (self.pad_id, self.end_id or 0)
        ):
            raise ValueError("The padding and end ids must lie within the vocabulary")


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize with tiktoken, returning `doc_id` and `token_ids` for each input row.

    The output matches `bpe.encode`, and either can be passed to `write_packed`.
    """
    schema = "doc_id long, token_ids array<int>"
    return select_texts(docs).mapInArrow(partial(_tokenize_batches, vocabulary), schema)


def write_packed(
    tokenized_docs: DataFrame, output_dir: str, layout: PackingLayout
) -> DataFrame:
    """Pack `doc_id` and `token_ids` into `<output_dir>/shards` and return the index table.

    The index is written to `<output_dir>/index` and has one row per matrix row: `shard`, `row`,
    `n_tokens` (excluding padding), `doc_ids` and `doc_offsets` (each segment's document and start
    offset within it), `cu_seqlens` (segment boundaries) and `ids_sha256` (hash of the row's bytes).

    Only shards listed in the index are valid. Spark commits the index once all shards are complete,
    and a retried task rewrites the same files. An existing index raises an error and is unchanged.

    Null or empty token lists are skipped; a null or out-of-vocabulary token id raises an error.
    Null and duplicate `doc_id`s are packed normally. Segments of equal length keep their input
    order. Other columns are ignored, and empty input produces an empty index.
    """
    spark = tokenized_docs.sparkSession
    sequences = tokenized_docs.select(
        col("doc_id").cast("long"),
        array_or_empty(col("token_ids").cast("array<int>")).alias("token_ids"),
    )
    shards_uri = filesystem.to_arrow_uri(spark, f"{output_dir}/shards")
    index = sequences.mapInArrow(
        partial(_write_shards, shards_uri, layout), _INDEX_SCHEMA
    )
    index.write.parquet(f"{output_dir}/index")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_dir}/index")


class CapacityTree:
    """Segment tree that indexes rows by remaining capacity for O(log width) best-fit lookups."""

    def __init__(self, width: int):
        self._leaves = 1 << width.bit_length()
        self._most_free = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = defaultdict(list)

    def put(self, row: int, capacity: int) -> None:
        """Insert a row with the given remaining capacity."""
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit row for `size` as `(row, capacity)`, or return None if no row fits."""
        if self._most_free[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_free[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        tree = self._most_free
        node = self._leaves + capacity
        tree[node] = capacity if self._rows[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], width: int) -> list[list[int]]:
    """Pack items of size 1 to `width` into rows, returning each row's indexes into `sizes`."""
    rows: list[list[int]] = []
    tree = CapacityTree(width)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        row, capacity = tree.take(sizes[item]) or (len(rows), width)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.put(row, capacity - sizes[item])
    return rows


@dataclass(frozen=True)
class _Segment:
    doc_id: int | None
    offset: int
    ids: np.ndarray


def _tokenize_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        token_ids = pa.array(map(encoding.encode_ordinary, texts), pa.list_(pa.int32()))
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})


def _write_shards(
    uri: str, layout: PackingLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, shard_dir = FileSystem.from_uri(uri)
    fs.create_dir(shard_dir)
    for batch_index, batch in enumerate(
        slice_batches(batches, "token_ids", layout.shard_tokens)
    ):
        segments = list(_iter_segments(batch, layout))
        if not segments:
            continue
        assignments = best_fit_decreasing(
            [len(segment.ids) for segment in segments], layout.width
        )
        rows = [[segments[item] for item in row] for row in assignments]
        arrays = _build_shard_arrays(rows, layout)

        # Include a content hash in the name so a retry with different input cannot overwrite the files.
        content_hash = hashlib.sha256(arrays["input_ids"])
        content_hash.update(arrays["cu_seqlens"])
        shard_name = f"{TaskContext.get().partitionId():06d}-{batch_index:04d}-{content_hash.hexdigest()[:16]}"
        for name, array in arrays.items():
            temp_path = f"{shard_dir}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                np.save(stream, array)
            fs.move(temp_path, f"{shard_dir}/{shard_name}.{name}.npy")
        yield _build_index_batch(shard_name, rows, arrays["input_ids"])


def _iter_segments(batch: pa.RecordBatch, layout: PackingLayout) -> Iterator[_Segment]:
    flat_ids = batch["token_ids"].flatten()
    if flat_ids.null_count or np.any(
        flat_ids.to_numpy().view(np.uint32) >= layout.vocabulary_size
    ):
        raise ValueError("A token id is null or outside the vocabulary")
    for doc_id, tokens in zip(batch["doc_id"].to_pylist(), batch["token_ids"]):
        ids = tokens.values.to_numpy()
        if len(ids) and layout.end_id is not None:
            ids = np.append(ids, np.int32(layout.end_id))
        for offset in range(0, len(ids), layout.width):
            yield _Segment(doc_id, offset, ids[offset : offset + layout.width])


def _build_shard_arrays(
    rows: list[list[_Segment]], layout: PackingLayout
) -> dict[str, np.ndarray]:
    def select_uint_dtype(limit: int) -> str:
        return "<u2" if limit <= 2**16 else "<u4"

    shape = len(rows), layout.width
    input_ids = np.full(shape, layout.pad_id, select_uint_dtype(layout.vocabulary_size))
    position_ids = np.empty(shape, select_uint_dtype(layout.width))
    lengths = []
    for row_index, row in enumerate(rows):
        ids = np.concatenate([segment.ids for segment in row])
        sizes = [*(len(segment.ids) for segment in row), layout.width - len(ids)]
        input_ids[row_index, : len(ids)] = ids
        position_ids[row_index] = np.concatenate([np.arange(size) for size in sizes])
        lengths += filter(None, sizes)
    cu_seqlens = lengths_to_offsets(lengths).astype("<i4")
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "cu_seqlens": cu_seqlens,
    }


def _build_index_batch(
    shard_name: str, rows: list[list[_Segment]], input_ids: np.ndarray
) -> pa.RecordBatch:
    cu_seqlens = [
        lengths_to_offsets([len(segment.ids) for segment in row]).tolist()
        for row in rows
    ]
    long_array_type = pa.list_(pa.int64())
    return pa.record_batch(
        {
            "shard": pa.repeat(shard_name, len(rows)),
            "row": pa.array(range(len(rows)), pa.int32()),
            "n_tokens": pa.array([row[-1] for row in cu_seqlens], pa.int32()),
            "doc_ids": pa.array(
                [[segment.doc_id for segment in row] for row in rows], long_array_type
            ),
            "doc_offsets": pa.array(
                [[segment.offset for segment in row] for row in rows], long_array_type
            ),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "ids_sha256": pa.array(
                [hashlib.sha256(ids).hexdigest() for ids in input_ids]
            ),
        }
    )
