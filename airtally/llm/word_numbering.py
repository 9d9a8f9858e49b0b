"""Dictionary-encode texts with a per-task word dictionary, and assemble their token IDs.

These are the Python stages before and after the Spark stage of `bpe.encode`. Each intermediate row
holds a block of documents. Spark only processes `new_words` and passes the encoded texts through.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.batches import (
    build_binary_array,
    slice_batches,
    get_string_buffers,
    build_list_array,
)
from airtally.llm.character_classes import expand_character_classes
from airtally.llm.vocabulary import SPLIT_PATTERN

BLOCK_SCHEMA = "texts binary, n_known long, new_words array<array<int>>"

# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_BLOCK_BYTES = 4 * 2**20


def number_words(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode the words of each block, yielding one `BLOCK_SCHEMA` row per block.

    `new_words` holds the bytes of previously unseen words, whose indices start at `n_known`. The
    dictionary is reset once it exceeds `limit` words, and indices restart from 0.
    """
    known_words = pa.array([], pa.binary())
    for block in slice_batches(batches, "text", _BLOCK_BYTES):
        known_words = known_words if len(known_words) <= limit else known_words[:0]
        words, texts = _dictionary_encode_words(block["text"])
        block_indices = pc.index_in(known_words, words)
        task_indices = np.full(len(words), -1, np.int32)
        task_indices[block_indices.drop_null()] = pc.indices_nonzero(
            block_indices.is_valid()
        )
        new_words = words.filter(task_indices < 0)
        task_indices[task_indices < 0] = len(known_words) + np.arange(len(new_words))

        docs = {
            "doc_id": block["doc_id"],
            "words": build_list_array(texts.offsets, task_indices[texts.values]),
        }
        data, offsets = get_string_buffers(new_words)
        yield pa.record_batch(
            {
                "texts": [_serialize_batch(pa.record_batch(docs))],
                "n_known": [len(known_words)],
                "new_words": build_list_array(
                    [0, len(new_words)], build_list_array(offsets, data.astype("int32"))
                ),
            }
        )
        known_words = pa.concat_arrays([known_words, new_words])
        pa.default_memory_pool().release_unused()


def assemble(
    encode_word: Callable[[bytes], list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `doc_id` and `token_ids` from blocks whose new words are tokenized in `word_ids`.

    Words with a null `word_ids` entry are read from `long_words` and tokenized with `encode_word`.
    """
    token_cache = pa.array([], pa.list_(pa.int32()))
    for block in (row for batch in batches for row in batch.to_struct_array()):
        if (n_known := block["n_known"].as_py()) not in (0, len(token_cache)):
            raise RuntimeError("The blocks of a task arrived out of order")
        word_ids = block["word_ids"].values.cast(token_cache.type)
        long_word_ids = pa.array(
            [encode_word(bytes(word)) for word in block["long_words"].as_py()],
            token_cache.type,
        )
        token_cache = pa.concat_arrays(
            [
                token_cache[:n_known],
                _replace_lists(word_ids, word_ids.is_null(), long_word_ids),
            ]
        )

        docs = pa.ipc.open_stream(block["texts"].as_buffer()).read_next_batch()
        token_ids = _expand_indices(docs["words"], token_cache)
        yield pa.record_batch({"doc_id": docs["doc_id"], "token_ids": token_ids})
        pa.default_memory_pool().release_unused()


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct matches of `SPLIT_PATTERN`, and each text as indices into them.

    A space followed by non-whitespace always starts a match. Pre-splitting there is much cheaper
    than the regex, which then only runs on the distinct chunks that are not purely alphabetic.
    """
    chunks, chunk_indices = _dictionary_encode_chunks(texts)
    needs_split = pc.invert(
        pc.match_substring_regex(chunks, expand_character_classes(r"^ ?\p{L}+$"))
    )
    find_words = re.compile(expand_character_classes(SPLIT_PATTERN)).findall
    unsplit_chunks = build_list_array(
        np.arange(len(chunks) + 1), chunks.cast(pa.binary())
    )
    split_chunks = pa.array(
        map(find_words, chunks.filter(needs_split).to_numpy(False)), unsplit_chunks.type
    )
    chunk_words = _replace_lists(unsplit_chunks, needs_split, split_chunks)
    encoded = chunk_words.values.dictionary_encode()
    return encoded.dictionary, _expand_indices(
        chunk_indices, build_list_array(chunk_words.offsets, encoded.indices)
    )


def _dictionary_encode_chunks(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    data, offsets = get_string_buffers(texts)
    is_non_whitespace = np.ones(256, bool)
    is_non_whitespace[list(_WHITESPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_whitespace[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = build_binary_array(boundaries, data).dictionary_encode()
    return encoded.dictionary.cast(pa.string()), build_list_array(
        boundaries.searchsorted(offsets), encoded.indices
    )


def _replace_lists(
    lists: pa.ListArray, mask: pa.Array, replacements: pa.ListArray
) -> pa.ListArray:
    indices = np.arange(len(lists))
    indices[np.asarray(mask)] = len(lists) + np.arange(len(replacements))
    return pa.concat_arrays([lists, replacements]).take(indices)


def _expand_indices(sequences: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index in `sequences` with the elements of the corresponding `lookup` list."""
    expanded = lookup.take(sequences.values)
    return build_list_array(expanded.offsets.take(sequences.offsets), expanded.values)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
