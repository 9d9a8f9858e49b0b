"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Encoding requires no shuffle. Within each task, a Python helper splits the texts into words,
dictionary-encodes them, and emits each word only on its first occurrence. Spark applies the ranked
merges as a fold over each word's bytes, looking up ranks in a literal map. A second helper
reassembles the token ids in text order. A frequent word is therefore encoded once per task, and no
word can become a hot key.
"""

import base64
import heapq
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    coalesce,
    format_string,
    get,
    greatest,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from airtally.llm.corpus import coalesce_by_size, select_texts
from airtally.llm.expressions import let, json_literal, unfolded_json_literal
from airtally.llm.vocabulary import Vocabulary
from airtally.llm.word_numbering import BLOCK_SCHEMA, assemble, number_words

MAX_CACHED_WORDS = 2**21

# The word cache hit rate rises as a task processes more text, so coalesce small input splits.
_TASK_BYTES = 128 * 2**20

# The fold is quadratic in word length. Rare longer words, such as a line of a million dashes, fall
# back to a heap-based implementation that applies the same merges in the same order.
_POSITION_BITS = 8
MAX_FOLD_WORD_BYTES = 2**_POSITION_BITS


def encode(
    docs: DataFrame, vocabulary: Vocabulary, remembered_words: int = MAX_CACHED_WORDS
) -> DataFrame:
    """Tokenize each document in full, returning `doc_id` and `token_ids` for every input row.

    Each match of `SPLIT_PATTERN` is encoded independently, with no special tokens. Ties in merge
    rank go to the leftmost pair. Null or empty text yields no ids, null and duplicate `doc_id`s are
    preserved, other columns are ignored, and empty input returns no rows.

    A task resets its cache once it holds more than `remembered_words` distinct words. This bounds
    memory usage without affecting the token ids.
    """
    texts = select_texts(coalesce_by_size(docs, _TASK_BYTES))
    blocks = texts.mapInArrow(partial(number_words, remembered_words), BLOCK_SCHEMA)
    ranks = vocabulary.ranks()

    def encode_words(tables: Column) -> Column:
        def encode_word(word: Column) -> Column:
            ids = let(
                _initial_token_ids(word, tables),
                lambda ids: _merge_with_fold(ids, tables["rank_map"]),
            )
            return when(F.size(word) <= MAX_FOLD_WORD_BYTES, ids)

        return transform("new_words", encode_word)

    encoded_blocks = blocks.select(
        "texts",
        "n_known",
        let(_build_lookup_tables(ranks), encode_words).alias("word_ids"),
        F.filter("new_words", lambda word: F.size(word) > MAX_FOLD_WORD_BYTES).alias(
            "long_words"
        ),
    )
    assemble_documents = partial(assemble, partial(_merge_with_heap, ranks=ranks))
    return encoded_blocks.mapInArrow(
        assemble_documents, "doc_id long, token_ids array<int>"
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null returns null; an unknown id raises an error."""
    base64_pieces = [base64.b64encode(piece).decode() for piece in vocabulary.pieces]
    # Casts between binary and string preserve the bytes, and only strings concatenate in linear time.
    pieces = json_literal(base64_pieces, "array<binary>").cast("array<string>")

    def decode_token(token_id: Column) -> Column:
        unknown_id_error = raise_error(format_string("Unknown token id %s", token_id))
        return coalesce(get(pieces, token_id), unknown_id_error)

    return (
        array_join(transform(token_ids, decode_token), "")
        .cast("binary")
        .alias("decoded")
    )


def _build_lookup_tables(ranks: dict[bytes, int]) -> Column:
    """Build a struct of the encoder's literal lookup tables: `byte_ids`, `urgency` and `rank_map`."""
    byte_ids = [ranks[bytes([value])] for value in range(256)]
    rank_map = unfolded_json_literal(_build_rank_map(ranks), "array<map<string, int>>")
    return struct(
        json_literal(byte_ids, "array<int>").alias("byte_ids"),
        unfolded_json_literal(
            _build_merge_priorities(ranks), "array<array<int>>"
        ).alias("urgency"),
        rank_map.cast("array<map<int, int>>").alias("rank_map"),
    )


def _build_rank_map(ranks: dict[bytes, int]) -> list[dict[int, int] | None]:
    """Build the merge rank table, bucketed by a hash of the id pair and keyed by the left id.

    Spark map lookups are linear scans, so the table is an array of many small maps. A piece is
    always formed by the same final merge as when its bytes are encoded in isolation, so one entry
    per piece is enough.
    """
    buckets: list[dict[int, int] | None] = [None] * 2 ** max(
        16, len(ranks).bit_length()
    )
    other_ranks = dict(ranks)
    for piece, rank in ranks.items():
        del other_ranks[piece]
        component_ids = _merge_with_heap(piece, other_ranks) if len(piece) > 1 else []
        other_ranks[piece] = rank
        if len(component_ids) == 2:
            left, right = component_ids
            bucket = (left & 255) << 8 ^ left >> 8 ^ right
            buckets[bucket] = (buckets[bucket] or {}) | {left: rank}
    return buckets


def _build_merge_priorities(ranks: dict[bytes, int]) -> list[list[int]]:
    """Score each byte pair by the lowest-ranked piece containing it; lower ranks score higher.

    The score is odd if that piece is exactly the byte pair, and 0 if no piece contains the pair.
    """
    priorities = [[0] * 256 for _ in range(256)]
    for piece, rank in ranks.items():
        score = 2 * (len(ranks) - rank) + (len(piece) == 2)
        for left, right in zip(piece, piece[1:]):
            priorities[left][right] = max(priorities[left][right], score)
    return priorities


def _lookup_rank(rank_map: Column, left: Column, right: Column) -> Column:
    swapped = shiftleft(left.bitwiseAND(255), 8).bitwiseXOR(shiftright(left, 8))
    return rank_map[swapped.bitwiseXOR(right)][left]


def _initial_token_ids(word: Column, tables: Column) -> Column:
    """Map a word's bytes to token ids, pre-merging the byte pairs that are guaranteed to merge.

    A merge is guaranteed if the pair has a lower rank than every piece that could overlap it from
    either side. This single pass eliminates about half of the fold's iterations.
    """
    byte_ids = tables["byte_ids"]
    priority_table = tables["urgency"]

    def premerge_pairs(priorities: Column) -> Column:
        def is_safe_merge(pos: Column) -> Column:
            neighbor_priority = greatest(
                get(priorities, pos - 1), get(priorities, pos + 1)
            )
            return (get(priorities, pos).bitwiseAND(1) == 1) & (
                get(priorities, pos) > neighbor_priority
            )

        def to_initial_id(byte: Column, pos: Column) -> Column:
            pair_id = _lookup_rank(
                tables["rank_map"], byte_ids[word[pos - 1]], byte_ids[byte]
            )
            merged = when(is_safe_merge(pos), pair_id).when(
                is_safe_merge(pos + 1), None
            )
            return merged.otherwise(byte_ids[byte])

        return F.filter(
            transform(word, to_initial_id), lambda token_id: token_id.isNotNull()
        )

    return let(
        transform(word, lambda byte, pos: priority_table[get(word, pos - 1)][byte]),
        premerge_pairs,
    )


def _merge_with_fold(initial_ids: Column, rank_map: Column) -> Column:
    """Repeatedly merge the lowest-ranked adjacent pair until no mergeable pair remains."""

    def merge_best_pair(ids: Column, right_ids: Column) -> Column:
        def pack_rank_and_position(right: Column, pos: Column) -> Column:
            return shiftleft(
                _lookup_rank(rank_map, ids[pos], right), _POSITION_BITS
            ).bitwiseOR(pos)

        def apply_merge(best: Column) -> Column:
            rank = shiftright(best, _POSITION_BITS)
            merge_pos = best.bitwiseAND(MAX_FOLD_WORD_BYTES - 1)

            def id_after_merge(right: Column, pos: Column) -> Column:
                return (
                    when(pos > merge_pos, right)
                    .when(pos < merge_pos, ids[pos])
                    .otherwise(rank)
                )

            return when(best.isNull(), ids).otherwise(
                transform(right_ids, id_after_merge)
            )

        return let(array_min(transform(right_ids, pack_rank_and_position)), apply_merge)

    def merge_step(ids: Column, expected_length: Column) -> Column:
        """Apply one merge. `expected_length` is the token count if every prior step merged a pair."""
        merged = let(
            F.slice(ids, 2, MAX_FOLD_WORD_BYTES),
            lambda right_ids: merge_best_pair(ids, right_ids),
        )
        return when(F.size(ids) > expected_length, ids).otherwise(merged)

    return aggregate(sequence(F.size(initial_ids), lit(1)), initial_ids, merge_step)


def _merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word in O(n log n) using a heap, producing the same ids as `_merge_with_fold`."""
    size = len(word)
    stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(mid: int) -> None:
        if (
            0 < mid < size
            and (rank := ranks.get(word[prev_starts[mid] : stops[mid]])) is not None
        ):
            heapq.heappush(heap, (rank, prev_starts[mid], mid, stops[mid]))

    for mid in range(size):
        push_candidate(mid)
    while heap:
        _, start, mid, stop = heapq.heappop(heap)
        if stops[start] == mid and stops[mid] == stop:
            stops[start], stops[mid], prev_starts[stop] = stop, 0, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]
