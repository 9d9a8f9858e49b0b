"""Test sequence packing against a linear best-fit search, and that shard files round-trip."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airtally.llm import packing, queries
from tests.llm.support import create_docs_df
from tests.support import create_df, collect_sorted_rows

TOKENS_SCHEMA = "doc_id long, token_ids array<int>, shard string"


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_tree_search_matches_linear_search(sizes):
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= size),
            default=16,
        )
        if best_fit < 16:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - size)

    bins = packing.best_fit_decreasing(sizes, 16)

    assert sorted(item for row in bins for item in row) == list(range(len(sizes)))
    assert sorted(16 - sum(sizes[item] for item in row) for row in bins) == sorted(
        remaining_capacities
    )


def test_writes_expected_shard_files_and_index(spark, tmp_path):
    docs = [(1, [1, 2, 3, 4, 5, 6], ""), (2, [7, 8, 9], ""), (3, [10, 11], "")]
    layout = packing.PackingLayout(width=4, vocabulary_size=20, pad_id=0)

    index_df = packing.write_packed(
        create_df(spark, docs, TOKENS_SCHEMA).coalesce(1), str(tmp_path), layout
    )

    def load_array(name):
        return np.load(
            tmp_path / "shards" / f"{index_df.first().shard}.{name}.npy"
        ).tolist()

    assert load_array("input_ids") == [[1, 2, 3, 4], [7, 8, 9, 0], [5, 6, 10, 11]]
    assert load_array("position_ids") == [[0, 1, 2, 3], [0, 1, 2, 0], [0, 1, 0, 1]]
    assert load_array("cu_seqlens") == [0, 4, 7, 8, 10, 12]
    assert collect_sorted_rows(
        index_df.select("row", "doc_ids", "doc_offsets", "cu_seqlens")
    ) == [
        (0, [1], [0], [0, 4]),
        (1, [2], [0], [0, 3]),
        (2, [1, 3], [4, 0], [0, 2, 4]),
    ]


def test_all_tokens_round_trip_for_edge_case_rows(spark, tmp_path):
    docs = [(size, list(range(size)), "") for size in [*range(70), 70_000]]
    docs += [(None, [5, 6], ""), (7, list(range(7)), ""), (99, None, "")]
    layout = packing.PackingLayout(
        32, 80_000, pad_id=0, end_id=79_999, shard_tokens=500
    )
    output_dir = tmp_path / "a folder"

    index_rows = packing.write_packed(
        create_df(spark, docs, TOKENS_SCHEMA), str(output_dir), layout
    ).collect()

    actual = Counter()
    for row in index_rows:
        ids = np.load(
            output_dir / "shards" / f"{row.shard}.input_ids.npy", mmap_mode="r"
        )[row.row]
        assert hashlib.sha256(ids).hexdigest() == row.ids_sha256
        bounds = zip(row.cu_seqlens, row.cu_seqlens[1:])
        for doc_id, offset, (start, stop) in zip(
            row.doc_ids, row.doc_offsets, bounds, strict=True
        ):
            assert offset % 32 == 0
            actual.update(
                (doc_id, *item) for item in enumerate(ids[start:stop].tolist(), offset)
            )
    assert len({row.shard for row in index_rows}) > 2
    assert actual == Counter(
        (doc_id, *item)
        for doc_id, ids, _ in docs
        if ids
        for item in enumerate([*ids, 79_999])
    )


def test_packs_all_sample_tokens_with_minimal_padding(
    spark, corpus_dir, sample_docs, library_encode
):
    index_rows = queries.packed_token_rows(spark, corpus_dir).collect()

    total_tokens = sum(len(library_encode(text)) + 1 for _, text in sample_docs)
    assert sum(row.n_tokens for row in index_rows) == total_tokens
    assert total_tokens > 0.99 * 2048 * len(index_rows)


def test_tokenize_handles_edge_case_rows(spark, vocabulary, library_encode):
    docs = [(1, None), (1, ""), (None, "Grüße <|endoftext|>")]

    tokens_df = packing.tokenize(create_docs_df(spark, docs), vocabulary)

    assert collect_sorted_rows(tokens_df) == collect_sorted_rows(
        (doc_id, library_encode(text)) for doc_id, text in docs
    )


def test_handles_empty_input_and_rejects_existing_output_and_invalid_ids(
    spark, tmp_path
):
    layout = packing.PackingLayout(4, 10, pad_id=0)

    assert packing.write_packed(
        create_df(spark, [], TOKENS_SCHEMA), str(tmp_path / "a"), layout
    ).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        packing.write_packed(
            create_df(spark, [], TOKENS_SCHEMA), str(tmp_path / "a"), layout
        )
    with pytest.raises(Exception, match="outside the vocabulary"):
        packing.write_packed(
            create_df(spark, [(1, [10], "")], TOKENS_SCHEMA),
            str(tmp_path / "b"),
            layout,
        )
