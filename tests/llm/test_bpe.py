"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import random
import sys

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql.functions import col

from airtally.llm import bpe, queries
from airtally.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from airtally.llm.word_numbering import number_words
from airtally.session import temporary_settings
from tests.llm.support import create_docs_df, generate_words, sha256
from tests.support import get_executed_plan, create_df, collect_sorted_rows

BYTE_TOKENS = tuple(bytes([value]) for value in range(256))
FRAGMENTS = [*"  ab'sll1\n\t.é日😀\xa0\x85 　 \x1c\0©—", "the", "<|endoftext|>", "'re"]


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library_encode
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "a" * 9,
        "-" * 256,
        "-" * 50_000,
        "".join(generate_words(1, 3000)),
    ]
    texts += [
        "".join(generate_words(2, 40)),
        "".join(generate_words(2, 150)),
        " ".join(generate_words(3, 20_000)),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=size % 40)) for size in range(600)]
    docs = [*enumerate(texts), (None, "no id"), (4, "again"), (4, "again")]

    encoded_df = bpe.encode(
        create_docs_df(spark, docs), vocabulary, remembered_words=300
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        actual = encoded_df.select(
            "*", bpe.decode(col("token_ids"), vocabulary)
        ).collect()

    expected = [
        (doc_id, library_encode(text), (text or "").encode()) for doc_id, text in docs
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_decodable_vocabulary_tokens_match_tiktoken(spark, vocabulary, library_encode):
    tokens = [token.decode(errors="ignore") for token in vocabulary.pieces]
    docs = [(1, "\n".join(tokens)), (2, "".join(tokens))]

    encoded_df = bpe.encode(create_docs_df(spark, docs), vocabulary)

    assert collect_sorted_rows(encoded_df) == [
        (doc_id, library_encode(text)) for doc_id, text in docs
    ]


def test_recent_unicode_characters_match_tiktoken(spark, vocabulary, library_encode):
    recent_chars = "࢏Ᲊ꟎\U00010940\U00010d40\U00011de0\U0002ebf0\U000323b0"
    docs = [
        *enumerate(f"{char}'s {char}'ll a{char}'t {char}." for char in recent_chars)
    ]

    encoded_df = bpe.encode(create_docs_df(spark, docs), vocabulary)

    assert collect_sorted_rows(encoded_df) == [
        (doc_id, library_encode(text)) for doc_id, text in docs
    ]


def test_word_boundaries_match_tiktoken_for_all_code_points():
    chars = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    texts = [f"{char}!" for char in chars]
    # With this vocabulary, the last token is a standalone "!" only if pre-tokenization split it off.
    vocabulary = Vocabulary((*BYTE_TOKENS, *(byte + b"!" for byte in BYTE_TOKENS)))
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )

    blocks = number_words(
        0, [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )

    tables = (
        pa.ipc.open_stream(block["texts"][0].as_buffer()).read_all() for block in blocks
    )
    n_words = pc.list_value_length(pa.concat_tables(tables)["words"]).to_pylist()
    expected_counts = (
        1 + (encoding.encode_ordinary(text)[-1] == ord("!")) for text in texts
    )
    assert (
        sum(
            actual != expected
            for actual, expected in zip(n_words, expected_counts, strict=True)
        )
        == 0
    )


def test_sample_digests_match_tiktoken(spark, corpus_dir, sample_docs, library_encode):
    def build_expected_row(doc_id, text):
        ids = library_encode(text)
        return doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text)

    result_df = queries.bpe_round_trip(spark, corpus_dir)

    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        build_expected_row(*doc) for doc in sample_docs
    )


def test_merges_lowest_rank_first_with_leftmost_tiebreak(spark):
    vocabulary = Vocabulary((*BYTE_TOKENS, b"bc", b"ab", b"aa"))

    encoded_df = bpe.encode(create_docs_df(spark, [(1, "abc"), (2, "aaa")]), vocabulary)

    assert collect_sorted_rows(encoded_df) == [(1, [97, 256]), (2, [258, 97])]
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_rejects_unknown_token_ids_and_incomplete_vocabularies(spark):
    ids_df = create_df(spark, [([256],)], "ids array<int>")

    with pytest.raises(Exception, match="Unknown token id 256"):
        ids_df.select(bpe.decode(ids_df.ids, Vocabulary(BYTE_TOKENS))).collect()
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary(BYTE_TOKENS[1:])


def test_handles_empty_input_and_null_text(spark):
    vocabulary = Vocabulary(BYTE_TOKENS)

    assert collect_sorted_rows(bpe.encode(create_docs_df(spark, []), vocabulary)) == []
    assert collect_sorted_rows(
        bpe.encode(create_docs_df(spark, [(1, None)]), vocabulary)
    ) == [(1, [])]
