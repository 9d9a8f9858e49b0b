"""Test the containment join against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import pytest

from airtally.llm import queries
from airtally.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_benchmark_matches,
)
from tests.llm.support import create_docs_df, lower_ascii, generate_words, sha256
from tests.support import create_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string, words string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def build_ngrams(words, length):
    length = min(length or len(words), len(words))
    return [
        words[start : start + length]
        for start in range(len(words) - length + 1)
        if words
    ]


def brute_force_matches(text, items, containment):
    matches = set()
    for item_id, item_text in items:
        for probe in build_ngrams(tokenize_words(item_text), containment.probe_words):
            shingle_size = min(containment.shingle_words, len(probe))
            probe_shingles = set(build_ngrams(probe, shingle_size))
            for start, window in enumerate(
                build_ngrams(tokenize_words(text), len(probe))
            ):
                overlap = len(probe_shingles & set(build_ngrams(window, shingle_size)))
                if 100 * overlap >= containment.percent * len(probe_shingles):
                    score = overlap / len(probe_shingles)
                    matches.add(
                        (
                            probe,
                            (
                                start,
                                start + len(window),
                                item_id,
                                score,
                                window == probe,
                            ),
                        )
                    )
    return [match for _, match in matches]


def create_items_df(spark, items):
    return create_df(spark, [(*item, "extra") for item in items], ITEMS_SCHEMA)


@pytest.mark.parametrize(
    "containment", [ContainmentConfig(5, 3, 100), ContainmentConfig(None, 2, 70)]
)
def test_random_and_edge_case_rows_match_brute_force(spark, containment):
    rng = random.Random(1)

    def generate_text(size):
        return ", ".join(rng.choices(["a", "B", "b", "c", "é", "7", "x"], k=size))

    items = [
        *enumerate(map(generate_text, [4, 6, 9, 14, 25])),
        (7, None),
        (8, "?!"),
        (9, "Rare"),
    ]
    items += [
        (10, "two words"),
        (10, "two words"),
        (None, "no id at all"),
        (11, "z z z z z z z"),
    ]
    texts = [
        *(generate_text(size % 45) for size in range(90)),
        *(item_text for _, item_text in items),
    ]
    texts += [
        "",
        "rare",
        "z " * 12,
        "TWO-words",
        " ".join([*generate_words(1, 9_000), "no id at all"]),
    ]
    texts += [generate_text(1500), "z rare " * 400 + "z " * 700]
    docs = [*enumerate(texts), (None, "a rare one"), (None, "a rare one")]

    actual = find_benchmark_matches(
        create_docs_df(spark, docs), create_items_df(spark, items), containment
    ).collect()

    assert collect_sorted_rows(
        (row.doc_id, row.n_words, collect_sorted_rows(row.matches)) for row in actual
    ) == collect_sorted_rows(
        (
            doc_id,
            len(tokenize_words(text)),
            collect_sorted_rows(brute_force_matches(text, items, containment)),
        )
        for doc_id, text in docs
    )


def test_sample_overlap_matches_brute_force(spark, corpus_dir, sample_docs):
    item_ids_by_ngram = defaultdict(set)
    for item in queries.read_table(spark, corpus_dir, "benchmark").collect():
        for ngram in build_ngrams(tokenize_words(item.text), 10):
            item_ids_by_ngram[ngram].add(str(item.item_id))

    def compute_overlap(doc_id, text):
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(build_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    item_ids |= item_ids_by_ngram[ngram]
        return (
            doc_id,
            len(words),
            len(matched_positions),
            len(item_ids),
            sha256(",".join(sorted(item_ids))),
            bool(matched_positions),
        )

    expected = [compute_overlap(*doc) for doc in sample_docs]
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(
        queries.benchmark_overlap(spark, corpus_dir)
    ) == collect_sorted_rows(expected)


def test_drops_only_contaminated_rows(spark):
    item_words = generate_words(1, 30)
    clean = [(1, " ".join(item_words[:9])), (2, None), (2, None), (None, "clean")]
    contaminated = [
        (1, "So: " + "-".join(item_words[5:15])),
        (None, " ".join(item_words)),
    ]
    benchmark_df = create_items_df(spark, [(1, " ".join(item_words))])

    result_df = drop_contaminated(
        create_docs_df(spark, clean + contaminated), benchmark_df
    )

    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        create_docs_df(spark, clean)
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_benchmark_matches(
        create_docs_df(spark, [(1, "a b")]), create_items_df(spark, [])
    )

    assert collect_sorted_rows(result_df.drop("digest")) == [(1, 2, [])]
    assert find_benchmark_matches(
        create_docs_df(spark, []), create_items_df(spark, [(1, "a b")])
    ).isEmpty()
