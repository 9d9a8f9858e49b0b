"""Test the parity-sketch join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import queries
from airtally.llm.jaccard_join import (
    count_near_duplicates,
    keep_one_per_group,
    cluster_near_duplicates,
)
from airtally.llm.parity_sketch import JaccardSimilarity, add_sketches, find_tile_links
from tests.llm.support import create_docs_df, lower_ascii, generate_words, split_words
from tests.support import collect_sorted_rows


def shingle_set(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def find_similar_pairs(shingle_sets, percent):
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        passes_size_filter = (
            a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        )
        if (
            passes_size_filter
            and (overlap := len(a & b))
            and 100 * overlap >= percent * len(a | b)
        ):
            yield i, j


def brute_force_clusters(docs, width, percent):
    shingle_sets = [shingle_set(text, width) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j in find_similar_pairs(shingle_sets, percent):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(set)
    for label, (doc_id, _) in zip(labels, docs):
        ids_by_label[label] |= {doc_id} - {None}
    return [
        (doc[0], len(shingles), min(ids_by_label[label], default=None))
        for doc, shingles, label in zip(docs, shingle_sets, labels)
    ]


def generate_near_duplicates(seed):
    """Generate texts that differ by small edits, with sizes on both sides of band boundaries."""
    rng, texts = random.Random(seed), []
    for group_id, size in enumerate([1, 3, 6, 11, 19, 35, 36, 66, 70, 130, 260]):
        variants = [generate_words(group_id, size)]
        for step in range(24):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            replacement = generate_words(rng.random(), 1 + size // 20)
            words[start : start + step % 3] = replacement
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent", "cell_texts"), [(4, 85, 3), (2, 60, 8)])
def test_clusters_match_brute_force_with_small_cells(spark, width, percent, cell_texts):
    long_words = generate_words(50, 40_000)
    short_words = generate_words(51, 23)
    texts = [
        *generate_near_duplicates(percent),
        None,
        "",
        " \n",
        "One",
        "oNE ",
        "É",
        "é",
        "a a a a a a",
    ]
    texts += map(
        " ".join,
        [long_words, long_words[2000:], short_words, short_words[:20], short_words[4:]],
    )
    docs = [
        *enumerate(texts),
        (None, texts[0]),
        (None, "only null"),
        (5, texts[5]),
        (5, "other"),
    ]

    clusters_df = cluster_near_duplicates(
        create_docs_df(spark, docs), JaccardSimilarity(width, percent), cell_texts
    )

    assert collect_sorted_rows(clusters_df) == collect_sorted_rows(
        brute_force_clusters(docs, width, percent)
    )


@pytest.mark.parametrize(("width", "percent", "cell_texts"), [(4, 85, 3), (2, 60, 16)])
def test_counts_each_similar_pair_once(spark, width, percent, cell_texts):
    long_words = generate_words(50, 20_000)
    near_duplicates = generate_near_duplicates(percent)
    dense_cluster = [" ".join([*generate_words(52, 60), str(i)]) for i in range(40)]
    texts = [
        *near_duplicates,
        *near_duplicates[:30],
        *dense_cluster,
        *[dense_cluster[0]] * 200,
        None,
        None,
        "",
        " ",
        " ",
    ]
    texts += ["One", "oNE ", " ".join(long_words), " ".join(long_words[1000:])]
    docs = [*enumerate(texts), (None, texts[0]), (5, texts[5]), (5, "other")]

    counts_df = count_near_duplicates(
        create_docs_df(spark, docs), JaccardSimilarity(width, percent), cell_texts
    )

    pairs = find_similar_pairs([shingle_set(text, width) for _, text in docs], percent)
    expected_counts = Counter(itertools.chain.from_iterable(pairs))
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        (doc_id, expected_counts[i]) for i, (doc_id, _) in enumerate(docs)
    )


def test_sample_clusters_match_brute_force(spark, corpus_dir, sample_docs):
    clusters_df = queries.near_duplicate_groups(spark, corpus_dir)

    assert collect_sorted_rows(clusters_df) == collect_sorted_rows(
        brute_force_clusters(sample_docs, 4, 85)
    )


def compute_sketches(similarity, texts):
    batch = pa.record_batch({"component": range(len(texts)), "text": texts})
    return pa.Table.from_batches(
        add_sketches(similarity, ["component", "text"], [batch])
    )


def test_hamming_distance_never_exceeds_symmetric_difference():
    sketches = compute_sketches(
        JaccardSimilarity(), generate_near_duplicates(1)
    ).to_pylist()

    for a, b in itertools.combinations(sketches, 2):
        if a["band"] == b["band"]:
            sketch_xor = np.array(a["sketch"]) ^ np.array(b["sketch"])
            symmetric_diff_size = len(
                shingle_set(a["text"], 5) ^ shingle_set(b["text"], 5)
            )
            assert (
                np.bitwise_count(sketch_xor.astype(np.uint32)).sum()
                <= symmetric_diff_size
            )
            assert np.count_nonzero(sketch_xor) <= symmetric_diff_size


def test_dense_cluster_emits_only_spanning_tree_edges():
    texts = [" ".join([*generate_words(1, 100), str(i)]) for i in range(300)]

    assert (
        len(
            find_tile_links(
                JaccardSimilarity(), compute_sketches(JaccardSimilarity(), texts)
            )
        )
        == 299
    )


def test_keeps_one_complete_row_per_cluster(spark):
    text = " ".join(generate_words(1, 60))
    expected = [(2, text), (3, "other"), (4, None), (4, None), (5, ""), (None, "no id")]
    duplicates = [(2, text), (7, text), (None, text), (9, f"{text} more")]

    deduplicated_df = keep_one_per_group(create_docs_df(spark, duplicates + expected))

    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        create_docs_df(spark, expected)
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_docs_df(spark, [])).isEmpty()
    assert count_near_duplicates(create_docs_df(spark, [])).isEmpty()
