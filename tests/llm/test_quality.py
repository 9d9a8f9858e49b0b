"""Test quality ledger metrics against a reference implementation, plus policies and ablations."""

import random
import re
from collections import Counter

import pytest

from airtally.llm import quality, queries
from tests.llm.support import create_docs_df, generate_words, split_words
from tests.support import get_executed_plan, create_df, collect_sorted_rows

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = " ".join(generate_words(1, 80))


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a a a", "a a a a"]
    texts += ["x\n \n \nx\nx \nx\r\n", "😀 é\xa0#<"]
    texts += [" ".join(rng.choices("abcd", k=size)) for size in range(40)]
    texts += [" ".join(generate_words(3, 60_000) + ["again"] * 60_000)]
    docs = [*enumerate(texts), (None, CLEAN_TEXT), (3, "a"), (3, "b c")]

    ledger = quality.build_ledger(create_docs_df(spark, docs))

    assert collect_sorted_rows(
        ledger.select(BASE_METRIC_COLUMNS)
    ) == collect_sorted_rows(compute_expected_metrics(*doc) for doc in docs)


def test_sample_verdicts_keep_only_high_quality_documents(
    spark, corpus_dir, sample_docs
):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    labelled_rows = verdicts_df.join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    ).collect()

    assert collect_sorted_rows(
        verdicts_df.select(BASE_METRIC_COLUMNS)
    ) == collect_sorted_rows(compute_expected_metrics(*doc) for doc in sample_docs)
    for row in labelled_rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)


def test_each_rule_triggers_in_isolation(spark):
    words = generate_words(4, 60)
    cases = {
        "": " ".join(words[:50]),
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words),
        "symbol_heavy": " ".join(f"{word}#" for word in words),
        "mostly_duplicate_lines": "\nmenu\nhome\n".join(
            ["\nmenu", *words[:9], CLEAN_TEXT]
        ),
        "odd_word_length": " ".join(word * 2 for word in words),
        "few_letters": " ".join([*words, *map(str, range(1000, 1020))]),
        "bullet_list": "\n".join(
            f"- {' '.join(generate_words(seed, 9))}" for seed in range(9)
        ),
        "cut_off_lines": f"{CLEAN_TEXT}...",
        "broken_encoding": " ".join(f"{word}�" for word in words),
    }
    ledger = quality.build_ledger(create_docs_df(spark, enumerate(cases.values())))

    verdicts = quality.apply_policy(ledger).orderBy("doc_id").collect()

    assert [(row.reasons, row.kept) for row in verdicts] == [
        (name, not name) for name in cases
    ]


@pytest.fixture
def ledger(spark):
    bitmasks = [0b0, 0b1, 0b1, 0b101, 0b100, 0b10_0000_0000]
    return create_df(
        spark,
        [(bitmask, 10) for bitmask in bitmasks],
        "failure_bits long, n_words long",
    )


def test_ablations_count_rejections_unique_to_each_rule(ledger):
    ablations = {
        row[0]: tuple(row[1:])
        for row in quality.compute_rule_ablations(ledger).collect()
    }

    assert ablations["too_few_words"] == (True, 3, 2, 20, 0b1)
    assert ablations["symbol_heavy"] == (True, 2, 1, 10, 0b100)
    assert ablations["many_duplicate_lines"] == (False, 1, 1, 10, 0b10_0000_0000)
    assert ablations["bullet_list"] == (True, 0, 0, 0, None)


def test_policy_comparison_uses_failure_bits(ledger):
    changes_df = quality.compare_policies(
        ledger, quality.BASE_POLICY, quality.STRICT_POLICY
    )

    assert collect_sorted_rows(changes_df) == [
        (False, False, 3, 30),
        (True, False, 2, 20),
        (True, True, 1, 10),
    ]


def test_filter_preserves_full_rows_without_python_udfs_or_shuffle(spark, tmp_path):
    docs_df = create_docs_df(
        spark,
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None), (3, "short")],
    )
    docs_df.write.parquet(str(tmp_path / "docs"))

    filtered_df = quality.filter_by_policy(spark.read.parquet(str(tmp_path / "docs")))

    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter(docs_df.text == CLEAN_TEXT)
    )
    plan = get_executed_plan(filtered_df)
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("xxhash64") == 1


def test_empty_table(spark):
    ledger = quality.build_ledger(create_docs_df(spark, []))

    assert ledger.isEmpty() and quality.compute_rule_ablations(ledger).isEmpty()
