"""Test the corpus pipeline on documents with one injected defect each. The credential is fake."""

from corpus_pipeline import STAGES, redact_secrets, run
from tests.llm.support import create_docs_df, generate_words, sha256
from tests.support import create_df, collect_sorted_rows


def write_tables(spark, data_dir, docs, benchmark_items):
    create_docs_df(spark, docs).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_df(spark, benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, library_encode):
    clean_text, benchmark_text, contaminated_text, secret_text, null_id_text = (
        " ".join(generate_words(seed, 80)) for seed in range(5)
    )
    long_text = " ".join(generate_words(9, 30_000))
    docs = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text.upper().replace("É", "é")),
        (3, f"{clean_text} more"),
    ]
    docs += [
        (4, "too short"),
        (5, None),
        (6, ""),
        (7, f"{contaminated_text} {benchmark_text[:100]}"),
        (9, long_text),
    ]
    docs += [(8, f"{secret_text} password=made-up-1"), (None, null_id_text)]

    result_df = run(spark, write_tables(spark, tmp_path, docs, [(1, benchmark_text)]))

    expected_docs = [
        (1, clean_text),
        (8, f"{secret_text} password=[SECRET]"),
        (9, long_text),
        (None, null_id_text),
    ]
    assert collect_sorted_rows(result_df.drop("n_tokens")) == collect_sorted_rows(
        (doc_id, library_encode(text), sha256(text)) for doc_id, text in expected_docs
    )


def test_each_stage_handles_unfiltered_input(spark, tmp_path):
    edge_case_docs = [
        (1, None),
        (1, None),
        (None, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "Quote"),
    ]
    data_dir = write_tables(
        spark, tmp_path, edge_case_docs, [(1, "quote"), (None, None)]
    )

    counts = [
        stage(spark, create_docs_df(spark, edge_case_docs), data_dir).count()
        for _, stage in STAGES
    ]

    assert counts == [0, 6, 6, 7, 7]


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [], [])
    docs_df = create_docs_df(spark, [])

    results = [stage(spark, docs_df, data_dir) for _, stage in STAGES]

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert all(result.isEmpty() for result in results)


def test_redaction_recomputes_character_count(spark):
    docs_df = create_df(
        spark, [(1, "token=made-up-12345", 19)], "doc_id long, text string, n_chars int"
    )

    assert collect_sorted_rows(redact_secrets(spark, docs_df, "")) == [
        (1, "token=[SECRET]", 14)
    ]
