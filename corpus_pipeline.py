"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --py-files airtally.zip corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the full output
of the previous one. All but the last preserve the input schema, including any columns besides
`doc_id` and `text`. Texts are never truncated, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from airtally.llm import bpe, quality
from airtally.llm.corpus import materialize_to_storage
from airtally.llm.decontamination import drop_contaminated
from airtally.llm.jaccard_join import keep_one_per_group
from airtally.llm.parity_sketch import JaccardSimilarity
from airtally.llm.queries import read_table
from airtally.llm.secret_scan import BlobLedger
from airtally.llm.vocabulary import read_vocabulary
from airtally.session import build_session
from airtally.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard quality policy, including null and empty texts."""
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles).

    Exact duplicates share a cluster. Texts with no words never match and are always kept.
    """
    return keep_one_per_group(docs, JaccardSimilarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts never match and are kept. An empty benchmark drops no rows.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`, preserving all rows and nulls."""
    redacted_df = BlobLedger(spark, new_scratch_path(spark, "blob-ledger")).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded tokens for each row.

    Null and empty texts produce no tokens.
    """
    vocabulary = read_vocabulary()
    return bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2(bpe.decode(col("token_ids"), vocabulary), 256),
        }
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_redaction", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
