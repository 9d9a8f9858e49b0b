"""Entry points that run each corpus operator as `query(spark, data_dir)` on Parquet tables.

`data_dir` contains `documents` (doc_id, text), `benchmark` (item_id, text) and `pages`
(page_id, url). For operators with corpus-sized output, the query returns counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    format_string,
    length,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
)

from airtally.llm import bpe, packing, quality, secret_scan
from airtally.llm.chat_layouts import normalize_turns
from airtally.llm.chat_template import ChatTemplate, format_chats, extract_masked_texts
from airtally.llm.corpus import materialize_to_storage
from airtally.llm.decontamination import ContainmentConfig, find_benchmark_matches
from airtally.llm.expressions import extract_words
from airtally.llm.jaccard_join import cluster_near_duplicates
from airtally.llm.license_scan import scan_licenses
from airtally.llm.parity_sketch import JaccardSimilarity
from airtally.llm.substring_dedup import deduplicate_substrings
from airtally.llm.url_filter import classify_urls
from airtally.llm.vocabulary import read_vocabulary
from airtally.sources.scratch import new_scratch_path

# The (verdict, host, path) rules applied by `url_verdicts`.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def packed_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize documents, write matrices of 2,048 token IDs per row, and return the row index."""
    vocabulary = read_vocabulary()
    end_id = len(vocabulary.pieces)
    layout = packing.PackingLayout(2048, end_id + 1, pad_id=end_id, end_id=end_id)
    tokens = packing.tokenize(read_table(spark, data_dir, "documents"), vocabulary)
    return packing.write_packed(
        tokens, new_scratch_path(spark, "packed-tokens"), layout
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using an 85% Jaccard similarity threshold on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, JaccardSimilarity(shingle_words=4, percent=85))


def chat_round_trip(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format JSON chat records and summarize the turns and masked text parsed from the output."""
    formatted = col("formatted")
    parsed = format_chats(normalize_turns(records), template).withColumns(
        {
            "turns": template.parse(formatted),
            "loss": array_join(extract_masked_texts(formatted, col("loss_spans")), ""),
        }
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        _array_size(col("turns")).alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "layout",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and digest after deduplicating 20-word windows."""
    deduped = deduplicate_substrings(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    digest = sha2(array_join(extract_words(col("text")), " "), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ledger row with its base and standard policy verdicts."""
    ledger = materialize_to_storage(
        quality.build_ledger(read_table(spark, data_dir, "documents")), "quality"
    )
    verdicts = quality.apply_policy(ledger).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps()
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return verdicts.select(*leading_cols, *verdicts.drop(*leading_cols).columns)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus base rule counts and digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = secret_scan.BlobLedger(
        spark, new_scratch_path(spark, "blob-ledger")
    ).scan(docs)
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return findings.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and benchmark items in each document's verbatim ten-word matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    doc_matches = find_benchmark_matches(
        docs, benchmark, ContainmentConfig(probe_words=10, percent=100)
    )
    exact_matches = F.filter("matches", lambda match: match["verbatim"])
    positions = flatten(
        transform(exact_matches, lambda x: sequence(x["start"], x["end"] - 1))
    )
    item_ids = sort_array(
        array_distinct(array_compact(exact_matches["item_id"]).cast("array<string>"))
    )
    return doc_matches.select(
        "doc_id",
        "n_words",
        _array_size(array_distinct(positions)).alias("n_hit"),
        _array_size(item_ids).alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size(exact_matches) > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    vocabulary = read_vocabulary()
    token_ids = col("token_ids")
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        _array_size(token_ids).alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their positions and the most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def _array_size(values: Column) -> Column:
    return size(values).cast("long")
