"""Detect benchmark items in training documents with a prefix-filtered set containment join.

A probe is a benchmark item, or a window of one, represented as a set of word shingles. It matches a
document window of the same length that contains the required fraction of that set. The join follows
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):

- Prefix filter: shingles are ordered by ascending frequency. A window allowed to miss m of a
  probe's shingles must contain one of the m + 1 rarest, so only that prefix is joined.
- Length filter: the passage around the hit must have at least the required number of shingles.
- Positional filter: with the window's shingles in frequency order, at least the required number
  must come at or after the rarest shared shingle.
- Verification: the remaining candidates are checked against the actual words.

The corpus is scanned once, by `passage_screen`. The join then runs on deduplicated passages, so
even a passage quoted by a third of the documents is verified only once. The benchmark is never
broadcast or collected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from airtally.llm.corpus import nest_documents, materialize_to_storage
from airtally.llm.expressions import (
    ascii_lower,
    content_digest,
    index_range,
    array_or_empty,
    extract_words,
)
from airtally.llm.passage_screen import WORD_PATTERN, find_candidate_passages
from airtally.operators.joins import lookup_join


@dataclass(frozen=True)
class ContainmentConfig:
    """Match criteria for the containment join.

    Each sliding window of `probe_words` words in an item is a probe. If the item is shorter, or
    `probe_words` is None, the whole item is a single probe. A document window matches if it
    contains at least `percent` percent of the probe's distinct shingles.
    """

    probe_words: int | None = 10
    shingle_words: int = 3
    percent: int = 100

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.probe_words is not None
            and self.probe_words < 1
        ):
            raise ValueError("Probes and shingles need at least one word")
        if not 0 < self.percent <= 100:
            raise ValueError("The percentage lies between 1 and 100")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row per document with its `doc_id`, text `digest`, `n_words` and all `matches`.

    Each match holds the half-open word range [`start`, `end`), the `item_id`, the fraction of the
    probe that the window `contains`, and whether the match is `verbatim`. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased. A document shorter than a probe
    is treated as a single window.

    `benchmark` must have `item_id` and `text` columns. Null texts have no words, items without
    words never match, and duplicate items count once. Null and duplicate ids are preserved. Texts
    are searched in full regardless of length, and other columns are ignored. Empty `docs` returns
    no rows, and an empty `benchmark` yields no matches.
    """
    item_probes = materialize_to_storage(
        _build_probes(benchmark, config), "benchmark-probes"
    )
    probes = item_probes.drop("item_id").dropDuplicates(["probe_id"])
    screened = materialize_to_storage(
        find_candidate_passages(docs, probes), "screened-documents"
    )

    locations = screened.select("digest", inline("passages")).withColumn(
        "passage_id", _hash_words("words")
    )
    passages = locations.groupBy("passage_id", "words").agg(
        count("*").alias("n_quotes")
    )
    matches = _match_passages(
        materialize_to_storage(passages, "suspect-passages"), probes, config
    )
    match_struct = struct("start", "end", "item_id", "contains", "verbatim")
    matches_by_passage = (
        matches.join(item_probes.select("probe_id", "item_id").distinct(), "probe_id")
        .groupBy("passage_id")
        .agg(collect_list(match_struct).alias("matches"))
    )

    def to_document_offsets(match: Column) -> Column:
        start, end = (match[name] + col("offset") for name in ("start", "end"))
        return match.withField("start", start).withField("end", end)

    in_range_matches = F.filter(
        "matches", lambda match: match["start"] < col("n_starts")
    )
    matches_by_digest = (
        lookup_join(
            locations.drop("words").distinct(), matches_by_passage, ["passage_id"]
        )
        .groupBy("digest")
        .agg(
            flatten(
                collect_list(transform(in_range_matches, to_document_offsets))
            ).alias("matches")
        )
    )
    return lookup_join(screened, matches_by_digest, ["digest"], "left").select(
        "doc_id",
        "digest",
        "n_words",
        sort_array(array_or_empty(col("matches"))).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop documents for which `find_benchmark_matches` finds a match, preserving all columns."""
    contaminated = find_benchmark_matches(docs, benchmark, config).filter(
        size("matches") > 0
    )
    nested_docs = nest_documents(docs).select(
        "doc", content_digest(col("text")).alias("digest")
    )
    clean_docs = lookup_join(
        nested_docs, contaminated.select("digest").distinct(), ["digest"], "left_anti"
    )
    return clean_docs.select("doc.*")


def _hash_words(words_col: str) -> Column:
    return content_digest(array_join(words_col, " "))


def _sliding_windows(words_col: str, length: Column) -> Column:
    starts = index_range(size(words_col) - length + 1)
    return transform(starts, lambda start: F.slice(words_col, start + 1, length))


def _build_shingles(words_col: str) -> Column:
    return transform(
        _sliding_windows(words_col, col("gram")), lambda ngram: array_join(ngram, " ")
    )


def _build_probes(benchmark: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Build each item's `span`-word probes, with `gram`-word `shingles` and the `required` overlap."""
    items = benchmark.select(
        "item_id", extract_words(ascii_lower(col("text")), WORD_PATTERN).alias("words")
    )
    span = least(size("words"), lit(config.probe_words))
    return (
        items.filter(size("words") > 0)
        .select(
            "item_id",
            span.alias("span"),
            explode(_sliding_windows("words", span)).alias("probe"),
        )
        .withColumn("probe_id", _hash_words("probe"))
        .withColumn("gram", least("span", lit(config.shingle_words)))
        .withColumn("shingles", array_distinct(_build_shingles("probe")))
        .withColumn("required", ceil(size("shingles") * config.percent / 100))
    )


def _match_passages(
    passages: DataFrame, probes: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Join passages to probes and return all matching windows."""
    ngram_sizes = sequence(lit(1), lit(config.shingle_words))
    occurrences = passages.withColumn("gram", explode(ngram_sizes)).select(
        "passage_id",
        "gram",
        "n_quotes",
        size("words").alias("length"),
        posexplode(_build_shingles("words")).alias("at", "shingle"),
    )
    probe_shingles = probes.select(
        "probe_id", "span", "required", explode("shingles").alias("shingle")
    )
    frequencies = _count_shingle_frequencies(probe_shingles, occurrences)

    by_position = sort_array(collect_list(struct("at", "frequency")))
    passage_frequencies = (
        lookup_join(occurrences, frequencies, ["shingle"], "left")
        .groupBy("passage_id", "gram")
        .agg(by_position["frequency"].alias("frequencies"))
    )
    candidates = _find_candidate_windows(
        occurrences, _select_prefix_shingles(probe_shingles, frequencies)
    )
    window_frequencies = F.slice(
        "frequencies", col("start") + 1, col("span") - col("gram") + 1
    )
    max_overlap = size(
        F.filter(window_frequencies, lambda frequency: frequency >= col("rarest"))
    )
    windows = (
        lookup_join(
            candidates,
            passage_frequencies.join(passages, "passage_id"),
            ["passage_id", "gram"],
        )
        .filter(max_overlap >= col("required"))
        .withColumn("window", F.slice("words", col("start") + 1, col("span")))
        .select("passage_id", "probe_id", "start", "window")
    )
    return _verify_candidates(windows, probes)


def _count_shingle_frequencies(
    probe_shingles: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Count occurrences of each benchmark `shingle` across probes and candidate corpus passages."""
    probe_counts = probe_shingles.select(
        "shingle", lit(1).alias("n"), lit(True).alias("wanted")
    )
    return (
        probe_counts.union(occurrences.select("shingle", "n_quotes", lit(False)))
        .groupBy("shingle")
        .agg(F.sum("n").alias("frequency"), F.max("wanted").alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )


def _select_prefix_shingles(
    probe_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Select each probe's prefix by dropping its `required` - 1 most frequent shingles."""
    window_spec = Window.partitionBy("probe_id").orderBy(
        desc("frequency"), desc("shingle")
    )
    with_frequency = lookup_join(probe_shingles, frequencies, ["shingle"])
    return with_frequency.withColumn("rank", row_number().over(window_spec)).filter(
        "rank >= required"
    )


def _find_candidate_windows(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find the `start` of each window containing a prefix shingle, and the `rarest` one's frequency."""
    pos = col("at")
    gram = col("gram")
    span = col("span")
    min_start = greatest(pos + gram - span, lit(0))
    max_start = greatest(least(pos, col("length") - span), lit(0))
    return (
        lookup_join(occurrences, prefixes, ["shingle"])
        .filter(col("length") - gram + 1 >= col("required"))
        .withColumn("start", explode(sequence(min_start, max_start)))
        .groupBy("passage_id", "gram", "probe_id", "span", "required", "start")
        .agg(F.min("frequency").alias("rarest"))
    )


def _verify_candidates(windows: DataFrame, probes: DataFrame) -> DataFrame:
    overlap = size(array_intersect("shingles", _build_shingles("window")))
    return (
        lookup_join(windows, probes, ["probe_id"])
        .filter(overlap >= col("required"))
        .select(
            "passage_id",
            "probe_id",
            "start",
            (col("start") + size("window")).alias("end"),
            (overlap / size("shingles")).alias("contains"),
            (col("window") == col("probe")).alias("verbatim"),
        )
    )
