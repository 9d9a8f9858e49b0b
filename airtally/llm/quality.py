"""Document quality rules, evaluated once into a ledger of metrics and failure bits.

Scanning the text is the expensive step, so `build_ledger` does it once. A policy is just a
bitmask: applying another version, comparing policies or running rule ablations reads only the
small ledger, never the text. All logic uses built-in Spark expressions.

A word is a run of characters other than space, tab and line breaks. The thresholds mostly follow
Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bitwise_not,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from airtally.llm.corpus import nest_documents, select_texts
from airtally.llm.expressions import WORD_PATTERN, index_range, extract_words

PHRASE_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the metrics. Persisted ledgers depend on `bit`, so never reuse one."""

    bit: int
    name: str
    fails_when: str


RULES = (
    QualityRule(0, "too_few_words", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "mostly_duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(
        4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(5, "few_letters", "100 * n_letterless_words > 20 * n_words"),
    QualityRule(6, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(7, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(8, "broken_encoding", "100 * n_replacement_chars > word_chars"),
    QualityRule(9, "many_duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(10, "too_many_words", "n_words > 100000"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        bit_by_name = {rule.name: rule.bit for rule in RULES}
        return sum(1 << bit_by_name[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "mostly_duplicate_lines",
        "odd_word_length",
        "few_letters",
        "bullet_list",
        "cut_off_lines",
        "broken_encoding",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "many_duplicate_lines", "too_many_words")
)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return one row per input row with `doc_id`, its metrics and `failure_bits` for all `RULES`.

    The metrics are `n_words`, `word_chars` (code points in words), `n_letterless_words`,
    `n_repeat_words` (words in any three-word phrase that occurs more than once in the text),
    `n_symbols`, `n_replacement_chars`, `n_lines`, `n_dup_lines` (duplicates of an earlier line),
    `n_bullet_lines` and `n_ellipsis_lines`. Line metrics count only lines that contain a word.

    Null or empty text scores 0 on every metric and fails `too_few_words`. Null and duplicate IDs
    are preserved, other columns are ignored, and empty input returns no rows. Text is never
    truncated. Does not shuffle.
    """
    return _evaluate_rules(select_texts(docs), "doc_id")


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `policy_version`, `kept` and `reasons` (the policy's failed rules) to the ledger."""
    reasons = [
        when(_fails_rule(rule), lit(rule.name))
        for rule in RULES
        if rule.name in policy.rules
    ]
    return ledger.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": policy.keeps(),
            "reasons": concat_ws(",", *reasons),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows of `docs` that pass the policy, with all columns. Does not shuffle."""
    return (
        _evaluate_rules(nest_documents(docs), "doc")
        .filter(policy.keeps())
        .select("doc.*")
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the impact of toggling each rule individually under a policy.

    `n_failing` counts documents that fail the rule. `n_decided` counts those that fail no other
    rule in the policy, and `words_decided` counts their words. These documents would be accepted if
    an `enforced` rule were disabled, or rejected if an unenforced rule were enabled.
    `implied_bits` is the bitmask of rules failed by every document that fails this rule.
    """
    rules = [
        struct(lit(r.name).alias("rule"), lit(1 << r.bit).alias("flag")) for r in RULES
    ]
    bits, flag = col("failure_bits"), col("flag")
    fails = bits.bitwiseAND(flag) != 0
    is_sole_failure = fails & (
        bits.bitwiseAND(policy.mask).bitwiseAND(bitwise_not(flag)) == 0
    )
    return (
        _aggregate_by_failure_bits(ledger)
        .select("*", inline(array(*rules)))
        .groupBy("rule", (flag.bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum(when(fails, col("n_docs")).otherwise(0)).alias("n_failing"),
            F.sum(when(is_sole_failure, col("n_docs")).otherwise(0)).alias("n_decided"),
            F.sum(when(is_sole_failure, col("n_words")).otherwise(0)).alias(
                "words_decided"
            ),
            bit_and(when(fails, bits)).alias("implied_bits"),
        )
    )


def compare_policies(
    ledger: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Return `n_docs` and `n_words` for each observed (`kept_before`, `kept_after`) pair."""
    return (
        _aggregate_by_failure_bits(ledger)
        .groupBy(old.keeps().alias("kept_before"), new.keeps().alias("kept_after"))
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def _aggregate_by_failure_bits(ledger: DataFrame) -> DataFrame:
    totals = count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return ledger.groupBy("failure_bits").agg(*totals)


def _fails_rule(rule: QualityRule) -> Column:
    return col("failure_bits").bitwiseAND(1 << rule.bit) != 0


def _evaluate_rules(texts: DataFrame, passthrough_col: str) -> DataFrame:
    """Return the passthrough column, the metrics for `text` and the failure bits."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = texts.withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
        }
    )
    padded_text = concat(lit(" "), array_join(words, " "), lit(" "))
    metric_exprs = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size("repeated_positions"),
        "n_letterless_words": regexp_count(padded_text, lit(r" [^ \p{L}]++(?= )")),
        "n_replacement_chars": length(text) - length(replace(text, lit("�"))),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, _is_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    # The `inline` generator blocks predicate pushdown, which would recompute the metrics.
    row = struct(
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items())
    )
    metrics = _with_repeated_positions(tokenized).select(
        passthrough_col, inline(array(row))
    )
    flags = (
        shiftleft(F.expr(rule.fails_when).cast("long"), rule.bit) for rule in RULES
    )
    return metrics.withColumn("failure_bits", sum(flags))


def _is_bullet(line: Column) -> Column:
    return left(ltrim(line), lit(2)).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line)
    return trimmed.endswith("...") | trimmed.endswith("…")


def _with_repeated_positions(df: DataFrame) -> DataFrame:
    """Add the positions of `words` that belong to a phrase occurring more than once.

    Sorting makes equal phrases adjacent, so a text of n words takes O(n log n). Phrases are first
    sorted as packed integers, with the hash in the high bits and the position in the low bits.
    Only phrases with matching hashes are then sorted and compared as strings.
    """
    words = col("words")

    def get_phrase(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(PHRASE_WORDS)]

    def encode_phrase(start: Column) -> Column:
        return shiftleft(xxhash64(*get_phrase(start)), 32) + start

    def decode_phrase(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_phrase(start)).alias("phrase"), start.alias("start")
        )

    def find_duplicates(sorted_col: str, key) -> Column:
        def matches_neighbor(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_col, i - 1)), key(get(sorted_col, i + 1))
            )

        return F.filter(sorted_col, matches_neighbor)

    starts = index_range(size(words) - PHRASE_WORDS + 1)
    candidates = find_duplicates("numbers", lambda packed: shiftright(packed, 32))
    repeats = find_duplicates("phrases", lambda item: item["phrase"])
    positions = transform(
        repeats["start"], lambda pos: sequence(pos, pos + PHRASE_WORDS - 1)
    )
    return (
        df.withColumn("numbers", sort_array(transform(starts, encode_phrase)))
        .withColumn("phrases", sort_array(transform(candidates, decode_phrase)))
        .withColumn("repeated_positions", array_distinct(flatten(positions)))
    )
