"""Licence detection by sentence matching, based on German, Manabe and Inoue (2010).

A text is split into sentences, each is normalised and looked up among the known licence sentences,
and the resulting sequence of identifiers is matched against ordered rules. Whole sentences must
match, so "not licensed under the MIT License" yields no finding. The scan is a single projection
of built-in expressions and needs no shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from airtally.llm.corpus import select_texts
from airtally.llm.expressions import let, literal_map, lookup_literal_map, extract_words
from airtally.llm.license_catalog import CATEGORIES, RULES, SENTENCES, LicenseRule

# Maximum number of unknown sentences (e.g. item numbers or author names) between a rule's sentences.
MAX_GAP = 2

_COMMENT_PREFIX_PATTERN = r"[ \t\r#*/;!<>=-]*+"
_SENTENCE_START_PATTERN = (
    "All [Rr]ights|Licen[sc]ed|Released|Distributed|This|SPDX|Permission|Redistribution"
)

# Licence texts are often wrapped, so a line break alone does not end a sentence.
_SENTENCE_END_PATTERN = (
    r"""[.!?](?<!\b[vV]\.)["')]?\s++(?!nor )"""
    rf"|:[ \t\r]*+\n|\n{_COMMENT_PREFIX_PATTERN}(?:\n\s*+|(?={_SENTENCE_START_PATTERN}))|,? (?=All [Rr]ights [Rr]eserved)"
)

# Applied in order to a lower-cased sentence. They drop punctuation, and the words that vary
# without changing the licence.
_NORMALISATION_RULES = (
    (r"[^a-z0-9]+", " "),
    (r"^ | $", ""),
    (r"^neither the name of .{1,80} nor ", "neither nor "),
    (r"^.{1,60} is free software ", "free software "),
    (
        r"^(?:spdx license identifier|(?:(?:this|these|the|all|it) (?:\w+ ){0,4}(?:is|are) )?"
        r"(?:licen[sc]ed|released|distributed|published|available) under(?: the terms of)?) ",
        "under ",
    ),
    (
        r" (?:the|an?|licen[sc]e|version|v|gnu|international|unported|only|or later|0)\b",
        "",
    ),
    (r"(?: |(?<=gpl))v(?=\d)", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentences: Sequence[tuple[str, str]] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return `doc_id`, `findings`, the distinct `licenses` and a `category` for each input row.

    Each finding has a `license`, its `category`, and zero-based `first_sentence` and
    `last_sentence` indexes. Findings do not overlap: the first matching rule at each sentence is
    used. The document's category is the most restrictive one found, or `none` if nothing matches,
    including for null or empty text. Null and duplicate ids are passed through, other columns are
    ignored, and empty input returns no rows. Texts are never truncated.
    """
    sentence_codes = {name: code for code, name in enumerate(dict(sentences))}
    sentence_lookup = literal_map(
        {_normalise_known(wording): sentence_codes[name] for name, wording in sentences}
    )
    patterns = [_build_rule_pattern(rule, sentence_codes) for rule in rules]

    def lookup_code(sentence: Column) -> Column:
        return let(
            _normalise(sentence), lambda key: lookup_literal_map(sentence_lookup, key)
        )

    def tag_sentence(sentence: Column, position: Column) -> Column:
        # Fall back to the first line to match notices that have no full stop.
        first_line_code = when(
            sentence.contains("\n"), lookup_code(substring_index(sentence, "\n", 1))
        )
        code = coalesce(lookup_code(sentence), first_line_code)
        return concat_ws("", lit("<"), position, lit(":"), code, lit(">"))

    def build_finding(tags: Column) -> Column:
        rule_matches = (
            when(tags.rlike(f"^{pattern}$"), _license_struct(rule))
            for rule, pattern in zip(rules, patterns)
        )
        return (
            coalesce(*rule_matches)
            .withField("first_sentence", regexp_extract(tags, r"<(\d+)", 1).cast("int"))
            .withField(
                "last_sentence", regexp_extract(tags, r".*<(\d+)", 1).cast("int")
            )
        )

    tag_sequence = array_join(
        transform(split("text", _SENTENCE_END_PATTERN), tag_sentence), ""
    )
    findings = transform(extract_words(tag_sequence, "|".join(patterns)), build_finding)
    # The explode blocks predicate pushdown, which would re-evaluate the scan in downstream filters.
    doc_findings = select_texts(docs).select(
        "doc_id", explode(array(findings)).alias("findings")
    )

    matched_categories = array_intersect(
        lit(list(reversed(CATEGORIES))), "findings.category"
    )
    return doc_findings.withColumns(
        {
            "licenses": array_sort(array_distinct("findings.license")),
            "category": coalesce(get(matched_categories, 0), lit("none")),
        }
    )


def _normalise(sentence: Column) -> Column:
    sentence = lower(sentence)
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _normalise_known(sentence: str) -> str:
    sentence = sentence.lower()
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = re.sub(pattern, replacement, sentence)
    return sentence


def _build_rule_pattern(rule: LicenseRule, sentence_codes: dict[str, int]) -> str:
    """Build a rule's regex over `<position:code>` tags. Unknown sentences have an empty code."""
    gap = rf"(?:<\d+:>){{0,{MAX_GAP}}}"
    pattern, seen_required = "", False
    for name in rule.sentences:
        tag = rf"<\d+:{sentence_codes[name.removesuffix('?')]}>"
        if name.endswith("?"):
            pattern += f"(?:{gap}{tag})?" if seen_required else f"(?:{tag}{gap})?"
        else:
            pattern += gap + tag if seen_required else tag
            seen_required = True
    if not seen_required:
        raise ValueError(f"The rule for {rule.license} requires no sentence")
    return pattern


def _license_struct(rule: LicenseRule) -> Column:
    return struct(
        lit(rule.license).alias("license"), lit(rule.category).alias("category")
    )
