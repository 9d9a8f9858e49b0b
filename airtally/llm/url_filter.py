"""Allow and block rules for URLs, indexed by their rarest literal token.

Evaluating every rule's regex against every URL does not scale to large rule lists. A URL can only
match a rule if it contains all of the rule's complete tokens, so each rule is indexed by its token
that occurs in the fewest URLs. An equi-join on tokens finds each URL's few candidate rules, and
only their regexes are evaluated. The rules table can be any size and is broadcast only if small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    zeroifnull,
)

from airtally.llm.corpus import materialize_to_storage
from airtally.llm.expressions import ascii_lower, extract_words
from airtally.operators.joins import broadcast_if_small, lookup_join

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# An alphanumeric run adjacent to a wildcard may be only part of a URL token.
_COMPLETE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL as the fallback join key for rules with no complete token.
_WILDCARD_TOKEN = ""

_URL_KEY_COLUMNS = ["host", "path"]


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` per row of `pages` (`page_id`, `url`).

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` (`allow` or `block`). A rule matches its host and all
    subdomains by path prefix; `*` matches any sequence of characters within the host or the path.
    The longest matching rule takes precedence, then `block`, then the lexicographically greatest
    rule. If none matches, `rule` is null and the verdict is `default`. Rules with a null host or
    verdict are ignored, and a null path is treated as empty. Null and duplicate IDs are preserved,
    other columns are ignored, URLs are never truncated, and empty `pages` returns no rows.
    """
    parsed = pages.select("page_id", *_parse_host_and_path(col("url")))
    url_tokens = array_distinct(
        extract_words(concat(*_URL_KEY_COLUMNS), _TOKEN_PATTERN)
    )
    postings = (
        parsed.select(*_URL_KEY_COLUMNS)
        .distinct()
        .withColumn("token", explode(array_append(url_tokens, _WILDCARD_TOKEN)))
    )
    index = materialize_to_storage(
        index_rules(rules, postings.groupBy("token").count()), "url-rule-index"
    )

    precedence = struct(length("rule"), col("verdict") == "block", "rule", "verdict")
    best_matches = (
        postings.join(broadcast_if_small(index), "token")
        .filter(regexp_like(concat(*_URL_KEY_COLUMNS), "regex"))
        .groupBy(*_URL_KEY_COLUMNS)
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    joined = lookup_join(parsed, best_matches, _URL_KEY_COLUMNS, "left")
    return joined.select("page_id", *_URL_KEY_COLUMNS, "winner.rule", verdict)


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each (`rule`, `verdict`, `regex`) by its `token` with the lowest URL `count`."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    tokens = extract_words(
        concat(host, lit("/"), path, lit("*")), _COMPLETE_TOKEN_PATTERN
    )
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    compiled = rules.dropna(subset=["host", "verdict"]).select(
        concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
        explode_outer(tokens).alias("token"),
    )
    with_counts = lookup_join(
        compiled.fillna({"token": _WILDCARD_TOKEN}), token_counts, ["token"], "left"
    )
    rarest_token = F.min(struct(zeroifnull("count"), "token"))["token"]
    return with_counts.groupBy("rule", "verdict", "regex").agg(
        rarest_token.alias("token")
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    """Convert a wildcard pattern to a regex, treating everything except `*` as a literal."""
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
