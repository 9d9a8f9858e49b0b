"""Incremental secret scanning across all file versions, backed by a scan ledger.

Each file version's content is a blob, addressed by its SHA-256. The ledger records which rule
versions have run on each blob, along with their findings. A run scans only the (blob, rule version)
pairs missing from the ledger, so a blob is scanned once however many paths and commits contain it,
and changing a rule reruns only that rule. Findings are joined back to every occurrence of the blob.

The ledger stores offsets, never secret values. A single row records both a completed scan and its
findings, so a failed run leaves no inconsistent state. A pair scanned twice is counted only once.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from airtally.llm.batches import slice_batches
from airtally.llm.corpus import nest_documents
from airtally.llm.expressions import content_digest, array_or_empty
from airtally.operators.joins import lookup_join
from airtally.sources import filesystem

_LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, findings "
    "array<struct<start: int, value_start: int, end: int, kind: string, rule_version: string>>"
)
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class SecretRule:
    """A regex ending in a secret value, captured by `group`, of at least `min_chars` characters.

    Matches are leftmost and non-overlapping. Case folding and `\\b` are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.pattern}\n{self.group}\n{self.min_chars}"
        return f"{self.kind}@{sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (start, value start, end) for each match, as code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_chars:
                yield match.start(), match.start(self.group), match.end()


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats for private key files, JSON Web Tokens and service-specific access tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*[A-Za-z0-9+/=]{16,})*+"
        r"(?:[\sA-Za-z0-9+/=]{0,20}-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


class BlobLedger:
    """Scan history stored in an append-only Parquet directory.

    Methods accept any DataFrame with a `text` column. Paths, commits and IDs are caller-defined
    columns and may be null or duplicated. Null text is treated as the empty blob, which has no
    secrets. Text is never truncated, and empty input returns no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self._spark = spark
        self._folder = folder
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per scanned blob per run: `blob_id`, `rule_versions` and `findings`."""
        if not filesystem.exists(self._spark, self._folder):
            return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def update(self, docs: DataFrame) -> None:
        """Run each rule on the blobs it has not yet scanned and append the results."""
        seen = (
            self.entries()
            .groupBy("blob_id")
            .agg(_flatten_distinct_arrays("rule_versions").alias("seen"))
        )
        blobs = (
            _with_blob_id(docs).select("blob_id", "text").dropDuplicates(["blob_id"])
        )
        pending_rules = array_except(
            self._versions(), array_or_empty(col("seen"))
        ).alias("rule_versions")
        pending = blobs.join(seen, "blob_id", "left").select(
            "blob_id", pending_rules, "text"
        )
        scanned = pending.filter(size("rule_versions") > 0).mapInArrow(
            partial(_scan, self._rules), _LEDGER_SCHEMA
        )
        scanned.write.parquet(self._folder, mode="append")

    def scan(self, docs: DataFrame) -> DataFrame:
        """Update the ledger and return every row with `text` replaced by `secrets`.

        `secrets` is an array of (`start`, `value_start`, `end`, `kind`), sorted by start offset and
        then by rule order. Any existing `secrets` column is overwritten.
        """
        return self._with_secrets(docs, without=("text", "secrets")).select(
            "doc.*", "secrets"
        )

    def redact(self, docs: DataFrame, marker: str = "[SECRET]") -> DataFrame:
        """Update the ledger and return every row with secret values replaced by `marker`.

        Overlapping or adjacent values share one marker. Null or secret-free text is unchanged.
        """
        redact_udf = arrow_udf(_make_redactor(marker), "string")
        text_to_redact = when(size("secrets") > 0, col("doc.text"))
        text = coalesce(redact_udf(text_to_redact, "secrets"), "doc.text")
        scanned = self._with_secrets(docs)
        return scanned.select(col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )

    def _versions(self) -> Column:
        return lit(list(self._rules)).cast("array<string>")

    def _with_secrets(self, docs: DataFrame, without: Sequence[str] = ()) -> DataFrame:
        self.update(docs)
        findings = self.entries().select("blob_id", inline("findings"))
        ranked = findings.withColumn(
            "rule", array_position(self._versions(), col("rule_version"))
        )
        secret = struct("start", "rule", "value_start", "end", "kind")
        ordered = sort_array(collect_set(secret))
        by_blob = ranked.filter("rule > 0").groupBy("blob_id")
        secrets = by_blob.agg(
            transform(ordered, lambda x: x.dropFields("rule")).alias("secrets")
        )
        joined = lookup_join(_with_blob_id(docs, without), secrets, ["blob_id"], "left")
        return joined.select("doc", array_or_empty(col("secrets")).alias("secrets"))


def _with_blob_id(docs: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    return nest_documents(docs, without).withColumn(
        "blob_id", content_digest(col("text"))
    )


def _flatten_distinct_arrays(array_col: str) -> Column:
    return flatten(collect_set(array_col))


def _scan(
    rules: dict[str, SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset_fields = dict.fromkeys(["start", "value_start", "end"], pa.int32())
    finding_type = pa.struct(
        offset_fields | {"kind": pa.string(), "rule_version": pa.string()}
    )
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        findings = [
            [
                (*span, rules[key].kind, key)
                for key in pending
                for span in rules[key].spans(text)
            ]
            for pending, text in zip(
                batch["rule_versions"].to_pylist(), batch["text"].to_pylist()
            )
        ]
        entries = batch.drop_columns("text")
        yield entries.append_column(
            "findings", pa.array(findings, pa.list_(finding_type))
        )


def _make_redactor(marker: str):
    def redact_text(text: str, secrets: list[dict]) -> str:
        segments, cursor = [], 0
        for start, end in sorted(
            (secret["value_start"], secret["end"]) for secret in secrets
        ):
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return marker.join([*segments, text[cursor:]])

    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), secrets.to_pylist())
        return pa.array(
            [text and redact_text(text, spans) for text, spans in pairs], pa.string()
        )

    return redact
