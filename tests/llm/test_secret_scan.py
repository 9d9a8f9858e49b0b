"""Test secret scanning against a reference regex search, and ledger state across runs.

All credentials in these tests are fake.
"""

import re

import pytest

from airtally.llm import queries
from airtally.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule
from tests.llm.support import create_docs_df, sha256
from tests.support import create_df, collect_sorted_rows

SAMPLE_HEX = "0123456789abcdef01234567"
FAKE_AWS_ACCESS_KEY = "AKIA" + "X" * 16
HISTORY_SCHEMA = "path string, revision int, text string"


def compute_expected_findings(doc_id, text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [
            m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20
        ],
        "hex": [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24],
    }
    spans = [(kind, *match.span()) for kind in matches for match in matches[kind]]
    serialized_spans = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        doc_id,
        *(sum(span[0] == kind for span in spans) for kind in matches),
        sha256(serialized_spans),
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_findings_match_reference_on_sample_and_edge_cases(
    spark, tmp_path, sample_docs
):
    texts = [
        None,
        "",
        f"😀 Token = '{SAMPLE_HEX}' {FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:-1]} {SAMPLE_HEX[1:]}",
        "PASSWD:abcde",
    ]
    texts += ['"apikey":"secret=1"', "toKen=abcdefgh", "word " * 200_000 + SAMPLE_HEX]
    docs = [*sample_docs, *enumerate(texts), (None, SAMPLE_HEX), (2, texts[2])]
    create_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))

    findings_df = queries.secret_findings(spark, str(tmp_path))

    assert collect_sorted_rows(findings_df.drop("spans")) == collect_sorted_rows(
        compute_expected_findings(*doc) for doc in docs
    )
    assert (
        findings_df.filter("spans = 'assign:2:35,hex:11:35,access:37:57'").count() == 2
    )


def test_detects_known_secret_formats(spark, ledger):
    cases = {
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{'Q' * 40}\nQQ==\n-----END PRIVATE KEY-----",
        "web_token": f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
    }
    texts = [
        *(f"see {secret} here" for secret in cases.values()),
        "ftp://me:made-up@example.com",
    ]

    findings = (
        ledger.scan(create_docs_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )

    expected = [[(4, 4, 4 + len(secret), kind)] for kind, secret in cases.items()]
    assert [row.secrets for row in findings] == [
        *expected,
        [(3, 9, 16, "url_password")],
    ]


def test_scans_only_new_blobs_and_reports_all_paths(spark, ledger):
    history = [
        ("a.cfg", 1, SAMPLE_HEX),
        ("copy.cfg", 1, SAMPLE_HEX),
        ("a.cfg", 2, "cleaned"),
    ]
    ledger.update(create_df(spark, history, HISTORY_SCHEMA))

    findings_df = ledger.scan(
        create_df(
            spark,
            [*history, ("b.cfg", 3, FAKE_AWS_ACCESS_KEY), (None, 3, SAMPLE_HEX)],
            HISTORY_SCHEMA,
        )
    )

    assert ledger.entries().count() == 3
    assert collect_sorted_rows(
        findings_df.select("path", "revision", "secrets.kind")
    ) == [
        ("a.cfg", 1, ["hex"]),
        ("a.cfg", 2, []),
        ("b.cfg", 3, ["access"]),
        ("copy.cfg", 1, ["hex"]),
        (None, 3, ["hex"]),
    ]


def test_rule_change_reruns_only_that_rule(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    history_df = create_df(
        spark, [("a", 1, f"{FAKE_AWS_ACCESS_KEY} {SAMPLE_HEX}")], HISTORY_SCHEMA
    )
    BlobLedger(spark, ledger_dir, BASE_RULES).update(history_df)
    longer_hex_rule = SecretRule("hex", "[0-9a-f]{32,}")
    updated_ledger = BlobLedger(spark, ledger_dir, [*BASE_RULES[:2], longer_hex_rule])

    assert updated_ledger.scan(history_df).first().secrets == [(0, 0, 20, "access")]
    assert collect_sorted_rows(
        updated_ledger.entries().select("rule_versions")
    ) == collect_sorted_rows(
        [([rule.version for rule in BASE_RULES],), ([longer_hex_rule.version],)]
    )


def test_scan_deduplicates_ledger_entries(spark, tmp_path, ledger):
    history_df = create_df(spark, [("a", 1, SAMPLE_HEX)], HISTORY_SCHEMA)
    ledger.update(history_df)
    ledger.entries().write.parquet(str(tmp_path / "ledger"), mode="append")

    assert ledger.scan(history_df).first().secrets == [(0, 0, 24, "hex")]


def test_redaction_changes_only_the_secrets(spark, ledger):
    docs = [
        (1, f"{FAKE_AWS_ACCESS_KEY} é token={SAMPLE_HEX}/x end"),
        (2, None),
        (None, ""),
        (3, "clean"),
    ]
    expected = [(1, "[SECRET] é token=[SECRET] end"), *docs[1:]]

    assert collect_sorted_rows(
        ledger.redact(create_docs_df(spark, docs))
    ) == collect_sorted_rows(create_docs_df(spark, expected))


def test_empty_table(spark, ledger):
    assert ledger.scan(create_docs_df(spark, [])).isEmpty()
