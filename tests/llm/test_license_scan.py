"""Test license detection on notices, wrapped headers and near misses. All authors are fictional."""

import textwrap

from airtally.llm import queries
from airtally.llm.license_catalog import RULES, SENTENCES
from airtally.llm.license_scan import scan_licenses
from tests.llm.support import create_docs_df, generate_words
from tests.support import collect_sorted_rows

LICENSE_TEXTS = {name: " ".join(text.split()) for name, text in SENTENCES}
SAMPLE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": "all-rights-reserved",
}


def detect_licenses_by_text(spark, texts):
    rows = scan_licenses(create_docs_df(spark, enumerate(texts))).collect()
    return {texts[row.doc_id]: ",".join(row.licenses) for row in rows}


def test_matches_every_rule_in_wrapped_comment(spark):
    def build_header(rule):
        sentences = [
            LICENSE_TEXTS[name] for name in rule.sentences if not name.endswith("?")
        ]
        lines = [
            line
            for x in sentences
            for line in textwrap.wrap(x, 60, break_on_hyphens=False)
        ]
        return "\n".join(
            f" * {line}" for line in ["Copyright 2020 Ada Example", *lines]
        )

    expected = {build_header(rule): rule.license for rule in RULES}

    assert detect_licenses_by_text(spark, list(expected)) == expected


def test_handles_variants_clause_order_and_near_misses(spark):
    grant, source, binary = (
        LICENSE_TEXTS[f"bsd-{name}"] for name in ("grant", "source", "binary")
    )
    endorse = LICENSE_TEXTS["bsd-endorse"].replace(
        "the copyright holder", "Example Inc."
    )
    expected = {
        **SAMPLE_NOTICES,
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": "GPL-2.0",
        "THIS CODE IS DISTRIBUTED UNDER THE TERMS OF THE GNU LGPLv2.1 LICENCE": "LGPL-2.1",
        "(c) Ada Example, All Rights Reserved": "all-rights-reserved",
        f"All rights reserved.\n{grant}\n1. {source}\n2. {binary}\n3. {endorse}": "BSD-3-Clause",
        f"{grant}\n{binary} {source}": "",
        f"{grant}\n{source} One. Two. Three. {binary}": "",
        "Released under the MIT License. Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0,MIT",
        "This work is not licensed under the MIT License.": "",
        "The MIT License is short. Not all rights reserved by it matter.": "",
        "Licensed under the Apache License, Version 1.1.": "",
    }

    assert detect_licenses_by_text(spark, list(expected)) == expected


def test_reports_positions_and_categories_for_edge_case_rows(spark):
    dual_license_text = (
        "Hello. Released under the MIT License. So. On. And on. Licensed under GPLv3."
    )
    long_text = ". ".join([*generate_words(1, 20_000), "All rights reserved"])
    docs = [
        (1, dual_license_text),
        (1, dual_license_text),
        (2, None),
        (None, ""),
        (3, long_text),
    ]
    findings = [("MIT", "permissive", 1, 1), ("GPL-3.0", "copyleft", 5, 5)]

    assert collect_sorted_rows(
        scan_licenses(create_docs_df(spark, docs)).drop("licenses")
    ) == [
        (1, findings, "copyleft"),
        (1, findings, "copyleft"),
        (2, [], "none"),
        (3, [("all-rights-reserved", "proprietary", 20_000, 20_000)], "proprietary"),
        (None, [], "none"),
    ]
    assert scan_licenses(create_docs_df(spark, [])).isEmpty()


def test_detects_licenses_in_sample_corpus(spark, corpus_dir, sample_docs):
    result_df = queries.license_findings(spark, corpus_dir).select("doc_id", "licenses")

    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        (
            doc_id,
            sorted(name for notice, name in SAMPLE_NOTICES.items() if notice in text),
        )
        for doc_id, text in sample_docs
    )
