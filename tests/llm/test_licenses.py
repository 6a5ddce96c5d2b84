"""Test that license scans detect notices regardless of formatting and pruning drops no matches."""

from __future__ import annotations

import random
import textwrap
from fractions import Fraction
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_sorted,
    documents,
    get_executed_plan,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tripledger.llm import queries
from tripledger.llm.license_templates import TEMPLATES, Template
from tripledger.llm.licenses import scan_licenses

RESERVED = "LicenseRef-All-Rights-Reserved"


def get_license_text(license_id: str) -> str:
    return max(
        (text for template_id, text in TEMPLATES if template_id == license_id), key=len
    )


def test_each_template_matches_its_own_license(spark):
    docs_df = documents(
        spark, [(n, template.text) for n, template in enumerate(TEMPLATES)]
    )
    expected = [(n, template.license, 1.0) for n, template in enumerate(TEMPLATES)]
    assert collect_sorted(scan_licenses(docs_df).drop("licenses")) == sort_rows(
        expected
    )


def test_detects_notices_regardless_of_format_and_position(spark):
    # The copyright holder is fictional.
    holder = "Copyright (c) 2021 Example Widgets"
    comment = textwrap.indent(textwrap.fill(get_license_text("GPL-3.0"), 40), " * ")
    license_file = (
        f"{holder}\nAll rights reserved.\n\n{get_license_text('BSD-3-Clause')}"
    )
    cases = [
        (license_file, ["BSD-3-Clause", RESERVED]),
        (
            get_license_text("BSD-2-Clause").replace("COPYRIGHT HOLDERS", "AUTHOR"),
            ["BSD-2-Clause"],
        ),
        (f"/* {holder}\n{comment}\n */\nint main() {{ return 0; }}", ["GPL-3.0"]),
        (
            f"{generate_text(1, 30_000)}\nRELEASED under the  MIT Licence\n{generate_text(2, 9)}",
            ["MIT"],
        ),
        (
            f"{generate_text(3, 40)}. Licensed under CC BY-NC-SA 4.0. {generate_text(4, 9)}",
            ["CC-BY-NC-SA-4.0"],
        ),
        (
            "Released under the MIT License.\nReleased under the ISC License.",
            ["ISC", "MIT"],
        ),
        (f"{holder}, all rights reserved", [RESERVED]),
        ("The dog was released under the bridge without a license.", []),
    ]
    scanned_df = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert [row.licenses for row in sorted(scanned_df.collect())] == [
        names for _, names in cases
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_template_pruning_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    texts = [
        rng.choices(["a", "bb", "c", "ddd"], k=rng.randint(1, 14)) for _ in range(430)
    ]
    templates = [
        Template(f"T{n:02d}", " ".join(words)) for n, words in enumerate(texts[:30])
    ]

    expected = []
    for doc_id, words in enumerate(texts):
        bigrams, scores = set(pairwise(words)), []
        for name, text in templates:
            template_bigrams = set(pairwise(text.split()))
            scores.append(
                (
                    Fraction(
                        -2 * len(bigrams & template_bigrams),
                        len(bigrams) + len(template_bigrams) or 1,
                    ),
                    name,
                )
            )
        neg_dice, name = min(scores)
        best_match = (
            (name, float(-neg_dice))
            if -neg_dice >= Fraction(threshold)
            else (None, None)
        )
        expected.append((doc_id, *best_match))

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    scanned_df = scan_licenses(docs_df, templates, float(threshold))
    assert collect_sorted(scanned_df.drop("licenses")) == sort_rows(expected)


def test_edge_case_docs_match_no_license(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "license", "matches", "m"
    )
    expected = sort_rows((doc_id, None, None, []) for doc_id, _ in EDGE_CASE_DOCS)
    assert collect_sorted(scan_licenses(docs_df)) == expected
    assert collect_sorted(scan_licenses(docs_df, templates=[])) == expected
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_sample_licenses_without_python_udf_or_shuffle(spark, sample_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": RESERVED,
    }
    scanned_df = queries.document_licenses(spark, sample_dir)
    detected = {row.doc_id: set(row.licenses) for row in scanned_df.collect()}
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        assert {
            notices[line] for line in doc.text.split("\n") if line in notices
        } <= detected[doc.doc_id]
        assert (
            not detected[doc.doc_id]
            or "licens" in doc.text.lower()
            or "rights" in doc.text.lower()
        )
    assert set().union(*detected.values()) == set(notices.values())
    plan = get_executed_plan(scanned_df)
    assert "Python" not in plan and "Exchange" not in plan
