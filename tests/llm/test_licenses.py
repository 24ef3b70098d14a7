"""Tests for license detection on held-out notices. The notices and copyright holders are synthetic."""

from __future__ import annotations

import pytest

from churnwell.llm import queries
from churnwell.llm.licenses import MIN_SIMILARITY, fit_license_model, scan_licenses
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_df, documents, generate_text, read_texts

HELD_OUT_EXAMPLES = {
    "You may use this library under the MIT licence, see COPYING.": ["mit"],
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and "
    "associated\n# documentation files (the Software), to deal in it.": ["mit"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache"],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.': [
        "apache"
    ],
    "Widget comes to you under version 2 of the GNU General Public License.": ["gpl"],
    "Covered by the GNU Lesser General Public License, or any later version.": ["lgpl"],
    "See the GNU Affero General Public License for more details.": ["agpl"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "mpl"
    ],
    "Photo by A. Nobody, CC BY-SA 2.5.": ["cc-by-sa"],
    "Shared as CC BY-NC-SA 4.0 by its author.": ["cc-by-nc"],
    "An open-access article (Creative Commons Attribution 4.0).": ["cc-by"],
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "Choose either the MIT License or the Apache License.": ["apache", "mit"],
    "Licensed under the Fantasy Public License, version 9.": [],
    "He reserved all the rooms, as the rights to his fishing license ran out at MIT.": [],
    "This work is about the general public.": [],
}

SAMPLE_LINES = {
    b"Released under the MIT License.": "mit",
    b"Licensed under the Apache License, Version 2.0.": "apache",
    b"GNU General Public License": "gpl",
    b"CC BY-NC 4.0": "cc-by-nc",
    b"All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module", params=["small_tables", "empty_dir"])
def model(spark, request):
    return fit_license_model(
        queries.read_corpus_table(
            spark, request.getfixturevalue(request.param), "documents"
        )
    )


def detect_license_families(model, text: str) -> list[str]:
    findings = model.findings(text.encode())
    return sorted(
        family
        for _, _, family, _, _, similarity in findings
        if similarity >= MIN_SIMILARITY
    )


def test_classifies_held_out_notices_and_rejects_hard_negatives(model):
    assert {
        text: detect_license_families(model, text) for text in HELD_OUT_EXAMPLES
    } == HELD_OUT_EXAMPLES
    detected_in_context = {
        text: detect_license_families(
            model, f"{generate_text(1, 300)} {text} {generate_text(2, 300)}"
        )
        for text in HELD_OUT_EXAMPLES
    }
    assert detected_in_context == HELD_OUT_EXAMPLES


def test_license_is_unknown_without_template_match(spark, model):
    (row,) = scan_licenses(
        documents(spark, ["Redistribution and use in source and binary forms"]), model
    ).collect()
    assert [finding.family for finding in row.license_findings] == [
        "bsd"
    ] and row.license == "unknown"


def test_query_matches_substring_search(spark, corpus_dir):
    expected = [
        (
            doc_id,
            ",".join(
                sorted(family for line, family in SAMPLE_LINES.items() if line in text)
            ),
        )
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    assert_rows(
        queries.license_scan(spark, corpus_dir).select("doc_id", "licenses"), expected
    )


def test_selects_strictest_license_with_duplicate_rows_and_column_collisions(
    spark, model
):
    text = "Intro.\nUnder the GNU GPL.\n\nParts: MIT License."
    scanned_df = scan_licenses(
        make_edge_case_df(spark, text, "license", "license_findings", "family"), model
    )
    assert_rows(
        scanned_df.select(
            "license", "license_terms", "licenses", "license_findings.start", "family"
        ),
        [("gpl", "copyleft", ["gpl", "mit"], [7, 27], "mine")] * 2
        + [("unknown", "unknown", [], [], "mine")] * 3,
    )
