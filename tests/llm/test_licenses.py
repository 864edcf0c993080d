"""Test license detection on common notices embedded in synthetic text."""

import re

import pytest

from fareweather.llm.license_rules import RULES, SENTENCE_PATTERNS
from fareweather.llm.licenses import scan_licenses
from tests.compare import get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, counted, make_documents, generate_text

BSD = """/* Copyright (c) 2001 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT = """ * 3. Neither the name of Example nor the names of its contributors
 *    may be used to endorse or promote products derived from this software.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this. "
MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in it. "
)
GPL = """# You can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; either
# version 2 of the License, or (at your option) any later version."""

NOTICES = {
    BSD: ["BSD-2-Clause"],
    BSD + NO_ENDORSEMENT: ["BSD-3-Clause"],
    MIT_GRANT + MIT_CONDITION: ["MIT"],
    MIT_CONDITION + MIT_GRANT: [],
    MIT_GRANT + "Then we had lunch. " + MIT_CONDITION: [],
    GPL: ["GPL-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Released under GPLv3.": ["GPL-3.0"],
    "Distributed under the LGPL 2.1 or later.": ["LGPL-2.1-or-later"],
    "RELEASED   UNDER THE MIT LICENCE": ["MIT"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "Licensed under CC BY 4.0.": ["CC-BY"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike": [
        "CC-BY-NC-SA"
    ],
    "© 2020 Example. All rights reserved.": ["All-Rights-Reserved"],
    "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-ND.": [
        "Apache-2.0",
        "CC-BY-ND",
    ],
    "This is not released under the MIT License.": [],
    "They lost their fishing licence at MIT.": [],
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    rows = [
        (n, f"{generate_text(n, 20)}\n{text}\n{generate_text(-n, 20)}")
        for n, text in enumerate(NOTICES)
    ]
    results = sorted(scan_licenses(make_documents(spark, rows)).collect())
    return dict(zip(NOTICES, results, strict=True))


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_detects_licenses_in_notice(scanned, notice):
    assert scanned[notice].licenses == NOTICES[notice]


def test_document_is_assigned_most_restrictive_license(scanned):
    (multi_license_row,) = (row for row in scanned.values() if len(row.licenses) == 2)
    assert (multi_license_row.license, multi_license_row.category) == (
        "CC-BY-ND",
        "restricted",
    )


def test_reports_sentences_that_match_no_rule(scanned):
    assert scanned[MIT_CONDITION + MIT_GRANT].sentence_ids == [
        "mit_condition",
        "mit_grant",
    ]
    assert scanned["They lost their fishing licence at MIT."].n_unknown == 1


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_edge_case_rows_are_scanned_fully_and_independently(spark):
    trailing_notice_row = (
        None,
        generate_text(1, 30_000) + " Released under the MIT License.",
    )
    result_df = scan_licenses(
        make_documents(spark, [*EDGE_CASE_ROWS, trailing_notice_row]).repartition(2)
    )
    expected = [(doc_id, None, 0) for doc_id, _ in EDGE_CASE_ROWS] + [(None, "MIT", 0)]
    assert counted(result_df, "doc_id", "license", "n_unknown") == counted(expected)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
