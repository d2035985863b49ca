from gaugehouse.llm.license_rules import SENTENCE_PATTERNS, LicenseRule
from gaugehouse.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_words

BSD_PREAMBLE = """ * Copyright (c) 2001 Some Body. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
NAME = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
EXTRA_RESTRICTION_CLAUSE = " * 3. Redistribution for military purposes is forbidden.\n"
WARRANTY_DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND WITHOUT WARRANTY.\n'
)
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!", ["MIT"], "permissive"),
    (
        "Words\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0. So.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (GPL_HEADER, ["GPL-2.0-or-later"], "copyleft"),
    (
        "Released under MIT. Licensed under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC"],
        "restricted",
    ),
    ("All rights reserved. All rights reserved.", [ALL_RIGHTS_RESERVED], "reserved"),
    (
        BSD_PREAMBLE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + NAME
        + WARRANTY_DISCLAIMER,
        [ALL_RIGHTS_RESERVED, "BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + WARRANTY_DISCLAIMER,
        [ALL_RIGHTS_RESERVED, "BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + WARRANTY_DISCLAIMER,
        [ALL_RIGHTS_RESERVED],
        "reserved",
    ),
    (
        BSD_PREAMBLE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + EXTRA_RESTRICTION_CLAUSE
        + WARRANTY_DISCLAIMER,
        [ALL_RIGHTS_RESERVED],
        "reserved",
    ),
    (
        "# SPDX-License-Identifier: (MIT AND GPL-3.0)\nA OR ISC",
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    ("It is not licensed under the MIT License.", [], "unknown"),
    (
        "No longer released under the GPL, but available under MIT.",
        ["MIT"],
        "permissive",
    ),
    ("I once read the MIT License.", [], "unknown"),
    ("Nothing legal here.", [], "none"),
    (
        " ".join(random_words(1, 200_000)) + " released under the ISC license",
        ["ISC"],
        "permissive",
    ),
]


def test_identifies_licenses_by_sentence_order(spark):
    docs_df = documents(spark, enumerate(text for text, *_ in CASES))
    results = scan_licenses(docs_df).orderBy("doc_id").collect()
    assert [(row.licenses, row.category) for row in results] == [
        case[1:] for case in CASES
    ]


def scan_texts(spark, texts):
    return scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


def test_detects_standalone_grants_and_ignores_non_legal_text(spark):
    verbs = (
        "licensed,licenced,released,distributed,published,available,provided,modify it"
    )
    grant_phrases = [
        *(f"{verb} under" for verb in verbs.split(",")),
        "subject to",
        "governed by",
    ]
    cases = {
        **{
            f"This work is {phrase} CC BY-NC 4.0.": "restricted"
            for phrase in grant_phrases
        },
        **{
            f"This code is {phrase} the GPL v3.": "copyleft" for phrase in grant_phrases
        },
        **{
            f"This code is not {phrase} the GPL v3.": "unknown"
            for phrase in grant_phrases
        },
        " * _GOVERNED\n * BY_ the terms of the GPLv3": "copyleft",
        "Prices are subject to change. Risks are subject to mitigation.": "none",
        "Tides are governed by the moon. Sooner or later, shade is provided under a tree.": "none",
    }
    assert [row.category for row in scan_texts(spark, cases)] == list(cases.values())


def test_every_sentence_pattern_matches_its_example(spark):
    grants = [name for name in SENTENCE_PATTERNS if name.startswith("grant:")]
    examples = {
        **SENTENCE_PATTERNS,
        **{name: name.replace("grant:", "Subject to ") for name in grants},
        "denial": "It is no longer governed by the GPL.",
        "or_later": "It is subject to the GPL v2 or later.",
        "isc_permission": "Permission to use, copy, modify and distribute this software for any",
        "dedication": "It is placed in the public domain.",
        "as_is": 'It is provided by Some Body, and others, "as is".',
    }
    results = zip(examples, scan_texts(spark, examples.values()), strict=True)
    assert [name for name, row in results if name not in row.sentence_ids] == []


def test_supports_custom_rules_and_keywords(spark):
    sentences = {"staff": "for staff only", "no_copies": "do not forward"}
    rules = [LicenseRule("In-House", "restricted", "staff no_copies")]
    texts = ["For staff only. Do NOT forward!", "Do not forward. For staff only."]
    licenses_df = scan_licenses(
        documents(spark, enumerate(texts)), sentences, rules, "staff|forward"
    )
    assert dict(licenses_df.select("doc_id", "licenses").collect()) == {
        0: ["In-House"],
        1: [],
    }


def test_edge_case_documents_have_no_license(spark):
    results = scan_licenses(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert [tuple(row)[1:] for row in results] == [([], "none", [])] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
