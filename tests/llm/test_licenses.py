"""Tests for the license scan. The copyright holders and works in these notices are fictional."""

from itertools import product
from re import _parser

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
    collect_and_check_rows,
)
from tillstar.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS, LicenseRule
from tillstar.llm.licenses import scan_licenses

BSD_GRANT = """ * Copyright (c) 2020 Made Up Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
NAME = " * 3. Its name may not be used to endorse or promote products derived from this software without permission.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """You can redistribute it and/or modify it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""

CASES = [
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + NAME,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (MIT, ["MIT"], "permissive"),
    (MIT.partition("\n")[0], [], "unknown"),
    (GPL, ["GPL-2.0"], "copyleft"),
    ("// SPDX-License-Identifier: GPL-3.0-only", ["GPL-3.0"], "copyleft"),
    ("Released under the GNU Lesser General Public Licence.", ["LGPL"], "copyleft"),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed under the MIT license or the Apache License, Version 2.0.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Text is available under a Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Licensed under CC BY 4.0. Art is licensed under CC BY-NC-ND.",
        ["CC-BY-4.0", "CC-BY-NC-ND"],
        "non-commercial",
    ),
    ("Released under the GPL v3.", ["GPL-3.0"], "copyleft"),
    ("This code is released under GPLv3.", ["GPL-3.0"], "copyleft"),
    ("Available under the AGPL.", ["AGPL"], "copyleft"),
    ("Published under the LGPL.", ["LGPL"], "copyleft"),
    ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Provided under BSD 3-Clause.", ["BSD-3-Clause"], "permissive"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Made Up Terms.", [], "unknown"),
    ("At MIT she got a driving licence and turned right.", [], "none"),
    (f"{random_text(1, 30_000)}\nReleased under CC0.", ["CC0-1.0"], "public-domain"),
]


def test_detects_licenses_by_ordered_sentence_matches(spark):
    rows = [*enumerate(text for text, *_ in CASES), *edge_case_rows()]
    expected = [case[1:] for case in CASES] + [([], "none")] * len(edge_case_rows())
    scanned = collect_and_check_rows(scan_licenses(documents(spark, rows)), rows)
    assert [(row.licenses, row.license_category) for row in scanned] == expected
    assert scanned[3].sentence_ids == ["mit-grant", "mit-notice", "as-is"]


def test_supports_custom_rules(spark):
    rows = [(1, "Share freely. Never sell."), (2, "Never sell. Share freely.")]
    sentences = {"share": "share freely", "sell": "never sell"}
    rules = [LicenseRule("House", "non-commercial", "share sell")]
    scanned = scan_licenses(
        documents(spark, rows), sentences, rules, cues=["share", "sell"]
    )
    assert [row.licenses for row in collect_and_check_rows(scanned, rows)] == [
        ["House"],
        [],
    ]


def expand_pattern(pattern: _parser.SubPattern) -> list[str]:
    """Generate a string for each combination of alternatives in a parsed regex, using minimum repeat counts."""

    def expand_node(opcode: str, value) -> list[str]:
        if opcode == "BRANCH":
            return [text for branch in value[1] for text in expand_pattern(branch)]
        if opcode in ("MIN_REPEAT", "MAX_REPEAT"):
            return (
                [text * value[0] for text in expand_pattern(value[2])]
                if value[0]
                else [""]
            )
        if opcode == "LITERAL":
            return [chr(value)]
        return {"ASSERT_NOT": [""], "IN": ["1"]}[opcode]

    return [
        "".join(parts)
        for parts in product(
            *(expand_node(str(opcode), value) for opcode, value in pattern)
        )
    ]


def test_keyword_prefilter_accepts_every_sentence_variant(spark):
    cases = [
        (name, text)
        for name, pattern in SENTENCE_PATTERNS.items()
        for text in expand_pattern(_parser.parse(pattern))
    ]
    rows = list(enumerate(text for _, text in cases))
    docs = documents(spark, rows)
    filtered, unfiltered = (
        collect_and_check_rows(scanned, rows)
        for scanned in (scan_licenses(docs), scan_licenses(docs, cues=[""]))
    )
    assert all(name in row.sentence_ids for (name, _), row in zip(cases, unfiltered))
    assert [
        row.text for row, expected in zip(filtered, unfiltered) if row != expected
    ] == []


def test_custom_sentences_do_not_require_prefilter_keywords(spark):
    rows = [(1, "Never sell. Available under the AGPL.")]
    rules = [*RULES, LicenseRule("House", "non-commercial", "sell")]
    scanned = scan_licenses(
        documents(spark, rows), SENTENCE_PATTERNS | {"sell": "never sell"}, rules
    )
    assert collect_and_check_rows(scanned, rows)[0].licenses == ["House", "AGPL"]


def test_rules_use_known_sentences_and_categories():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= SENTENCE_PATTERNS.keys()
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_scan_avoids_shuffles_and_python_udfs_and_handles_empty_input(spark, data_dir):
    plan = get_executed_plan(
        scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    assert scan_licenses(documents(spark, [])).collect() == []
