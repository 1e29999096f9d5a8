"""Tests for license detection. All copyright holders named here are fictional."""

import re
from itertools import product

from payatlas.llm.license_rules import KEYWORDS, RULES, SENTENCE_PATTERNS
from payatlas.llm.licenses import scan_licenses
from payatlas.llm.queries import document_licenses, read_documents
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_text,
    with_edge_case_rows,
)
from tests.support import data_folder

BSD_HEADER = """/* Copyright (c) 2020 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Nobody nor the names of its contributors may be used to
 *    endorse or promote products derived from this software.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in copies."
)
LGPL_HEADER = """# You can redistribute it and/or modify it under the terms of the GNU Lesser General
# Public License as published by the Free Software Foundation; either version 2.1 of
# the License, or (at your option) any later version."""
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"
LICENSE_CASES = {
    BSD_HEADER: ([ALL_RIGHTS_RESERVED, "BSD-2-Clause"], "permissive"),
    BSD_HEADER
    + BSD_ENDORSEMENT_CLAUSE: ([ALL_RIGHTS_RESERVED, "BSD-3-Clause"], "permissive"),
    re.sub(r" \* (\d)", r"\n\1", BSD_HEADER + BSD_ENDORSEMENT_CLAUSE): (
        [ALL_RIGHTS_RESERVED, "BSD-3-Clause"],
        "permissive",
    ),
    f"{MIT_GRANT}\n\n{MIT_NOTICE}": (["MIT"], "permissive"),
    f"{MIT_NOTICE} {MIT_GRANT}": ([], "none"),
    f"{MIT_GRANT} Only for good. {MIT_NOTICE}": ([], "none"),
    LGPL_HEADER: (["LGPL-2.1-or-later"], "weak_copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0-or-later": (["GPL-2.0-or-later"], "copyleft"),
    "RELEASED UNDER THE MIT LICENCE\nLicence: CC BY-NC-SA 4.0\nlicense: MIT": (
        ["MIT", "CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    "This is not licensed under the GPL. She studied at MIT under a licence.": (
        [],
        "none",
    ),
    f"{make_text(1, 100_000)}. All rights reserved": (
        [ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
}
ONE_LINE_CASES = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_rules_detect_licenses_from_ordered_sentences(spark):
    rows = with_edge_case_rows([*enumerate(LICENSE_CASES), (99, "Under. " * 20_000)])
    scanned = scan_licenses(documents(spark, rows)).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        assert (row.licenses, row.license_category) == LICENSE_CASES.get(
            row.text, ([], "none")
        ), row.doc_id
        assert row[2:-3] == CONFLICTING_COLUMN_NAMES


def test_detects_all_corpus_notices_without_python_udfs_or_shuffle(spark):
    data_dir = data_folder("sf0.01")
    scanned = document_licenses(spark, data_dir)
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    for row in scanned.join(read_documents(spark, data_dir), "doc_id").collect():
        assert set(row.licenses) == {
            name for line, name in ONE_LINE_CASES.items() if line in row.text
        }


def test_detects_notices_without_the_word_license(spark):
    # These notices are synthetic test data.
    cases = {
        "This file is subject to the terms of the MPL 2.0.": (
            ["MPL-2.0"],
            "weak_copyleft",
        ),
        "This file is subject to the terms of the GPL v3.": (["GPL-3.0"], "copyleft"),
        "Free software. Subject to the terms of the CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0"],
            "non_commercial",
        ),
        "Released under the GPL v2. Or any later version.": (
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
        "Sooner or later they came to terms.": ([], "none"),
    }
    scanned = scan_licenses(documents(spark, list(enumerate(cases)))).collect()
    assert {row.text: (row.licenses, row.license_category) for row in scanned} == cases


def expand_pattern(parsed_pattern) -> list[str]:
    """Expand a parsed regex's alternatives, using `0` for classes and capping repeats at one."""
    parts = []
    for opcode, value in parsed_pattern:
        if opcode.name == "BRANCH":
            parts.append(
                [text for branch in value[1] for text in expand_pattern(branch)]
            )
        elif opcode.name.endswith("_REPEAT"):
            parts.append([""] * (value[0] == 0) + expand_pattern(value[2]))
        else:
            parts.append(["0" if opcode.name == "IN" else chr(value)])
    return ["".join(combination) for combination in product(*parts)]


def test_every_sentence_pattern_variant_contains_a_keyword():
    keyword_regex = re.compile("|".join(KEYWORDS))
    for name, pattern in SENTENCE_PATTERNS.items():
        for text in expand_pattern(re._parser.parse(pattern)):
            assert re.fullmatch(pattern, text) and keyword_regex.search(text), (
                name,
                text,
            )


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        step.rstrip("?") for rule in RULES for step in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
