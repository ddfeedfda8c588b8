"""Tests for license detection on real-world notices. The copyright holders are fictional."""

import re

import pytest
from pyspark.sql.functions import lit

from dockhour.llm import license_rules, licenses
from dockhour.llm.cues import extract_required_literals
from tests.llm.building import (
    collect_sorted_by_id,
    get_physical_plan,
    prose,
    make_documents,
)

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must\n *    reproduce the above copyright notice.",
    "3. Neither the name of Example nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
]
ADVERTISING_CLAUSE = (
    "3. All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by Example."
)
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example, Inc. All rights reserved."
MIT = (
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this.\n"
    "# The above copyright notice and this permission notice shall be included in all copies.\n"
    '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
GPL = (
    "This program is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation; either "
    "version {} of the License, or (at your option) any later version."
)


def make_block_comment(*clauses):
    return "/* " + "\n *\n * ".join(clauses) + " */"


CASES = {
    None: ([], "none"),
    "She lost her driving licence at MIT. That is all right.": ([], "none"),
    "He worked under MIT professors on the public domain.": ([], "none"),
    "This file is not licensed under the MIT License.": ([], "none"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    f"{prose(1, 50_000)} heading\nRELEASED!! UNDER!! THE!! MIT!! LICENCE": (
        ["MIT"],
        "permissive",
    ),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "noncommercial"),
    "Available under a Creative Commons Attribution-ShareAlike licence": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0-or-later": (["GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under the Example Licence.": (["Unknown"], "unknown"),
    "Released under the Example Community Licence.": (["Unknown"], "unknown"),
    "It is not distributed under the Example Licence.": ([], "none"),
    "The bird was released under a bridge. It needs no licence.": ([], "none"),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "Distributed under the GNU Affero General Public License.": (["AGPL"], "copyleft"),
    "Released under the LGPL.": (["LGPL"], "copyleft"),
    "It is subject to the Mozilla Public License Version 1.1.": (["MPL"], "copyleft"),
    "Made available under the terms of the Eclipse Public License 2.0.": (
        ["EPL"],
        "copyleft",
    ),
    "Text is available under the GNU Free Documentation License.": (
        ["GFDL"],
        "copyleft",
    ),
    "Released under the Apache License.": (["Apache"], "permissive"),
    "// Use of this code is governed by a BSD-style\n// license.": (
        ["BSD"],
        "permissive",
    ),
    "This work is in the public domain.": (["Public-Domain"], "public_domain"),
    "This work is not in the public domain.": ([], "none"),
    COPYRIGHT_NOTICE: (["All-Rights-Reserved"], "reserved"),
    "Licensed under MIT.\nAll rights reserved.": (
        ["All-Rights-Reserved", "MIT"],
        "reserved",
    ),
    MIT: (["MIT"], "permissive"),
    GPL.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    MIT + "\n" + GPL.format("Lesser ", 2.1): (["LGPL-2.1-or-later", "MIT"], "copyleft"),
    make_block_comment(COPYRIGHT_NOTICE, *BSD): (["BSD-3-Clause"], "permissive"),
    make_block_comment(*BSD[:3], ADVERTISING_CLAUSE, BSD[3]): (
        ["BSD-4-Clause"],
        "permissive",
    ),
    make_block_comment(*BSD[:3]): (["BSD-2-Clause"], "permissive"),
    make_block_comment(BSD[0], BSD[2], BSD[1]): (["Unknown"], "unknown"),
}

CASES_WITHOUT_LEGAL_KEYWORDS = {
    "Released under MIT.": (["MIT"], "permissive"),
    "Released under ISC.": (["ISC"], "permissive"),
    "Released under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Distributed under BSD-3-Clause.": (["BSD-3-Clause"], "permissive"),
    "Distributed under MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "Available under EPL 2.0.": (["EPL"], "copyleft"),
    "Text is available under the GFDL.": (["GFDL"], "copyleft"),
    "Available under CC\n * BY-NC 4.0.": (["CC-BY-NC-4.0"], "noncommercial"),
    "Licensed under MIT. Parts are distributed under MPL 2.0.": (
        ["MIT", "MPL-2.0"],
        "copyleft",
    ),
}


def test_identifies_licenses_from_sentence_sequences(spark):
    scanned_df = licenses.scan_licenses(make_documents(spark, CASES))
    rows = collect_sorted_by_id(scanned_df)
    assert [(row.licenses, row.category) for row in rows] == list(CASES.values())
    mit_row = rows[list(CASES).index(MIT)]
    assert mit_row.sentence_ids == ["mit_permission", "mit_notice", "no_warranty"]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(scanned_df))


def test_detects_license_grants_without_legal_keywords(spark):
    rows = collect_sorted_by_id(
        licenses.scan_licenses(make_documents(spark, CASES_WITHOUT_LEGAL_KEYWORDS))
    )
    assert [(row.licenses, row.category) for row in rows] == list(
        CASES_WITHOUT_LEGAL_KEYWORDS.values()
    )


def test_custom_patterns_support_arbitrary_words_and_capture_groups(spark):
    sentence_patterns = {"gift": "(take|have) it", "echo": r"(\w+) and \1"}
    rules = [license_rules.LicenseRule("Gift", "permissive", "gift echo")]
    docs = make_documents(spark, ["Take it. Again and again."])
    assert licenses.scan_licenses(docs, sentence_patterns, rules).first().licenses == [
        "Gift"
    ]


def test_prefilter_does_not_change_results(spark, monkeypatch):
    docs = make_documents(spark, [*CASES, *CASES_WITHOUT_LEGAL_KEYWORDS])
    rows_with_prefilter = collect_sorted_by_id(licenses.scan_licenses(docs))
    monkeypatch.setattr(licenses, "_may_match", lambda text, patterns: lit(True))
    assert collect_sorted_by_id(licenses.scan_licenses(docs)) == rows_with_prefilter


@pytest.mark.parametrize(
    "pattern, cues",
    [
        ("all rights reserved", {"reserved"}),
        ("(?:mit|expat)(?: licensed)?", {"mit", "expat"}),
        ("(?<=released )under|terms?", {"under", "term"}),
        ("free(?:ware){0,1}", {"free"}),
        (r"gpl|\d+", {"gpl", ""}),
        ("(?i)MIT", {""}),
        ("[a[b]cd]", {""}),
    ],
)
def test_extracts_only_required_literals(pattern, cues):
    assert extract_required_literals(pattern) == cues


def test_rules_use_only_known_sentences_and_categories():
    for rule in license_rules.RULES:
        assert (
            set(rule.sentences.replace("?", "").split())
            <= license_rules.SENTENCE_PATTERNS.keys()
        )
        assert rule.category in license_rules.CATEGORIES
