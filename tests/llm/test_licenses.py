"""License detection tests using synthetic notices built from sentences of public license texts."""

import random

import pytest
import regex

from rinkcast.llm.license_rules import LICENSE_KEYWORDS, RULES, SENTENCE_PATTERNS
from rinkcast.llm.licenses import OTHER, NORMALIZATION_RULES, UNKNOWN, scan_licenses
from tests.llm.corpus import documents, physical_plan

MIT = """Copyright (c) 2020 Example Inc. and others
Permission is hereby granted, free of charge, to any person obtaining
a copy of this software, to deal in it subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies. {}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

BSD = """/* All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 * {} */"""

ENDORSEMENT = """3. Neither the name of Example may be used to endorse or promote products
 * derived from this software without specific prior written permission."""

GNU = """# This program is free software: you can redistribute it and/or modify it under
# the terms of the GNU {}General Public License as published by the Free Software
# Foundation, either version {} of the License, or (at your option) any later version."""

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

CASES = [
    ("Words without a stop\nReleased under the MIT License.\nMore words.", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (
        "Licenced under a Creative Commons Attribution-ShareAlike 3.0 Licence",
        ["CC-BY-SA-3.0"],
    ),
    ("ALL RIGHTS\nRESERVED", [ALL_RIGHTS_RESERVED]),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
    ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
    (
        "This Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    ("This file is subject to the terms of the GPLv2.", ["GPL-2.0-only"]),
    ("Use is subject\nto CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Prices are subject to change.", []),
    (MIT.format(""), ["MIT"]),
    (MIT.format("The Software shall be used for Good, not Evil."), ["JSON"]),
    (MIT.format("The software may not be sold."), []),
    ("\n\n".join(reversed(MIT.format("").split("\n\n"))), []),
    (BSD.format(""), ["BSD-2-Clause", ALL_RIGHTS_RESERVED]),
    (BSD.format(ENDORSEMENT), ["BSD-3-Clause", ALL_RIGHTS_RESERVED]),
    (GNU.format("", "3"), ["GPL-3.0-or-later"]),
    (GNU.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"]),
    ("This file is not licensed under the MIT License.", []),
    ("This file isn't licensed under the MIT License.", []),
    ("This work may not be distributed under the MIT License.", []),
    ("This project is not MIT licensed.", []),
    ("This project is MIT licensed.", ["MIT"]),
    ("License: MIT", ["MIT"]),
    ("Name: example\nLicence: MIT\nAuthor: nobody", ["MIT"]),
    ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
    ("Use of this code is governed by the Apache License 2.0.", ["Apache-2.0"]),
    ("Licensed under version 3 of the GNU General Public License.", ["GPL-3.0-only"]),
    (
        "Licensed under the GNU General Public License (GPL) version 2.",
        ["GPL-2.0-only"],
    ),
    ("Licensed under the GPL.", ["GPL"]),
    ("Licensed under CC BY-SA 2.5.", ["CC-BY-SA-2.5"]),
    (
        "Available under the Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
    ),
    (
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\nTerms.",
        ["LGPL-3.0-only"],
    ),
    (
        "GNU GENERAL PUBLIC LICENSE\n Version 1, February 1989\n\nTerms.",
        ["GPL-1.0-only"],
    ),
    (
        "It is to state the conditions under which a\nPackage may be copied.",
        ["Artistic-1.0"],
    ),
    (
        "MOZILLA PUBLIC LICENSE\n Version 1.1\n\nAll Rights Reserved.",
        ["MPL-1.1", ALL_RIGHTS_RESERVED],
    ),
    (MIT.format("No commercial use is allowed."), []),
    (
        "She studied at MIT and lost her driving license. The Apache License 2.0 is long.",
        [],
    ),
    ("word " * 200_000 + "Released under the GPLv2", ["GPL-2.0-only"]),
    ("Short. " * 100_000 + "Released under the ISC license.", ["ISC"]),
    ("", []),
    (None, []),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        *enumerate(text for text, _ in CASES),
        (None, CASES[0][0]),
        (None, CASES[0][0]),
    ]
    return scan_licenses(documents(spark, rows)).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licenses(scanned, number):
    (row,) = (row for row in scanned if row.doc_id == number)
    assert row.licenses == CASES[number][1], row.sentence_ids
    assert row.license == next(iter(row.licenses), None)


def test_keyword_prefilter_preserves_licenses_and_known_sentences(spark, scanned):
    def get_known_sentence_ids(row):
        return [name for name in row.sentence_ids if name not in (UNKNOWN, OTHER)]

    rows = [
        (doc_id, text)
        for doc_id, (text, _) in enumerate(CASES)
        if len(text or "") < 10_000
    ]
    scanned_by_id = {row.doc_id: row for row in scanned}
    # An empty keyword matches every sentence, even list numbers, which can prevent a rule match.
    for row in scan_licenses(documents(spark, rows), cues=[""]).collect():
        assert get_known_sentence_ids(row) == get_known_sentence_ids(
            scanned_by_id[row.doc_id]
        )
        assert set(row.licenses) <= set(scanned_by_id[row.doc_id].licenses)


def by_trying_every_rule(sentences):
    """Detect licenses by brute force, matching every pattern against every sentence."""
    sentence_ids, licenses = [], []
    for text in (
        f" {sentence} ".lower().replace("licenc", "licens") for sentence in sentences
    ):
        for pattern, replacement in NORMALIZATION_RULES:
            text = regex.sub(pattern, replacement, text)
        matches = {
            name: regex.search(f" (?:{sentence_pattern}) ", text)
            for name, sentence_pattern in SENTENCE_PATTERNS.items()
        }
        sorted_matches = sorted(
            (match.start(), name) for name, match in matches.items() if match
        )
        assert not sorted_matches or any(
            keyword in text for keyword in LICENSE_KEYWORDS
        )
        sentence_ids += [name for _, name in sorted_matches] or [None]
    for name, required_ids in RULES:
        for i in range(len(sentence_ids)):
            if tuple(sentence_ids[i : i + len(required_ids)]) == required_ids:
                sentence_ids[i : i + len(required_ids)] = [None] * len(required_ids)
                licenses.append(name)
    return list(dict.fromkeys(licenses))


def test_matches_brute_force_on_randomized_clauses(spark):
    rng = random.Random(3)
    clauses = [
        SENTENCE_PATTERNS[name].replace(".{0,40}", "")
        for name in dict(RULES[:5])["JSON"]
    ]
    distractors = [
        text for text, _ in CASES if text and len(text) < 80 and "\n" not in text
    ]
    distractors = [text for text in distractors if ". " not in text] + [
        "Nothing legal here"
    ] * 9

    def mutate_clause(clause):
        return rng.choices([[clause], [], rng.sample(distractors, 2)], [4, 1, 1])[0]

    texts = [
        [part for clause in clauses for part in mutate_clause(clause)]
        for _ in range(120)
    ]
    docs = documents(spark, enumerate("\n\n".join(sentences) for sentences in texts))
    actual = [row.licenses for row in sorted(scan_licenses(docs).collect())]
    assert actual == list(map(by_trying_every_rule, texts))


def test_duplicate_rows_with_null_ids_are_each_scanned(scanned):
    assert [row.sentence_ids for row in scanned if row.doc_id is None] == [
        ["under:MIT"]
    ] * 2


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        scan_licenses(spark.range(3).selectExpr("id doc_id", "string(id) text"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
