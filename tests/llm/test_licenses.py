"""Licence scans on made-up files."""

import re

import pytest

from transit_analytics.llm.license_templates import notices, whole_texts
from transit_analytics.llm.licenses import NOTICE, scan_licenses

FILES = [
    (1, "a/LICENSE", "Released under the MIT License."),
    (2, "a/b/c/code.py", "no notice here"),
    (3, "a/b/LICENSE.txt", "long text\n  Licensed under the Apache License, Version 2.0.\nmore"),
    (4, "a/x.py", None),
    (5, "d/e.py", ""),
    (6, "a/b/own.py", "first line\nThis work is licensed under the GNU General Public License, version 3.\n" + "word " * 30_000),
    (7, None, "Licensed under CC BY-NC 4.0."),
    (8, None, "nothing"),
    (9, "top.py", "you need a license to drive a car in most of these fine countries"),
    (2, "a/b/c/code.py", "no notice here"),
]
WANT = {
    1: ("MIT", None), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", None), 4: ("MIT", "a"), 5: (None, None),
    6: ("GPL-3.0", None), 7: ("CC-BY-NC-4.0", None), 8: (None, None), 9: (None, None),
}


def test_own_notices_and_nearest_directories(spark):
    df = spark.createDataFrame([(*f, "x") for f in FILES], "doc_id long, path string, text string, license string")
    got = scan_licenses(df).collect()
    assert sorted((r.doc_id, r.license, r.inherited_from) for r in got if r.doc_id != 2 and r.license) == sorted(
        (k, *v) for k, v in WANT.items() if k != 2 and v[0])
    assert [(r.license, r.inherited_from) for r in got if r.doc_id == 2] == [WANT[2]] * 2
    assert len(got) == len(FILES)
    assert scan_licenses(df.limit(0)).count() == 0


GNU_HEADER = """/* This file is part of a made-up program.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int version = 3;"""
PROSE = "some words about a tool and what it is good for " * 40
COMMON_FORMS = [
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License v3.0"),
    ("MPL-2.0", "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not"),
    ("Apache-2.0", "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file"),
    ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"),
    ("Apache-2.0", "                 Apache License\n           Version 2.0, January 2004\n"),
    ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
    ("(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0",
     "/* SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0*/"),
    ("MIT", PROSE + "It is released under the MIT License. " + PROSE),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (None, "Licensed under the GNU General Public License. Needs version 3 of the compiler."),
    (None, "The licence was granted under a bridge, with permission and without warranty."),
]


def test_common_forms_and_whole_texts(spark):
    texts = dict(whole_texts())
    untitled = texts["MIT"].split("\n\n", 2)[2]
    forms = [*COMMON_FORMS, *texts.items(), ("MIT", untitled), ("MIT", "/*\n" + untitled + "*/\n" + PROSE * 5)]
    df = spark.createDataFrame([(n, f"d{n}/file", text) for n, (_, text) in enumerate(forms)], "doc_id long, path string, text string")
    got = {r.doc_id: r.license for r in scan_licenses(df).collect()}
    assert [(n, got[n]) for n in range(len(forms))] == [(n, license) for n, (license, _) in enumerate(forms)]


@pytest.mark.parametrize("texts", [whole_texts, notices])
def test_every_template_passes_the_first_look(texts):
    assert [t for _, t in texts() if not re.search(NOTICE, t)] == []
