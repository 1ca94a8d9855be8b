"""License notices, against a comparison of every stretch of text."""

from __future__ import annotations

import random
import re

import pytest

from windowstats.llm import license_scan
from windowstats.llm.license_scan import TEMPLATES, Scanner, find_licenses

SCHEMA = "doc_id long, text string, license string, start int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "under", "license", "licensed", "of", "a", "été", "version", "public"]) for _ in range(n))


@pytest.mark.parametrize("name,template", TEMPLATES)
def test_finds_every_template_anywhere(name, template):
    rng = random.Random(9)
    scanner = Scanner(TEMPLATES, 0.8)
    for n in (0, 1, 7, 40, 333):
        before = prose(rng, n)
        text = f"{before}\n{template.upper()} {prose(rng, 50)}"
        found = [x for x in scanner.scan(text) if x[0] == name and x[3] == 1]
        assert len(found) == 1
        start = len(f"{before}\n".encode())
        assert abs(found[0][1] - start) <= 1 and found[0][2] <= start + len(template)


def test_changed_notices_and_odd_rows(spark):
    long = TEMPLATES[2][1]
    words = long.split()
    rows = [(1, None, "x", 1), (2, "", "", 1), (3, "No notice here at all.", "", 1), (4, f"é {long} é {long}", None, None),
            (5, " ".join(words[:40]), "", 1), (6, " ".join(words[:20]), "", 1), (7, " ".join([*words[:9], "new", *words[9:]]), "", 1),
            (8, "Released under the MIT License.", "", 1), (8, "Released under the MIT License.", "", 1)]
    found = sorted(tuple(r)[:2] for r in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect())
    share = lambda n: (n - 4) / (len(re.findall(r"\w+", long)) - 4)
    assert share(43) > 0.8 > share(23)
    assert found == [(4, "MIT"), (4, "MIT"), (5, "MIT"), (7, "MIT"), (8, "MIT"), (8, "MIT")]
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice in the documentation. {}THIS SOFTWARE IS PROVIDED"""
GNU = """This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version."""


@pytest.mark.parametrize("name,text", [
    ("BSD-2-Clause", BSD.format("")),
    ("BSD-3-Clause", BSD.format("3. Neither the name of Example nor the names of its contributors may be used to endorse or promote products. ")),
    ("GPL-3.0", GNU.format("program", ":", "", ",", "3")), ("GPL-2.0", GNU.format("program", ";", "", ";", "2")),
    ("LGPL-2.1", GNU.format("library", ";", "Lesser ", ";", "2.1")), ("AGPL-3.0", GNU.format("program", ":", "Affero ", ",", "3")),
    ("GPL-3.0", "It is licensed under the GNU General Public License v3.0."), ("GPL-1.0", "Licensed under the GNU General Public License, version 1."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the"
            " above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to this work."),
])
def test_usual_notices(name, text):
    assert [found[0] for found in Scanner(TEMPLATES, 0.8).scan(f"Some words before. {text} And after.")] == [name]


def test_all_notices_of_the_table(spark, sf01):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()}
    plain = {i: sum(t.count(line) for line in ("General Public License, version 3.", "under CC BY-NC 4.0.", "under the MIT License.", "Apache License, Version 2.0.")) for i, t in texts.items()}
    found: dict[int, int] = {}
    for row in license_scan.document_licenses(spark, sf01).collect():
        found[row["doc_id"]] = found.get(row["doc_id"], 0) + 1
        assert row["notice"] == texts[row["doc_id"]].encode()[row["start"] : row["end"]].decode()
    assert found == {i: n for i, n in plain.items() if n}
