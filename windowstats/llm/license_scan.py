"""License notices in documents.

Notices are known by template texts.  A document's words are cut into
overlapping windows, in one size for each class of template lengths, so that a
notice lies whole in some window and fills at least a quarter of it.  Each
window has a MinHash signature over its shingles of five words, in bands of one
hash.  A window that agrees with a template in any band is compared with it:
the share of the template's shingles that the window holds must be 0.8 or more.
With 40 bands, a window a fifth of which is the notice is retrieved with a
probability of 1 - 0.8 ** 40, over 0.9998.

Related licenses share most of their notices.  The version named decides between
those of GNU, and the clauses that follow between those of BSD.  Long license
texts are known by their titles and first sentences.

Words are runs of ASCII letters, digits and non-ASCII characters; ASCII letters
are lower-cased.

Defined results: documents without a notice, null and empty texts give no row.
Repeated rows give their notices each.  Templates of under five words have one
shingle, all their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.llm.batches import map_rows, texts
from windowstats.plans.tables import table

#: Notices by which authors license a text or a program, and the license meant.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
            " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
                     " that the following conditions are met"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with"
                   " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION,"
                   " AND DISTRIBUTION"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
            " provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it"
             " and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
                " accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute,"
                " and transmit the Software"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "have dedicated all copyright and related and neighboring rights to this"
                " software to the public domain worldwide."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
]

#: Names by which short notices call a license.
NAMES = {
    "MIT": ["the MIT License", "the terms of the MIT License", "the MIT license (MIT)"],
    "Apache-2.0": ["the Apache License 2.0", "the Apache 2.0 License", "the terms of the Apache License, Version 2.0", "Apache License v2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"],
    "ISC": ["the ISC License", "the terms of the ISC License"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License v2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the Creative Commons Zero v1.0 Universal license"],
    "Unlicense": ["the Unlicense license", "the terms of the Unlicense"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU = [("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")]
VERBS = ("licensed under", "released under", "distributed under", "available under")


def full(version: str) -> str:
    return version if "." in version else f"{version}.0"


def usual_forms() -> Iterator[tuple[str, str]]:
    """Headers of the GNU licenses, and short notices with each verb and name."""
    names = dict(NAMES)
    for code, words in CREATIVE_COMMONS.items():
        long = f"Creative Commons {words} 4.0 International License"
        names[f"CC-{code}-4.0"] = [f"CC {code} 4.0", f"a {long}", f"the {long}"]
    for code, kind, version in GNU:
        title, license = f"the GNU {kind}General Public License", f"{code}-{full(version)}"
        names[license] = [
            f"{title}, version {version}", f"{title} v{full(version)}", f"{title} v{version}", f"the terms of {title}, version {version}",
            f"the terms of {title} v{full(version)}", f"the GNU {code} v{version}", f"the GNU {code} version {version}",
        ]
        start, publisher = "free software: you can redistribute it and/or modify it under the terms of", "as published by the Free Software Foundation"
        yield license, f"{start} {title} {publisher}, either version {version} of the License, or (at your option) any later version"
        yield license, f"{start} {title} {publisher}, version {version}"
        yield license, f"{start} {title} version {version} {publisher}"
    for license, called in names.items():
        for name in called:
            for verb in VERBS:
                yield license, f"{verb} {name}"


TEMPLATES += usual_forms()
#: A version in or right after a notice of a GNU license.
VERSION = re.compile(rb"\bv(?:ersion)?[^0-9a-z]*([1-9](?:\.[0-9])?)")
#: Bytes after the first sentence of a BSD license in which its clauses lie.
CLAUSES = 2500

WORDS = 5
CONTAINMENT = 0.8
BANDS = 40
BASE = 0x9E3779B97F4A7C15
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IN_WORD = np.array([bool(WORD.match(bytes([b]))) for b in range(256)])
MULTIPLIERS = np.random.default_rng(1).integers(1, 1 << 63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Words:
    """The words of a text: where they are, and hashes of its shingles."""

    def __init__(self, text: str, width: int = WORDS):
        self.data = text.encode("utf-8", "replace").lower()
        signs = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], IN_WORD[signs], [False]]).astype(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        sums = np.zeros(len(signs) + 1, np.uint64)
        np.cumsum((signs.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(signs)), out=sums[1:])
        words = (sums[self.ends] - sums[self.starts]) * _powers(pow(BASE, -1, 1 << 64), len(signs) + 1)[self.starts]
        self.width = min(width, len(words))
        n = len(words) - self.width + 1 if len(words) else 0
        shingles = np.zeros(n, np.uint64)
        for i in range(self.width):
            shingles = (shingles ^ words[i : i + n]) * np.uint64(0xD6E8FEB86659FD93)
            shingles ^= shingles >> np.uint64(32)
        self.hashes = shingles

    def shingle(self, i: int) -> bytes:
        return b" ".join(WORD.findall(self.data[self.starts[i] : self.ends[i + self.width - 1]]))


def signatures(hashes: np.ndarray) -> np.ndarray:
    """Bands by shingles: every shingle's value under each of the hashes."""
    return (hashes * MULTIPLIERS[:, None] >> np.uint64(32)).astype(np.uint32)


class Template:
    def __init__(self, name: str, text: str):
        words = Words(text)
        self.name = name
        self.shingles = {words.shingle(i) for i in range(len(words.hashes))}
        self.hashes = set(words.hashes.tolist())
        self.width = words.width
        self.length = len(words.hashes)
        self.signature = signatures(words.hashes).min(axis=1)


def decided(name: str, data: bytes, start: int, end: int, limit: int) -> str:
    """The license of a notice by the words that tell it from its relatives, which lie before ``limit``."""
    family = name.split("-")[0]
    if family in ("GPL", "LGPL", "AGPL") and (version := VERSION.search(data[start : min(end + 12, limit)])):
        return f"{family}-{full(version[1].decode())}"
    if family == "BSD" and data[start:end].startswith(b"redistribution"):
        clauses = b" ".join(WORD.findall(data[start : min(end + CLAUSES, limit)]))
        if b"advertising materials mentioning" in clauses:
            return "BSD-4-Clause"
        return "BSD-3-Clause" if b"endorse or promote products" in clauses else "BSD-2-Clause"
    return name


class Scanner:
    """Finds templates in texts."""

    def __init__(self, templates: list[tuple[str, str]], containment: float):
        self.containment = containment
        self.classes: dict[tuple[int, int], list[Template]] = {}
        for template in (Template(*t) for t in templates):
            self.classes.setdefault((template.width, 1 << (template.length - 1).bit_length()), []).append(template)
        self.known = np.array(sorted(set().union(*(t.hashes for own in self.classes.values() for t in own))), np.uint64)

    def scan(self, text: str) -> list[tuple[str, int, int, float]]:
        """License, first and last byte of each notice, and the share of its shingles."""
        found = []
        for width in {width for width, _ in self.classes}:
            words = Words(text, width)
            if not len(words.hashes) or words.width < width:
                continue
            # Most texts hold no template's shingles, and need no signatures.
            places = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
            present = set(words.hashes[self.known[places] == words.hashes].tolist())
            possible = {
                size: held for (own, size), templates in self.classes.items() if own == width and present
                and (held := [t for t in templates if len(t.hashes & present) / len(t.hashes) >= self.containment])
            }
            values = signatures(words.hashes) if possible else None
            for size, templates in possible.items():
                found += self._class(words, values, size, templates)
        best: list[tuple[str, int, int, float]] = []
        for notice in sorted(found, key=lambda x: (-x[3], x[1] - x[2], x[0])):
            if not any(notice[1] < end and start < notice[2] for _, start, end, _ in best):
                best.append(notice)
        best.sort(key=lambda x: x[1])
        data = text.encode("utf-8", "replace").lower() if best else b""
        limits = [start for _, start, _, _ in best[1:]] + [len(data)]
        return [(decided(name, data, start, end, limit), start, end, share) for (name, start, end, share), limit in zip(best, limits)]

    def _class(self, words: Words, values: np.ndarray, size: int, templates: list[Template]) -> Iterator[tuple]:
        """Notices of one class of lengths, from windows of two blocks of ``size`` shingles."""
        starts = np.arange(0, values.shape[1], size)
        blocks = np.minimum.reduceat(values, starts, axis=1)
        windows = np.minimum(blocks, np.concatenate([blocks[:, 1:], blocks[:, -1:]], axis=1))
        for template in templates:
            near = np.flatnonzero((windows == template.signature[:, None]).any(axis=0))
            for window in near.tolist():
                yield from self._verify(words, range(window * size, min(values.shape[1], (window + 2) * size)), template)

    def _verify(self, words: Words, window: range, template: Template) -> Iterator[tuple]:
        """Stretches of the window that hold enough of the template's shingles."""
        hits = [(i, s) for i in window if (s := words.shingle(i)) in template.shingles]
        at = 0
        while at < len(hits):
            reach = hits[at][0] + template.length * 5 // 4 + 1
            stretch, seen, upto = [], set(), 0
            for place, shingle in hits[at:]:
                if place >= reach:
                    break
                stretch.append((place, shingle))
                if shingle not in seen:
                    seen.add(shingle)
                    upto = len(stretch)
            stretch = stretch[:upto]  # what repeats after the last new one belongs to another notice
            share = len(seen) / len(template.shingles)
            if share >= self.containment:
                yield template.name, int(words.starts[stretch[0][0]]), int(words.ends[stretch[-1][0] + words.width - 1]), share
                at += len(stretch)
            else:
                at += 1


def _scan(scanner: Scanner, batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        rows = [
            (doc_id, *notice, text.encode("utf-8", "replace")[notice[1] : notice[2]].decode("utf-8", "replace"))
            for doc_id, text in zip(batch["doc_id"], batch["text"]) for notice in scanner.scan(text)
        ]
        names = ("doc_id", "license", "start", "end", "containment", "notice")
        yield {name: [row[i] for row in rows] for i, name in enumerate(names)}


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per notice: ``doc_id``, ``license``, its bytes from ``start`` to ``end``, ``containment``, ``notice``.

    Of notices that overlap, the one with most of its template stays.
    """
    schema = "doc_id long, license string, start long, end long, containment double, notice string"
    return map_rows(texts(docs, id_col, text_col), partial(_scan, Scanner(templates, containment)), schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(table(spark, tables_dir, "documents"))
