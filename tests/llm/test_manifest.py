from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from windowstats.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, leaf int, place int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each first node what lies before and after it on each level."""
    beside: list[list[tuple[str, str]]] = [[] for _ in level]
    at = list(range(len(level)))
    while len(level) > 1:
        for path, place in zip(beside, at):
            run = place // 16 * 16
            path.append(("".join(level[run:place]), "".join(level[place + 1 : run + 16])))
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
        at = [place // 16 for place in at]
    return level[0], beside


def expected(rows: list[dict]) -> dict[int, tuple]:
    names = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        members = sorted((r for r in rows if r["source"] == name), key=lambda r: r["doc_id"])
        trees[name] = (members, *climb([leaf(r) for r in members]))
    root, above = climb([trees[name][1] for name in names])
    out = {}
    for name, higher in zip(names, above):
        members, subroot, beside = trees[name]
        for row, path in zip(members, beside):
            changed = dict(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["text"] is not None:
                changed["text"] = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])
            fold = leaf(changed)
            for before, after in path + higher:
                fold = digest(before, fold, after)
            proof = digest(*[side for pair in path + higher for side in pair])
            out[row["doc_id"]] = (leaf(row), subroot, root, proof, fold, fold == root)
    return out


def documents(sizes: dict[str | None, int]) -> list[dict]:
    rng = random.Random(3)
    texts = [None, "", "Words in Capitals ÄÖ", "all small", "Ä and ß", "X" * 100_000]
    return [
        {"doc_id": i * 7 - 50, "text": rng.choice(texts), "lang": rng.choice([None, "de", ""]), "source": source,
         "n_chars": rng.choice([None, 5]), "leaf": 1, "place": 2}
        for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))
    ]


@pytest.mark.parametrize("sizes", [
    {None: 1, "": 16, "a": 17, "Z": 300, "é": 2, "語": 1},
    {f"s{i}": 1 + i % 3 for i in range(40)},
    {"only": 20},
    {None: 1},
])
def test_proofs_equal_a_plain_climb(spark, tmp_path, sizes):
    rows = documents(sizes)
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected(rows)


def test_climbers_of_a_node_are_spread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "MEETING", 2)
    rows = documents({"a": 700, "b": 90})
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected(rows)


def test_empty_table_and_repeated_rows(spark, tmp_path):
    rows = documents({"a": 3})
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([*rows, *rows, {**rows[0], "doc_id": None}], SCHEMA).write.parquet(f"{tmp_path}/twice/documents.parquet")
    assert manifest.document_proofs(spark, f"{tmp_path}/none").count() == 0
    found = manifest.document_proofs(spark, f"{tmp_path}/twice").collect()
    assert len(found) == 7
    assert len({r["root"] for r in found}) == 1
