"""Piece encoding, against the library's own ids, texts and places."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from windowstats.llm import piece_encoding

PARTS = ["a", "The", " ", "  ", "\n", "\t", "é", "é", "ﬁ", "日本", "😀", "½", "▁", "Ａ", " ", "​", "\0", "ing", "x" * 40, "<s>", "(1)", "①"]


def texts() -> list[str]:
    rng = random.Random(7)
    return ["", " ", "  ", "a ", *("".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(1500))]


def compiled_map() -> bytes:
    """The library's own map of compatible characters."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    return sentencepiece_model_pb2.NormalizerSpec.FromString(rules).precompiled_charsmap


@pytest.mark.parametrize("changes", [
    {}, {"add_dummy_prefix": False}, {"remove_extra_whitespaces": True}, {"precompiled_charsmap": compiled_map()},
    {"precompiled_charsmap": compiled_map(), "remove_extra_whitespaces": True},
], ids=["as is", "no first sign", "single spaces", "character map", "map and spaces"])
def test_ids_texts_and_places_are_those_of_the_library(changes):
    with open(piece_encoding.model_path(), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    for name, value in changes.items():
        setattr(proto.normalizer_spec, name, value)
    model = proto.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), piece_encoding.PieceEncoder(model)
    for text in [*texts(), "½ab a①", "abab ½"]:
        ids, ends = own.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == library.decode(library.encode(text))
        pieces = library.encode(text, return_type="proto").pieces
        # Of a character split into bytes, the library places only the last one.
        placed = [i for i, p in enumerate(pieces) if p.surface]
        assert [ends[i] for i in placed] == [pieces[i].end for i in placed], text


def test_odd_rows(spark):
    rows = [(1, None, "x", 1), (2, "", "", 1), (3, "two words", None, None), (3, "two words", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, ends int")
    found = sorted((r["doc_id"], len(r["ids"]), r["decoded"], r["ends"][-1:]) for r in piece_encoding.encode_pieces(docs).collect())
    assert found[:2] == [(1, 0, "", []), (2, 0, "", [])] and found[2] == found[3] and found[2][2:] == ("two words", [9])
    assert piece_encoding.encode_pieces(docs.limit(0)).count() == 0


def test_digests(spark, sf01):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()}
    for row in piece_encoding.document_pieces(spark, sf01).collect():
        ids = library.encode(documents[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
