"""SentencePiece encoding that keeps track of where every piece came from.

A text is normalised first: at each place the longest entry of the model's
compiled character map is replaced, white space becomes a visible sign, and
every byte written records the byte of the text it stands for.  The normalised
text is then segmented by the ``sentencepiece`` library, with its own
normalising switched off, and the records turn each piece's end into a place
in the text.  Ids are the same as those of the library alone.

Defined results: a null text counts as the empty text, which has no pieces.
Repeated rows are encoded each.  An empty table gives an empty result.
Models with symbols of their own (user-defined) are refused.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from windowstats.llm.batches import map_rows, texts
from windowstats.plans.tables import table

SPACE_SIGN = "▁".encode()
#: A word with the signs before it.  Most vocabularies have no piece that reaches into the next one.
CHUNK = re.compile("▁*[^▁]+|▁+")
#: Chunks remembered at a time (about 100 MB); longer ones are encoded anew each time.
KNOWN_CHUNKS = 500_000
LONG_CHUNK = 64
USER_DEFINED = 4


def _last_space(last: list[bytes], sign: bytes) -> int:
    """How many of the last parts make up a space at the end, or 0."""
    return 1 if last[-1] == b" " else len(sign) * (b"".join(last) == sign)


class CharacterMap:
    """Longest-prefix lookup in a compiled character map.

    The map holds its size, a double-array trie of 32-bit units, and the
    replacements as texts that end in a zero byte.  In a unit, bit 8 says that
    an entry ends here, bits 10 and up (shifted by 8 more if bit 9 is set) lead
    to the next unit, and the lowest byte is the label.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that starts at ``at``."""
        found = None
        if not self.units:
            return found
        follow = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        place = follow(self.units[0])
        for end in range(at, len(data)):
            place ^= data[end]
            unit = self.units[place] if place < len(self.units) else 0
            if unit & 0x800000FF != data[end]:
                break
            place ^= follow(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[place] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start : self.replacements.index(b"\0", start)]


class PieceEncoder:
    """Encodes and decodes with one model file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self.rules = sentencepiece_model_pb2.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self.sign_last = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.lengths = np.array([1 if p.type == 6 else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self.unknown = self.whole.unk_id()
        self.by_chunks = not any("▁" in p.piece.lstrip("▁") for p in proto.pieces)
        self.known: dict[str, bytes] = {}
        plain = proto.normalizer_spec
        plain.precompiled_charsmap = b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte."""
        data = text.encode("utf-8", "replace")
        rules = self.rules
        sign = SPACE_SIGN if rules.escape_whitespaces else b" "
        if not data:
            return "", np.zeros(1, np.int64)
        if not self.map.units and not rules.remove_extra_whitespaces and not self.sign_last:
            widths = np.where(np.frombuffer(data, np.uint8) == 32, len(sign), 1)
            before = len(sign) * rules.add_dummy_prefix
            source = np.concatenate([np.zeros(before, np.int64), np.repeat(np.arange(len(data)), widths), [len(data)]])
            return (sign * rules.add_dummy_prefix + data.replace(b" ", sign)).decode(), source
        return self._replace(data, sign)

    def _replace(self, data: bytes, sign: bytes) -> tuple[str, np.ndarray]:
        parts: list[tuple[bytes, int]] = []
        at = 0
        while at < len(data):
            found = self.map.longest(data, at)
            if found is None:
                lead = data[at]
                length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                found = length, data[at : at + length]
            parts += [(found[1][i : i + 1], at) for i in range(len(found[1]))]
            at += found[0]
        end = len(data)
        if self.rules.remove_extra_whitespaces:
            parts = [p for i, p in enumerate(parts) if p[0] != b" " or i and parts[i - 1][0] != b" "]
            # At the end, a written space sign counts as a space too.
            while parts and (width := _last_space([b for b, _ in parts[-len(sign) :]], sign)):
                end = parts[-width][1]
                del parts[-width:]
        if not parts:
            return "", np.array([end])
        if self.rules.add_dummy_prefix:
            parts = [*parts, (b" ", end)] if self.sign_last else [(b" ", parts[0][1]), *parts]
        written = [(sign if b == b" " else b, place) for b, place in parts]
        source = np.repeat([p for _, p in written] + [end], [len(b) for b, _ in written] + [1])
        return b"".join(b for b, _ in written).decode(), source

    def segment(self, normal: str) -> np.ndarray:
        """Ids of a normalised text; chunks met before are looked up."""
        if not self.by_chunks:
            return np.array(self.segmenter.encode(normal), np.int32)
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        chunks = CHUNK.findall(normal)
        new = list(set(chunks).difference(self.known))
        # One thread: the library would otherwise start new ones for each text.
        found = self.segmenter.encode(new, num_threads=1)
        self.known.update((chunk, array("i", ids).tobytes()) for chunk, ids in zip(new, found))
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32)
        for chunk in new:
            if len(chunk) > LONG_CHUNK:
                del self.known[chunk]
        return ids

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and the byte of ``text`` at which each piece ends."""
        normal, source = self.normalise(text)
        ids = self.segment(normal)
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():
            lengths = np.array([len(p.encode()) for p in self.segmenter.encode(normal, out_type=str)])
        return ids, source[np.cumsum(lengths)].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.whole.decode(ids.tolist())


@lru_cache(maxsize=2)
def load(path: str) -> PieceEncoder:
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


def model_path(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encode(path: str, batches: Iterator[dict]) -> Iterator[dict]:
    encoder = load(path)
    for batch in batches:
        for start in range(0, len(batch["text"]), 500):
            part = slice(start, start + 500)
            found = [encoder.encode(text) for text in batch["text"][part]]
            yield {
                "doc_id": batch["doc_id"][part], "ids": [ids for ids, _ in found], "ends": [ends for _, ends in found],
                "decoded": [encoder.decode(ids) for ids, _ in found],
            }


def encode_pieces(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's piece ``ids``, their ``ends`` in the text's bytes, and the ``decoded`` text.

    ``model`` is the path of a model file on every executor.  A piece starts
    where the one before it ends.
    """
    schema = "doc_id long, ids array<int>, ends array<int>, decoded string"
    return map_rows(texts(docs, id_col, text_col), partial(_encode, model or model_path()), schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pieces of every document, with digests of its ids and its decoded text."""
    found = encode_pieces(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
