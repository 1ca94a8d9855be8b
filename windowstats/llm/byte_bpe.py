"""Byte-level BPE encoding with a vocabulary file of the ``tokenizers`` library.

The vocabulary is handed to ``tiktoken``, which gives the same ids several
times faster.  Texts whose long runs of white space its pattern search cannot
take go to the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How a text is split before merging: English endings, then letters, digits, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{5000}")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bytes_of_signs() -> dict[str, int]:
    """The sign that stands for each byte: itself if printable, else the next free one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes texts to ids, without adding special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.path = path
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        of = _bytes_of_signs()
        ranks = {bytes(of[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(_reference(self.path).encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


@lru_cache(maxsize=2)
def _reference(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)
