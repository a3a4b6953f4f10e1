"""Texts to the ids of a byte-level tokenizer."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """The tokenizer of a ``tokenizers`` file, run by a faster encoder that gives the same ids.

    That holds where ids are numbered in the order of the merges and texts are taken as they
    are; other files are refused. With ``special``, the tokenizer's special strings inside a text
    become their own ids; otherwise they are plain text.
    """

    def __init__(self, path: str, special: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        file = json.loads(self.tokenizer.to_str())
        vocabulary, merges = file["model"]["vocab"], file["model"]["merges"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
        first = len(vocabulary) - len(merges)
        splits = file["pre_tokenizer"] or {}
        plain = splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"] and not file["normalizer"]
        if not plain or [vocabulary[m] for m in merged] != list(range(first, len(vocabulary))):
            raise ValueError(f"{path}: not a plain byte-level tokenizer")
        ranks = {as_bytes(token): i for token, i in vocabulary.items()}
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.token_bytes = [t for t, _ in sorted(ranks.items(), key=lambda r: r[1])]
        self.allowed = set(added) if special else set()
        self.encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for NULL."""
        return [self.ids(t or "") for t in texts]

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:  # the faster encoder gives up on millions of spaces in a row
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def as_bytes(token: str) -> bytes:
    """The bytes that a token of the vocabulary stands for. Printable Latin-1 characters stand for
    themselves, the other bytes for the characters from U+0100 on, in order."""
    return bytes(BYTES[c] for c in token)


PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


@lru_cache(maxsize=4)
def byte_pairs(path: str, special: bool = True) -> BytePairs:
    return BytePairs(path, special)
