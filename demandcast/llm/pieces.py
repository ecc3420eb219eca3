"""Splitting text into pre-tokens and coding them with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: The pre-token pattern of byte-level BPE files that ask for it with ``use_regex``.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that every Unicode version classes alike; text with others is split by the library itself.
SETTLED = regex.compile(r"[\u0000-ԯ -⁯]*")


class PieceCoder:
    """Codes text as ``tokenizers`` does, one pre-token at a time, so that repeated ones are coded once.

    Takes the text of a tokenizer file with a byte-level BPE vocabulary whose
    ids follow its merges.  Begin and end tokens are never added; the strings
    of special tokens inside a text become those tokens, as is the library's
    default.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, splitter = parsed["model"], parsed.get("pre_tokenizer") or {}
        if (model["type"], splitter.get("type")) != ("BPE", "ByteLevel") or parsed.get("normalizer"):
            raise ValueError("expected a byte-level BPE tokenizer without a normalizer")
        if splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("expected the byte-level pattern and no added prefix space")
        self._library = Tokenizer.from_str(spec)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._find = regex.compile(PATTERN).findall
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        # The whole of what it gets is one pre-token.
        self._merge = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._plain = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._ranks = ranks

    def split(self, text: str) -> list[str]:
        """The pre-tokens of ``text``, special tokens among them."""
        if self._cut and any(s in text for s in self.special):
            parts = self._cut.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._split_plain(part))]
        return self._split_plain(text)

    def _split_plain(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return self._find(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def plain_ids(self, text: str) -> np.ndarray:
        """The ids of ``text``, in which the strings of special tokens are nothing special."""
        if SETTLED.fullmatch(text):
            return self._plain.encode_to_numpy(text)
        return np.array([i for piece in self._split_plain(text) for i in self._merge.encode_ordinary(piece)], np.uint32)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id; special tokens, which plain text never gives, have none."""
        found = [b""] * (max([*self._ranks.values(), *self.special.values()]) + 1)
        for token, i in self._ranks.items():
            found[i] = token
        return found

    def ids(self, piece: str) -> list[int]:
        """The ids of one pre-token."""
        if piece in self.special:
            return [self.special[piece]]
        return self._merge.encode_ordinary(piece)


def _byte_characters() -> list[str]:
    """The characters that stand for the bytes 0 to 255 in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + others.index(b)) for b in range(256)]


class SharedCoder:
    """A ``PieceCoder`` for tasks: the file is read once, where it is named, and sent to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._spec = spark.sparkContext.broadcast(file.read())

    def get(self) -> PieceCoder:
        return _coder(self._spec.value)


@lru_cache(maxsize=2)
def _coder(spec: str) -> PieceCoder:
    return PieceCoder(spec)
