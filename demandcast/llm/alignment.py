"""Which tokens of two vocabularies stand for the same text, and how often they do so in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from demandcast.llm.perfect_hash import PerfectHash
from demandcast.llm.pieces import PieceCoder
from demandcast.llm.storage import stored
from demandcast.llm.tree_sums import tree_sum

#: Tokens whose pairs are looked up at once.
BLOCK = 200_000
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligner:
    """Codes text with a byte-level BPE (A) and a piece vocabulary (B) and finds where tokens of both end.

    ``pairs`` numbers every pair of ids that can end together.  One of the two tokens is
    then a suffix of the other, so there are fewer such pairs than bytes in both
    vocabularies, however large the corpus.
    """

    def __init__(self, spec: str, model: bytes):
        self._coder = PieceCoder(spec)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        b = [self._piece_bytes(i) for i in range(self._pieces.vocab_size())]
        a = self._coder.token_bytes()
        self._bytes = b
        #: How ids are stored.
        self.kind = np.dtype("<u2" if max(len(a), len(b)) <= 1 << 16 else "<u4")
        self.a_size, self.b_size = (np.array([len(t) for t in tokens]) for tokens in (a, b))
        self.pairs = PerfectHash(np.array([i << 32 | j for i, j in _suffixes(a, b)] + [j << 32 | i for i, j in _suffixes(b, a)]))
        # Every id as text, with what may follow it.
        self._text = [f"{i}{mark}" for size, marks in ((len(a), ",|"), (len(b), ",;")) for mark in marks for i in range(size)]

    def _piece_bytes(self, i: int) -> bytes:
        if self._pieces.is_control(i):
            return b""
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def ids(self, text: str | None) -> tuple[bytes, bytes]:
        """The text's ids in both vocabularies; none where there is no text, or where they do not spell it."""
        if not text:
            return b"", b""
        b, whole = self._pieces.encode(text), f" {text}".encode()
        if b"".join(map(self._bytes.__getitem__, b)) != whole:
            return b"", b""
        a = self._coder.plain_ids(f" {text}")
        return (a.astype(self.kind).tobytes(), np.array(b, self.kind).tobytes()) if self.a_size[a].sum() == len(whole) else (b"", b"")

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...] | None:
        """The ids, and for each common end the indexes of the tokens that end there."""
        if not len(a):
            return None
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.zeros(a_end[-1] + 1, bool)
        ends[b_end] = True
        both = ends[a_end]
        ends[:] = False
        ends[a_end] = True
        return a, b, np.flatnonzero(both), np.flatnonzero(ends[b_end])

    def blocks(self, batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple[np.ndarray, ...] | None]]]:
        """The aligned texts of a batch of ids, in blocks of some tokens, each with the place of its first text."""
        start, block, size = 0, [], 0
        for i, (a, b) in enumerate(zip(batch.column("a"), batch.column("b"))):
            block.append(self.align(np.frombuffer(a.as_buffer(), self.kind), np.frombuffer(b.as_buffer(), self.kind)))
            size += len(block[-1][0]) if block[-1] else 1
            if size >= BLOCK or i + 1 == batch.num_rows:
                yield start, block
                start, block, size = i + 1, [], 0

    def links(self, aligned: list[tuple[np.ndarray, ...]]) -> np.ndarray:
        """The numbers of the linked pairs of all these texts, in order."""
        number = self.pairs(np.concatenate([a[a_last].astype(np.int64) << 32 | b[b_last].astype(np.int64) for a, b, a_last, b_last in aligned]))
        if (number < 0).any():
            raise ValueError("tokens end together that share no suffix")
        return number

    def groups(self, aligned: tuple[np.ndarray, ...]) -> str:
        """The groups between common ends, as ``a1,a2|b1;a3|b2,b3``."""
        a, b, a_last, b_last = aligned
        # Where each token goes: behind its own kind, and the other kind's tokens of the groups before (B: and of its own).
        a_group, b_group = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_group[a_last[:-1] + 1], b_group[b_last[:-1] + 1] = 1, 1
        a_group, b_group = np.cumsum(a_group), np.cumsum(b_group)
        texts = np.zeros(len(a) + len(b), np.int64)
        sizes = len(self.a_size), len(self.b_size)
        closing_a, closing_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closing_a[a_last], closing_b[b_last] = 1, 1
        texts[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a + closing_a * sizes[0]
        texts[np.arange(len(b)) + a_last[b_group] + 1] = b + closing_b * sizes[1] + 2 * sizes[0]
        return "".join(map(self._text.__getitem__, texts.tolist()))[:-1]


def _suffixes(tokens: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
    """Each token's id with those of the others that it ends with."""
    ids: dict[bytes, list[int]] = {}
    for i, token in enumerate(others):
        ids.setdefault(token, []).append(i)
    return ((i, j) for i, token in enumerate(tokens) for start in range(len(token)) for j in ids.get(token[start:], ()))


@lru_cache(maxsize=2)
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(spec, model)


def align_tokenizers(docs: DataFrame, bpe_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two vocabularies in every text, and weigh each link by its count in the corpus.

    ``bpe_file`` is a byte-level BPE for ``tokenizers`` (A), which codes a space and the text,
    ``piece_file`` a model for ``sentencepiece`` (B), which adds that space itself.  The strings of
    special tokens are plain text.  Where tokens of both end at the same byte, a group ends and
    the two tokens are linked.

    Texts are coded once and their ids stored.  The first pass over these adds up how often each pair
    of ids is linked: a task counts in a dense vector indexed by the pairs' perfect hash, and the
    vectors are summed in a tree.  The second pass aligns the ids again and looks the links up.

    Returns the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair is the B token's most frequent one, ties included), ``count_sum`` (over links) and
    ``groups`` (``a1,a2|b1;a3|b2,b3``) with ``groups_sha256``.  Null and empty texts, and those that a
    vocabulary does not spell exactly, have zeros and empty strings.  Rows are
    kept one by one, whatever ids they share or lack.  An empty table gives an empty result; other
    columns are not read.
    """
    context = docs.sparkSession.sparkContext
    with open(bpe_file, encoding="utf-8") as spec, open(piece_file, "rb") as model:
        files = context.broadcast((spec.read(), model.read()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aligner = _aligner(*files.value)
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [aligner.ids(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(c, pa.binary()) for c in zip(*ids))], ["id", "a", "b"])

    kind = texts.select("id").schema
    coded = stored(texts.mapInArrow(code, StructType([*kind.fields]).add("a", "binary").add("b", "binary")), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        aligner, total = None, None
        for batch in batches:
            aligner = aligner or _aligner(*files.value)
            total = np.zeros(len(aligner.pairs.keys), np.int64) if total is None else total
            for _, aligned in aligner.blocks(batch):
                if found := [a for a in aligned if a]:
                    total += np.bincount(aligner.links(found), minlength=len(total))
        return total

    counts = tree_sum(coded.select("a", "b"), count)
    shared = context.broadcast(counts)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, best = None, None
        for batch in batches:
            if best is None:
                aligner = _aligner(*files.value)
                best = np.zeros(len(aligner.b_size), np.int64)
                np.maximum.at(best, aligner.pairs.keys & 0xFFFFFFFF, shared.value)
            for start, aligned in aligner.blocks(batch):
                rows, groups = np.zeros((len(aligned), len(COLUMNS)), np.int64), [aligner.groups(a) if a else "" for a in aligned]
                if found := [i for i, a in enumerate(aligned) if a]:
                    links = aligner.links([aligned[i] for i in found])
                    each, sizes = shared.value[links], np.array([len(aligned[i][2]) for i in found])
                    firsts = np.cumsum(sizes) - sizes
                    tops = (each == best[aligner.pairs.keys[links] & 0xFFFFFFFF]).astype(np.int64)
                    rows[found] = np.column_stack([[len(aligned[i][0]) for i in found], [len(aligned[i][1]) for i in found], sizes, sizes,
                                                   np.add.reduceat(tops, firsts), np.add.reduceat(each, firsts)])
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(start, len(aligned)), *map(pa.array, rows.T),
                                                  pa.array(groups, pa.string()), pa.array(digests, pa.string())],
                                                 ["id", *COLUMNS, "groups", "groups_sha256"])

    schema = StructType([*kind.fields])
    for name in COLUMNS:
        schema = schema.add(name, LongType())
    schema = schema.add("groups", "string").add("groups_sha256", "string")
    return coded.mapInArrow(look_up, schema).withColumnRenamed("id", id_col)
