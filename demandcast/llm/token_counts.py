"""Token counts of documents without coding them one by one."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.pieces import SharedCoder

#: A block of documents ends at so many documents or pre-tokens.
BLOCK_DOCS, BLOCK_PIECES = 4_096, 4_000_000
#: Pre-tokens in more documents of a block than this are coded with the block.
COMMON_DOCS = 64
#: The other pre-tokens meet in so many slices, each of which up to so many tasks share.
SLICES, SALTS = 1_024, 16
#: Distinct pre-tokens whose counts a task remembers.
REMEMBERED = 1 << 18

ROWS = "slice int, salt long, text string, lengths array<int>, spread array<int>, ids array<long>, times array<int>, sizes array<long>"


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens per document, as the tokenizer's library counts them.

    Documents are read in blocks.  A block lists its distinct pre-tokens with
    the documents they are in and how often.  These lists meet by pre-token,
    where each distinct one is coded once and joined to its frequencies; the
    products are added up per document.  Ids are never kept.  Pre-tokens that
    are common within a block, such as function words, are coded once with the
    block, so that no task gets a row for every document of the corpus.

    Returns the id, ``n_bytes`` (UTF-8) and ``n_tokens``.  A null text counts as
    empty, with 0 of both.  Rows that share an id are parts of one document:
    they are added up in one row, null ids included.  An empty table gives an
    empty result.
    """
    coder = SharedCoder(docs.sparkSession, tokenizer_file)

    def list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder.get()
        block = Block(code.split)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                block.add(doc_id.as_py(), text.as_py() or "")
                if block.full():
                    yield block.rows(code.ids)
                    block = Block(code.split)
        if block.ids:
            yield block.rows(code.ids)

    def code_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = lru_cache(REMEMBERED)(lambda piece, ids=coder.get().ids: len(ids(piece)))
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids, times, sizes = (batch.column(c)[i].values for c in ("ids", "times", "sizes"))
                products = times.to_numpy().astype(np.int64)
                if text is not None:
                    ends = np.cumsum(batch.column("lengths")[i].values.to_numpy()).tolist()
                    each = [tokens(text[a:b]) for a, b in zip([0, *ends], ends)]
                    products *= np.repeat(each, batch.column("spread")[i].values.to_numpy())
                    sizes = pa.array(np.zeros(len(products), np.int64))
                yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(products)], ["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(list_pieces, ROWS).repartition("slice", "salt")
            .mapInArrow(code_pieces, "id long, n_bytes long, n_tokens long")
            .groupBy(F.col("id").alias(id_col)).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")))


class Block:
    """Documents whose pre-tokens are counted together."""

    def __init__(self, split: Callable[[str], list[str]]):
        self.ids, self.sizes, self._split = [], [], split
        self._number: dict[str, int] = defaultdict(count().__next__)
        self._found: list[np.ndarray] = []
        self._pieces = 0

    def add(self, doc_id: int | None, text: str) -> None:
        pieces = self._split(text)
        self.ids.append(doc_id)
        self.sizes.append(len(text.encode()))
        self._found.append(np.fromiter(map(self._number.__getitem__, pieces), np.int64, len(pieces)))
        self._pieces += len(pieces)

    def full(self) -> bool:
        return len(self.ids) >= BLOCK_DOCS or self._pieces >= BLOCK_PIECES

    def rows(self, code: Callable[[str], list[int]]) -> pa.RecordBatch:
        """One row with the documents' sizes and common tokens, then one per slice of the other pre-tokens."""
        names = list(self._number)
        docs = np.repeat(np.arange(len(self.ids)), [len(f) for f in self._found])
        pairs, times = np.unique(np.concatenate(self._found) << 32 | docs, return_counts=True)
        piece, doc = pairs >> 32, pairs & 0xFFFFFFFF
        spread = np.bincount(piece, minlength=len(names))
        common = np.flatnonzero(spread > COMMON_DOCS)
        tokens = np.zeros(len(names), np.int64)
        tokens[common] = [len(code(names[i])) for i in common]
        at_once = np.bincount(doc, tokens[piece] * times, len(self.ids)).astype(np.int64)

        hashes = np.fromiter((xxhash.xxh32_intdigest(n) for n in names), np.int64, len(names)) % SLICES
        rare = np.flatnonzero(spread <= COMMON_DOCS)
        rare = rare[np.argsort(hashes[rare], kind="stable")]
        starts = np.cumsum(spread) - spread
        picks = np.repeat(starts[rare] - (np.cumsum(spread[rare]) - spread[rare]), spread[rare]) + np.arange(spread[rare].sum())
        slices, first = np.unique(hashes[rare], return_index=True)
        cuts = [*first.tolist(), len(rare)]
        ends = np.concatenate([[0], np.cumsum(spread[rare])])
        ids = pa.array(self.ids, pa.int64())
        salt = xxhash.xxh64_intdigest(repr(self.ids[:8])) >> 1
        rows = [{"slice": -1, "salt": salt, "ids": ids, "times": at_once, "sizes": self.sizes}]
        for s, a, b in zip(slices.tolist(), cuts, cuts[1:]):
            own = [names[i] for i in rare[a:b]]
            pick = picks[ends[a]:ends[b]]
            rows.append({"slice": s, "salt": salt % SALTS, "text": "".join(own), "lengths": [len(n) for n in own],
                         "spread": spread[rare[a:b]], "ids": ids.take(pa.array(doc[pick])), "times": times[pick]})
        return _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    def lists(name: str, kind: pa.DataType) -> pa.Array:
        parts = [r.get(name) for r in rows]
        values = [pa.array([] if p is None else p, kind) if not isinstance(p, np.ndarray) else pa.array(p).cast(kind) for p in parts]
        offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(values))

    return pa.RecordBatch.from_arrays(
        [pa.array([r["slice"] for r in rows], pa.int32()), pa.array([r["salt"] for r in rows], pa.int64()),
         pa.array([r.get("text") for r in rows], pa.string()), lists("lengths", pa.int32()), lists("spread", pa.int32()),
         lists("ids", pa.int64()), lists("times", pa.int32()), lists("sizes", pa.int64())],
        ["slice", "salt", "text", "lengths", "spread", "ids", "times", "sizes"])
