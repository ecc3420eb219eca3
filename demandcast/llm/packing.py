"""Packing tokenised documents into sequences by a cutting-stock plan."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.pieces import SharedCoder
from demandcast.llm.ranking import rank_in_groups
from demandcast.llm.storage import stored

#: The id after each document.
END = 0
#: Pre-tokens whose ids a task remembers.
REMEMBERED = 1 << 18
#: Lengths are planned in steps of so many tokens, rounded up.
STEP = 4
#: The plan is good enough once no pattern could save more than this share of a sequence.
GAP = 0.001
#: Exchanges of patterns without progress after which the plan is taken as it is.
PATIENCE = 200
#: Weight of the fair prices in the search for patterns.
SMOOTH = 0.8


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Tokenise documents and cut them into pieces of ``length`` tokens and a rest.

    Returns the id, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and ``doc_tokens`` per piece; an
    end token closes each document.
    """
    coder = SharedCoder(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder.get()
        known = lru_cache(REMEMBERED)(lambda piece: np.array(code.ids(piece), "<u4").tobytes())
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(b"".join(map(known, code.split(text.as_py() or ""))) + end)
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start:4 * (start + length)]
                    out.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field(0).type)]
                                             + [pa.array(c, pa.int64()) for c in columns[1:]],
                                             ["id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def plan_patterns(demand: np.ndarray, capacity: int, gap: float = GAP) -> list[tuple[np.ndarray, int]]:
    """Patterns of piece widths and how often to use each, for few sequences.

    ``demand[w]`` pieces have width w (0 to ``capacity``).  Column generation
    solves the linear program that covers the demand with fewest sequences: a
    knapsack over widths, priced by the program's duals, gives the pattern that
    helps most, until none saves more than ``gap``, the padding is below it, or progress ends.  The whole parts of the
    solution are used as they are; the few pieces left over, at most one
    pattern's worth for each width, are packed longest first.

    Returns (widths, times) pairs; a pattern lists a width once per piece.
    """
    widths = np.flatnonzero(demand)
    widths = widths[widths > 0]
    left, plan = demand[widths], []
    if not len(widths):
        return []
    # Each greedy pattern uses up at least one width, so with single-width columns for others used up
    # at the same time these patterns are a basis.
    columns, used = np.diag(capacity // widths).astype(float), np.zeros(len(widths))
    inverse, fair = np.diag(1 / np.diag(columns)), widths / capacity
    for counts, times, spent in _longest_first(widths, left, capacity, whole=False):
        columns[:, spent], used[spent] = counts, times
        _exchange(inverse, inverse @ counts, spent)
    least, idle = used.sum(), 0
    while used.sum() > (1 + gap) * (left @ fair) and idle < PATIENCE:
        prices = inverse.sum(axis=0)
        # Early duals swing widely; prices drawn towards a width's fair share find patterns that last.
        pattern = _best_pattern(widths, SMOOTH * fair + (1 - SMOOTH) * prices, capacity)
        if pattern @ prices <= 1 + gap:
            pattern = _best_pattern(widths, prices, capacity)
            if pattern @ prices <= 1 + gap:
                break
        entering = inverse @ pattern
        ratios = np.where(entering > 1e-9, used / np.where(entering > 1e-9, entering, 1), np.inf)
        out = int(np.argmin(ratios))
        columns[:, out] = pattern
        _exchange(inverse, entering, out)
        step = ratios[out]
        used = np.maximum(used - step * entering, 0)
        used[out] = step
        idle += 1
        if used.sum() < (1 - gap / 10) * least:
            least, idle = used.sum(), 0
    for counts, times in zip(columns.T.astype(int), np.floor(used + 1e-6).astype(int)):
        times = min(int(times), int((left[counts > 0] // counts[counts > 0]).min()))
        if times > 0:
            left = left - times * counts
            plan.append((np.repeat(widths, counts), times))
    return plan + [(np.repeat(widths, counts), times) for counts, times, _ in _longest_first(widths, left, capacity)]


def _exchange(inverse: np.ndarray, entering: np.ndarray, out: int) -> None:
    """Update a basis' inverse for a new column, given in terms of the old basis, in place of column ``out``."""
    row = inverse[out] / entering[out]
    inverse -= np.outer(entering, row)
    inverse[out] = row


def _longest_first(widths: np.ndarray, demand: np.ndarray, capacity: int,
                   whole: bool = True) -> Iterator[tuple[np.ndarray, float, int]]:
    """Cover ``demand`` with patterns that take the longest pieces that fit.

    Yields a pattern's counts, how often to use it and the width that ends its
    use.  Unless ``whole``, patterns are used to the fraction that leaves
    nothing of that width.
    """
    left = demand.copy() if whole else demand.astype(float)
    while left.any():
        room, counts = capacity, np.zeros(len(widths), dtype=np.int64)
        for i in np.flatnonzero(left)[::-1]:
            counts[i] = min(int(np.ceil(left[i])), room // int(widths[i]))
            room -= int(counts[i] * widths[i])
        held = np.flatnonzero(counts)
        times = left[held] // counts[held] if whole else left[held] / counts[held]
        last = held[np.argmin(times)]
        left = left - times.min() * counts
        if not whole:
            left[last] = 0
            left[left < 1e-9] = 0
        yield counts, times.min(), int(last)


def _best_pattern(widths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern with the highest sum of prices that fits ``capacity``."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(widths[0]), capacity + 1):
        n = int(np.searchsorted(widths, room, "right"))
        values = best[room - widths[:n]] + prices[:n]
        i = int(np.argmax(values))
        best[room], choice[room] = (values[i], i) if values[i] > best[room - 1] else (best[room - 1], -1)
    pattern, room = np.zeros(len(widths)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(widths[choice[room]])
    return pattern


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text", seed: int = 0) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens with little padding.

    Documents are cut into full sequences and a rest.  The histogram of piece
    lengths, which has at most ``length`` rows for any corpus, gives the
    cutting-stock plan.  Pieces are ranked within their length, and the plan
    says which ranks go to which sequences.

    Returns the columns of ``cut_documents`` with ``sequence_id`` and ``offset``
    (the piece's place in its sequence, without gaps from 0).  Null texts count
    as empty: just the end token.  Rows that repeat an id are packed each on
    their own; an empty table gives an empty result.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, length, id_col, text_col)
                    .withColumn("width", F.ceil(F.col("length") / STEP).cast("int")), "pieces")
    histogram = pieces.groupBy("width").agg(F.count(F.lit(1)).alias("pieces")).collect()
    capacity = length // STEP
    demand = np.zeros(capacity + 1, dtype=np.int64)
    for row in histogram:
        demand[row["width"]] = row["pieces"]
    # For each width: the ranks from which a pattern takes it, its pieces per sequence and the first sequence.
    uses: dict[int, list[tuple[int, int, int]]] = {}
    ranks, sequences = np.zeros(capacity + 1, dtype=np.int64), 0
    for pattern, times in plan_patterns(demand, capacity):
        for w, each in zip(*np.unique(pattern, return_counts=True)):
            uses.setdefault(int(w), []).append((int(ranks[w]), int(each), sequences))
            ranks[w] += times * each
        sequences += times
    steps = {w: np.array(u).T for w, u in uses.items()}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence = np.zeros(len(frame), dtype=np.int64)
            rank, width = frame["rank"].to_numpy(), frame["width"].to_numpy()
            for w in np.unique(width):
                mine, (first, each, base) = width == w, steps[int(w)]
                at = np.searchsorted(first, rank[mine], "right") - 1
                sequence[mine] = base[at] + (rank[mine] - first[at]) // each[at]
            yield frame.drop(columns=["rank", "width"]).assign(sequence_id=sequence)

    ranked = rank_in_groups(pieces, ["width"], ["id", "start"], seed)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.drop("rank", "width").schema)
    placed = ranked.mapInPandas(place, columns + ", sequence_id long")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .withColumnRenamed("id", id_col))
