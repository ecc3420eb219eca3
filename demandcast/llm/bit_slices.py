"""Exact search for the largest inner products, on bitmaps."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.quantized import quantized
from demandcast.llm.storage import stored

#: Rows in a block of the index, and components in it at most.
BLOCK_ROWS, BLOCK_SIZE = 1 << 16, 1 << 22
#: Queries that a task answers from a block.
QUERIES = 128


def signed_digits(number: int) -> list[tuple[int, bool]]:
    """``number`` as few powers of two, added or taken away: each one's exponent and whether it is taken away."""
    digits, shift = [], 0
    while number:
        if number & 1:
            digit = 2 - (number & 3)
            digits.append((shift, digit < 0))
            number -= digit
        number, shift = number >> 1, shift + 1
    return digits


class BitSlices:
    """Rows of whole numbers, stored by bit: for each attribute a bitmap over the rows per bit.

    ``low`` has each attribute's smallest value, the bits are those of what exceeds it.
    """

    def __init__(self, count: int, low: np.ndarray, widths: np.ndarray, bits: np.ndarray):
        self.count, self.low, self.widths = count, low, widths
        self.bits = bits.reshape(int(widths.sum()), -(-count // 64))
        self._flipped = ~self.bits
        self._first = np.cumsum(widths) - widths

    @classmethod
    def of(cls, rows: np.ndarray) -> BitSlices:
        low = rows.min(axis=0)
        above = rows - low
        widths = np.array([int(top).bit_length() for top in above.max(axis=0)])
        words = -(-len(rows) // 64)
        bits = np.zeros((int(widths.sum()), words * 8), np.uint8)
        for at, (attribute, bit) in enumerate((j, b) for j, width in enumerate(widths) for b in range(width)):
            packed = np.packbits((above[:, attribute] >> bit & 1).astype(np.uint8), bitorder="little")
            bits[at, :len(packed)] = packed
        return cls(len(rows), low, widths, bits.view(np.uint64))

    def products(self, weights: list[int]) -> tuple[list[np.ndarray], int]:
        """Every row's inner product with ``weights``, again by bit, above a common base.

        Attributes are multiplied by adding shifted slices, and what is taken away is added with
        its bits flipped.  Slices of equal value are added three at a time: a full adder
        leaves one of them and one of twice the value.
        """
        columns: dict[int, list[np.ndarray]] = defaultdict(list)
        base = 0
        for weight, low, width, first in zip(weights, self.low.tolist(), self.widths.tolist(), self._first.tolist()):
            base += weight * low
            for shift, negative in signed_digits(weight):
                slices = self._flipped if negative else self.bits
                base -= (1 << width) - 1 << shift if negative else 0
                for bit in range(width):
                    columns[shift + bit].append(slices[first + bit])
        out, value = [], 0
        while columns:
            column, carried = columns.pop(value, []), []
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                either = a ^ b
                column.append(either ^ c)
                either &= c
                a = a & b
                a |= either
                carried.append(a)
            if len(column) == 2:
                carried.append(column[0] & column[1])
                column = [column[0] ^ column[1]]
            out.append(column[0] if column else np.zeros(self.bits.shape[1], np.uint64))
            value += 1
            if carried:
                columns[value].extend(carried)
        return out, base

    def top(self, weights: list[int], k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The rows with the ``k`` largest products, and these; of equal ones the first rows.  ``without`` is a row to pass over.

        From the most significant slice down, rows with the bit come in if they are not too many, or else
        push out those without it.  Rows that are left at the end are equal.
        """
        slices, base = self.products(weights)
        open_ = np.full(self.bits.shape[1] * 8, 255, np.uint8)
        open_[-(-self.count // 8):] = 0
        if self.count % 8:
            open_[self.count // 8] = (1 << self.count % 8) - 1
        if without is not None:
            open_[without >> 3] &= 255 ^ (1 << (without & 7))
        open_, sure, taken = open_.view(np.uint64), np.zeros(self.bits.shape[1], np.uint64), 0
        for bits in reversed(slices):
            having = open_ & bits
            count = int(np.bitwise_count(having).sum())
            if taken + count > k:
                open_ = having
            elif count:
                sure, taken, open_ = sure | having, taken + count, open_ ^ having
            if taken == k:
                break
        rows = np.concatenate([_places(sure), _places(open_)[:k - taken]])
        scores = np.full(len(rows), base)
        for value, bits in enumerate(slices):
            scores += (bits.view(np.uint8)[rows >> 3] >> (rows & 7) & 1).astype(np.int64) << value
        return rows, scores


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _index(block: pa.Table) -> pa.Table:
    block = block.sort_by("id")
    rows = BitSlices.of(block.column("x").combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1))
    return pa.table({"block": block.column("block")[:1], "ids": pa.array([block.column("id").to_pylist()], pa.list_(pa.int64())),
                     "low": pa.array([rows.low.tolist()], pa.list_(pa.int64())), "widths": pa.array([rows.widths.tolist()], pa.list_(pa.int64())),
                     "bits": pa.array([rows.bits.tobytes()], pa.binary())})


def find_top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, exactly.

    Components count as whole numbers (:func:`demandcast.llm.quantized.quantized`, which also tells what
    vectors are left out).  ``queries`` have the columns of ``vectors``; a vector with a query's own id is no match
    for it.  The vectors are indexed by bit in blocks of bounded size, which are stored; each
    block gives its best matches of every query, and the best of those stay.

    Returns ``query_id``, ``rank`` (from 1), the match's id and ``score``; of equal scores the smaller
    id comes first.  With fewer than ``k`` others a query has all of them.  Ids are whole
    numbers.  Rows that share an id count as one, with the smallest of their vectors; rows without id and an
    empty table give nothing.
    """
    def once(rows: DataFrame) -> DataFrame:
        whole = quantized(rows, scale, id_col, vector_col).where("id is not null")
        return whole.groupBy(F.col("id").cast("long").alias("id")).agg(F.min("x").alias("x"))

    spark = vectors.sparkSession
    rows, asked = stored(once(vectors), "whole-vectors"), stored(once(queries), "queries")
    count, size = rows.agg(F.count(F.lit(1)), F.first(F.size("x"))).first()
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    if not count:
        return empty
    asked = asked.where(F.size("x") == size)
    blocks = -(-count // min(BLOCK_ROWS, max(BLOCK_SIZE // size, 1)))
    parts = -(-asked.count() // QUERIES)
    if not parts:
        return empty

    def deal(number: int):
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    index = stored(rows.withColumn("block", deal(blocks)).groupBy("block").applyInArrow(
        _index, "block int, ids array<long>, low array<long>, widths array<long>, bits binary"), "bit-slices")

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and part.num_rows:
            ids, low, widths = (block.column(c)[0].values.to_numpy() for c in ("ids", "low", "widths"))
            slices = BitSlices(len(ids), low, widths, np.frombuffer(block.column("bits")[0].as_py(), np.uint64))
            for query, x in zip(part.column("id").to_pylist(), part.column("x").to_pylist()):
                own = int(np.searchsorted(ids, query))
                matches, scores = slices.top(x, k, own if own < len(ids) and ids[own] == query else None)
                found.append((np.full(len(matches), query), ids[matches], scores))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    # A stated set of queries meets every block once.
    to_blocks = asked.select("id", "x", deal(parts).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    to_parts = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = (to_parts.groupBy("block", "part").cogroup(to_blocks.groupBy("block", "part"))
             .applyInArrow(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
