"""Assigning dated rows to a fixed set of day windows with an equi-join.

Every window the forecast uses (feature windows of 5 to 8 weeks, label weeks,
statistics buckets) is a whole number of ``B``-day blocks, ``B`` being the
greatest common divisor of the window lengths.  Windows whose starts agree
modulo ``B`` share one *phase* and one block grid.  A dated row falls in
exactly one block per phase, so assigning rows to all windows becomes:

1. tag each row with its block in each phase (a handful of phases),
2. pre-aggregate per key and block, which collapses repeated and hot keys,
3. equi-join the small block table ``(phase, block) -> window`` (broadcast),
4. aggregate per key and window.

No range join, no cross join, and the expansion happens on pre-aggregated
rows.  The block table's size depends only on the calendar, never on the data.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from demandcast.functions import day_key_literal

EPOCH = dt.date(1970, 1, 1)

PHASE = "_phase"
BLOCK = "_block"


def _epoch(day: dt.date) -> int:
    return (day - EPOCH).days


@dataclass(frozen=True)
class DayWindows:
    """Half-open day windows ``[start, end)``, each labelled by the values of ``key_fields``."""

    key_fields: tuple[StructField, ...]
    windows: tuple[tuple[tuple, dt.date, dt.date], ...]

    def __post_init__(self):
        if not self.windows:
            raise ValueError("no windows")
        for _, start, end in self.windows:
            if end <= start:
                raise ValueError(f"empty window [{start}, {end})")

    @property
    def key_names(self) -> list[str]:
        return [f.name for f in self.key_fields]

    @property
    def block_days(self) -> int:
        return math.gcd(*[(end - start).days for _, start, end in self.windows])

    @property
    def span(self) -> tuple[dt.date, dt.date]:
        return min(s for _, s, _ in self.windows), max(e for _, _, e in self.windows)

    @property
    def phases(self) -> list[int]:
        b = self.block_days
        return sorted({_epoch(start) % b for _, start, _ in self.windows})

    def block_rows(self) -> list[tuple]:
        b = self.block_days
        rows = []
        for key, start, end in self.windows:
            phase = _epoch(start) % b
            first = (_epoch(start) - phase) // b
            last = (_epoch(end) - phase) // b
            rows.extend((phase, blk, *key) for blk in range(first, last))
        return rows

    def block_table(self, spark: SparkSession) -> DataFrame:
        schema = StructType([StructField(PHASE, IntegerType(), False),
                             StructField(BLOCK, IntegerType(), False), *self.key_fields])
        return spark.createDataFrame(self.block_rows(), schema)

    def literal_windows(self):
        """The windows as a literal array of structs (key columns, ``_start``, ``_end``)."""
        return F.array(*[
            F.struct(*[F.lit(v).alias(f.name) for v, f in zip(key, self.key_fields)],
                     F.lit(start).alias("_start"), F.lit(end).alias("_end"))
            for key, start, end in self.windows])

    def literal_blocks(self, wanted: Callable[[tuple], bool] = lambda key: True):
        """The windows with a ``wanted`` key like :meth:`literal_windows`, with their blocks from ``_first`` to before ``_last``."""
        b = self.block_days

        def block(start: dt.date, day: dt.date) -> int:
            return (_epoch(day) - _epoch(start) % b) // b

        return F.array(*[
            F.struct(*[F.lit(v).alias(f.name) for v, f in zip(key, self.key_fields)],
                     F.lit(start).alias("_start"), F.lit(end).alias("_end"), F.lit(_epoch(start) % b).alias(PHASE),
                     F.lit(block(start, start)).alias("_first"), F.lit(block(start, end)).alias("_last"))
            for key, start, end in self.windows if wanted(key)])

    def key_literals(self):
        """The distinct window keys as a literal array of structs."""
        seen = []
        for key, _, _ in self.windows:
            if key not in seen:
                seen.append(key)
        return F.array(*[F.struct(*[F.lit(v).alias(f.name) for v, f in zip(key, self.key_fields)])
                         for key in seen])


def on_days(rows: DataFrame, start: dt.date, end: dt.date, day_col: str = "data_date") -> DataFrame:
    """Keep rows with ``start <= day < end``; the day is an integer ``yyyyMMdd`` key or a date.

    The literal bounds reach the Parquet scan as pushed filters.
    """
    dated = isinstance(rows.schema[day_col].dataType, DateType)
    low, high = (F.lit(d if dated else day_key_literal(d)) for d in (start, end))
    return rows.where((F.col(day_col) >= low) & (F.col(day_col) < high))


def within_span(rows: DataFrame, day_col: str, windows: DayWindows) -> DataFrame:
    """Keep rows whose day lies in the windows' overall span."""
    return on_days(rows, *windows.span, day_col)


def tag_blocks(df: DataFrame, date_col: str, windows: DayWindows) -> DataFrame:
    """Add ``_phase`` and ``_block``: one row per phase, holding the row's block in it."""
    b = windows.block_days
    phases = windows.phases
    if len(phases) == 1:
        tagged = df.withColumn(PHASE, F.lit(phases[0]).cast("int"))
    else:
        tagged = df.withColumn(PHASE, F.explode(F.array(*[F.lit(p).cast("int") for p in phases])))
    day = F.unix_date(F.col(date_col))
    return tagged.withColumn(BLOCK, F.floor((day - F.col(PHASE)) / b).cast("int"))


def fold_day(date_col: str, windows: DayWindows) -> Column:
    """The first of the neighbouring days that lie in the same blocks as ``date_col``, whatever the phase.

    Rows folded to these days give the same sums for every block, in fewer rows.
    """
    b, day = windows.block_days, F.unix_date(F.col(date_col))
    starts = [day - F.pmod(day - F.lit(p), F.lit(b)) for p in windows.phases]
    return F.date_from_unix_date(F.greatest(*starts) if len(starts) > 1 else starts[0])


def expand_blocks(partials: DataFrame, windows: DayWindows) -> DataFrame:
    """Join block-tagged partial aggregates to the windows that contain their block.

    The block table is broadcast: its rows come from the calendar alone, so it
    stays small however many sales there are.  Partials in no window drop out
    (inner join).
    """
    table = F.broadcast(windows.block_table(partials.sparkSession))
    return partials.join(table, [PHASE, BLOCK], "inner").drop(PHASE, BLOCK)
