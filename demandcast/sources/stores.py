"""Stored tables that many runs share: rows per anchor, and sums that arrive in batches.

Nothing that is stored is changed afterwards.  Every write goes to a folder of
its own, which counts once Spark has marked it as complete.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.tables import hadoop_path


def fresh_name() -> str:
    return uuid.uuid4().hex[:12]


def _names(spark: SparkSession, folder: str) -> list[str]:
    system, place = hadoop_path(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(place)) if system.exists(place) else []


def _complete(spark: SparkSession, folder: str) -> bool:
    system, place = hadoop_path(spark, os.path.join(folder, "_SUCCESS"))
    return system.exists(place)


def write_per_anchor(rows: DataFrame, folder: str, anchors: int, keys: tuple[str, ...] = ("anchor",), mode: str = "error") -> None:
    """Write ``rows`` to a subfolder per anchor, of which there are ``anchors``.

    A task keeps a file open for each, so that its rows need not be sorted by anchor first;
    there are far too many of them for its memory.  Spark starts to sort once the last file that it may open is open.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    conf = rows.sparkSession.conf
    before = conf.get(name)
    conf.set(name, anchors + 1)
    try:
        rows.write.mode(mode).partitionBy(*keys).parquet(folder, compression="zstd")
    finally:
        conf.set(name, before)


class AnchorStore:
    """Rows per anchor, kept under the state of the inputs that they were built from.

    A state is a short text that changes with the inputs of its anchor.  So new
    data leaves the anchors alone that it does not concern, and a rerun builds
    only what is missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _stored(self) -> dict[tuple[str, str], str]:
        found = {}
        for run in _names(self._spark, self._folder):
            path = os.path.join(self._folder, run)
            if _complete(self._spark, path):
                for state in filter(re.compile("state=").match, _names(self._spark, path)):
                    for anchor in _names(self._spark, os.path.join(path, state)):
                        found[state[6:], anchor[7:]] = os.path.join(path, state, anchor)
        return found

    def read(self, states: dict[dt.date, str], build: Callable[[list[dt.date]], DataFrame]) -> DataFrame:
        """The rows of the anchors in ``states``; ``build`` makes those of the missing ones in one job."""
        stored = self._stored()
        missing = sorted(a for a, s in states.items() if (s, str(a)) not in stored)
        if missing:
            state = F.create_map(*[F.lit(x) for a in missing for x in (a, states[a])])[F.col("anchor")]
            built = build(missing)
            write_per_anchor(built.withColumn("state", state), os.path.join(self._folder, f"run={fresh_name()}"),
                             len(missing), ("state", "anchor"))
            stored = self._stored()
        paths = [stored[s, str(a)] for a, s in states.items() if (s, str(a)) in stored]
        if not paths:
            return build(sorted(states)).limit(0)
        rows = self._spark.read.option("basePath", self._folder).parquet(*paths)
        return rows.withColumn("anchor", F.col("anchor").cast("date")).drop("run", "state")


class BatchSums:
    """Sums per key that arrive in numbered batches.

    Every batch adds a part of its own; ``fold`` neighbouring parts are folded
    into one, so many of those again, and so on.  Totals are therefore read
    from a few parts, however many batches there were, and each batch is
    rewritten only as often as the parts have levels.  A batch that is replayed after
    a failure has the same rows as before, and one of its parts is read.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], sums: list[str], fold: int = 16):
        self._spark, self._folder, self._keys, self._sums, self._fold = spark, folder, keys, sums, fold

    def parts(self, first: int = 0, last: int | None = None, below: int | None = None) -> list[str]:
        """The fewest complete parts that hold the batches ``first`` to ``last``, each once."""
        reach: dict[int, tuple[int, str]] = {}
        for name in _names(self._spark, self._folder):
            if match := re.fullmatch(r"batches-(\d+)-(\d+)-\w+", name):
                a, b = map(int, match.groups())
                fits = a >= first and (last is None or b <= last) and (below is None or b - a + 1 < below)
                if fits and b > reach.get(a, (-1, ""))[0] and _complete(self._spark, os.path.join(self._folder, name)):
                    reach[a] = b, name
        found, at = [], first
        for a in sorted(reach):
            if a >= at:
                at = reach[a][0] + 1
                found.append(os.path.join(self._folder, reach[a][1]))
        return found

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.write.parquet(os.path.join(self._folder, f"batches-{first:012d}-{last:012d}-{fresh_name()}"))

    def add(self, sums: DataFrame, batch_id: int) -> None:
        """Store the sums of one batch, and fold the parts that are due."""
        self._write(sums, batch_id, batch_id)
        width = self._fold
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            self._write(self._total(self.parts(first, batch_id, width)), first, batch_id)
            width *= self._fold

    def _total(self, parts: list[str]) -> DataFrame:
        return self._spark.read.parquet(*parts).groupBy(*self._keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in self._sums])

    def totals(self) -> DataFrame:
        return self._total(self.parts())
