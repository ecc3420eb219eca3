"""Adding up one array of fixed size per task, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.storage import stored

#: Arrays that are added up at a time.
FAN = 32
PART = "part long, total binary"


def tree_sum(df: DataFrame, add: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """The sum of what ``add`` makes of the batches of each task of ``df``; None if no task gives anything.

    All arrays have one type and shape, which must not grow with the data.  They are
    added in the order of the tasks, ``FAN`` at a time; the driver gets the last sum only.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = add(batches)
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()]), pa.array([total.tobytes()], pa.binary()),
                 pa.array([f"{total.dtype.str} {' '.join(map(str, total.shape))}"])], ["part", "total", "kind"])

    def merge(parts: pa.Table) -> pa.Table:
        return pa.table({"part": parts.column("part")[:1], "kind": parts.column("kind")[:1],
                         "total": pa.array([_sum(parts).tobytes()], pa.binary())}).select(["part", "total", "kind"])

    parts = stored(df.mapInArrow(first, f"{PART}, kind string"), "sums")
    while parts.count() > 1:
        groups = parts.withColumn("at", F.col("part")).withColumn("part", F.floor(F.col("part") / FAN))
        parts = stored(groups.groupBy("part").applyInArrow(merge, f"{PART}, kind string"), "sums")
    rows = parts.withColumn("at", F.col("part")).toArrow()
    return _sum(rows) if rows.num_rows else None


def _sum(parts: pa.Table) -> np.ndarray:
    kind, *shape = parts.column("kind")[0].as_py().split()
    total = np.zeros(tuple(map(int, shape)), kind)
    for i in np.argsort(parts.column("at").to_numpy(), kind="stable").tolist():
        total += np.frombuffer(parts.column("total")[i].as_py(), kind).reshape(total.shape)
    return total
