"""Intermediate tables in the cluster's shared folder, and the inputs of the queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import checkpoint_dir

#: A key with more than one in so many rows is frequent, so there are fewer than that many frequent keys.
FREQUENT = 1_000


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder, not yet made, that driver and executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex[:12]}"


#: Folders that ``stored`` has made in this process and that are still there.
_made: list[str] = []


def drop_stored(spark: SparkSession) -> None:
    """Delete the tables that ``stored`` has made so far in this process.

    Call it only once every result that was derived from them is written elsewhere.
    """
    while _made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(_made.pop())
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder, where it stays, and read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result is computed once, however often it is read, and a lost executor
    costs a read of the files instead of the work behind them.
    """
    path = new_folder(df.sparkSession, name)
    _made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_keys(rows: DataFrame, keys: DataFrame, names: list[str], count: str) -> DataFrame:
    """The ``rows`` whose key is among ``keys``, without gathering all rows of a frequent key in one task.

    ``keys`` has each key once; ``count`` names its column with how many rows the key has.  The few
    frequent keys are sent to every task, and only rows of the others move.  Both tables are read
    more than once, so store what is costly to make.
    """
    frequent = F.col(count) * FREQUENT > (keys.agg(F.sum(count)).first()[0] or 0)
    sent = F.broadcast(keys.where(frequent).select(names))
    others = rows.join(sent, names, "left_anti").join(keys.where(~frequent).select(names), names, "left_semi")
    return rows.join(sent, names, "left_semi").unionByName(others)
