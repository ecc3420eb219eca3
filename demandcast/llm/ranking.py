"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 256


def rank_in_groups(df: DataFrame, keys: list[str], order: list[str], seed: int = 0, salts: int = SALTS) -> DataFrame:
    """Add ``rank``, which numbers the rows of each group of ``keys`` from 0 without gaps.

    The order is pseudo-random: it depends on ``seed`` and the values of
    ``order`` alone, so reruns agree; rows that are equal in ``order`` take
    neighbouring ranks.  A group is dealt into ``salts`` slices by hash, the
    slices are numbered on their own and then shifted by the rows in the
    slices before them, so that no task sorts a whole group.  ``keys`` must not
    be null.  ``df`` is read twice: pass a stored table where it is costly.
    """
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(seed), *[F.col(c) for c in order]))
    salted = hashed.withColumn("_salt", F.pmod(F.col("_hash"), F.lit(salts)).cast("int"))
    slices = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = slices.select(*keys, "_salt", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*keys, "_salt").orderBy("_hash", *order)
    return (salted.withColumn("_row", F.row_number().over(within) - 1)
            .join(shifts, [*keys, "_salt"])
            .withColumn("rank", F.col("_row") + F.col("_shift"))
            .drop("_hash", "_salt", "_row", "_shift"))
