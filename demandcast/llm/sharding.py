"""Dealing records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, numbered from 0, that wins ``key``.

    Every shard draws an exponential waiting time from a hash of the key and
    its own number, at a rate of its weight; the shortest wait wins.  A shard's
    share of the keys is its share of the weights.  Since a draw depends on one
    shard alone, a new shard takes keys only into itself, and the keys of a
    removed one spread over the rest.  Keys are compared by their text, so an
    integer keeps its shard when its column's type is widened; all null keys go
    to one shard.  Shards of weight 0 get nothing.
    """
    rates = [F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("rate")) for i, w in enumerate(weights) if w > 0]
    if not rates:
        raise ValueError("at least one shard needs a positive weight")
    digest = F.xxhash64(key.cast("string"))

    def wait(shard: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(digest, shard["shard"]), 11)
        return F.struct((-F.log((draw + F.lit(0.5)) / F.lit(float(1 << 53))) / shard["rate"]).alias("wait"),
                        shard["shard"].alias("shard"))

    return F.array_min(F.transform(F.array(*rates), wait))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], shard: str = "shard") -> DataFrame:
    """Add ``shard`` to every record: the winner of its ``key`` among ``weights``."""
    return records.withColumn(shard, rendezvous_shard(F.col(key), weights))
