"""Exact deduplication over an extendible-hash index kept on shared files."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.storage import FREQUENT, new_folder, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The directory looks at so many leading bits of a key at most.
DIRECTORY_BITS = 14
#: Distinct texts that a bucket may hold before it splits.
BUCKET_TEXTS = 50_000
#: Words of 64 bits that tell which keys are repeated: 3 MB, whatever the corpus.
WORDS = 1 << 18


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A to Z and nothing else; null counts as empty.

    ``lower`` does just that for texts without other characters, and is much
    the faster way for them.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_buckets(cells: Mapping[int, int], capacity: int, bits: int = DIRECTORY_BITS) -> list[tuple[int, int]]:
    """The bucket of every cell of a directory of ``2**bits`` key prefixes.

    ``cells`` counts the texts under each prefix.  One bucket holds everything
    at first.  While a bucket is overfull and can be told apart by one more
    bit, it splits in two; where that bit is new to the directory, the
    directory doubles.  Returns (cell, bucket) for the cells that hold texts,
    with the buckets numbered in key order.
    """
    depth, buckets = 0, {(0, 0): dict(cells)}
    while depth < bits and any(d == depth and sum(held.values()) > capacity for (d, _), held in buckets.items()):
        depth += 1
        for (d, prefix), held in list(buckets.items()):
            if d == depth - 1 and sum(held.values()) > capacity:
                del buckets[d, prefix]
                for half in (2 * prefix, 2 * prefix + 1):
                    buckets[depth, half] = {c: n for c, n in held.items() if c >> (bits - depth) == half}
    ordered = sorted(buckets, key=lambda b: b[1] << (bits - b[0]))
    return [(cell, number) for number, b in enumerate(ordered) for cell in buckets[b]]


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                key: Callable[[Column], Column] = F.xxhash64, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """Group documents whose texts are the same bytes once A to Z are lower-cased.

    The keys are counted first, without the texts.  A text whose key is its own has no
    copies and stays where it is.  The repeated keys lay out an extendible hash directory,
    whose buckets are file folders in the shared folder.  Texts under these keys move to be compared byte by
    byte; copies are folded where they are read, so a text costs one row per
    task however many it has.  Each distinct text becomes an entry in its key's bucket, and
    different texts with the same key are chained there.  Every document then looks up its entry by
    key and digest.

    Returns one row per document: the id, ``keep_id`` (the largest id among its
    copies), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased
    text.  Null texts are copies of the empty one.  Of rows that repeat an id
    with the same text, each has ``kept`` true if any has; a group in which all
    ids are null has a null ``keep_id`` and counts as kept.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), fold_ascii_case(F.col(text_col)).alias("body")).withColumn("key", key(F.col("body")))
    rows = stored(texts.select("id", "key", F.sha2("body", 256).alias("text_sha256")), "copy-keys")
    repeated = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), "repeated-keys")

    cell = F.shiftrightunsigned(F.col("key"), 64 - DIRECTORY_BITS).cast("int")
    counts = repeated.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("keys"))
    # At most 2**DIRECTORY_BITS rows, whatever the number of documents.
    directory = split_buckets({r["cell"]: r["keys"] for r in counts.collect()}, capacity)
    directory = spark.createDataFrame(directory, "cell int, bucket int")
    index = new_folder(spark, "copy-index")
    (_with_marked_keys(texts, repeated).withColumn("cell", cell).join(F.broadcast(directory), "cell")
     .groupBy("bucket", "key", "body").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
     .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
     .repartition("bucket").sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(index))
    kind = docs.schema[id_col].dataType.simpleString()
    index = spark.read.schema(f"key long, text_sha256 string, keep_id {kind}, group_size long, bucket int").parquet(index).drop("bucket")

    # Entries of very large groups, fewer than FREQUENT, are sent to every task, so that no task gets all of a group.
    entry, large = ["key", "text_sha256"], F.col("group_size") * FREQUENT > rows.count()
    sent = F.broadcast(index.where(large))
    others = rows.join(sent.select(entry), entry, "left_anti").join(index.where(~large), entry, "left")
    found = rows.join(sent, entry).unionByName(others)
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def _with_marked_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``texts`` whose key is in ``keys``, and few others, without moving any.

    Each key sets one of a fixed number of bits, which are sent to every task.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(64 * WORDS))
    word, bit = F.shiftrightunsigned(place, 6), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(key), {64 * WORDS}) % 64 as int))")
    marks = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (texts.withColumn("word", word).join(F.broadcast(marks), "word")
            .where(bit.bitwiseAND(F.col("bits")) != 0).select(texts.columns))
