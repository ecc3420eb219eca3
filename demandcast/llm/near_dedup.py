"""Near-duplicate documents by compressed MinHash registers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.ranking import rank_in_groups
from demandcast.llm.storage import stored

#: A band of this many registers agrees by chance p**BAND for documents of similarity p; with
#: so many bands, one of 0.8 is missed once in some 200,000 times.
BAND, BANDS = 6, 40
#: Bits of a minimum that are kept after its leading one.
MANTISSA = 10
#: How far below the threshold an estimate may be for a pair to be verified: over 7 standard deviations.
MARGIN = 0.2
#: Documents of a cluster are compared in blocks of two chunks.
CHUNK = 256
#: Words of 64 bits that tell which texts are compared: 3 MB, whatever the corpus.
WORDS = 1 << 18

MULTIPLIERS = np.random.default_rng(20_240_229).integers(1, 2**63, BAND * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: ASCII white space ends words; A to Z count as a to z.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTES[65:91] = BYTES[97:123]


def _scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``words`` words; shorter texts are one run, wordless ones have none."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = SPACE[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    start, end = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its bytes, taken from running sums.
    base = np.uint64(0x5851F42D4C957F2D)
    powers = np.full(len(data), base)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(BYTES[data] * powers)])
    inverse = np.full(len(data), np.uint64(pow(int(base), -1, 1 << 64)))
    inverse[0] = 1
    word = _scatter((sums[end] - sums[start]) * np.multiply.accumulate(inverse)[start])
    limits = np.cumsum([len(t) + 1 for t in texts])
    first = np.searchsorted(start, np.concatenate([[0], limits]))
    run = np.zeros(max(len(word) - words + 1, 0), np.uint64)
    for i in range(words):
        run = run * base + word[i:i + len(run)]
    run = _scatter(run)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            sets.append(np.unique(run[a:b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in word[a:b].tolist():
                whole = np.uint64((int(whole) * int(base) + h) & 0xFFFFFFFFFFFFFFFF)
            sets.append(_scatter(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of non-empty sets, a row each.

    A register keeps of a minimum how many leading zeros it has and the bits
    after its first one, 16 bits in all.  Every register has its own hash function
    and sees the whole set, so short texts leave none empty.
    """
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), len(MULTIPLIERS)), np.uint16)
    for i, factor in enumerate(MULTIPLIERS):
        least = np.minimum.reduceat(values * factor, starts) >> np.uint64(11)
        fraction, exponent = np.frexp(least.astype(np.float64))
        out[:, i] = (np.clip(53 - exponent, 0, 63) << MANTISSA) | ((fraction * 2 - 1) * (1 << MANTISSA)).clip(0).astype(np.int64)
    return out


def estimate(registers_: np.ndarray) -> np.ndarray:
    """Jaccard similarity of all pairs of rows, corrected for registers that agree by collision."""
    same = np.zeros((len(registers_),) * 2, np.int32)
    for column in registers_.T:
        same += column[:, None] == column[None, :]
    # Two unrelated minima of like sets fall in one of 2**MANTISSA cells of their octave; about a third share it.
    chance = 1 / 3 / (1 << MANTISSA)
    return (same / registers_.shape[1] - chance) / (1 - chance)


def verified_links(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the smallest index it is linked with, directly or by way of others.

    Pairs whose estimate comes near the threshold are compared on their full sets.
    """
    close = estimate(registers(sets)) >= similarity - MARGIN
    np.fill_diagonal(close, False)
    label = np.arange(len(sets))
    some = np.flatnonzero(close.any(axis=0))
    if not len(some):
        return label
    owner = np.repeat(np.arange(len(some)), [len(sets[i]) for i in some])
    _, shingle, times = np.unique(np.concatenate([sets[i] for i in some]), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    shared = times[shingle] > 1
    owner, shingle = owner[shared], number[shingle[shared]]
    common = np.zeros((len(some),) * 2, np.float32)
    width = max(1, 16_000_000 // len(some))
    for low in range(0, int(shingle.max(initial=-1)) + 1, width):
        part = (shingle >= low) & (shingle < low + width)
        held = np.zeros((len(some), min(width, int(shingle.max()) + 1 - low)), np.float32)
        held[owner[part], shingle[part] - low] = 1
        common += held @ held.T
    size = np.array([len(sets[i]) for i in some])
    common = common.astype(np.int64)
    union = size[:, None] + size[None, :] - common
    a, b = np.nonzero(close[np.ix_(some, some)] & (100 * common >= round(100 * similarity) * union))
    a, b = some[a], some[b]
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        label = label[label]
        if (label == before).all():
            return label


def with_ids_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``wanted``, and few others, without moving any.

    Each wanted id sets one of a fixed number of bits.  The words that hold them are few enough to be
    sent to every task at any size of the corpus; the more ids there are, the more others pass.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * WORDS))
    word, bit = F.shiftrightunsigned(place, 6).cast("int"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {64 * WORDS}) % 64 as int))")
    held = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (rows.withColumn("_word", word).withColumn("_bit", bit).join(F.broadcast(held), "_word")
            .where(F.col("_bit").bitwiseAND(F.col("_bits")) != 0).select(rows.columns))


def find_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group documents that are linked by near-equal sets of word runs, directly or by way of others.

    Documents with the same set are folded into one.  Bands of compressed
    registers then gather documents that may be alike into clusters: in each
    band's bucket every document is tied to the smallest one, so a bucket costs a row
    per document, not per pair.  Clusters are compared in blocks of bounded
    size.  Within a block, collision-corrected estimates pick the pairs whose
    full sets are compared; it returns a tree of the links found, not all of them.

    Two documents are linked if they share at least ``similarity`` (to 0.01) of
    the runs that either has; A to Z count as a to z.  Returns the id,
    ``n_shingles`` (distinct runs of ``words`` words), ``component_id`` (the smallest id
    in the group, itself included) and ``kept`` (it is that one).  Null, empty
    and wordless texts have no runs and no links.  Rows that share an id count
    as one document; one without id is never linked.  An empty table gives an
    empty result.  Ids must be integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = shingle_sets(part.column("data").to_pylist(), words)
                full = np.flatnonzero([len(s) > 0 for s in sets])
                total, mixed = np.zeros((2, len(sets)), np.uint64)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                if len(full):
                    total[full] = [s.sum() for s in (sets[i] for i in full)]
                    mixed[full] = [_scatter(sets[i]).sum() for i in full]
                    code = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), 1))
                    for column in np.moveaxis(registers([sets[i] for i in full]).reshape(len(full), BANDS, BAND), 2, 0):
                        code = _scatter(code * np.uint64(0x5851F42D4C957F2D) + column)
                    bands[full] = code
                ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(total.view(np.int64)),
                     pa.array(mixed.view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))],
                    ["id", "n_shingles", "total", "mixed", "bands"])

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["id"].to_numpy()
        label = verified_links(shingle_sets(list(block["data"]), words), similarity)
        linked = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    signed = stored(texts.mapInArrow(sign, "id long, n_shingles long, total long, mixed long, bands array<long>"), "signatures")
    same = ["n_shingles", "total", "mixed"]
    firsts = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    folded = stored(signed.join(firsts, same, "left").select(
        "id", "n_shingles", "first", F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")), "folded")

    banded = folded.select("id", F.explode("bands").alias("band"))
    smallest = banded.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    ties = banded.join(smallest.select("band", "least"), "band").select(F.col("id").alias("a"), F.col("least").alias("b"))
    clusters = connected_components(ties)
    clusters = stored(clusters.union(clusters.select("component", "component").distinct()), "clusters")
    chunks = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    placed = rank_in_groups(clusters, ["component"], ["node"]).join(chunks, "component")
    own, other = F.floor(F.col("rank") / CHUNK).cast("int"), F.col("other")
    # A block has two chunks of a cluster, or the only one.
    blocks = (placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .where("own != other or chunks = 1")
              .select(F.col("node").alias("id"), "component", F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    found = with_ids_of(texts, blocks).join(blocks, "id").groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")
    groups = connected_components(found)
    component = F.coalesce("component", "first", "id")
    return (folded.join(groups, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
