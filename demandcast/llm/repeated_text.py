"""Removing long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.storage import rows_with_keys, stored

#: The first buckets hold strings of so many bytes.
GRAM = 128
#: Text that is hashed at once, in bytes.
SLAB = 1 << 21
#: Contexts that one task compares at once; a bucket with more is refined by ranges of starts.
TOGETHER, CROWD = 8_000, 2_000
#: Starts in a range, step by step; each divides the one before.
RANGES = (36, 6, 1)


def bucket_ids(data: np.ndarray, length: int) -> np.ndarray:
    """An id for the ``length`` bytes from each offset of ``data``; equal strings have equal ids.

    As in bucket-pointer refinement, the id of a long string comes from the ids
    that its first part and a later offset already have: 8 bytes give 16, those
    32 and so on, and two overlapping parts give any length between.
    """
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    ids, size = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel(), 8
    while 2 * size <= length:
        ids, size = _join(ids[:-size], ids[size:]), 2 * size
    return _join(ids[:count], ids[length - size:]) if size < length else ids


def _join(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += later
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Offsets that stand for all strings of ``length`` bytes in one text.

    Each string is represented by the offset of the smallest gram id in it,
    so equal strings are represented at the same place.  Returns, for
    each such offset, its gram's id, the id of its whole context, the offset, and
    the first and last start of a string that may be represented by it.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    grams, width = bucket_ids(data, GRAM), length - GRAM + 1
    least, size = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:len(data) - length + 1], least[width - size:])
    at = (least[np.flatnonzero(np.diff(least, prepend=~least[:1]))] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first, last = np.maximum(at - width + 1, 0), np.minimum(at, len(data) - length)
    # The context spans length to 2 * length - GRAM bytes: grams laid end to end and one at its very end cover it.
    context, end = ((at - first) << 32 | (last - first)).astype(np.uint64), last + length - GRAM
    for step in range(0, 2 * length, GRAM):
        context = _join(context, grams[np.minimum(first + step, end)])
    return grams[at], context, at, first, last


def _merge(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite intervals that overlap or touch."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    fresh = np.flatnonzero(np.concatenate([[True], begin[1:] > reach[:-1]])) if len(begin) else np.zeros(0, int)
    return begin[fresh], reach[np.append(fresh[1:], len(begin)) - 1] if len(begin) else reach


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = CROWD) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross documents, may overlap, and are
    judged on the texts as given.  Offsets are first put in buckets by the gram
    that starts there.  For all strings of a text to be judged, it is enough to
    look at one offset in about ``length / 3``.  Offsets alone in their
    bucket drop out.  Those with an equal context are repeated as a whole.  For the
    rest, at the ends of repeats, the full-length strings around the offset are
    compared, within buckets.  A bucket of more than ``crowd`` contexts is
    refined instead: by the bytes that all strings of a range of starts share,
    then by shorter ranges where a repeat ends.  So the rows follow the number of
    repeats' ends, not that of bytes, and no bucket is compared pair by pair.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept_text`` (binary: a cut may split a
    character).  Null texts count as empty.  Rows are documents of their own even
    if they share an id or have none; such tables are numbered first.  Other columns
    are not read.  An empty table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    rows = docs.select(F.col(id_col).alias("own"), F.col(text_col).alias("text"))
    if not rows.groupBy("own").count().where("count > 1 or own is null").isEmpty():
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
        found = remove_repeats(rows, length, "row", "text", crowd)
        return found.join(rows.select("row", F.col("own").alias(id_col)), "row").select(id_col, *found.columns[1:])
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    id_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part, found = batch.slice(start, 512), []
                for i, data in enumerate(part.column("data")):
                    data = np.frombuffer(data.as_buffer(), np.uint8)
                    # Long texts go in slabs that overlap by less than a string.
                    for shift in range(0, max(len(data) - length, 0) + 1, SLAB):
                        gram, context, at, first, last = anchors(data[shift:shift + SLAB + length - 1], length)
                        found.append((np.full(len(gram), i), gram, context, at + shift, first + shift, last + shift))
                rows, *columns = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows))] + [pa.array(c.view(np.int64)) for c in columns],
                    ["id", "gram", "context", "at", "first", "last"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in enumerate(batch.column("data")):
                data, places = data.as_py(), batch.column("places")[i].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("id")[i].as_py()] * len(places), id_type),
                     pa.array([p["gram"] for p in places]), pa.array([p["crowded"] for p in places]),
                     pa.array([p["at"] for p in places]), pa.array([p["first"] for p in places]),
                     pa.array([data[p["first"]:p["last"] + length] for p in places], pa.binary())],
                    ["id", "gram", "crowded", "at", "first", "data"])

    def strings(contexts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The context's number, start and id of every full-length string.

        Contexts of a text can overlap.  So that no string is taken for its own
        repeat, its id includes the gram and where in the string that lies.
        """
        gram, at, first = (contexts.column(c).to_numpy() for c in ("gram", "at", "first"))
        sizes = np.array([len(d.as_buffer()) for d in contexts.column("data")], dtype=np.int64)
        ids = bucket_ids(np.frombuffer(b"".join(contexts.column("data").to_pylist()), np.uint8), length)
        own = sizes - length + 1
        row = np.repeat(np.arange(len(sizes)), own)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
        start = first[row] + inside
        place = gram[row].view(np.uint64) + (at[row] - start).astype(np.uint64)
        return row, start, _join(ids[np.repeat(np.cumsum(sizes) - sizes, own) + inside], place)

    def compare(contexts: pa.Table) -> pa.Table:
        row, start, string = strings(contexts)
        _, which, times = np.unique(string, return_inverse=True, return_counts=True)
        again = times[which] > 1
        row, start = row[again], start[again]
        fresh = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-9) != 1))
        last = np.append(fresh[1:], len(row)) - 1
        return pa.table({"id": contexts.column("id").take(pa.array(row[fresh])), "begin": start[fresh],
                         "end": start[last] + length if len(fresh) else start[fresh]})

    def split(step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Cut the open ranges of each context into ranges of ``step`` starts.

        ``core`` stands for the bytes that all strings of a range share, ``hull``
        for the range's starts and all its bytes.
        """
        def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shift in range(0, batch.num_rows, 1_000):
                    yield ranges(batch.slice(shift, 1_000))

        def ranges(part: pa.RecordBatch) -> pa.RecordBatch:
            gram, at, first = (part.column(c).to_numpy() for c in ("gram", "at", "first"))
            data = part.column("data").to_pylist()
            sizes, text = np.array([len(d) for d in data], dtype=np.int64), np.frombuffer(b"".join(data), np.uint8)
            cores, strings = bucket_ids(text, length - step + 1), bucket_ids(text, length)
            row = np.repeat(np.arange(len(at)), part.column("ranges").value_lengths().to_numpy())
            # Starts count from the earliest one of a string that holds the gram.
            origin = at - (length - GRAM)
            low, high = (part.column("ranges").flatten().field(f).to_numpy() - origin[row] for f in ("begin", "last"))
            times = high // step - low // step + 1
            number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low // step, times)
            row, low, high = (np.repeat(c, times) for c in (row, low, high))
            begin, last = np.maximum(low, number * step), np.minimum(high, number * step + step - 1)
            shift = (np.cumsum(sizes) - sizes - first + origin)[row]
            core = _join(cores[shift + number * step + step - 1], gram[row].view(np.uint64) + number.astype(np.uint64))
            hull = _join(_join(strings[shift + begin], strings[shift + last]), (begin << 32 | last).astype(np.uint64))
            numbers = [c.view(np.int64) for c in (at[row], first[row], begin + origin[row], last + origin[row], core, hull)]
            return pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), *map(pa.array, numbers)],
                                              ["id", "at", "first", "begin", "last", "core", "hull"])

        return pieces

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, data in enumerate(batch.column("data")):
                data, spans = data.as_py(), batch.column("spans")[i]
                begin, end = ((spans.values.field(f).to_numpy() for f in ("begin", "end")) if spans.is_valid
                              else (np.zeros(0, np.int64),) * 2)
                begin, end = _merge(begin, end)
                edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), len(data) - len(kept), len(begin), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns, kinds)],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    found = stored(texts.mapInArrow(find_anchors, f"id {kind}, gram long, context long, at long, first long, last long"), "anchors")
    rows = F.count(F.lit(1)).alias("rows")
    shared = stored(found.groupBy("gram").agg(rows).where("rows > 1"), "shared-grams")
    found = stored(rows_with_keys(found, shared, ["gram"], "rows"), "shared-anchors")
    contexts = stored(found.groupBy("gram", "context").agg(rows, F.min(F.struct("id", "at", "first", "last")).alias("place")), "contexts")
    whole = rows_with_keys(found, contexts.where("rows > 1"), ["gram", "context"], "rows")
    whole = whole.select("id", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))

    unlike = stored(contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1"), "unlike-contexts")
    few, many = (rows_with_keys(contexts, unlike.where(size), ["gram"], "contexts").withColumn("crowded", F.lit(crowded))
                 for crowded, size in ((False, F.col("contexts") <= crowd), (True, F.col("contexts") > crowd)))
    places = few.union(many).select("place.id", F.struct("gram", "crowded", "place.at", "place.first", "place.last").alias("place"))
    places = places.groupBy("id").agg(F.collect_list("place").alias("places"))
    open_ = stored(texts.join(places, "id").mapInArrow(fetch, f"id {kind}, gram long, crowded boolean, at long, first long, data binary"),
                   "open-contexts")
    slices = open_.count() // TOGETHER + 1
    spans = f"id {kind}, begin long, end long"
    ends = (open_.where("not crowded").groupBy(F.pmod(F.xxhash64("gram"), F.lit(slices)).alias("slice"))
            .applyInArrow(compare, spans))
    repeats = whole.union(ends)

    crowded = open_.where("crowded").drop("crowded")
    last = F.col("first") + F.octet_length("data") - length
    todo = crowded.withColumn("ranges", F.array(F.struct(F.col("first").alias("begin"), last.alias("last"))))
    for step in RANGES:
        pieces = stored(todo.mapInArrow(split(step), f"id {kind}, at long, first long, begin long, last long, core long, hull long"),
                        "ranges")
        hulls = stored(pieces.groupBy("core", "hull").agg(rows, F.min(F.struct("id", "at", "first", "begin", "last")).alias("place")),
                       "hulls")
        again = rows_with_keys(pieces, hulls.where("rows > 1"), ["core", "hull"], "rows")
        repeats = repeats.union(again.select("id", "begin", F.col("last") + length))
        # One of each hull goes on, as it may share strings with others that have the same core.
        unlike = stored(hulls.groupBy("core").agg(F.count(F.lit(1)).alias("hulls")).where("hulls > 1"), "unlike-hulls")
        ranges = rows_with_keys(hulls, unlike, ["core"], "hulls").groupBy("place.id", "place.at", "place.first").agg(
            F.collect_list(F.struct("place.begin", "place.last")).alias("ranges"))
        todo = crowded.join(ranges, ["id", "at", "first"])

    removed = repeats.groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    result = texts.join(removed, "id", "left").mapInArrow(
        cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")
    return result.withColumnRenamed("id", id_col)
