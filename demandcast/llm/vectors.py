"""Near-duplicate embeddings by searching small-world graphs."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.small_world import BATCH, NEIGHBOURS, SmallWorld
from demandcast.llm.storage import stored

#: Shards that are always made, and vectors that one may hold.
SHARDS, SHARD_VECTORS = 8, 200_000
#: Width of the first search, nodes that a graph is tried on, queries checked against all of a shard, and the share
#: of nodes and links that must be found.
BEAM, TRIED, AUDITED, RECALL = 48, 512, 64, 0.99
#: Bytes of a graph that are sent in one row, and vectors that a graph is searched for at a time.
PIECE, ASKED = 4_000_000, 8_192


def _linked(graph: SmallWorld, queries: np.ndarray, floor: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) that searches of width ``beam`` find with a cosine of ``floor`` or more.

    A search whose beam is full of such nodes is repeated with a wider one.  One
    so wide that it would pass most nodes compares with all of them instead,
    which misses none.
    """
    size = len(graph.vectors)
    pairs, waiting, width = [], np.arange(len(queries)), beam
    while len(waiting):
        everything = NEIGHBOURS * width >= size
        wider, batch = [], max(16, min(BATCH, (16_000_000 if everything else 64_000_000) // size, 100_000 // width))
        for a in range(0, len(waiting), batch):
            part = waiting[a:a + batch]
            if everything:
                row, node = np.nonzero(queries[part] @ graph.vectors.T >= floor)
                pairs.append((part[row], node))
                continue
            nodes, sims = graph.search(queries[part], width)
            full = sims[:, -1] >= floor
            wider.append(part[full])
            row, column = np.nonzero((sims >= floor) & ~full[:, None])
            pairs.append((part[row], nodes[row, column]))
        waiting, width = np.concatenate(wider) if wider else waiting[:0], 4 * width
    query, node = (np.concatenate(p) for p in zip(*pairs))
    return query, node


def sufficient_beam(graph: SmallWorld, cosine: float) -> int:
    """The width at which searches find nodes that have just one link, and that of cosine ``cosine``.

    Such links may be too rare to show in a sample of queries.  So some nodes are
    turned towards others until only that cosine is left, and searched for.
    """
    rng, vectors = np.random.default_rng(0), graph.vectors.astype(np.float64)
    tried = rng.choice(len(vectors), min(TRIED, len(vectors)), replace=False)
    own = vectors[tried]
    aside = vectors[rng.integers(0, len(vectors), len(tried))] + rng.normal(size=own.shape) * 1e-3
    aside -= (aside * own).sum(axis=1, keepdims=True) * own
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    aside = np.where(length > 1e-9, aside / np.maximum(length, 1e-9), 0)
    turned = (cosine * own + np.sqrt(max(0.0, 1 - cosine * cosine)) * aside).astype(np.float32)
    beam = BEAM
    while NEIGHBOURS * beam < len(vectors):
        query, node = _linked(graph, turned, cosine - 1e-5, beam)
        if (node == tried[query]).sum() >= RECALL * len(tried):
            break
        beam *= 2
    return beam


def find_neighbours(graph: SmallWorld, queries: np.ndarray, cosine: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) whose cosine is ``cosine`` or more but for rounding.

    ``beam`` is the graph's ``sufficient_beam``.  Some queries are also compared
    with every node: if they miss links all the same, all searches get wider, in the
    end until they compare with every node.
    """
    floor = cosine - 1e-5
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    true = (queries[audited] @ graph.vectors.T >= floor).sum()
    while True:
        query, node = _linked(graph, queries, floor, beam)
        if np.isin(query, audited).sum() >= RECALL * true or NEIGHBOURS * beam >= len(graph.vectors):
            return query, node
        beam *= 2


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pieces(value: object, size: int) -> list[bytes]:
    """``value`` as rows that no task has to hold more than a few of, whatever the size of a graph."""
    packed = pickle.dumps(value, protocol=5)
    return [packed[a:a + size] for a in range(0, len(packed), size)]


def _whole(pieces: dict[int, bytes]) -> tuple:
    return pickle.loads(b"".join(pieces.pop(place) for place in sorted(pieces)))


def join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node of each node's group, once the groups of ``a`` and ``b`` are joined pair by pair."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (label[label] != label).any():
            label = label[label]


def _links(graph: SmallWorld, beam: int, exact: np.ndarray, ids: np.ndarray, copies: np.ndarray, asked: np.ndarray,
           asked_ids: np.ndarray, asked_copies: np.ndarray, same: bool, cosine: float) -> pa.Table:
    """Link counts and a tree of the links between the ``asked`` vectors and the graph's.

    Queries are taken some at a time and their links added up at once.  Only those within
    one shard, which may be found from either end or both, are kept until the end.
    """
    names = ids if same else np.concatenate([ids, asked_ids])
    weights = copies if same else np.concatenate([copies, asked_copies])
    shift = 0 if same else len(ids)
    counts, label, seen = np.zeros(len(names), np.int64), np.arange(len(names)), np.zeros(0, np.int64)
    for start in range(0, len(asked), ASKED):
        part = asked[start:start + ASKED]
        query, node = find_neighbours(graph, part.astype(np.float32), cosine, beam)
        for a in range(0, len(query), 100_000):
            q, n = query[a:a + 100_000], node[a:a + 100_000]
            linked = np.einsum("ij,ij->i", part[q], exact[n]) >= cosine
            q, n = q[linked] + start + shift, n[linked]
            label = join_groups(label, q, n)
            if same:
                ends = np.minimum(q, n) * len(names) + np.maximum(q, n)
                seen = np.union1d(seen, ends[q != n])
            else:
                np.add.at(counts, q, weights[n])
                np.add.at(counts, n, weights[q])
    for a in range(0, len(seen), 1_000_000):
        q, n = np.divmod(seen[a:a + 1_000_000], len(names))
        np.add.at(counts, q, weights[n])
        np.add.at(counts, n, weights[q])
    some = np.flatnonzero(counts)
    return pa.table({"a": names[some], "b": names[label[some]], "links": counts[some]})


def find_near_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                      vector_col: str = "embedding", shards: int = SHARDS, piece: int = PIECE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and group what the links connect.

    Equal vectors are folded into one with a count.  The rest are dealt into shards
    by hash, and a hierarchical navigable small-world graph is built of each.
    Every shard's vectors are searched for in every shard, once per pair of
    shards, as widely as that graph needs to give up nodes with a single link.  What a search finds is checked in double precision; a task returns
    link counts and a tree of the links, so dense groups don't send all pairs.  Graphs
    travel in pieces of ``piece`` bytes, so that no row grows with the table.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable, itself included) and ``kept`` (it is that one).
    Vectors that are null, empty, all zero, or hold null or non-finite numbers have
    no links.  All others must have one length.  Rows that repeat an id are
    vectors of their own; a null id is never the smallest.  An empty table gives an
    empty result.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    folded = stored(given.where(usable & F.col("id").isNotNull()).groupBy("vector")
                    .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    shards = max(shards, folded.count() // SHARD_VECTORS + 1)
    dealt = folded.withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(np.argsort(shard.column("first").to_numpy()))
        shard = shard.take(pa.array(order))
        exact = _unit(_matrix(shard.column("vector")))
        graph = SmallWorld(exact.astype(np.float32))
        vectors = _pieces((exact, shard.column("first").to_numpy(), shard.column("copies").to_numpy()), piece)
        layers = _pieces((graph.layers, sufficient_beam(graph, cosine)), piece)
        size = len(vectors) + len(layers)
        return pa.table({"shard": pa.array([shard.column("shard")[0].as_py()] * size, pa.int32()),
                         "kind": ["vectors"] * len(vectors) + ["layers"] * len(layers),
                         "place": pa.array([*range(len(vectors)), *range(len(layers))], pa.int32()),
                         "piece": pa.array(vectors + layers, pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict[int, bytes]] = {"vectors": {}, "layers": {}, "asked": {}}
        for batch in batches:
            for kind, place, part in zip(*(batch.column(c) for c in ("kind", "place", "piece"))):
                held[kind.as_py()][place.as_py()] = part.as_py()
        exact, ids, copies = _whole(held.pop("vectors"))
        layers, beam = _whole(held.pop("layers"))
        same = not held["asked"]
        asked, asked_ids, asked_copies = (exact, ids, copies) if same else _whole(held.pop("asked"))
        yield from _links(SmallWorld(exact.astype(np.float32), layers), beam, exact, ids, copies,
                          asked, asked_ids, asked_copies, same, cosine).to_batches()

    graphs = stored(dealt.groupBy("shard").applyInArrow(build, "shard int, kind string, place int, piece binary"), "graphs")
    # Each graph goes to the tasks that search it, and its vectors to those that search for them elsewhere.
    searched = graphs.select(F.explode(F.sequence("shard", F.lit(shards - 1))).alias("to"), "shard", "kind", "place", "piece")
    asked = (graphs.where("kind = 'vectors' and shard > 0")
             .select(F.col("shard").alias("to"), F.explode(F.sequence(F.lit(0), F.col("shard") - 1)).alias("shard"),
                     F.lit("asked").alias("kind"), "place", "piece"))
    # Shards may be empty, and then have no graph.
    pairs = searched.union(asked).join(F.broadcast(graphs.select("shard").distinct()), "shard", "left_semi").join(
        F.broadcast(graphs.select(F.col("shard").alias("to")).distinct()), "to", "left_semi")
    found = stored(pairs.groupBy("shard", "to").applyInArrow(search, "a long, b long, links long"), "vector-links")
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    known = (folded.join(links, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (given.join(known, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))
