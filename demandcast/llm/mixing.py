"""Mixing documents so that every source takes its share of a word budget."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.ranking import rank_in_groups
from demandcast.llm.storage import stored

#: Words of budget that the exact subset-sum search settles; larger budgets are first brought down to it.
EXACT_WORDS = 16_384
#: No document is taken more often.
MOST_COPIES = 3
#: Up to so many sources, their plan is sent to every task.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: list[str | None], cycle: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, int]:
    """Weights that repeat over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def share_budget(sizes: Mapping, weights: Mapping, most: float = MOST_COPIES) -> dict:
    """Split the total of ``sizes`` by ``weights``, none above ``most`` times its own size.

    What a full source can't take is shared again among the others by weight.
    """
    targets, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > most * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def fit_counts(lengths: np.ndarray, available: np.ndarray, budget: int, exact: int = EXACT_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as can be.

    Every length first gives its share, so the selection looks like the source.
    Whole documents, longest first, bring what is left of the budget down to
    ``exact`` words, and a bounded knapsack over the remaining documents fills
    that.  Where too few documents remain to hit the budget, as in small sources,
    half the shares or none are given first, and the nearest result counts.
    """
    lengths, available = lengths.astype(np.int64), available.astype(np.int64)
    total = int((lengths * available).sum())
    if budget >= total:
        return available.copy()
    best = np.zeros_like(available)
    for part in (1, 2, total + 1):
        shares = np.array([int(n) * budget // (total * part) for n in available], dtype=np.int64)
        taken = _fill(lengths, available, shares, budget, exact)
        if (lengths * taken).sum() > (lengths * best).sum():
            best = taken
        if (lengths * best).sum() == budget:
            break
    return best


def _fill(lengths: np.ndarray, available: np.ndarray, taken: np.ndarray, budget: int, exact: int) -> np.ndarray:
    """Add to ``taken`` what brings its words nearest to ``budget``; bit w of ``reached`` says that w words can be made up."""
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if left <= exact:
            break
        if 0 < lengths[i] <= left:
            more = min(available[i] - taken[i], left // lengths[i], -(-(left - exact) // lengths[i]))
            taken[i] += more
            left -= int(more * lengths[i])
    left = min(left, exact)
    reached, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in np.argsort(lengths):
        free, size = int(available[i] - taken[i]), int(lengths[i])
        if size == 0 or free == 0:
            continue
        if size > left or reached >> left & 1:
            break
        free, part = min(free, left // size), 1
        while free > 0 and not reached >> left & 1:
            part = min(part, free)
            steps.append((i, part, reached))
            reached |= (reached << (part * size)) & mask
            free, part = free - part, part * 2
    at = reached.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                cycle: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """Choose how often each document enters a mix whose sources keep to weighted targets.

    The mix has as many words as the documents.  A source's target is met with
    whole passes over it, then with a subset of its documents: they are counted
    by exact length, ``fit_counts`` says how many of each length to take, and
    that many are picked in seeded order.

    Returns one row per document: the id, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words of its source), ``copies`` and ``taken``
    (``copies`` times ``size``).  Null sources form a source of their own, null
    texts have size 0, rows that repeat an id are documents of their own, and
    an empty table gives an empty mix.  The sources' names and totals pass
    through the driver, one row per source.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    totals = {r["source"]: r["words"] for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = share_budget(totals, cyclic_weights(list(totals), cycle))
    plan = []
    for number, (source, words) in enumerate(totals.items()):
        passes = min(MOST_COPIES, int(targets[source] // words)) if words else 0
        plan.append((number, source, words, targets[source], passes, int(round(targets[source] - passes * words))))
    few = len(plan) <= BROADCAST_SOURCES
    plan = spark.createDataFrame(
        plan, "number int, name string, source_size long, target double, passes int, budget long")
    placed = sizes.join(F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        more = fit_counts(group["size"].to_numpy(), group["rows"].to_numpy(), int(group["budget"].iloc[0]))
        return pd.DataFrame({"number": group["number"], "size": group["size"], "more": more})

    by_length = placed.groupBy("number", "size", "budget").agg(F.count(F.lit(1)).alias("rows"))
    chosen = by_length.groupBy("number").applyInPandas(fit, "number int, size long, more long")
    ranked = rank_in_groups(placed, ["number", "size"], ["id"], seed)
    copies = F.col("passes") + F.when(F.col("rank") < F.col("more"), 1).otherwise(0)
    return (ranked.join(chosen, ["number", "size"]).withColumn("copies", copies)
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
