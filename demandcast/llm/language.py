"""Naming the language of a text by how few phrases of known text it takes to write it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.storage import stored

#: Labelled documents per language, and letters of all of them, that the models are made from; letters of a piece at least.
SAMPLE_DOCS, SAMPLE_LETTERS, PIECE = 300, 36_000, 60
#: Symbols that stand for one letter each; the other letters share the rest of ``SYMBOLS``.
OWN_SYMBOLS, SYMBOLS = 47, 64
#: Texts are parsed side by side in lanes of so many symbols.
LANE = 1_024
UNKNOWN = "und"


class Alphabet:
    """Numbers the letters of all scripts; everything else is a gap, number 0."""

    def __init__(self, sample: str):
        self.codes = np.zeros(0x110000, np.uint8)
        common = [c for c, _ in Counter(c for c in sample.lower() if c.isalpha()).most_common(OWN_SYMBOLS)]
        own = {c: i + 1 for i, c in enumerate(sorted(common))}
        for c in filter(str.isalpha, map(chr, range(0x110000))):
            low = c.lower()[0]
            self.codes[ord(c)] = own.get(low) or OWN_SYMBOLS + 1 + ord(low) % (SYMBOLS - OWN_SYMBOLS - 1)

    def symbols(self, text: str) -> np.ndarray:
        """The text's letters without regard to case, and one gap between words."""
        found = self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        return found[(found > 0) | (np.concatenate([[0], found[:-1]]) > 0)]


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Transitions of the automaton that reads every substring of ``symbols``; state 0 is none, 1 the start."""
    following, link, longest = [[0] * SYMBOLS, [0] * SYMBOLS], [0, 0], [0, 0]
    last = 1
    for symbol in symbols.tolist():
        state = len(following)
        following.append([0] * SYMBOLS)
        longest.append(longest[last] + 1)
        link.append(1)
        at = last
        while at and not following[at][symbol]:
            following[at][symbol] = state
            at = link[at]
        if at:
            target = following[at][symbol]
            if longest[target] != longest[at] + 1:
                copy = len(following)
                following.append(following[target][:])
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at and following[at][symbol] == target:
                    following[at][symbol] = copy
                    at = link[at]
                link[target] = target = copy
            link[state] = target
        last = state
    return np.array(following, np.int32)


def parsing_table(symbols: np.ndarray) -> np.ndarray:
    """For each state and symbol: twice the next state's row, plus 1 where a new phrase has to begin."""
    table = suffix_automaton(symbols)
    restart = np.where(table[1] > 0, table[1], 1)
    return (np.where(table > 0, table * SYMBOLS * 2, restart * SYMBOLS * 2 + 1)).astype(np.int32).ravel()


def count_phrases(texts: list[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
    """Phrases per text and table: each is the longest string from there on that the known text has."""
    lanes = [(i, t[a:a + LANE]) for i, t in enumerate(texts) for a in range(0, len(t), LANE)]
    lanes.sort(key=lambda lane: -len(lane[1]))
    lengths = np.array([len(t) for _, t in lanes], dtype=np.int64)
    grid = np.zeros((int(lengths.max(initial=0)), len(lanes)), np.uint8)
    for j, (_, t) in enumerate(lanes):
        grid[:len(t), j] = t
    active = np.searchsorted(-lengths, -np.arange(len(grid)), "left")
    counts = np.zeros((len(texts), len(tables)))
    for k, table in enumerate(tables):
        state, phrases = np.full(len(lanes), SYMBOLS, np.int32), np.ones(len(lanes), np.int32)
        for symbols, n in zip(grid, active):
            step = table.take(state[:n] + symbols[:n])
            phrases[:n] += step & 1
            state[:n] = step >> 1
        np.add.at(counts[:, k], [i for i, _ in lanes], phrases)
    return counts


def even_share(lengths: list[int], total: int) -> int:
    """The most that each may give for all to give ``total`` together, when the short ones give all they have."""
    for i, length in enumerate(sorted(lengths)):
        share = total // (len(lengths) - i)
        if length > share:
            return share
        total -= length
    return max(lengths)


def sample_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, seed: int = 0) -> dict[str, str]:
    """At most about ``SAMPLE_LETTERS`` letters of each language, from ``SAMPLE_DOCS`` documents picked by hash.

    A text is cut into as many equal stretches as it gives pieces, and a hash
    places a piece in each: what all texts open with is then a small part of the sample.
    Where documents are few or short, the others give more.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    totals = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    # Of each language, the hash lets about twice the documents through that are needed.
    share = F.coalesce(*[F.when(F.col(lang_col) == lang, F.lit(min(1.0, 2 * SAMPLE_DOCS / n))) for lang, n in totals.items()],
                       F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 30))
    picked = known.withColumn("_draw", draw).where(F.col("_draw") <= share * (1 << 30))
    picked = picked.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.row_number().over(
        Window.partitionBy(lang_col).orderBy("_draw", id_col)).alias("row")).where(F.col("row") <= SAMPLE_DOCS)
    letters = F.trim(F.regexp_replace("text", r"\P{L}+", " "))
    picked = stored(picked.select("lang", "row", letters.alias("letters")), "language-sample")
    lengths: dict[str, list[int]] = {}
    for lang, length in picked.select("lang", F.length("letters")).collect():
        lengths.setdefault(lang, []).append(length)
    shares = {lang: even_share(found, SAMPLE_LETTERS) for lang, found in lengths.items()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for lang, row, text in zip(*(c.to_pylist() for c in batch.columns)):
                if len(text) > shares[lang]:
                    pieces = max(1, shares[lang] // PIECE)
                    width = shares[lang] // pieces
                    edges = np.linspace(0, len(text), pieces + 1).astype(int)
                    starts = np.random.default_rng([seed, row]).integers(edges[:-1], edges[1:] - width, endpoint=True)
                    text = " ".join(text[a:a + width] for a in starts.tolist())
                parts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parts, pa.string())], ["lang", "row", "part"])

    parts: dict[str, list[str]] = {}
    for lang, _, part in picked.mapInArrow(cut, "lang string, row int, part string").orderBy("lang", "row").collect():
        parts.setdefault(lang, []).append(part)
    return {lang: " ".join(p) for lang, p in sorted(parts.items())}


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", seed: int = 0) -> DataFrame:
    """Predict each document's language from its whole text.

    A suffix automaton of sample text per language reads off how far the text
    at hand continues as something known.  A text is so cut into phrases, each
    as long as can be; the language whose phrases take the fewest bits per
    letter wins (phrases times the bits that point into its sample).

    ``labelled`` has the documents to learn from; of each label a bounded
    sample is used.  Returns the id, ``lang_pred`` and ``score``: 0 when two
    languages fit alike, towards 1 as the second needs many times the bits, and 1
    when only one is known.  Null texts, texts without letters, and all texts
    when nothing is labelled get ``und`` and 0.  Rows that repeat an id each
    have their own result; an empty table gives an empty result.
    """
    samples = sample_languages(labelled, id_col, text_col, lang_col, seed)
    alphabet = Alphabet("".join(samples.values()))
    known = {lang: alphabet.symbols(text) for lang, text in samples.items()}
    known = {lang: symbols for lang, symbols in known.items() if len(symbols)}
    langs = np.array([*known, UNKNOWN], dtype=object)
    bits = np.log2([len(s) + 1 for s in known.values()])
    model = docs.sparkSession.sparkContext.broadcast((alphabet, [parsing_table(s) for s in known.values()]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, tables = model.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1_024):
                part = batch.slice(start, 1_024)
                texts = [alphabet.symbols(t or "") for t in part.column(1).to_pylist()]
                best, score = np.full(len(texts), len(langs) - 1), np.zeros(len(texts))
                if tables:
                    cost = count_phrases(texts, tables) * bits
                    lettered = np.array([len(t) > 0 for t in texts])
                    best[lettered] = cost[lettered].argmin(axis=1)
                    ranked = np.sort(np.column_stack([cost, np.full(len(texts), np.inf)]), axis=1)
                    score[lettered] = 1 - ranked[lettered, 0] / ranked[lettered, 1]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs[best], pa.string()), pa.array(score)],
                                                 ["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
