"""The corpus operators on small made-up texts and vectors, against brute force and the tokenizer's library."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from demandcast.llm import packing, token_counts
from demandcast.llm.components import connected_components
from demandcast.llm.exact_dedup import find_copies, split_buckets
from demandcast.llm.language import identify_languages
from demandcast.llm.mixing import fit_counts, mix_sources, share_budget
from demandcast.llm.near_dedup import find_near_copies, with_ids_of
from demandcast.llm.pieces import SETTLED, PieceCoder
from demandcast.llm.quality import score_quality
from demandcast.llm.repeated_text import remove_repeats
from demandcast.llm.sharding import assign_shards
from demandcast.llm.small_world import SmallWorld
from demandcast.llm.storage import drop_stored, rows_with_keys, stored, written
from demandcast.llm.vectors import find_near_vectors, find_neighbours, sufficient_beam

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, rank int, size string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")
WORDS = ["the", "of", "stone", "river", "LIGHT", "under", "café", "moon", "seven", "don't", "1984", "…", "日本"]


def made_up_texts() -> list[str | None]:
    """Random word lists with copies, near copies, shared passages and odd texts; made up for these tests."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 40, 300]))) for _ in range(40)]
    passage = " ".join(rng.choices(WORDS, k=90))
    texts += [f"{rng.random()} {passage} {rng.random()}" for _ in range(6)]
    near = texts[-1].split(" ")
    texts += [" ".join(near[:i] + ["changed"] + near[i:]) for i in (5, 30, 60)]
    return texts + texts[:5] + [texts[0].upper(), None, "", " \n\t", "...", "a" * 3_000, "x<|endoftext|>y  <|endoftext|> z"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, 1, 1, "x")
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def rows_of(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


@pytest.mark.parametrize("operator", [
    mix_sources, find_copies, find_near_copies, remove_repeats, lambda d: identify_languages(d, d),
    pytest.param(lambda d: token_counts.count_tokens(d, TOKENIZER), marks=needs_tokenizer),
    pytest.param(lambda d: packing.pack_documents(d, TOKENIZER), marks=needs_tokenizer)])
def test_empty_table_gives_empty_result(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_mix_meets_targets(docs):
    got = rows_of(mix_sources(docs))
    for i, text in texts_of(docs).items():
        assert got[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text))
        assert 0 <= got[i]["copies"] <= 3
    for source in {r["source"] for r in got.values()}:
        own = [r for r in got.values() if r["source"] == source]
        target, total, sums = round(own[0]["target"]), own[0]["source_size"], 1
        for r in own:
            sums |= sums << r["size"]
        passes = min(3, target // total)
        nearest = next(w for w in range(target - passes * total, -1, -1) if sums >> w & 1)
        assert sum(r["taken"] for r in own) == passes * total + nearest


def test_budget_is_shared_again_when_sources_are_full():
    got = share_budget({"a": 10, "b": 100, "c": 1000}, {"a": 1, "b": 2, "c": 3})
    assert got["a"] == 30 and got["b"] == 300 and sum(got.values()) == pytest.approx(1110)


def test_knapsack_finds_the_best_sum():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths, free = np.unique(rng.integers(1, 30, 4)), rng.integers(1, 4, 4)
        free = free[:len(lengths)]
        budget = int(rng.integers(0, (lengths * free).sum() + 1))
        taken = fit_counts(lengths, free, budget)
        assert (taken <= free).all()
        sums = {sum(c) for c in itertools.product(*[[n * k for k in range(f + 1)] for n, f in zip(lengths, free)])}
        assert (lengths * taken).sum() == max(s for s in sums if s <= budget)


@needs_tokenizer
def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(TOKENIZER)
    got = rows_of(token_counts.count_tokens(docs, TOKENIZER))
    for i, text in texts_of(docs).items():
        assert (got[i]["n_tokens"], got[i]["n_bytes"]) == (len(library.encode(text, add_special_tokens=False)), len(text.encode()))


@needs_tokenizer
def test_settled_characters_split_as_in_the_library():
    with open(TOKENIZER, encoding="utf-8") as file:
        coder = PieceCoder(file.read())
    splitter = Tokenizer.from_file(TOKENIZER).pre_tokenizer
    for c in filter(SETTLED.fullmatch, map(chr, range(0x3000))):
        text = f"a{c}1 {c}"
        assert coder.split(text) == [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]


@needs_tokenizer
def test_packing_holds_every_token_once(docs):
    library = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(docs, TOKENIZER, 64).toPandas()
    for i, text in texts_of(docs).items():
        ids, at = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4"), 0
        for p in pieces[pieces.doc_id == i].sort_values("start").itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 64


def test_language_of_odd_texts(docs):
    got = {i: r["lang_pred"] for i, r in rows_of(identify_languages(docs, docs)).items()}
    for i, text in texts_of(docs).items():
        assert (got[i] == "und") == (not any(c.isalpha() for c in text))


def test_languages_are_told_apart(spark):
    english, german = "the weather will be fine and warm again".split(), "das wetter wird wieder schön und warm sein".split()
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(w, k=30)), lang) for i in range(60) for w, lang in [((english, "en"), (german, "de"))[i % 2]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = rows_of(identify_languages(frame, frame.where("doc_id < 30")))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)


def test_languages_are_learned_from_whole_texts(spark):
    english, german = "the weather will be fine and warm again".split(), "das wetter wird wieder schön und warm sein".split()
    rng = random.Random(1)
    # The banner is made up: all texts to learn from open with it, and the few German ones are long.
    banner = "home news shop login imprint contact " * 5
    rows = [(i, ("" if i >= 60 else banner) + " ".join(rng.choices(w, k=n)), lang)
            for i in range(90) for w, n, lang in [(german, 400, "de") if i % 20 == 0 else (english, 30, "en")]]
    rows += [(100 + i, " ".join(rng.choices(german, k=30)), "de") for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = rows_of(identify_languages(frame, frame.where("doc_id < 60")))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows if i >= 60)


@pytest.mark.parametrize("crowd", [2_000, 1], ids=["together", "crowded"])
def test_repeats_equal_brute_force(docs, crowd):
    texts = {i: t.encode() for i, t in texts_of(docs).items()}
    seen = Counter(t[a:a + 300] for t in texts.values() for a in range(len(t) - 299))
    got = rows_of(remove_repeats(docs, 300, crowd=crowd))
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for a in range(len(t) - 299):
            if seen[t[a:a + 300]] > 1:
                gone[a:a + 300] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (got[i]["n_removed"], got[i]["kept_sha256"]) == (gone.sum(), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("key", [F.xxhash64, lambda c: F.xxhash64(c) % 3], ids=["sound", "colliding"])
def test_copies_equal_brute_force(docs, key):
    texts = {i: t.encode().lower() for i, t in texts_of(docs).items()}
    last = {t: i for i, t in sorted(texts.items())}
    got, times = rows_of(find_copies(docs, key=key)), Counter(texts.values())
    for i, t in texts.items():
        assert tuple(got[i])[1:] == (last[t], times[t], last[t] == i, hashlib.sha256(t).hexdigest())


def test_directory_splits_overfull_buckets():
    cells = {0: 5, 1: 5, 6: 1, 7: 1}
    assert split_buckets(cells, 100, 3) == [(0, 0), (1, 0), (6, 0), (7, 0)]
    buckets = dict(split_buckets(cells, 5, 3))
    assert buckets[0] != buckets[1] and buckets[6] == buckets[7]


def test_near_copies_equal_brute_force(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        w = text.encode().lower().split()
        sets[i] = {tuple(w[a:a + 5]) for a in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = rows_of(find_near_copies(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(i, 1) for i in range(2, 41)} | {(i, 100) for i in range(101, 130)}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8))
    vectors = np.vstack([centres[i % 20] + rng.normal(size=8) * 0.25 for i in range(300)])
    vectors[7] = vectors[3]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1_000 + i, v) for i, v in enumerate(odd)]
    got = rows_of(find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shards=3), "vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert sum(got[i]["n_links"] for i in range(300)) >= 0.95 * links.sum()
    assert all(got[i]["n_links"] <= n for i, n in enumerate(links))
    assert all(tuple(got[1_000 + i]) == (1_000 + i, 0, 1_000 + i, True) for i in range(5))


def test_near_vectors_send_graphs_in_small_rows(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(60, 8)), 5, axis=0) + rng.normal(size=(300, 8)) * 0.01
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    sent = []
    monkeypatch.setattr("demandcast.llm.vectors.stored", lambda df, name: sent.append((name, stored(df, name))) or sent[-1][1])
    got = rows_of(find_near_vectors(rows, cosine=0.99, piece=1_000), "vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [got[i]["n_links"] for i in range(300)] == ((unit @ unit.T >= 0.99).sum(axis=1) - 1).tolist()
    sizes = [len(v) for row in dict(sent)["graphs"].collect() for v in row if isinstance(v, (bytes, bytearray))]
    assert len(sizes) > 16 and max(sizes) <= 1_000


def test_rare_links_are_found_in_a_poor_graph():
    rng = np.random.default_rng(0)
    unit = rng.normal(size=(3_000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    graph = SmallWorld(unit.astype(np.float32))
    # A tenth of the nodes is cut off on purpose, and only some of these have a partner.
    graph.layers[0][graph.layers[0] >= 2_700] = -1
    queries = rng.normal(size=(1_000, 64))
    queries[1:1_000:100] = unit[2_700:2_710] + 0.02 * rng.normal(size=(10, 64))
    queries = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
    query, node = find_neighbours(graph, queries, 0.9, sufficient_beam(graph, 0.9))
    assert set(zip(query.tolist(), node.tolist())) == {(1 + 100 * i, 2_700 + i) for i in range(10)}


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(5)
    good, bad = ["calm", "prose", "of", "the", "day"], ["BUY!!", "NOW!!", "the", "$$$"]
    rows = [(i, " ".join(rng.choices(bad if i % 3 == 0 else good, k=20)), "s", None) for i in range(240)]
    frame = spark.createDataFrame([*rows, (999, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, quality int")
    got = rows_of(score_quality(frame, labels))
    assert len(got) == 241 and sum(got[i]["good"] == (i % 3 > 0) for i in range(120, 240)) > 110


def test_quality_is_scored_with_a_single_bad_label(spark):
    rows = [(i, "BUY!! NOW!!" if i == 7 else "calm prose of the day", "s", None) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i != 7)) for i in range(40)], "doc_id long, quality int")
    got = rows_of(score_quality(frame, labels))
    assert all(r["score"] is not None for r in got.values()) and got[7]["score"] < got[50]["score"]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4_000)
    both = assign_shards(assign_shards(keys, "id", [1, 1, 2]), "id", [1, 1, 2, 1], "grown").toPandas()
    moved = both[both["shard"] != both["grown"]]
    assert (moved["grown"] == 3).all() and 600 < len(moved) < 1_000
    assert 1_850 < (both["shard"] == 2).sum() < 2_150


@needs_tokenizer
def test_pipeline_folds_repeated_rows_and_keeps_rows_without_id(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(TOKENIZER))
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(6)]
    rows = [(1, texts[0])] * 4 + [(None, t) for t in texts[1:4]] + [(i, texts[i]) for i in (4, 5)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = written(stage(spark, docs, ""), "stage")
    assert sorted(r["text"] for r in docs.collect()) == sorted(texts)
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == 6


def test_pipeline_keeps_texts_when_no_language_is_labelled(spark):
    rows = [(1, "stone", None), (2, "日本", None), (3, None, "en"), (4, "1984 …", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_pipeline_keeps_columns_of_any_name(spark):
    columns = ["copies", "copy", "copy_", "_row", "row", "rank", "size", "id", "kept"]
    rows = [(i, f"a stone in the river number {i}", "en", f"s{i % 2}", 1, *range(len(columns))) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *columns])
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = written(stage(spark, docs, ""), "stage")
        assert docs.columns[5:] == columns and docs.count()
        assert {tuple(r)[5:] for r in docs.collect()} == {tuple(range(len(columns)))}


def test_dropping_stored_tables_leaves_written_ones(spark):
    kept = written(stored(spark.range(3), "a"), "b")
    drop_stored(spark)
    assert kept.count() == 3


def test_texts_to_compare_are_found_by_their_bits(spark):
    rows = spark.range(5_000).withColumn("text", F.lit("x"))
    found = {r["id"] for r in with_ids_of(rows, spark.range(0, 5_000, 50)).collect()}
    assert set(range(0, 5_000, 50)) <= found and len(found) < 120


def test_repeats_in_rows_that_share_an_id_or_have_none(spark):
    rng = random.Random(8)
    own = ["".join(rng.choices("abcdefgh", k=900)) for _ in range(4)]
    passage = "".join(rng.choices("abcdefgh", k=500))
    rows = [(1, own[0] + passage), (1, passage + own[1][:30]), (None, own[2] + passage), (None, own[3]), (2, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 400).collect()
    # A letter next to the passage may agree by chance.
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"] // 10) for r in got) == [
        (0, 900, 0), (0, 1400, 50), (1, 530, 50), (1, 1400, 50), (2, 0, 0)]


def test_rows_of_frequent_and_rare_keys_are_found(spark):
    # Key 0 has half of all rows, the others a few each.
    rows = spark.range(6_000).withColumn("key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1_500))
    sizes = rows.groupBy("key").count()
    wanted = {r["key"] for r in sizes.collect() if r["key"] % 3 == 0}
    got = rows_with_keys(rows, sizes.where("key % 3 = 0"), ["key"], "count").collect()
    assert sorted(r["id"] for r in got) == sorted(r["id"] for r in rows.collect() if r["key"] in wanted)
