"""Whitening, exact top products and token alignment on small made-up rows, against plain computations."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from demandcast.llm import bit_slices, tree_sums
from demandcast.llm.alignment import align_tokenizers
from demandcast.llm.bit_slices import BitSlices, find_top_products, signed_digits
from demandcast.llm.perfect_hash import PerfectHash
from demandcast.llm.spectral import eigenvectors
from demandcast.llm.whitening import whiten_vectors

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(PIECES), reason="TOKENIZER_DIR names no vocabularies")
VECTORS = "vec_id long, embedding array<float>, x string, n string, block int, component int, rank int"


def made_up_vectors() -> list[tuple[int | None, list | None]]:
    """Random vectors with copies, and odd ones that take no part; made up for these tests."""
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * [1, .5, .4, .3, .2, .1]).tolist()) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(30)]
    nan, inf = float("nan"), float("inf")
    return rows + [(300, None), (301, []), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [nan] * 6), (304, [0.0, 0.0, 0.0, -inf, 0.0, 0.0]), (305, [1.0, 2.0]),
                   (350, [0.0] * 6)]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, v, "x", "n", 1, 2, 3) for i, v in made_up_vectors()]
    return spark.createDataFrame(rows, VECTORS).repartition(3).cache()


def whole_vectors():
    return {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in made_up_vectors()
            if v and len(v) == 6 and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("matrix", [
    np.diag([1.0, 2, 3]), np.eye(4), np.zeros((3, 3)), np.ones((5, 5)), np.diag(10.0 ** -np.arange(12)),
    *[x.T @ x for x in map(np.random.default_rng(1).normal, [0] * 4, [1] * 4, [(9, 3), (40, 20), (5, 20), (300, 64)])]], ids=str)
def test_eigenvectors_of_symmetric_matrices(matrix):
    values, found = eigenvectors(matrix)
    scale = max(np.abs(matrix).max(), 1e-300) * len(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * scale)
    assert np.abs(matrix @ found - found * values).max() < 1e-13 * scale
    assert np.abs(found.T @ found - np.eye(len(matrix))).max() < 1e-13


def test_whitening_equals_plain_algebra(vectors):
    whole = whole_vectors()
    fit = np.unique(list(whole.values()), axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {(r["vec_id"], r["component"]): r for r in whiten_vectors(vectors).collect()}
    assert set(got) == {(i, c) for i in whole for c in (1, 2, 3, 4)}
    for c in (1, 2, 3, 4):
        want = {i: (x - fit.mean(axis=0)) @ directions[:, -c] / values[-c] ** 0.5 for i, x in whole.items()}
        sign = np.sign(want[0] * got[0, c]["whitened"])
        for i, x in whole.items():
            r = got[i, c]
            assert r["whitened"] == pytest.approx(sign * want[i], abs=1e-9)
            assert (r["n"], r["deviation"]) == (len(fit), ((len(fit) * x - fit.sum(axis=0)) ** 2).sum())
            assert r["explained"] == pytest.approx(values[-c] / values.sum()) and r["identity_error"] < 1e-9


def test_whitening_of_tables_without_variance(vectors):
    assert whiten_vectors(vectors.limit(0)).count() == 0
    assert whiten_vectors(vectors.where("vec_id >= 200 and vec_id < 300")).count() == 0


def test_deviation_is_exact_beyond_doubles(spark):
    rows = spark.createDataFrame([(i, [3e5 + i, float(i % 7)]) for i in range(100)], "vec_id long, embedding array<double>")
    x = [(int(256 * (3e5 + i)), 256 * (i % 7)) for i in range(100)]
    want = {i: sum((100 * v[d] - sum(u[d] for u in x)) ** 2 for d in (0, 1)) for i, v in enumerate(x)}
    assert {r["vec_id"]: r["deviation"] for r in whiten_vectors(rows, components=1).collect()} == want


def test_sums_are_added_in_groups(spark, monkeypatch):
    monkeypatch.setattr(tree_sums, "FAN", 3)
    got = tree_sums.tree_sum(spark.range(100, numPartitions=20), lambda batches: np.array([[sum(b.num_rows for b in batches), 1]]))
    assert got.tolist() == [[100, 20]]


def test_signed_digits_add_up():
    for n in range(-300, 300):
        assert sum((-1 if negative else 1) << shift for shift, negative in signed_digits(n)) == n


def test_bit_slices_equal_plain_products():
    rng = np.random.default_rng(3)
    for count, spread in ((1, 5), (63, 300), (200, 2), (1000, 40)):
        rows = rng.integers(-spread, spread, (count, 7))
        slices = BitSlices.of(rows)
        for query in rng.integers(-spread, spread, (10, 7)):
            scores, own = rows @ query, int(rng.integers(count))
            best = [i for i in np.lexsort((np.arange(count), -scores)) if i != own][:5]
            found, values = slices.top(query.tolist(), 5, own)
            assert sorted(found) == sorted(best) and sorted(values) == sorted(scores[best])


@pytest.mark.parametrize("block", [1 << 16, 40], ids=["one block", "many blocks"])
def test_top_products_equal_brute_force(vectors, monkeypatch, block):
    monkeypatch.setattr(bit_slices, "BLOCK_ROWS", block)
    monkeypatch.setattr(bit_slices, "QUERIES", 3)
    whole, want = whole_vectors(), {}
    for q in (i for i in whole if i % 25 == 0):
        order = sorted((-int(x @ whole[q]), i) for i, x in whole.items() if i != q)[:5]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(order, 1)}
    queries = vectors.where("vec_id % 25 = 0")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in find_top_products(vectors.union(vectors), queries).collect()}
    assert got == want


def test_top_products_of_few_or_no_rows(vectors):
    few = vectors.where("vec_id in (0, 1, 2)")
    assert sorted(tuple(r)[:3] for r in find_top_products(few, few).drop("score").collect()) == sorted(
        (q, rank, i) for q in (0, 1, 2) for rank, i in enumerate(sorted({0, 1, 2} - {q}, key=lambda i: (
            -int(whole_vectors()[q] @ whole_vectors()[i]), i)), 1))
    assert find_top_products(few.limit(0), few).count() == find_top_products(few, few.limit(0)).count() == 0


def test_perfect_hash_numbers_known_keys_only():
    keys = np.random.default_rng(1).choice(1 << 40, 5000, replace=False)
    numbered = PerfectHash(np.append(keys, keys[:9]))
    assert sorted(numbered(keys)) == list(range(5000)) and (numbered(np.setdiff1d(np.arange(1000), keys)) == -1).all()
    assert (PerfectHash(np.zeros(0, np.int64))(keys[:3]) == -1).all()


def made_up_texts() -> list[str | None]:
    """Texts in several scripts, odd ones among them; made up for these tests."""
    rng = random.Random(5)
    words = ["stone", "River", "unbelievably", "  ", "\n\n", "1984", "café", "日本語", "🙂", "don't", "<|endoftext|>", "<s>", "<0x41>", "\t", "naïve,"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 60]))) for _ in range(40)]
    return texts + [None, "", " ", "  two", "\n", "▁", "a ▁ b", "\x00", "é", "long " * 5_000, "x" * 3_000, texts[0], texts[0]]


def plain_alignment(texts):
    """For each text its ids, links and groups, from the libraries and a loop over bytes."""
    bpe, pieces = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    bpe.encode_special_tokens = True
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b) if b in plain else chr(256 + others.index(b)): b for b in range(256)}
    out = []
    for text in texts:
        a = bpe.encode(f" {text or ''}", add_special_tokens=False)
        a = list(zip(a.ids, [bytes(byte_of[c] for c in t) for t in a.tokens]))
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, pieces.id_to_piece(i)) for i in pieces.encode(text or ""))]
        if not text or b"".join(t for _, t in b) != f" {text}".encode():
            out.append(([], [], [], []))
            continue
        ends = [{}, {}]
        for found, tokens in zip(ends, (a, b)):
            at = 0
            for i, token in tokens:
                at += len(token)
                found[at] = i
        links, groups, waiting, at = [(ends[0][e], ends[1][e]) for e in sorted(set(ends[0]) & set(ends[1]))], [], list(b), 0
        own, reach = [], 0
        for i, token in a:
            own.append(i)
            at += len(token)
            if at in ends[1]:
                other = []
                while reach < at:
                    j, piece = waiting.pop(0)
                    other.append(j)
                    reach += len(piece)
                groups.append(",".join(map(str, own)) + "|" + ",".join(map(str, other)))
                own = []
        out.append((a, b, links, groups))
    return out


@needs_tokenizers
def test_alignment_equals_a_plain_loop(spark):
    texts = made_up_texts()
    want = plain_alignment(texts)
    counts = Counter(link for _, _, links, _ in want for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, groups string").repartition(3)
    got = {r["doc_id"]: r for r in align_tokenizers(rows, BPE, PIECES).collect()}
    assert sum(not w[0] for w in want) >= 3 and len(got) == len(texts)
    for i, (a, b, links, groups) in enumerate(want):
        r, whole = got[i], ";".join(groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"]) == (len(a), len(b), len(groups), len(links), whole), texts[i]
        assert r["groups_sha256"] == (hashlib.sha256(whole.encode()).hexdigest() if whole else "")
        assert r["n_best"] == sum(counts[x] == best[x[1]] for x in links) and r["count_sum"] == sum(counts[x] for x in links)
    assert align_tokenizers(rows.limit(0), BPE, PIECES).count() == 0
