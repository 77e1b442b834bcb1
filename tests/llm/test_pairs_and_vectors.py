"""Whitening, near duplicates by shared shingles and tokenizer alignment against plain versions of the same work."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinelens.llm import alignment, minhash, whitening


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies around the threshold, a chain of them, short, blank and very long ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]

    def near(text, changes):
        found = text.split()
        for _ in range(changes):
            found[rng.randrange(len(found))] = rng.choice(words)
        return " ".join(found)

    base = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    texts = base + [near(base[i % 6], i % 9) for i in range(300)]
    for _ in range(12):
        texts.append(near(texts[-1], 2))
    texts += [base[0], base[0].upper(), base[0].replace(" ", "\n "), "one two", "One  two", "one", "", " \t ", None, None,
              " ".join(rng.choices(words, k=40_000)), "é😀 \x00 <s> <|endoftext|>   x", "a▁b c"]
    rows = [(i if i % 50 else None, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1), (7, texts[8], 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_shingles int").cache()


def by_brute_force(rows, percent):
    sets = [frozenset(minhash.shingle_hashes(t).tolist()) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return Counter((doc_id, len(sets[i]), smallest.get(find(i)) if sets[i] else doc_id) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("members, task_sets", [(256, 512), (3, 20)])
def test_groups_equal_those_of_all_pairs(docs, monkeypatch, members, task_sets):
    monkeypatch.setattr(minhash, "KEY_MEMBERS", members)
    monkeypatch.setattr(minhash, "TASK_SETS", task_sets)
    got = minhash.similar_documents(docs, percent=85)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert got.columns == ["doc_id", "n_shingles", "component_id", "component"]
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == by_brute_force(rows, 85)


def test_no_documents_and_no_words_give_no_groups(docs):
    assert minhash.similar_documents(docs.where("false")).count() == 0
    assert {r.component for r in minhash.similar_documents(docs.where("text IS NULL")).collect()} == {None}


@pytest.mark.parametrize("radius", [0, 5, 13, 25])
def test_signatures_within_the_radius_share_a_key(radius):
    rng = np.random.default_rng(radius)
    left = rng.integers(0, 1 << 16, (300, minhash.HASHES)).astype(np.uint16)
    right = left.copy()
    for row in right:
        row[rng.choice(minhash.HASHES, radius, replace=False)] += 1
    keys = zip(minhash.signature_keys(left, radius), minhash.signature_keys(right, radius))
    assert all(np.intersect1d(a, b).size for a, b in keys)
    assert minhash.radius_for(1.0) == 0


def plain_whitening(vectors, weights):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float))
    centred = x - np.average(x, axis=0, weights=weights)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True, fweights=weights))
    return np.abs(centred @ directions / np.sqrt(values))[:, ::-1], values[::-1] / values.sum()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=6).tolist(), 5) for i in range(500)]
    rows += [(500 + i, rows[3][1], 5) for i in range(200)] + [rows[4], (None, rows[5][1], None)]
    odd = [(900, None, 1), (901, [float("nan")] + [0.0] * 5, 1), (902, [None] + [0.0] * 5, 1), (903, [], 1),
           (904, [float("inf")] * 6, 1), (905, [1.0], 1)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int")


@pytest.mark.parametrize("hot_share", [1e-4, 0.1])
@pytest.mark.parametrize("weights", ["copies", "one"])
def test_whitened_vectors_equal_plain_algebra(vectors, monkeypatch, weights, hot_share):
    monkeypatch.setattr(whitening, "HOT_SHARE", hot_share)
    rows, table = vectors
    got = whitening.whiten(table, components=4, weights=weights).collect()
    assert Counter(r.vec_id for r in got) == Counter(r[0] for r in rows)
    distinct = {tuple(v): 0 for _, v, _ in rows}
    for _, v, _ in rows:
        distinct[tuple(v)] += 1
    fit = list(distinct.values()) if weights == "copies" else [1] * len(distinct)
    want, shares = plain_whitening(list(distinct), fit)
    steps = np.floor(64 * np.array(list(distinct), np.float32).astype(float)).astype(int)
    far = ((sum(fit) * steps - np.array(fit) @ steps) ** 2).sum(axis=1)
    expected = {tuple(np.float32(v).tolist()): (w[:4], int(d)) for v, w, d in zip(distinct, want, far)}
    for r in got:
        values, deviation = expected[tuple(r.embedding)]
        assert np.allclose(np.abs(r.whitened), values, atol=1e-9) and r.deviation == deviation
        assert r.n == sum(fit) and np.allclose(r.explained, shares[:4]) and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(vectors):
    table = vectors[1]
    same = whitening.whiten(table.where("vec_id >= 500 AND vec_id < 510")).collect()
    assert len(same) == 10 and all(r.whitened == [] and r.deviation == 0 for r in same)
    assert whitening.whiten(table.where("vec_id > 890")).count() == 1
    assert whitening.whiten(table.where("false")).count() == 0


def test_deviations_stay_exact_beyond_64_bits(spark):
    table = spark.createDataFrame([(0, [2.0 ** 40, 0.0]), (1, [-2.0 ** 40, 1.0]), (2, [0.0, 0.0])],
                                  "vec_id long, embedding array<double>")
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(table).collect()}
    assert got == {0: (3 * 2 ** 46) ** 2 + 64 ** 2, 1: (3 * 2 ** 46) ** 2 + 128 ** 2, 2: 64 ** 2}


def plain_alignment(text, a, b, a_bytes, b_bytes):
    """Groups and links of one text from the ends of all tokens."""
    ends = [np.cumsum([len(t[i]) for i in ids]).tolist() for ids, t in ((a, a_bytes), (b, b_bytes))]
    groups, links, i, j = [], Counter(), 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
        groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
        links.update((x, y) for x in a[i:k] for y in b[j:m])
        i, j = k, m
    return ";".join(groups), links


@pytest.mark.parametrize("counted_at_once", [4_000_000, 500])
def test_aligned_tokens_equal_a_plain_comparison(docs, monkeypatch, counted_at_once):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    monkeypatch.setattr(alignment, "COUNTED_AT_ONCE", counted_at_once)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    pair = alignment.TokenizerPair.load(*paths)
    library_a, library_b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    library_a.encode_special_tokens = True
    some = docs.where("doc_id IS NULL OR doc_id % 10 < 3 OR doc_id > 310").select("doc_id", "text")
    texts = [r.text for r in some.collect()]
    want, held = [], Counter()
    for text in texts:
        a = library_a.encode(" " + (text or ""), add_special_tokens=False).ids if text and "▁" not in text else []
        b = library_b.encode(text) if a else []
        groups, links = plain_alignment(text, a, b, pair.a_bytes, pair.b_bytes)
        held.update(set(links))
        want.append((len(a), len(b), groups, links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    expected = Counter((a, b, groups, sum(links.values()), sum(n for p, n in links.items() if held[p] == best[p[0]]),
                        sum(n * held[p] for p, n in links.items())) for a, b, groups, links in want)
    got = alignment.count_links(alignment.align_tokens(some, pair).cache()).collect()
    assert Counter((r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in got) == expected


def test_alignment_of_nothing(docs):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    pair = alignment.TokenizerPair.load(*paths)
    for table in (docs.where("false"), docs.where("text IS NULL")):
        found = alignment.count_links(alignment.align_tokens(table.select("doc_id", "text"), pair))
        assert found.count() == table.count() and found.where("count_sum > 0").count() == 0
