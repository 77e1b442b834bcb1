"""Corpus operators against brute force, round trips and held-out accuracy, on small rows that the tests build."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinelens.llm import (
    ann, language_id, lm_scoring, mixing, pieces, quality_rules, sharding, simhash, token_files, toxicity,
)

# Invented syllables, so that each made-up language has words of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re", "sen"], "bb": ["zup", "ix", "wob", "yeq", "grr", "ofh"]}


def invented(lang, words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Both languages, copies, a repeated row, NULLs, blanks, a very long text and clashing column names."""
    rows = [(i, invented("aa" if i % 3 else "bb", 5 + i % 60, i), "aa" if i % 3 else "bb", f"s{i % 4}", 1.0)
            for i in range(120)]
    rows += [(200 + i, rows[7][1], "aa", "s0", 1.0) for i in range(30)]
    rows += [(300, None, None, None, None), (301, "", "aa", None, None), (302, " \n\t ", "bb", "s1", 0.0),
             (303, "12 34 !!", "aa", "s1", 0.0), (None, rows[3][1], "bb", "s2", 0.0), rows[5], rows[5],
             (304, invented("aa", 30_000, 5), "aa", "s3", 0.0), (305, "Ünï  cødé\n你好 \U0001f600 x", "bb", "s3", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, score double")


def test_language_is_recognised_on_texts_not_learned_from(docs, empty):
    found = language_id.identify_languages(docs, language_id.learn_dictionaries(docs.where("doc_id % 2 = 0")))
    assert found.columns.count("score") == 1
    rows = {r.doc_id: r for r in found.collect()}
    tested = [r for i, r in rows.items() if i is not None and i % 2 and i < 120]
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.98 * len(tested)
    assert all(rows[i].lang_pred == "und" and rows[i].narrow for i in (300, 301, 302, 303))
    assert language_id.identify_languages(empty, language_id.learn_dictionaries(empty)).count() == 0


def test_a_stray_label_or_many_copies_leave_other_languages_alone(spark, docs):
    learned = docs.where("doc_id % 2 = 0 AND doc_id < 120").select("text", "lang")
    # Made-up labels: one language with a single short text, and one text copied far more often than rows are drawn.
    stray = spark.createDataFrame([("ka lo", "cc")] + [("zup ix wob", "bb")] * 3000, "text string, lang string")
    dictionaries = language_id.learn_dictionaries(learned.unionByName(stray))
    assert len(dictionaries["cc"].content) == 5
    assert min(len(dictionaries[k].content) for k in ("aa", "bb")) > 2000
    tested = docs.where("doc_id % 2 = 1 AND doc_id < 120")
    rows = language_id.identify_languages(tested, dictionaries).collect()
    assert sum(r.lang == r.lang_pred and not r.narrow for r in rows) >= 0.95 * len(rows)


def test_openings_that_texts_share_do_not_fill_the_dictionaries(spark):
    opening = invented("aa", 400, 1)  # longer than the part that a text gives
    rows = [(opening + " " + invented(lang, 2000, i), lang) for i in range(40) for lang in ("aa", "bb")]
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    words = dictionaries["bb"].content.decode().split()
    assert sum(any(s in w for s in SYLLABLES["bb"]) for w in words) > 0.6 * len(words)


def test_toxicity_finds_marked_words_and_equals_a_full_search(spark, docs, empty):
    # "vile" and "grim..." stand for insults; all texts are made up.
    rows = [(i, invented("aa", 40, i) + (f" vile{i % 3 * 'x'} grim{invented('aa', 1, i)}" if i % 4 == 0 else ""))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    odd = spark.createDataFrame([(0, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    index = toxicity.learn_examples(table, labels.where("doc_id < 300").unionByName(odd))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(table.unionByName(docs.select("doc_id", "text").where(
        "doc_id = 300 OR doc_id = 301")), index).where("doc_id >= 300").collect()}
    assert all((scored[i].score >= 0.7) == (i % 4 == 0) for i in range(302, 400))
    dense = np.zeros((len(index.terms), len(index.toxic)))
    for term in range(len(index.terms)):
        part = slice(index.starts[term, 0], index.starts[term, -1])
        dense[term, index.posted[part]] = index.weights[part]
    for i in range(300, 400, 4):
        ids, values = index.vector(toxicity.text_terms(rows[i][1]))
        got = index.nearest(ids, values, 15)[1]
        assert np.allclose(got, np.sort(values @ dense[ids])[::-1][:len(got)])
    assert toxicity.learn_examples(empty, labels) is None
    assert toxicity.score_toxicity(empty, None).count() == 0


def test_language_model_beats_word_counts_and_is_normalised(docs, texts, empty):
    got = lm_scoring.score_texts(docs, F.col("doc_id") % 5 != 0)
    tokens = [(i, (t or "").encode().lower().split() + [b""]) for i, t in texts]
    counts = Counter(w for i, ws in tokens if i is not None and i % 5 for w in ws)
    total = sum(counts.values())
    scale = total + 0.1 * (len(counts) + 1)
    want = sorted((i or -1, len(ws), sum(w in counts for w in ws), total,
                   round(sum(math.log10((counts[w] + 0.1) / scale) for w in ws), 5)) for i, ws in tokens)
    rows = got.collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows) == want
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    table = lm_scoring.train(np.array([0, 5, 7]), np.array([3, 1, 9]), 3, steps=20)
    assert np.allclose((10 ** table).sum(axis=1), 1)
    assert lm_scoring.score_texts(empty, F.lit(True)).count() == 0


def test_the_word_before_changes_the_choice_within_a_group(spark):
    rows = [("red boat blue goat " * 5 + "some moat",)] * 40  # "boat", "goat" and "moat" share an ending
    table = spark.createDataFrame(rows, "text string")
    units = lm_scoring.choose_units(lm_scoring.count_words(table), unit_words=1, groups=4, vector_count=50)
    _, pairs = lm_scoring.count_contexts(table, units)
    factors, sums = lm_scoring.train_choices(*pairs, units)
    word = {w.decode(): i for w, i in units.words.items()}
    assert "moat" in word and word["moat"] >= units.vectors > max(word["boat"], word["goat"])
    unit = units.unit_of[word["boat"]]
    assert unit == units.unit_of[word["moat"]]

    def chance(before, w):
        factor = factors[word[before], word[w]] if word[w] < units.vectors else 0
        return (units.counts[word[w]] + 0.1) * 10 ** float(factor - sums[word[before], unit])
    assert chance("red", "boat") > 0.7 and chance("blue", "goat") > 0.7
    # What is missing to one is the share of unseen words.
    assert sum(chance("red", w) for w in ("boat", "goat", "moat")) == pytest.approx(1, abs=0.01)


def test_text_measures_match_brute_force(spark, docs, texts, empty):
    more = spark.createDataFrame([(900, "a b c d e a b c d e a b"), (901, "x\nx\n\n \n \nx y\nx"), (902, "# a$ <b> a|b")],
                                 "doc_id long, text string")
    table = docs.select("doc_id", "text").unionByName(more)
    measured = quality_rules.measure_texts(table)

    def measure(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        at = {}
        for i in range(len(words) - 4):
            at.setdefault(tuple(words[i:i + 5]), []).append(i)
        repeated = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated))
    both = texts + [(r.doc_id, r.text) for r in more.collect()]
    got = [(r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in measured.collect()]
    assert sorted(got) == sorted((i or -1, *measure(t)) for i, t in both)
    rules = quality_rules.default_rules()
    order = quality_rules.order_rules(table, rules)
    kept = [{r.doc_id for r in quality_rules.apply_rules(measured, rules, o).where("rejected_by IS NULL").collect()}
            for o in (order, order[::-1])]
    assert kept[0] == kept[1] and 902 not in kept[0] and 50 in kept[0]
    assert quality_rules.order_rules(empty, rules) == sorted(rules)
    settled = quality_rules.apply_rules(measured, rules, order, settled=F.col("n_words") < 10)
    assert settled.where("n_words < 10 AND rejected_by IS NOT NULL").count() == 0
    assert settled.where("rejected_by IS NULL AND doc_id = 902").count() == 1


def test_raked_weights_reach_all_targets(spark, docs, empty):
    cells = spark.createDataFrame([("a", "x", "t", 10), ("a", "y", "t", 70), ("b", "x", None, 15), ("b", "y", "t", 5),
                                   ("a", "x", None, 9)], "source string, lang string, topic string, tokens long")
    fitted = mixing.rake(cells, {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.6, "y": 0.4}}, temper=1.0).collect()
    total = sum(r.weight for r in fitted)
    assert sum(r.weight for r in fitted if r.source == "a") == pytest.approx(0.5 * total, rel=1e-3)
    assert sum(r.weight for r in fitted if r.lang == "x") == pytest.approx(0.6 * total, rel=1e-3)
    wide = mixing.count_tokens(mixing.add_topic(docs))
    drawn = mixing.draw_mixture(wide).collect()
    assert len(drawn) == docs.count() and max(r.probability for r in drawn) == pytest.approx(1)
    assert not any(r.drawn for r in drawn if r.n_tokens == 0)
    assert mixing.draw_mixture(mixing.count_tokens(mixing.add_topic(empty))).count() == 0


def test_raking_goes_on_until_languages_and_topics_fit_too(spark):
    cells = spark.createDataFrame([("a", "x", "t", 900), ("a", "x", "u", 20), ("a", "y", "t", 30), ("a", "y", "u", 400)],
                                  "source string, lang string, topic string, tokens long")
    wanted = {"lang": {"x": 0.2, "y": 0.8}, "topic": {"t": 0.7, "u": 0.3}}
    fitted = mixing.rake(cells, wanted).collect()
    total = sum(r.weight for r in fitted)
    for dimension, shares in wanted.items():
        for value, share in shares.items():
            assert sum(r.weight for r in fitted if r[dimension] == value) == pytest.approx(share * total, rel=1e-3)


def test_a_tiny_source_stays_whole_without_thinning_the_others(spark):
    rows = [(i, f"s{min(i % 10, 4)}", "x" if i % 3 else "y", "t", 1000) for i in range(3000)]
    kept = []
    for more in ([], [(3000, "tiny", "x", "t", 1), (3001, "s1", "rare", "t", 1)]):
        docs = spark.createDataFrame(rows + more, "doc_id long, source string, lang string, topic string, n_tokens long")
        drawn = mixing.draw_mixture(docs, budget_share=0.7).collect()
        assert all(r.probability == pytest.approx(1) for r in drawn if r.doc_id >= 3000)
        kept.append(sum(r.probability * r.n_tokens for r in drawn) / sum(r.n_tokens for r in drawn))
    assert kept == pytest.approx([0.7, 0.7], rel=1e-3)


def test_topics_follow_the_words_and_given_ones_stay(spark):
    # Made-up texts on two subjects, all laid out alike.
    rng = random.Random(1)
    subjects = [[f"{name}{i}" for i in range(20)] for name in ("boat", "soup")]
    rows = [(i, " ".join(rng.choices(subjects[i % 2], k=40))) for i in range(200)] + [(200, None), (201, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.topic for r in mixing.add_topic(table, topics=2).collect()}
    assert found[200] is None and found[201] is None
    assert len({found[i] for i in range(0, 200, 2)}) == len({found[i] for i in range(1, 200, 2)}) == 1
    assert found[0] != found[1]
    given = table.withColumn("topic", F.lit("sailing"))
    assert {r.topic for r in mixing.add_topic(given).collect()} == {"sailing"}


def test_pieces_equal_the_library_and_decode_to_the_text(docs, empty):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = pieces.PieceModel.load(path)
    for r in pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect():
        assert r.pieces == library.encode(r.text or "") and r.decoded == (r.text or "")
    assert pieces.encode_pieces(empty, model).count() == 0


def test_pieces_are_decoded_from_arrays():
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "Two words, é and \U0001f600"
    ids = np.frombuffer(model.encode([text])[0], "<i4")
    assert model.decode(ids) == model.decode(ids.tolist()) == text
    assert model.decode(ids[:0]) == model.decode(None) == ""


def test_unigram_pieces_take_the_best_sum_of_scores():
    table = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -3.5, "▁a": -3.0, "ba": -7.0, "bab": -8.0}
    model = pieces.PieceModel(list(table), np.array(list(table.values())), np.arange(1, 8), {}, 0, False, True)

    def best(text):
        found = [(0.0, [])]
        for i in range(1, len(text) + 1):
            found.append(max((found[i - n][0] + table[text[i - n:i]], found[i - n][1] + [text[i - n:i]])
                             for n in (1, 2, 3) if n <= i and text[i - n:i] in table))
        return found[-1][0]
    for text in ("a", "abab", "babab", "bbaab"):
        ids = np.frombuffer(model.encode([text])[0], "<i4")
        assert "".join(model.pieces[i - 1] for i in ids) == "▁" + text
        assert model.scores[ids - 1].sum() == pytest.approx(best("▁" + text))


def test_simhash_groups_match_all_pairs(docs, texts, empty, monkeypatch):
    for split_above in (4096, 1):
        monkeypatch.setattr(simhash, "SPLIT_ABOVE", split_above)
        got = simhash.near_duplicate_groups(docs, radius=5)
        prints = [simhash.fingerprint(t) for _, t in texts]
        root = list(range(len(texts)))

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for i in range(len(texts)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= 5:
                    root[find(i)] = find(j)
        smallest = {}
        for i, (doc_id, _) in enumerate(texts):
            if doc_id is not None:
                smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
        want = sorted((d or -1, smallest[find(i)]) for i, (d, _) in enumerate(texts))
        assert sorted((r.doc_id or -1, r.component_id) for r in got.collect()) == want
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3, 6])
def test_bit_sliced_distances_match_popcounts(radius):
    rng = random.Random(radius)
    prints, group = [], []
    for g, size in enumerate([1, 2, 64, 65, 200]):
        centre = rng.getrandbits(64)
        prints += [centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for _ in range(size)]
        group += [g] * size
    got = {p for a, b in simhash.close_pairs(np.array(prints, np.uint64), np.array(group), radius)
           for p in zip(a.tolist(), b.tolist())}
    assert got == {(i, j) for j in range(len(prints)) for i in range(j)
                   if group[i] == group[j] and (prints[i] ^ prints[j]).bit_count() <= radius}


def test_token_files_hold_the_library_ids_in_order(spark, docs, texts, empty, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, path, f"file://{scratch}/tokens")
    want, start = [], 0
    for doc_id, text in sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "")):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    got = token_files.read_token_files(spark, f"file://{scratch}/tokens").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    token_files.write_token_files(empty, path, f"file://{scratch}/none")
    assert token_files.read_token_files(spark, f"file://{scratch}/none").count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(docs, empty):
    small = docs.where("doc_id IS NULL OR doc_id != 304")
    rows = sharding.assign_shards(small, 4).collect()
    assert len(rows) == small.count()
    load = Counter()
    for r in rows:
        load[r.shard] += r["size"]
    assert max(load.values()) - min(load.values()) <= max(r["size"] for r in rows)
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    copies = {r.shard for r in rows if r.doc_id in range(200, 230)}
    assert len(copies) == 1
    assert sharding.assign_shards(empty, 4).count() == 0


def test_neighbours_reach_the_recall_and_leave_odd_vectors_out(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=8).astype(float).tolist()) for i in range(3000)]
    vectors += [(3000 + i, vectors[20][1]) for i in range(50)]
    odd = [(4000, None), (4020, [0.0] * 8), (4040, [float("nan")] * 8), (4060, [None] * 8), (4080, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    asks = F.col("vec_id") % 20 == 0
    got = {}
    for r in ann.nearest_neighbours(table, asks, k=10, rows_per_leaf=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids = np.array([i for i, _ in vectors])
    matrix = np.array([v for _, v in vectors], np.float32).astype(float)
    hits = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[i]
        best = [j for j in np.lexsort((ids, -scores.round(9))) if j != i][:10]
        hits += len({int(ids[j]) for j in best} & {v for v, _ in got[int(ids[i])]})
        assert all(s == pytest.approx(scores[v]) for v, s in got[int(ids[i])])
    assert hits >= 0.9 * 10 * len(got) and not any(i >= 4000 for i in got)
    few = ann.nearest_neighbours(table.where("vec_id < 3"), asks, k=10).collect()
    assert [(r.query_id, r["rank"]) for r in few] == [(0, 1), (0, 2)]
    assert ann.nearest_neighbours(table.where("vec_id < 0"), asks).count() == 0


def test_topics_are_learned_from_all_different_texts(spark, monkeypatch):
    learned = []

    class Counting(mixing.KMeans):
        def fit(self, dataset, params=None):
            learned.append(dataset.count())
            return super().fit(dataset, params)

    monkeypatch.setattr(mixing, "KMeans", Counting)
    docs = spark.range(24_000).selectExpr("id doc_id", "concat('word', id % 12000, ' sea') text")
    mixing.add_topic(docs, topics=2)
    assert learned == [12_000]


def test_each_text_is_hashed_once_for_its_topic(spark):
    hashed = spark.sparkContext.accumulator(0)

    def counted(text):
        hashed.add(1)
        return text

    # Made-up texts; reading a text counts as a step towards its hash.
    docs = spark.range(300).selectExpr("id doc_id", "concat('word', id, ' sea') raw").repartition(2)
    docs = docs.select("doc_id", F.udf(counted, "string").asNondeterministic()("raw").alias("text"))
    found = mixing.add_topic(docs, topics=2, keep_text=False)
    assert found.columns == ["doc_id", "topic"] and found.where("topic IS NOT NULL").count() == 300
    assert hashed.value == 300


def test_few_cells_are_raked_without_a_job_per_sweep_and_as_many_cells_are(spark, monkeypatch):
    rng = random.Random(3)
    cells = spark.createDataFrame(
        [(f"s{i}" if i else None, f"l{j}" if j else None, k or None, int(10 ** rng.uniform(0, 6)))
         for i in range(6) for j in range(3) for k in range(5) if rng.random() < 0.7],
        "source string, lang string, topic int, tokens long")
    half = 0.5 * sum(r.tokens for r in cells.collect())
    staged = []
    write = mixing.stage
    monkeypatch.setattr(mixing, "stage", lambda df, name: staged.append(name) or write(df, name))

    def weights(budget):
        return {(r.source, r.lang, r.topic): r.weight for r in mixing.rake(cells, budget=budget, tolerance=0.1).collect()}

    few = [weights(budget) for budget in (None, half)]
    assert "raking" not in staged
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    for budget, found in zip((None, half), few):
        assert weights(budget) == pytest.approx(found, rel=1e-6)
    assert "raking" in staged


def test_tokens_are_counted_between_any_white_space(spark):
    texts = [None, "", " \n\t ", "one", "\n two\r\n words\t", " a  b\u00a0c \x0b d "]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = mixing.count_tokens(table).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [0, 0, 0, 1, 2, 3]
