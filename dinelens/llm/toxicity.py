"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled texts is kept as TF-IDF vectors over the terms that
separate the classes: words, and word beginnings for languages that inflect.
The vectors lie in an inverted index cut into blocks of examples; each term
holds its largest weight per block.  For a text, the sum of query weight times
block maximum bounds every cosine in a block, so blocks are scored from the
highest bound down, in growing batches, until no block can improve the nearest
neighbours: the result equals a full search.  Neighbours vote by similarity, and votes map to
probabilities measured on the examples themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.llm.common import add_text_columns

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
BLOCK = 64
BLOCKS_AT_FIRST = 8  # blocks scored together; each further batch is twice as large
NEIGHBOURS = 15
EVIDENCE = 3
FIELDS = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("evidence", T.ArrayType(T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("toxic", T.IntegerType()),
        T.StructField("similarity", T.DoubleType())]))),
])
_EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))


def text_terms(text: str | None, heads: set[str] | None = None) -> Counter:
    """Terms of a text with their counts: words, and the beginnings of longer words, marked by a star.

    `heads` (first letters of all terms of interest) skips words that cannot match.
    """
    terms: Counter = Counter()
    for word, times in Counter(WORD.findall(text.lower()) if text else ()).items():
        if heads is None or word[:BEGINNINGS[0]] in heads:
            terms[word] += times
            for n in BEGINNINGS:
                if len(word) >= n:
                    terms[word[:n] + "*"] += times
    return terms


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, with each term's largest weight per block of examples."""

    terms: dict[str, int]
    idf: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    posted: np.ndarray  # example numbers, by term and then by example
    weights: np.ndarray  # weights beside them
    starts: np.ndarray  # terms x (blocks + 1): where a term's examples of each block begin
    block_max: np.ndarray  # terms x blocks
    class_weight: np.ndarray  # corpus share of a class over its share of the examples
    vote_scores: np.ndarray | None = None
    silent_score: float = 0.5

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and unit TF-IDF weights."""
        at = [(self.terms[t], n) for t, n in counts.items() if t in self.terms]
        if not at:
            return np.zeros(0, int), np.zeros(0)
        ids = np.array([a for a, _ in at])
        values = (1 + np.log([n for _, n in at])) * self.idf[ids]
        return ids, values / np.linalg.norm(values)

    def nearest(self, ids: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k nearest examples, exactly; ties go to the lower number."""
        bounds = values @ self.block_max[ids]
        blocks = np.argsort(-bounds, kind="stable")[:np.count_nonzero(bounds > 0)]
        found, scores = np.zeros(0, int), np.zeros(0)
        first, step = 0, BLOCKS_AT_FIRST
        while first < len(blocks):
            some = blocks[first:first + step]
            if len(found) == k:
                # A hair above the bound, so that rounding can't hide a tie.
                some = some[bounds[some] + 1e-9 >= scores[-1]]
                if not len(some):
                    break
            hit, cosines = self._cosines(ids, values, some)
            found, scores = np.concatenate([found, hit]), np.concatenate([scores, cosines])
            best = np.lexsort((found, -scores.round(12)))[:k]
            found, scores = found[best], scores[best]
            first, step = first + step, 2 * step
        return found, scores

    def _cosines(self, ids: np.ndarray, values: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of all examples in `blocks` that share a term with the query."""
        begin = self.starts[ids[:, None], blocks].ravel()
        sizes = self.starts[ids[:, None], blocks + 1].ravel() - begin
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(begin - ends + sizes, sizes)
        cosines = np.bincount(self.posted[at], np.repeat(np.repeat(values, len(blocks)), sizes) * self.weights[at])
        hit = np.flatnonzero(cosines > 0)
        return hit, cosines[hit]

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic neighbours, weighted by closeness and by how common each class really is."""
        weight = self.class_weight[self.toxic[found]] / (1.05 - np.minimum(cosines, 1))
        return float(weight @ self.toxic[found] / weight.sum())

    def calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Measures how often each level of vote is right, leaving out the example that asks."""
        right, total, silent = np.zeros(11), np.zeros(11), np.zeros(2)
        for i, (ids, values) in enumerate(vectors):
            label, weight = self.toxic[i], self.class_weight[self.toxic[i]]
            found, cosines = self.nearest(ids, values, NEIGHBOURS + 1) if len(ids) else (ids, values)
            others = found != i
            if not others.any():
                silent += weight * np.array([label, 1])
                continue
            level = round(10 * self.vote(found[others][:NEIGHBOURS], cosines[others][:NEIGHBOURS]))
            right[level] += weight * label
            total[level] += weight
        levels = np.arange(11) / 10
        self.vote_scores = np.maximum.accumulate((right + levels / 2) / (total + 0.5))
        of_class = self.class_weight * np.bincount(self.toxic, minlength=2)
        self.silent_score = float((silent[0] + of_class[1] / of_class.sum()) / (silent[1] + 1))

    def score(self, counts: Counter) -> tuple[float, list[dict]]:
        ids, values = self.vector(counts)
        found, cosines = self.nearest(ids, values, NEIGHBOURS) if len(ids) else (ids, values)
        if not len(found):
            return self.silent_score, []
        score = float(np.interp(self.vote(found, cosines), np.arange(11) / 10, self.vote_scores))
        return score, [{"doc_id": int(self.doc_ids[i]), "toxic": int(self.toxic[i]), "similarity": float(c)}
                       for i, c in zip(found[:EVIDENCE], cosines[:EVIDENCE])]


def learn_examples(docs: DataFrame, labels: DataFrame, per_class: int = 2500, max_terms: int = 4000,
                   min_chi2: float = 12.0) -> ExampleIndex | None:
    """An index of at most `per_class` labelled examples of each class, over at most `max_terms` terms.

    `docs` has doc_id and text; `labels` has doc_id and toxic (0 or 1).  Examples
    are drawn by hash of doc_id.  Ids whose labels are missing or contradict each
    other are left out.  Terms are kept if their chi-square against the label
    reaches `min_chi2`.  Returns None unless both classes have examples.
    """
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other AND toxic IN (0, 1)")
    totals = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return None
    drawn = F.xxhash64("doc_id")
    picked = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(drawn, "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    spark = docs.sparkSession
    # At most 2 x per_class ids: a bounded broadcast that keeps the texts where they are.
    chosen = spark.createDataFrame(picked.collect(), "doc_id long, toxic int")
    terms_of = T.StructType([T.StructField("terms", T.ArrayType(T.StringType())),
                             T.StructField("times", T.ArrayType(T.IntegerType()))])

    def prepare():
        def compute(texts):
            counted = [text_terms(t) for t in texts]
            return [pa.array([list(c) for c in counted], pa.list_(pa.string())),
                    pa.array([list(c.values()) for c in counted], pa.list_(pa.int32()))]
        return compute

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).dropDuplicates(["text"])
    examples = add_text_columns(texts, "text", terms_of, prepare).select(
        "doc_id", "toxic", F.arrays_zip("terms", "times").alias("pairs")).checkpoint()
    sizes = {r[0]: r[1] for r in examples.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    n1, n0 = float(sizes[1]), float(sizes[0])
    flat = examples.select("doc_id", "toxic", F.explode("pairs").alias("p")).select(
        "doc_id", "toxic", F.col("p.terms").alias("term"), F.col("p.times").alias("times"))
    a, b = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    chi2 = ((n1 + n0) * F.pow(F.col("a") * n0 - F.col("b") * n1, 2)
            / (n1 * n0 * (F.col("a") + F.col("b")) * (n1 + n0 - F.col("a") - F.col("b"))))
    telling = (flat.groupBy("term").agg(a.alias("a"), b.alias("b")).where("a + b >= 3").withColumn("chi2", chi2)
               .where((F.col("chi2") >= min_chi2) | F.col("chi2").isNull())
               .orderBy(F.desc("chi2"), "term").limit(max_terms).collect())
    if not telling:
        telling = flat.groupBy("term").agg(a.alias("a"), b.alias("b")).orderBy(
            F.desc("a"), "term").limit(max_terms).collect()
    terms = {r["term"]: i for i, r in enumerate(telling)}
    idf = np.log((1 + n1 + n0) / np.array([1 + r["a"] + r["b"] for r in telling], dtype=float)) + 1
    chosen_terms = spark.createDataFrame([(t,) for t in terms] or [("",)], "term string")
    counts: dict[tuple[int, int], Counter] = {(r["doc_id"], r["toxic"]): Counter()
                                              for r in examples.select("doc_id", "toxic").collect()}
    for r in flat.join(F.broadcast(chosen_terms), "term").collect():
        counts[r["doc_id"], r["toxic"]][r["term"]] = r["times"]
    shares = np.array([totals[0] / sizes[0], totals[1] / sizes[1]]) / (totals[0] + totals[1]) * (n0 + n1)
    return build_index(terms, idf, counts, shares)


def build_index(terms: dict[str, int], idf: np.ndarray, counts: dict[tuple[int, int], Counter],
                class_weight: np.ndarray) -> ExampleIndex:
    """The index of examples given as {(doc_id, toxic): term counts}; similar examples share blocks."""
    order = sorted(counts, key=lambda k: (min((terms[t] for t in counts[k]), default=len(terms)), k))
    blocks = -(-len(order) // BLOCK)
    none = np.zeros(0)
    index = ExampleIndex(terms, idf, np.array([k[0] for k in order]), np.array([k[1] for k in order]),
                         none, none, none, np.zeros((len(terms), blocks)), class_weight)
    vectors = [index.vector(counts[k]) for k in order]
    term = np.concatenate([ids for ids, _ in vectors]).astype(int)
    example = np.repeat(np.arange(len(order)), [len(ids) for ids, _ in vectors])
    weight = np.concatenate([values for _, values in vectors])
    by_term = np.lexsort((example, term))
    index.posted, index.weights = example[by_term], weight[by_term]
    cell = term[by_term] * (blocks + 1) + index.posted // BLOCK
    index.starts = np.searchsorted(cell, np.arange(len(terms) * (blocks + 1))).reshape(len(terms), blocks + 1)
    np.maximum.at(index.block_max, (term, example // BLOCK), weight)
    index.calibrate(vectors)
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex | None, text: str = "text") -> DataFrame:
    """`docs` plus score (0 to 1, higher: likelier toxic) and evidence (the nearest labelled examples).

    Texts that share no term with any example, NULL and empty ones included, get
    the rate measured on such examples and no evidence.  Without an index every
    text scores 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(index)

    def prepare():
        examples = shared.value
        heads = {t.rstrip("*")[:BEGINNINGS[0]] for t in examples.terms} if examples else set()

        def compute(texts):
            found = [examples.score(text_terms(t, heads)) if examples else (0.0, []) for t in texts]
            return [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], _EVIDENCE)]
        return compute

    return add_text_columns(docs, text, FIELDS, prepare)
