"""Log-probabilities of whole texts under a log-bilinear language model.

Words fall into units: the most frequent words, and groups of all other words by
their ending.  The model predicts the next unit from the two before it: their
vectors, weighted by position, give a context vector, whose product with a unit's
vector is the unit's score.  It is trained with noise-contrastive estimation on
the counts of unit triples over the whole training text.  Since units are few,
batched matrix products give the normalised probabilities of all contexts at
once, and scoring a text only looks them up.

A second log-bilinear model chooses the word within its group.  Every word seen
often enough has a vector of its own, as the word before and as the word to choose;
their product raises or lowers the word's share by count.  More words get vectors,
and training takes more steps, as the corpus grows.  Rarer words share by count
what is left.  Counts of frequent words travel with the model; those of all others
are joined, so the vocabulary may grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.llm.common import ascii_lower_words
from dinelens.session import stage

END = ""  # no word is empty
SMOOTHING = 0.1
ENDING_BYTES = 2
FLUSH_WORDS = 300_000
ROWS_AT_ONCE = 256


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts, in lower case, with one END for each text: (word, n)."""
    def count(batches):
        found: Counter = Counter()

        def flush():
            words = pa.array(list(found), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            found[b""] += batch.num_rows
            for value in batch.column(0):
                found.update(ascii_lower_words(value.as_py()))
                if len(found) > FLUSH_WORDS:
                    yield flush()
                    found.clear()
        if found:
            yield flush()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class UnitTable:
    """Units and frequent words: number 0 is END, then frequent words, then groups by ending."""

    words: dict[bytes, int]  # frequent words, numbered by frequency
    counts: np.ndarray
    unit_words: int  # so many of them are units of their own
    endings: dict[bytes, int]  # units of all other words; endings that aren't listed share the last unit
    masses: np.ndarray  # smoothed count of each unit's words, one unseen word per group included
    vectors: int  # so many frequent words have vectors of their own
    contexts: int  # so many of these also as the word before; other words stand for their group there

    @property
    def size(self) -> int:
        return len(self.masses)

    @cached_property
    def unit_of(self) -> np.ndarray:
        """The unit of each frequent word."""
        return np.array([i if i < self.unit_words else self.group(w) for w, i in self.words.items()], np.int64)

    def group(self, word: bytes) -> int:
        return self.endings.get(word[-ENDING_BYTES:], len(self.masses) - 1)

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Frequent-word numbers (-1: rarer) and units of a text's tokens with END last, and the rarer words."""
        tokens = ascii_lower_words(text)
        tokens.append(b"")
        numbers = np.array([self.words.get(w, -1) for w in tokens], np.int64)
        units = self.unit_of[numbers]
        rare = np.flatnonzero(numbers < 0)
        others = [tokens[i] for i in rare.tolist()]
        units[rare] = [self.group(w) for w in others]
        return numbers, units, others

    def before(self, numbers: np.ndarray, units: np.ndarray) -> np.ndarray:
        """What stands before each token: a frequent word, or the group of another; END before the first."""
        own = (numbers >= 0) & (numbers < self.contexts)
        return np.concatenate([[0], np.where(own, numbers, self.contexts + units - self.unit_words)[:-1]])

    @property
    def befores(self) -> int:
        return self.contexts + self.size - self.unit_words

    def pairs(self, numbers: np.ndarray, units: np.ndarray) -> np.ndarray:
        """One code for each word with a vector that shares its unit, with what stands before it."""
        codes = self.before(numbers, units) * self.vectors + numbers
        return codes[(numbers >= self.unit_words) & (numbers < self.vectors)]

    def triples(self, units: np.ndarray) -> np.ndarray:
        """One code for each token with the two units before it; a text begins after two ENDs."""
        before = np.concatenate([[0, 0], units])
        return (before[:-2] * self.size + before[1:-1]) * self.size + units


def choose_units(counts: DataFrame, unit_words: int = 60, groups: int = 36, frequent: int = 100_000,
                 vector_count: int = 50, max_vectors: int = 4000, max_contexts: int = 1000) -> UnitTable:
    """Units from word counts; at most `frequent` words travel with the model.

    Words seen `vector_count` times get vectors of their own, up to `max_vectors`
    as words to choose and `max_contexts` as the word before.  Both bound the model's size.
    """
    top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(frequent).collect()
    ends = counts.where(F.col("word") == END).first()
    words = {b"": 0} | {r["word"].encode(): i + 1 for i, r in enumerate(top)}
    numbers = np.array([ends["n"] if ends else 0] + [r["n"] for r in top], float)
    unit_words = min(unit_words, len(words))
    own = [w.decode() for w in list(words)[:unit_words]]
    by_ending = counts.where(~F.col("word").isin(own)).groupBy(
        F.substring(F.col("word").cast("binary"), -ENDING_BYTES, ENDING_BYTES).alias("ending")).agg(
        F.sum(F.col("n") + SMOOTHING).alias("mass"))
    total = by_ending.agg(F.sum("mass")).first()[0] or 0.0
    listed = by_ending.orderBy(F.desc("mass"), "ending").limit(groups - 1).collect()
    endings = {bytes(r["ending"]): unit_words + i for i, r in enumerate(listed)}
    masses = [*(numbers[:unit_words] + SMOOTHING), *(r["mass"] + SMOOTHING for r in listed),
              max(0.0, total - sum(r["mass"] for r in listed)) + SMOOTHING]
    vectors = max(unit_words, min(max_vectors, int((numbers[1:] >= vector_count).sum()) + 1))
    return UnitTable(words, numbers, unit_words, endings, np.array(masses), vectors,
                     max(unit_words, min(vectors, max_contexts)))


def count_contexts(docs: DataFrame, units: UnitTable, text: str = "text") -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Codes and counts of all unit triples in the texts, and of all word pairs; the unit table bounds how many exist."""
    shared = docs.sparkSession.sparkContext.broadcast(units)
    first_pair = units.size ** 3

    def count(batches):
        table = shared.value
        totals = np.zeros(first_pair + table.befores * table.vectors, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                codes = []
                for value in batch.column(0).slice(start, ROWS_AT_ONCE).to_pylist():
                    numbers, unit, _ = table.read(value)
                    codes += [table.triples(unit), first_pair + table.pairs(numbers, unit)]
                found, times = np.unique(np.concatenate(codes), return_counts=True)
                totals[found] += times
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["code", "n"])

    found = docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(
        F.sum("n").alias("n")).orderBy("code").toArrow()
    codes, times = found["code"].to_numpy(), found["n"].to_numpy()
    cut = np.searchsorted(codes, first_pair)
    return (codes[:cut], times[:cut]), (codes[cut:] - first_pair, times[cut:])


def train(codes: np.ndarray, counts: np.ndarray, size: int, width: int = 24, noise: int = 8, steps: int = 2500,
          batch: int = 1024, rate: float = 0.15, seed: int = 3) -> np.ndarray:
    """log10 P(unit | two units before) for all contexts, as a matrix of size ** 2 rows.

    Noise-contrastive estimation: the model learns to tell each observed unit from
    `noise` units drawn by frequency.  Gradients are scaled by Adagrad.
    """
    rng = np.random.default_rng(seed)
    if not len(codes):
        return np.full((size * size, size), -np.log10(size))
    draw = np.cumsum(counts) / counts.sum()
    frequency = np.bincount(codes % size, counts, size) + 1.0
    frequency /= frequency.sum()
    far, near = rng.normal(0, 0.1, (size, width)), rng.normal(0, 0.1, (size, width))
    out, bias = rng.normal(0, 0.1, (size, width)), np.log(frequency)
    history = [np.full_like(p, 1e-3) for p in (far, near, out, bias)]
    heads = np.log(noise * frequency)
    sorted_noise = np.cumsum(frequency)
    one_hot = np.eye(size)
    for step in range(steps):
        code = codes[np.searchsorted(draw, rng.random(batch)).clip(max=len(codes) - 1)]
        a, b, word = code // (size * size), code // size % size, code % size
        others = np.searchsorted(sorted_noise, rng.random(noise * batch // 8)).clip(max=size - 1)
        context = far[a] + near[b]
        # All units' scores in one product; the noise is shared by the batch.
        scores = context @ out.T + bias - heads
        share = np.bincount(others, minlength=size) * (noise / len(others))
        error = -share / (1 + np.exp(-scores))
        rows = np.arange(batch)
        error[rows, word] += 1 / (1 + np.exp(scores[rows, word]))
        slope = error @ out
        gradients = (one_hot[a].T @ slope, one_hot[b].T @ slope, error.T @ context, error.sum(axis=0))
        for value, past, gradient in zip((far, near, out, bias), history, gradients):
            gradient = gradient / batch
            past += gradient ** 2
            value += rate * (1 - step / steps) * gradient / np.sqrt(past)
    scores = (far[:, None] + near[None]).reshape(-1, width) @ out.T + bias
    top = scores.max(axis=1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))) / np.log(10)


def _add_rows(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """A matrix of `size` rows, each the sum of the values for it."""
    total = np.zeros((size, values.shape[1]))
    order = np.argsort(rows, kind="stable")
    found, first = np.unique(rows[order], return_index=True)
    total[found] = np.add.reduceat(values[order], first)
    return total


def train_choices(codes: np.ndarray, counts: np.ndarray, units: UnitTable, width: int = 24, noise: int = 4,
                  batch: int = 2048, rate: float = 0.1, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """How the word before changes the choice within a group.

    Returns log10 factors on each word's smoothed count (what stands before x
    words) and the log10 sums of these products over each unit (x units), which
    normalise them.  Noise words come from the observed word's own group, by count.
    """
    rng = np.random.default_rng(seed)
    before, words = rng.normal(0, 0.1, (units.befores, width)), rng.normal(0, 0.1, (units.vectors, width))
    weights = units.counts[:units.vectors] + SMOOTHING
    unit = units.unit_of[:units.vectors]
    by_unit = np.argsort(unit, kind="stable")
    ends = np.concatenate([[0], np.cumsum(weights[by_unit])])
    first, last = (ends[np.searchsorted(unit[by_unit], np.arange(units.size), side)] for side in ("left", "right"))
    draw = np.cumsum(counts)
    history = [np.full_like(p, 1e-3) for p in (before, words)]
    steps = 500 + len(codes) // 1000 if len(codes) else 0
    for step in range(steps):
        code = codes[np.searchsorted(draw, rng.random(batch) * draw[-1], "right").clip(max=len(codes) - 1)]
        a, seen = code // units.vectors, code % units.vectors
        g = unit[seen][:, None]
        at = first[g] + rng.random((batch, noise)) * (last[g] - first[g])
        others = by_unit[np.searchsorted(ends, at, "right").clip(1, len(by_unit)) - 1]
        chosen = np.concatenate([seen[:, None], others], axis=1)
        context, vectors = before[a], words[chosen]
        error = -1 / (1 + noise * np.exp(-(vectors @ context[:, :, None])[:, :, 0]))
        error[:, 0] += 1
        gradients = (_add_rows(a, (error[:, None] @ vectors)[:, 0], len(before)),
                     _add_rows(chosen.ravel(), (error[:, :, None] * context[:, None]).reshape(-1, width), len(words)))
        for value, past, gradient in zip((before, words), history, gradients):
            gradient /= batch
            past += gradient ** 2
            value += rate * (1 - step / steps) * gradient / np.sqrt(past)
    factors = before @ words.T if steps else np.zeros((units.befores, units.vectors))
    factors[:, :units.unit_words] = 0
    member = np.eye(units.size)[unit]
    sums = np.maximum(units.masses - weights @ member, 0) + (np.exp(factors) * weights) @ member
    sums[:, :units.unit_words] = 1
    return (factors / np.log(10)).astype(np.float32), np.log10(np.maximum(sums, SMOOTHING)).astype(np.float32)


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """`docs` (with doc_id) scored by a model learned from its rows where `training` holds.

    Returns doc_id, n_tokens (words and one END), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability from smoothed word
    counts alone) and score (log10 probability under the model).  NULL texts
    count as empty: one END.  Unseen words share one smoothed count in their group.
    """
    spark = docs.sparkSession
    learn = docs.where(training)
    counts = stage(count_words(learn, text), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    units = choose_units(counts)
    triples, pairs = count_contexts(learn, units, text)
    table = train(*triples, units.size).astype(np.float32).ravel()
    shared = spark.sparkContext.broadcast((units, table, *train_choices(*pairs, units)))
    word = T.StructType([T.StructField("word", T.StringType()), T.StructField("times", T.IntegerType())])
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("row", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("logs", T.DoubleType()), T.StructField("score", T.DoubleType()),
        T.StructField("rare", T.ArrayType(word))])

    def score(batches):
        model, probabilities, factors, sums = shared.value
        logs = np.log10(model.counts + SMOOTHING)
        in_group = np.where(np.arange(len(logs)) < model.unit_words, 0, logs)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = []
                for value in part.column(1).to_pylist():
                    numbers, unit, rare = model.read(value)
                    known = numbers[numbers >= 0]
                    before = model.before(numbers, unit)
                    own = (numbers >= 0) & (numbers < model.vectors)
                    choice = factors[before[own], numbers[own]].sum(dtype=float) - sums[before, unit].sum(dtype=float)
                    found.append((row, len(numbers), int((model.counts[known] > 0).sum()), float(logs[known].sum()),
                                  float(probabilities[model.triples(unit)].sum(dtype=float) + choice
                                        + in_group[known].sum()), Counter(rare)))
                    row += 1
                ends = np.cumsum([0, *(len(f[5]) for f in found)])
                rare_words = pa.StructArray.from_arrays(
                    [pa.array([w for f in found for w in f[5]], pa.binary()).cast(pa.string()),
                     pa.array([n for f in found for n in f[5].values()], pa.int32())], names=["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([f[i] for f in found]) for i in range(5)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare_words)], names=schema.names)

    scored = stage(docs.select("doc_id", text).mapInArrow(score, schema), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times").join(
        counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    rest = F.coalesce("rare_logs", F.lit(0.0))
    scale = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + rest - F.col("n_tokens") * scale).alias("base_score"), (F.col("score") + rest).alias("score"))
