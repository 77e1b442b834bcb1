"""Mixing a corpus to target shares of sources, languages and topics.

Tokens are summed per cell (source, language, topic).  Iterative proportional
fitting scales the cells until every marginal has its target share of a token budget.
No cell can give more than it has: one in high demand is kept whole, and the others
make up for it.  A cell's new weight over its old one gives the probability with which
its documents are drawn.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelens.session import stage

DIMENSIONS = ("source", "lang", "topic")
SWEEPS_AT_ONCE = 2
#: Up to this many cells are fitted in memory, which takes a few MB; more are fitted as Spark jobs.
CELLS_IN_MEMORY = 50_000


def _target_shares(cells: DataFrame, dimension: str, targets: dict[str, float] | None, temper: float) -> Column:
    """The share of tokens that each row's value of `dimension` should get (unscaled)."""
    if targets is not None:
        listed = F.create_map(*(F.lit(x) for pair in targets.items() for x in pair)) if targets else F.create_map()
        return F.coalesce(listed[F.col(dimension)], F.lit(0.0))
    return F.pow(F.sum("tokens").over(Window.partitionBy(dimension)), F.lit(temper))


def _goals(cells: DataFrame, targets: dict[str, dict[str, float]], temper: float, budget: float | None) -> DataFrame:
    """`cells` plus __goal_<dimension>: the tokens that each row's value should get.  Cells that get none are left out.

    With a budget, a value whose share exceeds its tokens gets just these, and the
    other values of the dimension share the rest.
    """
    shares = cells
    for d in DIMENSIONS:
        shares = shares.withColumn(f"__share_{d}", _target_shares(cells, d, targets.get(d), temper))
    shares = shares.where(" AND ".join(f"__share_{d} > 0" for d in DIMENSIONS))
    for d in DIMENSIONS:
        # Each value counts once, however many cells it has.
        shares = shares.withColumn(f"__has_{d}", F.sum("tokens").over(Window.partitionBy(d)).cast("double")).withColumn(
            f"__once_{d}", F.row_number().over(Window.partitionBy(d).orderBy(*DIMENSIONS)) == 1)
    shares = stage(shares, "mixing-goals")
    total = float(shares.agg(F.sum("tokens")).first()[0] or 0)
    wanted = total if budget is None else min(total, budget)
    factors = dict.fromkeys(DIMENSIONS, 0.0)
    while True:
        sums = []
        for d in DIMENSIONS:
            whole = F.lit(budget is not None) & (F.col(f"__share_{d}") * factors[d] >= F.col(f"__has_{d}"))
            sums += [F.sum(F.when(F.col(f"__once_{d}") & whole, F.col(f"__has_{d}"))).alias(f"whole_{d}"),
                     F.sum(F.when(F.col(f"__once_{d}") & ~whole, F.col(f"__share_{d}"))).alias(f"rest_{d}")]
        found = shares.agg(*sums).first()
        better = {d: max(factors[d], (wanted - (found[f"whole_{d}"] or 0.0)) / found[f"rest_{d}"])
                  if found[f"rest_{d}"] else factors[d] for d in DIMENSIONS}
        if all(better[d] <= factors[d] * (1 + 1e-9) for d in DIMENSIONS):
            break
        factors = better
    for d in DIMENSIONS:
        goal = F.col(f"__share_{d}") * F.lit(factors[d])
        shares = shares.withColumn(f"__goal_{d}", goal if budget is None else F.least(goal, F.col(f"__has_{d}")))
    return shares.select(*cells.columns, *(f"__goal_{d}" for d in DIMENSIONS))


def _scale(fitted: DataFrame, dimension: str, bounded: bool) -> DataFrame:
    """`fitted` with each weight scaled so that the values of `dimension` reach their goals.

    If `bounded`, a cell counts with at most its tokens.  Over the cells of a value,
    ordered by how far each may still grow, the right factor is the largest that
    follows from taking the first few as full.
    """
    value = Window.partitionBy(dimension)
    goal = F.col(f"__goal_{dimension}")
    if not bounded:
        fitted = fitted.withColumn("__have", F.sum("weight").over(value)).withColumn(
            "__factor", goal / F.col("__have"))
    else:
        fitted = fitted.withColumn("__room", F.col("tokens") / F.col("weight"))
        later = value.orderBy(F.desc("__room"), *DIMENSIONS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        full = F.sum("tokens").over(value) - F.sum("tokens").over(later)
        fitted = fitted.withColumn("__try", (goal - full) / F.sum("weight").over(later)).withColumn(
            "__have", F.sum(F.least("tokens", "weight")).over(value)).withColumn(
            "__factor", F.least(F.max("__try").over(value), F.max("__room").over(value)))
    # What the last sweep found before it corrected each dimension.
    return fitted.withColumn(f"__miss_{dimension}", F.abs(F.col("__have") - goal) / F.greatest(goal, F.lit(1.0))
                             ).withColumn("weight", F.col("weight") * F.col("__factor")
                                          ).drop("__have", "__factor", "__room", "__try")


def _scale_in_memory(weight: np.ndarray, tokens: np.ndarray, value: np.ndarray, goal: np.ndarray,
                     bounded: bool) -> tuple[np.ndarray, float]:
    """As `_scale`, for arrays with one entry per cell: the new weights and the largest miss."""
    if not bounded:
        have = pd.Series(weight).groupby(value).transform("sum").to_numpy()
        factor = goal / have
    else:
        room = tokens / weight
        order = np.lexsort((-room, value))
        cells = pd.DataFrame({"tokens": tokens, "weight": weight, "room": room, "goal": goal,
                              "have": np.minimum(tokens, weight)}).iloc[order]
        groups = cells.groupby(value[order])
        later = groups[["tokens", "weight"]].cumsum()
        cells["try"] = (cells["goal"] - (groups["tokens"].transform("sum") - later["tokens"])) / later["weight"]
        best = cells.groupby(value[order])[["try", "room"]].transform("max").min(axis=1)
        factor = best.sort_index().to_numpy()
        have = groups["have"].transform("sum").sort_index().to_numpy()
    return weight * factor, float(np.max(np.abs(have - goal) / np.maximum(goal, 1.0)))


def _fit_in_memory(goals: DataFrame, bounded: bool, tolerance: float) -> DataFrame:
    """`goals` plus weight, fitted by the same sweeps as in `rake`."""
    numbered = stage(goals.withColumn("__cell", F.monotonically_increasing_id()), "numbered-cells")
    found = numbered.select("__cell", F.col("tokens").cast("double").alias("tokens"), *(
        column for d in DIMENSIONS for column in (f"__goal_{d}", F.min("__cell").over(Window.partitionBy(d)).alias(f"__value_{d}")))
    ).toPandas()
    tokens = found["tokens"].to_numpy()
    marginals = [(found[f"__value_{d}"].to_numpy(), found[f"__goal_{d}"].to_numpy()) for d in DIMENSIONS]
    weight, before = tokens, float("inf")
    while True:
        for _ in range(SWEEPS_AT_ONCE):
            worst = 0.0
            for value, goal in marginals:
                weight, miss = _scale_in_memory(weight, tokens, value, goal, bounded)
                worst = max(worst, miss)
        if worst <= tolerance or worst > 0.999 * before:
            break
        before = worst
    fitted = goals.sparkSession.createDataFrame(
        pd.DataFrame({"__cell": found["__cell"], "weight": weight}), "__cell long, weight double")
    return numbered.join(fitted, "__cell").drop("__cell")


def _fit_as_jobs(goals: DataFrame, bounded: bool, tolerance: float) -> DataFrame:
    """`goals` plus weight, fitted by sweeps over distributed cells."""
    fitted = goals.withColumn("weight", F.col("tokens").cast("double"))
    misses = [f"__miss_{d}" for d in DIMENSIONS]
    before = float("inf")
    while True:
        for _ in range(SWEEPS_AT_ONCE):
            for d in DIMENSIONS:
                fitted = _scale(fitted, d, bounded)
        fitted = stage(fitted, "raking")
        worst = fitted.agg(F.max(F.greatest(*misses))).first()[0] or 0.0
        fitted = fitted.drop(*misses)
        if worst <= tolerance or worst > 0.999 * before:
            return fitted
        before = worst


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = 0.9,
         tolerance: float = 1e-4, budget: float | None = None) -> DataFrame:
    """`cells` (the DIMENSIONS and tokens > 0) plus weight: fitted tokens whose marginals have the target shares.

    `targets` gives shares by dimension and value; values it doesn't list get
    nothing.  A dimension without targets gets shares proportional to its tokens
    to the power `temper`, which raises small groups.  NULL is a value like any
    other.  Weights sum to the tokens of all cells that get any or, if given, to
    `budget`; then no weight exceeds its cell's tokens, and values with too few
    tokens for their share are kept whole.  Sweeps end once no marginal misses by
    more than `tolerance`, or once they bring no further gain because the targets
    contradict the cells.
    """
    goals = _goals(cells, targets or {}, temper, budget)
    few = 0 < goals.count() <= CELLS_IN_MEMORY
    fitted = (_fit_in_memory if few else _fit_as_jobs)(goals, budget is not None, tolerance)
    weight = F.col("weight") if budget is None else F.least("weight", F.col("tokens").cast("double"))
    same = [F.col(f"__cell_{d}").eqNullSafe(F.col(d)) for d in DIMENSIONS]
    found = fitted.select(*(F.col(d).alias(f"__cell_{d}") for d in DIMENSIONS), weight.alias("weight"))
    return cells.join(found, same, "left").select(*cells.columns, F.coalesce("weight", F.lit(0.0)).alias("weight"))


def draw_mixture(docs: DataFrame, tokens: str = "n_tokens", targets: dict[str, dict[str, float]] | None = None,
                 temper: float = 0.9, seed: int = 17, budget_share: float = 0.75) -> DataFrame:
    """`docs` plus probability (of staying) and drawn (whether the document stays).

    `docs` has doc_id, the DIMENSIONS and `tokens`.  The drawn documents hold about
    `budget_share` of all tokens, or all that the targets allow if that is less.  A
    source, language or topic with fewer tokens than its share of this budget stays
    whole, and the others fill the budget; a smaller budget meets uneven targets more
    closely.  Draws follow a hash of doc_id, so a rerun gives the same sample, and rows
    that share a doc_id stay or go together.  Documents without tokens are never drawn.
    """
    cells = stage(docs.groupBy(*DIMENSIONS).agg(F.sum(tokens).alias("tokens")).where("tokens > 0"), "mixing-cells")
    budget = budget_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    chances = rake(cells, targets, temper, budget=budget).select(
        *(F.col(d).alias(f"__{d}") for d in DIMENSIONS), (F.col("weight") / F.col("tokens")).alias("__chance"))
    same = [F.col(d).eqNullSafe(F.col(f"__{d}")) for d in DIMENSIONS]
    lot = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (docs.join(chances, same, "left")
            .withColumn("probability", F.when(F.col(tokens) > 0, F.coalesce("__chance", F.lit(0.0))).otherwise(0.0))
            .withColumn("drawn", lot < F.col("probability")).drop("__chance", *(f"__{d}" for d in DIMENSIONS)))


def _words(text: str) -> Column:
    """The words of a text in lower case; Spark splits it once, however many columns of a step use them."""
    return F.split(F.lower(F.trim(F.coalesce(F.col(text), F.lit("")))), r"\s+")


def add_topic(docs: DataFrame, text: str = "text", topics: int = 16, seed: int = 5, keep_text: bool = True) -> DataFrame:
    """`docs` plus topic, a number for texts with similar words; a topic column that `docs` already has is kept.

    Texts become TF-IDF vectors of all their words, and k-means finds the centres
    of `topics` groups on all different texts.  Every text gets the topic of the
    nearest centre; texts without words get NULL.  Each text is hashed once, and
    written again only if `keep_text`.
    """
    kept = [c for c in docs.columns if keep_text or c != text]
    if "topic" in (c.lower() for c in docs.columns):
        return docs.select(*(F.col(f"`{c}`") for c in kept))
    worded = F.coalesce(F.col(text).rlike(r"\S"), F.lit(False))
    hashing = HashingTF(numFeatures=1 << 13, inputCol="__words", outputCol="__counts")
    hashed = stage(hashing.transform(docs.select(
        *(F.col(f"`{c}`") for c in kept), worded.alias("__worded"), F.xxhash64(text).alias("__text"), _words(text).alias("__words"))
    ).drop("__words"), "topic-words")
    # Equal texts count once; their vectors are smaller to compare than they are.
    different = stage(hashed.where("__worded").select("__text", "__counts").dropDuplicates(["__text"]).select("__counts"),
                      "topic-texts")
    found = hashed
    if different.isEmpty():
        return found.drop("__worded", "__text", "__counts").withColumn("topic", F.lit(None).cast("string"))
    weights = IDF(inputCol="__counts", outputCol="__weights").fit(different)
    unit = Normalizer(inputCol="__weights", outputCol="__unit")
    centres = KMeans(k=topics, seed=seed, featuresCol="__unit", predictionCol="__topic").fit(
        unit.transform(weights.transform(different)))
    for step in (weights, unit, centres):
        found = step.transform(found)
    return found.withColumn("topic", F.when(F.col("__worded"), F.col("__topic").cast("string"))).drop(
        "__worded", "__text", "__counts", "__weights", "__unit", "__topic")


def count_tokens(docs: DataFrame, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """`docs` plus `name`: the number of words between white space (NULL texts: 0)."""
    return docs.withColumn(name, F.size(F.array_remove(_words(text), "")).cast("long"))
