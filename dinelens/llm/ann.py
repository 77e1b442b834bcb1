"""Approximate nearest neighbours by largest inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a leaf.
One more coordinate gives all vectors the same length, which turns the largest
inner product into the smallest distance.  A query walks the tree best bin first:
a priority queue always opens the closest node that is left.  How many leaves it
visits comes from a calibration against a full search for a sample of queries,
widened until the wanted recall is reached.

Equal vectors are searched once.  Leaves with many rows or many queries are cut
into blocks, so no task holds a whole leaf.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinelens.session import stage

BLOCK_ROWS = 8192


@dataclass
class Node:
    centres: np.ndarray
    children: list  # a Node, or the number of a leaf


@dataclass
class VectorTree:
    root: Node
    leaves: int
    norm: float  # at least the length of every vector

    def _even(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    @classmethod
    def fit(cls, sample: np.ndarray, norm: float, leaves: int, seed: int = 5) -> VectorTree:
        tree = cls(Node(np.zeros((1, 1)), []), 0, norm)
        points, rng = tree._even(sample), np.random.default_rng(seed)
        fan = max(1, round(leaves ** 0.5))
        tree.root = tree._grow(points, fan, 2, rng)
        return tree

    def _grow(self, points: np.ndarray, fan: int, depth: int, rng: np.random.Generator) -> Node:
        centres, home = k_means(points, fan, rng)
        children = []
        for i in range(len(centres)):
            own = points[home == i]
            if depth > 1 and len(own) > 4 * fan > 4:
                children.append(self._grow(own, fan, depth - 1, rng))
            else:
                children.append(self.leaves)
                self.leaves += 1
        return Node(centres, children)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under the closest centre at every level."""
        out = np.zeros(len(vectors), np.int32)
        todo = [(self.root, np.arange(len(vectors)), self._even(vectors))]
        while todo:
            node, rows, points = todo.pop()
            home = _distances(points, node.centres).argmin(axis=1)
            for i, child in enumerate(node.children):
                own = home == i
                if own.any():
                    if isinstance(child, Node):
                        todo.append((child, rows[own], points[own]))
                    else:
                        out[rows[own]] = child
        return out

    def visit(self, query: np.ndarray):
        """Leaves in best-bin-first order for one query vector."""
        point = np.append(query * (self.norm / (np.linalg.norm(query) or 1.0)), 0.0)[None]
        queue, ties = [(0.0, 0, self.root)], 1
        while queue:
            _, _, node = heapq.heappop(queue)
            if not isinstance(node, Node):
                yield node
                continue
            for distance, child in zip(_distances(point, node.centres)[0].tolist(), node.children):
                heapq.heappush(queue, (distance, ties, child))
                ties += 1


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centres without empty clusters, and each point's centre."""
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        home = _distances(points, centres).argmin(axis=1)
        filled, home = np.unique(home, return_inverse=True)
        sums = np.zeros((len(filled), points.shape[1]))
        np.add.at(sums, home, points)
        centres = sums / np.bincount(home)[:, None]
    return centres, _distances(points, centres).argmin(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long float lists as rows in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's k largest scores, ties to the smaller id."""
    by_id = np.argsort(ids, kind="stable")
    best = by_id[np.argsort(-scores[:, by_id], axis=1, kind="stable")[:, :k]]
    return np.repeat(np.arange(len(scores)), best.shape[1]), best.ravel()


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not NULL or zero, holds finite numbers only and has the table's usual length."""
    v = F.col(vector)
    fine = table.where(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(v, lambda x: x != 0))
    usual = fine.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size(v) == (usual["n"] if usual else 0))


def nearest_neighbours(table: DataFrame, is_query, k: int = 20, recall: float = 0.97, key: str = "vec_id",
                       vector: str = "embedding", sample_rows: int = 20_000, rows_per_leaf: int = 200,
                       max_leaves: int = 1024, calibration_queries: int = 200) -> DataFrame:
    """The k nearest rows found for each row where `is_query` holds: query_id, rank, vec_id and score.

    score is the inner product.  A row is no neighbour of itself; ties go to the
    smaller id.  Queries get all other rows if there are at most k.  The tree is
    fitted on about `sample_rows` rows and calibrated with `calibration_queries` queries.
    """
    spark = table.sparkSession
    usable = usable_vectors(table, vector).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"),
                                                  is_query.alias("asks"))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's neighbours.
    ranked = usable.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= k + 1)
    classes = stage(ranked.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                    .withColumn("class", F.col("ids")[0]), "vector-classes")
    size, norm = classes.agg(F.count(F.lit(1)), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not size:
        return spark.createDataFrame([], schema)
    drawn = classes.where(F.pmod(F.xxhash64("v"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / size))
    sample = np.array([r[0] for r in drawn.select("v").collect()] or [classes.first()["v"]], float)
    tree = VectorTree.fit(sample, norm ** 0.5, min(max_leaves, -(-size // rows_per_leaf)))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches):
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(shared.value.leaf_of(_matrix(b.column(0))))],
                                                 names=["v", "ids", "class", "leaf"])

    filed = stage(classes.select("v", "ids", "class").mapInArrow(
        file, "v array<float>, ids array<long>, class long, leaf int"), "vector-leaves")
    held = {r["leaf"]: r["n"] for r in filed.groupBy("leaf").agg(F.sum(F.size("ids")).alias("n")).collect()}
    asking = stage(usable.where("asks").select("id", "v").join(classes.select("v", "class"), "v").select(
        "id", "class"), "vector-queries")
    queries = stage(filed.join(asking.select("class").distinct(), "class", "left_semi").select("class", "v"),
                    "query-classes")
    visits = _calibrate(filed, queries, tree, k, recall, calibration_queries)

    def walk(batches):
        for b in batches:
            out: tuple[list, list, list] = ([], [], [])
            for row, query in enumerate(_matrix(b.column(1)) if b.num_rows else ()):
                seen = 0
                for n, leaf in enumerate(shared.value.visit(query)):
                    if n >= visits and seen > k:
                        break
                    # Each round opens about four times as many leaves as those before it.
                    for column, value in zip(out, (row, leaf, 0 if seen <= k else n.bit_length() // 2 + 1)):
                        column.append(value)
                    seen += held.get(leaf, 0)
            rows = pa.array(out[0], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0).take(rows), b.column(1).take(rows), pa.array(out[1], pa.int32()),
                                              pa.array(out[2], pa.int32())], names=["class", "v", "leaf", "round"])

    calls = stage(queries.mapInArrow(walk, "class long, v array<float>, leaf int, round int"), "leaf-visits")
    # The closest leaves hold k + 1 rows for each query; later ones only return what beats the rows found so far.
    best = None
    for turn in range((calls.agg(F.max("round")).first()[0] or 0) + 1):
        asked = calls.where(F.col("round") == turn)
        if best is None:
            found = _search(filed, asked.withColumn("least", F.lit(float("-inf"))), k + 1)
        else:
            least = best.groupBy(F.col("query").alias("class")).agg(
                F.when(F.count(F.lit(1)) > k, F.min("score")).otherwise(F.lit(float("-inf"))).alias("least"))
            found = best.unionByName(_search(filed, asked.join(least, "class"), k + 1))
        best = stage(_ranked(found, "query", "class", k + 1).drop("rank"), "neighbours-so-far")
    named = best.join(filed.select("class", "ids"), "class").select(
        F.col("query"), F.explode("ids").alias("vec_id"), "score")
    per_class = _ranked(named, "query", "vec_id", k + 1).drop("rank")
    pairs = asking.withColumnsRenamed({"id": "query_id", "class": "query"}).join(per_class, "query").where(
        "query_id != vec_id").select("query_id", "vec_id", "score")
    return _ranked(pairs, "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")


def _search(filed: DataFrame, calls: DataFrame, k: int) -> DataFrame:
    """For each call (class, v, leaf, least) the k best rows of its leaf that score at least `least`."""
    # One row per leaf, at most max_leaves or a little more.
    load = F.broadcast(filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("row_blocks"))
                       .join(calls.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int")
                                                       .alias("call_blocks")), "leaf"))

    def blocks(df: DataFrame, own: str, other: str, own_name: str, other_name: str) -> DataFrame:
        return df.join(load, "leaf").withColumn(own_name, F.pmod(F.xxhash64("class"), F.col(own)).cast("int")).withColumn(
            other_name, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    rows = blocks(filed.select("class", "v", "leaf"), "row_blocks", "call_blocks", "a", "b")
    asks = blocks(calls, "call_blocks", "row_blocks", "b", "a")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ids = right["class"].to_numpy()
            rows_ = _matrix(right["v"].combine_chunks())
            asks_, who, least = _matrix(left["v"].combine_chunks()), left["class"].to_numpy(), left["least"].to_numpy()
            for at in range(0, len(who), 512):
                scores = asks_[at:at + 512] @ rows_.T
                # A hair below the bound, so that rounding can't hide a tie.
                some = np.flatnonzero(scores.max(axis=1) >= least[at:at + 512] - 1e-9)
                i, j = _top(scores[some], ids, k)
                i = some[i]
                good = scores[i, j] >= least[at + i] - 1e-9
                i, j = i[good], j[good]
                out.append(pa.table({"query": who[at + i], "class": ids[j], "score": scores[i, j]}))
        return pa.concat_tables(out) if out else pa.table({"query": pa.array([], pa.int64()), "class": pa.array(
            [], pa.int64()), "score": pa.array([], pa.float64())})

    return asks.select("class", "v", "leaf", "least", "a", "b").groupBy("leaf", "a", "b").cogroup(
        rows.select("class", "v", "leaf", "a", "b").groupBy("leaf", "a", "b")).applyInArrow(
        score, "query long, class long, score double")


def _ranked(df: DataFrame, by: str, ties: str, k: int) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("score"), ties)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _calibrate(filed: DataFrame, queries: DataFrame, tree: VectorTree, k: int, recall: float, count: int) -> int:
    """Leaf visits after which a sample of queries has found the share `recall` of its true neighbours."""
    chosen = queries.orderBy(F.xxhash64("class"), "class").limit(count).collect()
    if not chosen:
        return 1
    who, asks = np.array([r["class"] for r in chosen]), np.array([r["v"] for r in chosen], float)

    def search(batches):
        for b in batches:
            if b.num_rows:
                scores = asks @ _matrix(b.column(1)).T
                i, j = _top(scores, b.column(0).to_numpy(), k + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(who[i]), b.column(0).take(pa.array(j)), b.column(2).take(pa.array(j)),
                     pa.array(scores[i, j])], names=["query", "class", "leaf", "score"])

    true = _ranked(filed.select("class", "v", "leaf").mapInArrow(
        search, "query long, class long, leaf int, score double"), "query", "class", k + 1).collect()
    order = {q: {leaf: n for n, leaf in enumerate(tree.visit(v))} for q, v in zip(who.tolist(), asks)}
    needed = np.sort([order[r["query"]][r["leaf"]] + 1 for r in true if r["query"] != r["class"]] or [1])
    visits = 1
    while np.searchsorted(needed, visits, side="right") < recall * len(needed):
        visits += 1
    return visits
