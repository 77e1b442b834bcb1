"""Whitening of embeddings: directions that are uncorrelated and of equal variance.

Entries are first counted in whole steps, so that equal vectors can be grouped and
sums stay exact.  Each distinct vector enters the covariance once, weighted by its
number of copies, and is whitened once; the results then join back to the rows.

Tasks add up small matrices, and Spark adds those row by row, so the driver only
receives one matrix of dimensions squared.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.session import stage

#: Entries at least this large can't be counted exactly; their rows are left out like infinite ones.
TOO_LARGE = 2.0 ** 46
#: A vector with more than this share of the rows is joined by broadcast, so at most 1 / HOT_SHARE vectors are.
HOT_SHARE = 1e-4
#: Directions with less of the total variance have none but rounding errors.
NO_VARIANCE = 1e-10
EXACT = pa.decimal128(38, 0)


def countable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not NULL, holds finite numbers only and has the table's usual length."""
    v = F.col(vector)
    fine = table.where(v.isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < TOO_LARGE), F.lit(False))))
    usual = fine.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size(v) == (usual["n"] if usual else 0))


def _whole(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_sums(weights: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Weighted column sums as Python integers."""
    if float(np.abs(steps).max(initial=0)) * float(weights.sum()) >= 2.0 ** 62:
        weights, steps = weights.astype(object), steps.astype(object)
    return (weights @ steps).astype(object)


def _from_mean(steps: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sum, exactly."""
    if float(np.abs(steps).max(initial=0)) * n >= 2.0 ** 61 or max(map(abs, sums)) >= 2 ** 61:
        return steps.astype(object) * n - np.array(sums, object)
    return steps * n - np.array(sums, np.int64)


def _squared_lengths(far: np.ndarray) -> pa.Array:
    """Exact sums of squares per row."""
    if float(max(far.max(initial=0), -far.min(initial=0))) ** 2 * far.shape[1] >= 2.0 ** 62:
        return pa.array([Decimal(sum(int(d) ** 2 for d in row)) for row in far], EXACT)
    far = far.astype(np.int64)
    return pa.array((far * far).sum(axis=1)).cast(EXACT)


def _added(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that `measure` makes of all batches of `df`.

    Each task sends its own sum as one record per matrix row, and all records of a row meet in one place.
    """
    def rows(totals: dict[int, np.ndarray]):
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([v.tobytes() for v in totals.values()], pa.binary())],
            names=["i", "row"])

    def add_batches(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch)
                total = part if total is None else total + part
        yield from rows({} if total is None else dict(enumerate(total)))

    def add_records(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[i] = totals.get(i, 0) + np.frombuffer(row)
        yield from rows(totals)

    parts = df.mapInArrow(add_batches, "i int, row binary").repartition("i").mapInArrow(add_records, "i int, row binary")
    return np.array([np.frombuffer(r["row"]) for r in sorted(parts.collect())])


def _fit(classes: DataFrame, components: int):
    """Row count, exact sums, directions scaled to variance one, and each one's share of the variance."""
    def sums(batches):
        for batch in batches:
            if batch.num_rows:
                w = batch.column("weight").to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "sums": pa.array([[Decimal(s) for s in _exact_sums(w, _whole(batch.column("steps")))]], pa.list_(EXACT))})

    n = classes.agg(F.sum("weight")).first()[0] or 0
    found = classes.select("weight", "steps").mapInArrow(sums, "sums array<decimal(38,0)>").select(
        F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total"))
    totals = [int(r["total"]) for r in sorted(found.collect())]  # one per dimension
    if not totals:
        return 0, [], np.zeros((0, 0)), np.zeros(0)

    def spread(batch):
        centred = _from_mean(_whole(batch.column("steps")), n, totals).astype(float) / n
        return (centred * batch.column("weight").to_numpy()[:, None]).T @ centred

    covariance = _added(classes, spread) / n
    values, vectors = np.linalg.eigh(covariance)
    shares = values[::-1] / (np.trace(covariance) or 1.0)
    usable = int((shares > NO_VARIANCE)[:components].sum())
    return n, totals, vectors[:, ::-1][:, :usable] / np.sqrt(values[::-1][:usable]), shares[:usable]


def whiten(table: DataFrame, vector: str = "embedding", components: int = 32, weights: str = "copies",
           scale: int = 64) -> DataFrame:
    """`table` plus n, deviation, whitened, explained and identity_error; a column of one of these names is replaced.

    An entry c counts as x = floor(scale * c); adding a constant to x would change no
    result.  `weights` says what the mean and the covariance are taken over: 'copies'
    for all rows, 'one' for each distinct x once; n is their number.  deviation is the squared length of
    n * x - sum, exactly.  whitened holds the centred x along the first
    `components` eigenvectors, each divided by its standard deviation, and
    explained their shares of the variance.  identity_error is the largest entry by
    which the covariance of whitened differs from the identity.

    Rows whose vector is NULL, empty, of an unusual length or holds NULL, non-finite or
    huge entries are left out.  Directions without variance give no component, so
    a table of equal vectors has empty lists.  Repeated rows stay repeated.
    """
    if weights not in ("copies", "one"):
        raise ValueError(f"weights must be 'copies' or 'one', not {weights!r}")
    steps = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = countable_vectors(table, vector).select(F.struct("*").alias("row"), steps.alias("steps"))
    weight = F.col("copies") if weights == "copies" else F.lit(1).cast("long")
    classes = stage(rows.groupBy("steps").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight),
                    "distinct-vectors")
    n, totals, directions, shares = _fit(classes, components)

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                far = _from_mean(_whole(batch.column("steps")), n, totals)
                flat = far.astype(float) / n @ directions
                ends = np.arange(len(flat) + 1, dtype=np.int32) * directions.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("steps"), batch.column("copies"), batch.column("weight"), _squared_lengths(far),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))],
                    names=["steps", "copies", "weight", "deviation", "whitened"])

    done = stage(classes.mapInArrow(project, "steps array<long>, copies long, weight long, deviation decimal(38,0), "
                                             "whitened array<double>"), "whitened-vectors")
    error = _identity_error(done, n) if len(shares) else 0.0
    hot = F.col("copies") > HOT_SHARE * done.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    result = done.select("steps", "deviation", "whitened", hot.alias("hot"))
    few = F.broadcast(result.where("hot"))
    joined = rows.join(few, "steps").unionByName(
        rows.join(few.select("steps"), "steps", "left_anti").join(result.where("NOT hot"), "steps"))
    new = {"n", "deviation", "whitened", "explained", "identity_error"}
    return joined.select(
        *(F.col("row")[c].alias(c) for c in table.columns if c.lower() not in new), F.lit(n).cast("long").alias("n"),
        "deviation", "whitened", F.array(*map(F.lit, shares.tolist())).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))


def _identity_error(done: DataFrame, n: int) -> float:
    """The largest absolute entry of the covariance of whitened minus the identity."""
    def centre(batch):
        return (batch.column("weight").to_numpy() @ _whole(batch.column("whitened")))[None]

    mean = _added(done, centre)[0] / n

    def spread(batch):
        centred = _whole(batch.column("whitened")) - mean
        return (centred * batch.column("weight").to_numpy()[:, None]).T @ centred

    covariance = _added(done, spread) / n
    return float(np.abs(covariance - np.eye(len(covariance))).max())
