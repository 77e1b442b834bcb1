"""Restaurant ratings corrected for diners who always rate high or low.

Each rating is explained as the overall mean plus a value of the restaurant plus a value of the
diner; both are drawn towards zero by a weight, so few ratings move a restaurant little.  The
values are the solution of one linear system.  The diners' values follow from the restaurants',
which leaves a system over restaurants alone, solved by conjugate gradients: each step is two
joins and two sums over the distinct pairs of diner and restaurant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.session import stage

#: Largest error of a fair rating.
TOLERANCE = 0.0001


def _shared_through_diners(pairs: DataFrame, diner_part, weight: float) -> DataFrame:
    """Per restaurant, the sum over its visits of the diner's value; `diner_part` sums up to that value."""
    diners = pairs.groupBy("userId").agg((F.sum(diner_part) / (F.sum("visits") + weight)).alias("_diner"))
    return pairs.select("userId", "placeId", "visits").join(diners, "userId").groupBy("placeId").agg(
        F.sum(F.col("visits") * F.col("_diner")).alias("_shared"))


def fair_place_ratings(visits: DataFrame, weight: float = 5.0, tolerance: float = TOLERANCE) -> DataFrame:
    """Per restaurant: its ratings, their mean, and the mean corrected for who rated.

    Visits without diner or restaurant, or with a rating outside 0 to 2, don't count.  A larger
    `weight` (above 0) trusts few ratings less.  In the system's matrix, each diagonal entry exceeds the sum of the other
    entries' sizes by at least `weight`, so no value is off by more than the largest residual
    divided by `weight`; the steps go on until that is within `tolerance`.
    """
    if weight <= 0:
        raise ValueError("weight must be above 0")
    rated = visits.where(F.col("userId").isNotNull() & F.col("placeId").isNotNull() & F.col("restRating").between(0, 2))
    pairs = stage(rated.groupBy("userId", "placeId").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("restRating").alias("points")), "rating-pairs")
    mean = pairs.agg(F.sum("points") / F.sum("visits")).first()[0] or 0.0
    above = F.col("points") - F.col("visits") * F.lit(mean)

    places = pairs.groupBy("placeId").agg(F.sum("visits").alias("ratings"), F.sum("points").alias("points"), F.sum(above).alias("_above"))
    state = stage(places.join(_shared_through_diners(pairs, above, weight), "placeId").select(
        "placeId", "ratings", "points", F.lit(0.0).alias("value"), (F.col("_above") - F.col("_shared")).alias("residual"),
    ).withColumn("step", F.col("residual") / (F.col("ratings") + weight)), "rating-values")

    def size(rows: DataFrame) -> tuple[float, float]:
        """The residual's weighted square and its largest entry."""
        found = rows.agg(F.sum(F.col("residual") ** 2 / (F.col("ratings") + weight)), F.max(F.abs("residual"))).first()
        return found[0] or 0.0, found[1] or 0.0

    square, largest = size(state)
    while largest > tolerance * weight:
        along = pairs.join(state.select("placeId", "step"), "placeId")
        shared = _shared_through_diners(along, F.col("visits") * F.col("step"), weight)
        moved = stage(state.join(shared, "placeId").withColumn(
            "_image", (F.col("ratings") + weight) * F.col("step") - F.col("_shared")), "rating-values")
        length = square / moved.agg(F.sum(F.col("step") * F.col("_image"))).first()[0]
        state = moved.withColumn("value", F.col("value") + length * F.col("step")).withColumn(
            "residual", F.col("residual") - length * F.col("_image")).drop("_shared", "_image")
        before = square
        square, largest = size(state)
        state = state.withColumn("step", F.col("residual") / (F.col("ratings") + weight) + square / before * F.col("step"))
    return state.select("placeId", "ratings", (F.col("points") / F.col("ratings")).alias("average"),
                        (F.lit(mean) + F.col("value")).alias("fairRating"))
