"""Sketch-based and sampled summaries of the feed visits.

All of these are mergeable aggregates: each map task builds a partial sketch
and only sketches cross the shuffle, so hot places or cuisines cost nothing
extra and memory per group is bounded by the sketch size, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's buckets: a standard error of about 0.8%, so the
# promised 5% is over five of them away.
SKETCH_BUCKETS_LOG = 14

# percentile_approx accuracy: rank error at most 1/accuracy of a group's rows.
QUANTILE_ACCURACY = 20000

HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01


def approx_distinct_diners_per_place(feed_visits: DataFrame, buckets_log: int = SKETCH_BUCKETS_LOG) -> DataFrame:
    """Estimated distinct non-NULL diners per place.

    HyperLogLog sketches that start as short lists, so a place with few diners costs a few bytes.
    """
    return feed_visits.where(F.col("placeId").isNotNull()).groupBy("placeId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", buckets_log)).cast("double").alias("dinersEstimate")
    )


def approx_sales_quantiles_by_cuisine(feed_visits: DataFrame, place_cuisines: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count, approximate median and 90th percentile of the amount per visit, per cuisine."""
    amounts = feed_visits.where(F.col("salesAmount").isNotNull() & F.col("placeId").isNotNull()).select(
        "placeId", "salesAmount")
    joined = amounts.join(place_cuisines.where(F.col("placeId").isNotNull()), "placeId", "inner")
    q = F.percentile_approx("salesAmount", [0.5, 0.9], accuracy)
    return joined.groupBy("cuisines").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "cuisines", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_heavy_hitter_places(feed_visits: DataFrame, threshold: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Places holding at least `threshold` of all feed visits, with their share.

    Visits are counted once per place; the total is the sum of those counts and
    reads the same shuffle.  Visits without a place count towards the total only.
    """
    counts = feed_visits.groupBy("placeId").agg(F.count(F.lit(1)).alias("_n"))
    # The total is one row by construction, so broadcasting it is bounded.
    total = counts.agg(F.sum("_n").alias("_total")).withColumn("_k", F.lit(0))
    # Testing placeId inside the share keeps both sides on one aggregate: a plain filter would move below it.
    share = F.when(F.col("placeId").isNotNull(), F.col("_n") / F.col("_total"))
    return counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k").select(
        "placeId", share.alias("share")).where(F.col("share") >= F.lit(threshold))


def sample_visits_by_cuisine(feed_visits: DataFrame, numbered_cuisines: DataFrame,
                             fraction: float = SAMPLE_FRACTION, seed: int = 42) -> DataFrame:
    """An independent Bernoulli sample of (visit, cuisine-row) pairs within every cuisine.

    Each population row's coin is a hash of the seed, the receipt and the
    identity of the place-cuisine row (its values and its number among equal
    rows), so the sample is the same however the tables are stored or tasks retried.
    `numbered_cuisines` carries that number as `_copy`.
    """
    pop = feed_visits.where(F.col("placeId").isNotNull()).select("receipt_no", "placeId", "salesAmount").join(
        numbered_cuisines.where(F.col("placeId").isNotNull()), "placeId", "inner")
    coin = F.pmod(F.xxhash64(F.lit(seed), "receipt_no", "placeId", "cuisines", "_copy"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return pop.where(coin < F.lit(fraction)).select("receipt_no", "placeId", "cuisines", "salesAmount")


def number_equal_cuisines(place_cuisines: DataFrame) -> DataFrame:
    """Place cuisines with `_copy`, which numbers equal rows from 1."""
    return place_cuisines.groupBy("placeId", "cuisines").agg(F.count(F.lit(1)).alias("_n")).select(
        "placeId", "cuisines", F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))
