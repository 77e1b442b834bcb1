"""Retention: how many of a restaurant's first-time diners come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinelens.functions.times import SECONDS_PER_DAY
from dinelens.operators.ingest import with_base

RETURN_DAYS = (7, 30)


def place_visit_funnel(visits: DataFrame) -> DataFrame:
    """Per place: its diners, and those who came back within 7 and 30 days of their first visit.

    Whether a diner returned in time follows from their two earliest distinct visit times.
    Spark keeps those two per task before any diner's visits meet, so a diner with very
    many visits to one place brings two rows per task, and visits are never joined to themselves.
    """
    times = visits.where(F.col("userId").isNotNull() & F.col("placeId").isNotNull()
                         & F.col("visitEpochSecond").isNotNull()).select("placeId", "userId", "visitEpochSecond").distinct()
    order = Window.partitionBy("placeId", "userId").orderBy("visitEpochSecond")
    earliest = times.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= 2)
    gaps = earliest.groupBy("placeId", "userId").agg(
        F.max("visitEpochSecond").alias("_second"), F.min("visitEpochSecond").alias("_first"))
    after = F.col("_second") - F.col("_first")
    return gaps.groupBy("placeId").agg(
        F.count(F.lit(1)).alias("newDiners"),
        *(F.count_if((after > 0) & (after <= d * SECONDS_PER_DAY)).alias(f"returned{d}") for d in RETURN_DAYS))


# Reference SQL (DuckDB).
PLACE_VISIT_FUNNEL_SQL = with_base(
    "SELECT f.placeId, count(*) AS newDiners, "
    + ", ".join(
        "count(*) FILTER (EXISTS (SELECT 1 FROM visits v WHERE v.userId = f.userId AND v.placeId = f.placeId AND "
        f"v.visitEpochSecond > f.t AND v.visitEpochSecond <= f.t + {d * SECONDS_PER_DAY})) AS returned{d}"
        for d in RETURN_DAYS)
    + " FROM (SELECT userId, placeId, min(visitEpochSecond) AS t FROM visits WHERE userId IS NOT NULL AND placeId IS NOT "
    "NULL AND visitEpochSecond IS NOT NULL GROUP BY userId, placeId) f GROUP BY f.placeId"
)
