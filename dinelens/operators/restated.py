"""Daily leaderboards that changed after they were published, because more documents landed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.times import as_date, epoch_of_date
from dinelens.operators import ingest, sales

TOP = 3
#: Sales that differ by no more than this count as equal.
CENT_SHARE = 0.005


def _leaderboards(diner_documents: DataFrame, place_documents: DataFrame, before: _dt.date) -> DataFrame:
    """The top places with their rank, per cuisine and day before `before`."""
    visits = ingest.visits(diner_documents).where(F.col("visitedDate") < F.lit(before))
    cuisines = ingest.place_cuisines(ingest.places(place_documents))
    totals = sales.sales_by_place_cuisine(visits, cuisines, keys=("visitedDate",))
    return sales.rank_in_cuisine(totals, keys=("visitedDate",)).where(F.col("RowNo") <= TOP)


def restated_daily_leaderboards(diner_documents: DataFrame, place_documents: DataFrame,
                                cutoff: _dt.date | str) -> DataFrame:
    """Places whose rank or sales differ between the leaderboards published at `cutoff` (00:00 UTC) and today's.

    Both leaderboards are small, so they are compared by one grouping of their rows, in which a
    NULL cuisine is a value like any other.
    """
    cutoff = as_date(cutoff)
    early = F.unix_micros("landed_at") < F.lit(epoch_of_date(cutoff) * 1_000_000)
    old = _leaderboards(diner_documents.where(early), place_documents.where(early), cutoff)
    new = _leaderboards(diner_documents, place_documents, cutoff)
    both = old.withColumn("_old", F.lit(True)).unionByName(new.withColumn("_old", F.lit(False)))

    def of(column: str, is_old: bool, name: str):
        return F.max(F.when(F.col("_old") == F.lit(is_old), F.col(column))).alias(name)

    compared = both.groupBy("visitedDate", "cuisines", "placeId").agg(
        of("RowNo", True, "oldRank"), of("RowNo", False, "newRank"),
        of("totalSales", True, "oldSales"), of("totalSales", False, "newSales"))
    same_sales = (F.col("oldSales").isNull() & F.col("newSales").isNull()) | F.coalesce(
        F.abs(F.col("oldSales") - F.col("newSales")) <= CENT_SHARE, F.lit(False))
    return compared.where(~(F.col("oldRank").eqNullSafe(F.col("newRank")) & same_sales))


# Reference SQL (DuckDB).
def restated_daily_leaderboards_sql(cutoff: str) -> str:
    """Reference SQL: the leaderboard over early and over all documents, outer-joined."""
    def board(landed: str) -> str:
        tables = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE {landed})" for t in ("diner_documents", "place_documents"))
        return (
            f"(WITH {tables}, {ingest.BASE_CTES} SELECT *, row_number() OVER (PARTITION BY visitedDate, cuisines ORDER BY s DESC "
            "NULLS LAST, placeId) AS r FROM (SELECT v.visitedDate, p.cuisines, v.placeId, "
            "CAST(sum(CAST(v.salesAmount AS DECIMAL(28, 8))) AS DOUBLE) AS s FROM visits v JOIN place_cuisines p "
            f"ON p.placeId = v.placeId WHERE v.visitedDate < DATE '{cutoff}' GROUP BY ALL) QUALIFY r <= {TOP})")

    early = f"epoch_us(landed_at) < {epoch_of_date(cutoff) * 1_000_000}"
    return (
        f"WITH o AS {board(early)}, n AS {board('true')} SELECT coalesce(o.visitedDate, n.visitedDate) AS visitedDate, coalesce(o.cuisines, n.cuisines) AS cuisines, "
        "coalesce(o.placeId, n.placeId) AS placeId, o.r::INT AS oldRank, n.r::INT AS newRank, o.s AS oldSales, n.s AS newSales "
        "FROM o FULL JOIN n ON o.visitedDate = n.visitedDate AND o.placeId = n.placeId "
        "AND o.cuisines IS NOT DISTINCT FROM n.cuisines WHERE o.r IS DISTINCT FROM n.r OR (o.s IS NULL) <> (n.s IS NULL) "
        f"OR abs(o.s - n.s) > {CENT_SHARE}")
