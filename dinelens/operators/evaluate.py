"""Checks of recommendations: whether stored ones still hold, and how good those of an earlier day were."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.times import as_date
from dinelens.operators.ingest import VISITS_SQL, with_base
from dinelens.operators.recommend import _REC_CTES, first_favorite_cuisine, place_rating_catalog, recommendation_lists

STORED_ROW = ("userId", "placeId", "cuisines", "restRating")


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[f"_{c}"])
    return condition


def audit_saved_recommendations(saved: DataFrame, visits: DataFrame, latest_users: DataFrame,
                                place_cuisines: DataFrame) -> DataFrame:
    """Each distinct stored row with three flags: visited, inCatalog and current.

    current means that the diner's unvisited recommendations would still hold the row.  That
    follows from the row itself (its place is unvisited, its rating is in the catalog, and its
    cuisine is the favourite unless none matches), so no diner's list is built.
    """
    rows = saved.select(*STORED_ROW).distinct()
    catalog = place_rating_catalog(visits, place_cuisines)
    favorites = first_favorite_cuisine(latest_users, catalog)
    been = visits.select("userId", "placeId").join(rows.select("userId").distinct(), "userId", "left_semi").distinct().select(
        F.col("userId").alias("_userId"), F.col("placeId").alias("_placeId"), F.lit(True).alias("_visited"))
    listed = catalog.select(*(F.col(c).alias(f"_{c}") for c in STORED_ROW[1:]), F.lit(True).alias("_listed"))
    checked = rows.join(been, _same(rows, been, ["userId", "placeId"]), "left").select(*STORED_ROW, "_visited")
    checked = checked.join(listed, _same(checked, listed, list(STORED_ROW[1:])), "left").select(
        *STORED_ROW, F.coalesce("_visited", F.lit(False)).alias("visited"), F.coalesce("_listed", F.lit(False)).alias("inCatalog"))
    wanted = F.when(F.coalesce("matched", F.lit(False)), F.col("cuisines").eqNullSafe(F.col("firstFavorite"))).otherwise(True)
    return checked.join(favorites, "userId", "left").select(
        *STORED_ROW, "visited", "inCatalog", (F.col("inCatalog") & ~F.col("visited") & wanted).alias("current"))


def backtest_recommendations(visits: DataFrame, latest_users: DataFrame, place_cuisines: DataFrame,
                             day: _dt.date | str, n: int = 10) -> DataFrame:
    """Per diner who went to new places from `day` on: how many, how many were recommended before, and the hits.

    The recommendations see visits before `day` only, for ratings as well as for what is unvisited.
    """
    day = F.lit(as_date(day))
    past = visits.where(F.col("visitedDate") < day)
    known = past.select("userId", "placeId").distinct()
    new = visits.where((F.col("visitedDate") >= day) & F.col("userId").isNotNull() & F.col("placeId").isNotNull()).select(
        "userId", "placeId").distinct().join(known, ["userId", "placeId"], "left_anti")
    # The new places travel with the diner, so the recommended ones are compared where they are listed.
    diners = new.groupBy("userId").agg(F.collect_set("placeId").alias("_new"))
    lists = recommendation_lists(past, latest_users, place_cuisines, diners, n, unvisited=True)
    named = F.array_distinct(F.flatten(F.transform("lists", lambda c: c["rows"]["placeId"])))
    found = lists.select("userId", F.size(named).alias("recommended"), F.size(F.array_intersect(named, "_new")).alias("hits"))
    return diners.join(found, "userId", "left").select(
        "userId", F.size("_new").cast("long").alias("newPlaces"),
        *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("recommended", "hits")))


# Reference SQL (DuckDB).
AUDIT_SAVED_RECOMMENDATIONS_SQL = with_base(
    "SELECT *, inCatalog AND NOT visited AND (NOT coalesce((SELECT matched FROM fav WHERE fav.userId = s.userId), false) "
    "OR cuisines = (SELECT f FROM fav WHERE fav.userId = s.userId)) AS current FROM (SELECT *, "
    "EXISTS (SELECT 1 FROM visits v WHERE v.userId IS NOT DISTINCT FROM r.userId AND v.placeId IS NOT DISTINCT FROM r.placeId) "
    "AS visited, EXISTS (SELECT 1 FROM catalog c WHERE c.placeId = r.placeId AND c.cuisines IS NOT DISTINCT FROM r.cuisines "
    "AND c.restRating IS NOT DISTINCT FROM r.restRating) AS inCatalog "
    "FROM (SELECT DISTINCT userId, placeId, cuisines, restRating FROM saved_recommendations) r) s",
    _REC_CTES,
)


def backtest_recommendations_sql(day: str, n: int) -> str:
    """Reference SQL of the backtest; the recommendation queries read the past visits only."""
    past = with_base(
        "SELECT userId, count(*) AS newPlaces, (SELECT count(DISTINCT placeId) FROM named m WHERE m.userId = w.userId) AS "
        "recommended, count(*) FILTER (EXISTS (SELECT 1 FROM named m WHERE m.userId = w.userId AND m.placeId = w.placeId)) "
        "AS hits FROM new_places w GROUP BY userId",
        _REC_CTES + ", open_rows AS (SELECT c.*, fav.userId FROM fav JOIN catalog c ON (fav.matched AND c.cuisines = fav.f) OR "
        "NOT fav.matched WHERE NOT EXISTS (SELECT 1 FROM visits v WHERE v.userId = fav.userId AND v.placeId = c.placeId)), "
        "named AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userId, cuisines ORDER BY restRating DESC NULLS "
        f"LAST, placeId) AS rn FROM open_rows) WHERE rn <= {int(n)}), new_places AS (SELECT DISTINCT userId, placeId FROM "
        f"({VISITS_SQL}) l WHERE visitedDate >= DATE '{day}' AND userId IS NOT NULL AND placeId IS NOT NULL AND NOT EXISTS "
        "(SELECT 1 FROM visits v WHERE v.userId = l.userId AND v.placeId = l.placeId))")
    return past.replace(f"visits AS ({VISITS_SQL})", f"visits AS (SELECT * FROM ({VISITS_SQL}) WHERE visitedDate < DATE '{day}')", 1)
