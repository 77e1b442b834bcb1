"""Data-quality and activity reports over the curated tables.

These are single-pass aggregates (with map-side partial aggregation) or
narrow projections; joins are against place-sized relations, never per visit.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.functions.parsing import decimal_number, whole_number
from dinelens.functions.times import epoch_seconds, timestamp_utc_date
from dinelens.operators.ingest import epoch_sql, with_base
from dinelens.operators.sales import exact_sum, sales_by_place_cuisine


def quarantine_bad_visits(raw_visits: DataFrame, place_documents: DataFrame) -> DataFrame:
    """One row per document visit and problem found in it; clean visits give no row.

    `raw_visits` holds the nested visits as text (userId plus the raw fields).
    """
    known = place_documents.where(F.col("placeId").isNotNull()).select(
        F.col("placeId").alias("_known")).distinct()
    v = raw_visits.join(known, raw_visits["placeID"] == known["_known"], "left")
    ratings = [whole_number(c) for c in ("restRating", "foodRating", "serviceRating")]
    bad_rating = F.lit(False)
    for raw, parsed in zip(("restRating", "foodRating", "serviceRating"), ratings):
        bad = F.col(raw).isNotNull() & (parsed.isNull() | ~parsed.between(0, 2))
        bad_rating = bad_rating | bad
    problems = F.array(
        F.when(F.col("userId").isNull(), F.lit("no_user")),
        F.when(F.col("placeID").isNull(), F.lit("no_place")),
        F.when(F.col("placeID").isNotNull() & F.col("_known").isNull(), F.lit("unknown_place")),
        F.when(F.col("visitDate").isNull() | epoch_seconds("visitDate").isNull(), F.lit("bad_time")),
        F.when(F.col("salesAmount").isNotNull() & decimal_number("salesAmount").isNull(), F.lit("bad_amount")),
        F.when(bad_rating, F.lit("bad_rating")),
    )
    return v.select(
        "userId", F.col("placeID").alias("placeId"), "visitDate", "salesAmount",
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    )


def reject_unkeyed_documents(diner_documents: DataFrame, place_documents: DataFrame) -> DataFrame:
    """Per source and UTC landing day: documents, those without an id, and the visits inside them."""
    diners = diner_documents.select(
        F.lit("diner").alias("source"), timestamp_utc_date("landed_at").alias("landed_on"),
        F.col("userID").isNull().alias("_rejected"),
        F.when(F.col("userID").isNull(), F.coalesce(F.size("placeInteractionDetails"), F.lit(0)))
        .otherwise(F.lit(0)).alias("_visits"),
    )
    places = place_documents.select(
        F.lit("place").alias("source"), timestamp_utc_date("landed_at").alias("landed_on"),
        F.col("placeId").isNull().alias("_rejected"), F.lit(0).alias("_visits"),
    )
    # size() of a NULL array is -1 in some settings; clamp at zero.
    both = diners.unionByName(places).withColumn("_visits", F.greatest(F.col("_visits"), F.lit(0)))
    return both.groupBy("source", "landed_on").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("_rejected"), 1)).alias("rejected"),
        F.sum("_visits").cast("long").alias("rejected_visits"),
    )


def orphan_visit_places(visits: DataFrame, place_documents: DataFrame) -> DataFrame:
    """Visited place ids that no place document describes, with their visits and lost sales."""
    per_place = visits.where(F.col("placeId").isNotNull()).groupBy("placeId").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("salesAmount").alias("lostSales")
    )
    known = place_documents.where(F.col("placeId").isNotNull()).select("placeId").distinct()
    return per_place.join(known, "placeId", "left_anti")


def place_rating_summary(visits: DataFrame) -> DataFrame:
    """Visits, rated visits and mean ratings of every visited place."""
    return visits.where(F.col("placeId").isNotNull()).groupBy("placeId").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("restRating").alias("rated"),
        F.avg("restRating").alias("avgRest"),
        F.avg("foodRating").alias("avgFood"),
        F.avg("serviceRating").alias("avgService"),
    )


def user_visit_summary(visits: DataFrame) -> DataFrame:
    """Per diner: visits, timed visits, spend, distinct places, first and last visit time."""
    return visits.where(F.col("userId").isNotNull()).groupBy("userId").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("visitEpochSecond").alias("timed"),
        F.sum("salesAmount").alias("totalSpend"),
        F.countDistinct("placeId").alias("places"),
        F.min("visitEpochSecond").alias("firstVisit"),
        F.max("visitEpochSecond").alias("lastVisit"),
    )


def favorite_cuisine_share(visits: DataFrame, latest_users: DataFrame, place_cuisines: DataFrame) -> DataFrame:
    """How many of each diner's visits went to places serving their first favourite cuisine."""
    fav = latest_users.select("userId", F.try_element_at("favoriteCuisines", F.lit(1)).alias("firstFavorite"))
    per_place = visits.where(F.col("userId").isNotNull()).groupBy("userId", "placeId").agg(
        F.count(F.lit(1)).alias("_n"))
    serves = place_cuisines.where(F.col("placeId").isNotNull()).select(
        "placeId", F.col("cuisines").alias("firstFavorite")).distinct().withColumn("_serves", F.lit(True))
    joined = per_place.join(fav, "userId", "inner").join(serves, ["placeId", "firstFavorite"], "left")
    out = joined.groupBy("userId", "firstFavorite").agg(
        F.sum("_n").cast("long").alias("visits"),
        F.sum(F.when(F.col("_serves"), F.col("_n")).otherwise(F.lit(0))).cast("long").alias("favoriteVisits"),
    )
    return out.withColumn("share", F.col("favoriteVisits") / F.col("visits"))


def cuisine_reach(visits: DataFrame, latest_users: DataFrame, place_cuisines: DataFrame) -> DataFrame:
    """Per served cuisine: distinct diners who ate there and diners naming it first favourite."""
    cuisines = place_cuisines.select("cuisines", F.lit(True).alias("served"), F.lit(0).alias("diners"),
                                     F.lit(0).alias("fans")).distinct()
    pairs = visits.where(F.col("userId").isNotNull() & F.col("placeId").isNotNull()).select(
        "placeId", "userId").distinct()
    served = place_cuisines.where(F.col("placeId").isNotNull()).select("placeId", "cuisines").distinct()
    diners = pairs.join(served, "placeId", "inner").groupBy("cuisines").agg(
        F.countDistinct("userId").alias("diners"))
    fans = latest_users.select(F.try_element_at("favoriteCuisines", F.lit(1)).alias("cuisines")).where(
        F.col("cuisines").isNotNull()).groupBy("cuisines").agg(F.count(F.lit(1)).alias("fans"))
    # A union instead of joins, so that a NULL cuisine keeps its counts.
    counts = cuisines.unionByName(diners, allowMissingColumns=True).unionByName(fans, allowMissingColumns=True)
    return counts.groupBy("cuisines").agg(
        F.max("served").alias("served"), F.coalesce(F.sum("diners"), F.lit(0)).cast("long").alias("diners"),
        F.coalesce(F.sum("fans"), F.lit(0)).cast("long").alias("fans"),
    ).where("served").drop("served")


@F.pandas_udf(T.StringType())
def canonical_cuisine(texts: pd.Series) -> pd.Series:
    """Cuisine text trimmed, NFC-normalised and lower-cased (Spark has no NFC built-in)."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t.strip()).lower())


def cuisine_name_variants(place_documents: DataFrame, diner_documents: DataFrame) -> DataFrame:
    """Cuisine texts whose canonical form is shared with another distinct text.

    Uses are counted per distinct text first, so the Python normalisation runs
    once per distinct name, not once per array element.
    """
    used = (
        place_documents.select(F.explode("servedCuisines").alias("cuisine"), F.lit(1).alias("_p"), F.lit(0).alias("_d"))
        .unionByName(diner_documents.select(F.explode("favCuisine").alias("cuisine"), F.lit(0).alias("_p"),
                                            F.lit(1).alias("_d")))
        .where(F.col("cuisine").isNotNull())
        .groupBy("cuisine").agg(F.sum("_p").cast("long").alias("placeUses"),
                                F.sum("_d").cast("long").alias("dinerUses"))
    )
    named = used.withColumn("canonical", canonical_cuisine("cuisine"))
    w = Window.partitionBy("canonical")
    return (
        named.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("cuisine", "canonical", "placeUses", "dinerUses")
    )


def cuisine_sales_by_canonical_name(visits: DataFrame, place_cuisines: DataFrame) -> DataFrame:
    """Sales per restaurant and canonical cuisine name, and the part that the main spelling misses.

    The main spelling of a name is the one that place documents use most.  `hiddenSales` is
    what a report on that spelling alone leaves out.
    """
    spellings = place_cuisines.where(F.col("cuisines").isNotNull()).groupBy("cuisines").agg(
        F.count(F.lit(1)).alias("_uses")).withColumn("canonical", canonical_cuisine("cuisines"))
    main = spellings.groupBy("canonical").agg(
        F.min(F.struct(-F.col("_uses"), "cuisines")).getField("cuisines").alias("_main"))
    names = spellings.join(main, "canonical").select("cuisines", "canonical", "_main")
    named = sales_by_place_cuisine(visits, place_cuisines).join(names, "cuisines", "left").withColumn(
        "_hidden", F.when(F.col("cuisines") != F.col("_main"), F.col("totalSales")))
    return named.groupBy("placeId", "canonical").agg(
        exact_sum("totalSales").alias("totalSales"), F.sum("visits").alias("visits"),
        F.coalesce(exact_sum("_hidden"), F.lit(0.0)).alias("hiddenSales"))


# Reference SQL (DuckDB).
_RAW_VISITS = "SELECT userID AS userId, unnest(placeInteractionDetails, recursive := true) FROM diner_documents"

QUARANTINE_BAD_VISITS_SQL = (
    "WITH v AS (" + _RAW_VISITS + "), known AS (SELECT DISTINCT placeId FROM place_documents WHERE placeId IS NOT NULL), "
    "t AS (SELECT v.*, k.placeId IS NOT NULL AS is_known, "
    "regexp_replace(restRating, '^\\s+|\\s+$', '', 'g') AS r1, regexp_replace(foodRating, '^\\s+|\\s+$', '', 'g') AS r2, "
    "regexp_replace(serviceRating, '^\\s+|\\s+$', '', 'g') AS r3, "
    "regexp_replace(v.salesAmount, '^\\s+|\\s+$', '', 'g') AS a FROM v LEFT JOIN known k ON k.placeId = v.placeID), "
    "p AS (SELECT userId, placeID AS placeId, visitDate, salesAmount, unnest([ "
    "CASE WHEN userId IS NULL THEN 'no_user' END, CASE WHEN placeID IS NULL THEN 'no_place' END, "
    "CASE WHEN placeID IS NOT NULL AND NOT is_known THEN 'unknown_place' END, "
    "CASE WHEN visitDate IS NULL OR (" + epoch_sql("visitDate") + ") IS NULL THEN 'bad_time' END, "
    "CASE WHEN salesAmount IS NOT NULL AND NOT coalesce(regexp_full_match(a, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false) "
    "THEN 'bad_amount' END, "
    "CASE WHEN (restRating IS NOT NULL AND NOT coalesce(regexp_full_match(r1, '[+-]?[0-9]+') AND TRY_CAST(r1 AS INTEGER) BETWEEN 0 AND 2, false)) "
    "OR (foodRating IS NOT NULL AND NOT coalesce(regexp_full_match(r2, '[+-]?[0-9]+') AND TRY_CAST(r2 AS INTEGER) BETWEEN 0 AND 2, false)) "
    "OR (serviceRating IS NOT NULL AND NOT coalesce(regexp_full_match(r3, '[+-]?[0-9]+') AND TRY_CAST(r3 AS INTEGER) BETWEEN 0 AND 2, false)) "
    "THEN 'bad_rating' END]) AS problem FROM t) "
    "SELECT userId, placeId, visitDate, salesAmount, problem FROM p WHERE problem IS NOT NULL"
)

REJECT_UNKEYED_DOCUMENTS_SQL = (
    "SELECT source, landed_on, count(*) AS documents, count(*) FILTER (WHERE rejected) AS rejected, "
    "sum(nv)::BIGINT AS rejected_visits FROM ("
    "SELECT 'diner' AS source, CAST(timezone('UTC', landed_at) AS DATE) AS landed_on, userID IS NULL AS rejected, "
    "CASE WHEN userID IS NULL THEN coalesce(len(placeInteractionDetails), 0) ELSE 0 END AS nv FROM diner_documents "
    "UNION ALL SELECT 'place', CAST(timezone('UTC', landed_at) AS DATE), placeId IS NULL, 0 FROM place_documents) "
    "GROUP BY source, landed_on"
)

ORPHAN_VISIT_PLACES_SQL = with_base(
    "SELECT placeId, count(*) AS visits, sum(salesAmount) AS lostSales FROM visits WHERE placeId IS NOT NULL "
    "AND placeId NOT IN (SELECT placeId FROM place_documents WHERE placeId IS NOT NULL) GROUP BY placeId"
)

PLACE_RATING_SUMMARY_SQL = with_base(
    "SELECT placeId, count(*) AS visits, count(restRating) AS rated, avg(restRating) AS avgRest, "
    "avg(foodRating) AS avgFood, avg(serviceRating) AS avgService FROM visits WHERE placeId IS NOT NULL GROUP BY placeId"
)

USER_VISIT_SUMMARY_SQL = with_base(
    "SELECT userId, count(*) AS visits, count(visitEpochSecond) AS timed, sum(salesAmount) AS totalSpend, "
    "count(DISTINCT placeId) AS places, min(visitEpochSecond) AS firstVisit, max(visitEpochSecond) AS lastVisit "
    "FROM visits WHERE userId IS NOT NULL GROUP BY userId"
)


def _latest_cte() -> str:
    from dinelens.operators.profiles import LATEST_USERS_SELECT
    return f"latest AS ({LATEST_USERS_SELECT})"


FAVORITE_CUISINE_SHARE_SQL = with_base(
    "SELECT v.userId, l.favoriteCuisines[1] AS firstFavorite, count(*) AS visits, "
    "count(*) FILTER (WHERE EXISTS (SELECT 1 FROM place_cuisines p WHERE p.placeId = v.placeId "
    "AND p.cuisines = l.favoriteCuisines[1])) AS favoriteVisits, "
    "count(*) FILTER (WHERE EXISTS (SELECT 1 FROM place_cuisines p WHERE p.placeId = v.placeId "
    "AND p.cuisines = l.favoriteCuisines[1])) / count(*) AS share "
    "FROM visits v JOIN latest l ON l.userId = v.userId GROUP BY v.userId, l.favoriteCuisines[1]",
    _latest_cte(),
)

CUISINE_REACH_SQL = with_base(
    "SELECT c.cuisines, (SELECT count(DISTINCT v.userId) FROM visits v WHERE v.placeId IN "
    "(SELECT placeId FROM place_cuisines p WHERE p.cuisines = c.cuisines)) AS diners, "
    "(SELECT count(*) FROM latest l WHERE l.favoriteCuisines[1] = c.cuisines) AS fans "
    "FROM (SELECT DISTINCT cuisines FROM place_cuisines) c",
    _latest_cte(),
)

CUISINE_NAME_VARIANTS_SQL = (
    "WITH u AS (SELECT unnest(servedCuisines) AS cuisine, 1 AS p, 0 AS d FROM place_documents "
    "UNION ALL SELECT unnest(favCuisine), 0, 1 FROM diner_documents), "
    "g AS (SELECT cuisine, lower(nfc_normalize(regexp_replace(cuisine, '^\\s+|\\s+$', '', 'g'))) AS canonical, "
    "sum(p)::BIGINT AS placeUses, sum(d)::BIGINT AS dinerUses FROM u WHERE cuisine IS NOT NULL GROUP BY cuisine) "
    "SELECT cuisine, canonical, placeUses, dinerUses FROM g WHERE canonical IN "
    "(SELECT canonical FROM g GROUP BY canonical HAVING count(*) >= 2)"
)

CUISINE_SALES_BY_CANONICAL_NAME_SQL = with_base(
    "SELECT placeId, canonical, sum(totalSales) AS totalSales, sum(visits)::BIGINT AS visits, "
    "coalesce(sum(totalSales) FILTER (cuisines <> main), 0) AS hiddenSales FROM ("
    "SELECT v.placeId, p.cuisines, sum(v.salesAmount) AS totalSales, count(*) AS visits FROM visits v "
    "JOIN place_cuisines p ON p.placeId = v.placeId GROUP BY ALL) LEFT JOIN named USING (cuisines) GROUP BY placeId, canonical",
    extra_ctes=(
        "named AS (SELECT cuisines, canonical, first_value(cuisines) OVER (PARTITION BY canonical ORDER BY n DESC, cuisines) AS main "
        "FROM (SELECT cuisines, lower(nfc_normalize(regexp_replace(cuisines, '^\\s+|\\s+$', '', 'g'))) AS canonical, count(*) AS n "
        "FROM place_cuisines WHERE cuisines IS NOT NULL GROUP BY ALL))"
    ),
)
