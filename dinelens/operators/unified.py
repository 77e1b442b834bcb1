"""One history of actual visits from diner documents and the point-of-sale feed.

Documents are re-sent with the whole earlier history, so most of their visits are
copies.  A visit that one document holds three times did take place three times, though; the
history keeps each visit as often as the document that holds it most often.  Feed visits
whose diner id differs from a known one only in letter case or outer white space get that id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.parsing import strip_white
from dinelens.operators.feed import MERGE_VISIT_FEED_SQL
from dinelens.operators.ingest import VISIT_COLUMNS, typed_visit_fields, typed_visit_sql
from dinelens.sources.documents import VISIT_FIELDS

HISTORY_COLUMNS = ("source", "receipt_no", *VISIT_COLUMNS)


def actual_document_visits(diner_documents: DataFrame) -> DataFrame:
    """Raw nested visits (userID and text fields) without the copies that re-sent documents repeat.

    Documents without a userID can't be recognised again and keep all their visits.
    """
    # Documents are numbered before their visits are laid out, so that all visits of one share its number.
    numbered = diner_documents.select("userID", "placeInteractionDetails", F.monotonically_increasing_id().alias("_document"))
    nested = numbered.select("userID", "_document", F.explode("placeInteractionDetails").alias("v")).select(
        "userID", "_document", "v.*")
    visit = ["userID", *VISIT_FIELDS]
    linked = nested.where(F.col("userID").isNotNull()).groupBy("_document", *visit).agg(F.count(F.lit(1)).alias("_held"))
    times = linked.groupBy(*visit).agg(F.max("_held").cast("int").alias("_times"))
    repeated = times.select(*visit, F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_one")).drop("_one")
    return repeated.unionByName(nested.where(F.col("userID").isNull()).select(*visit))


def repaired_ids(ids: DataFrame, known: DataFrame) -> DataFrame:
    """The unknown ids (column userId) that match exactly one known id but for case and outer white space.

    One row (userId, knownId) per id that needs repair.
    """
    plain = F.lower(strip_white("userId"))
    unique = known.select("userId").distinct().groupBy(plain.alias("_plain")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("userId").alias("knownId")).where("_n = 1")
    unknown = ids.where(F.col("userId").isNotNull()).select("userId").distinct().join(known.select("userId"), "userId", "left_anti")
    return unknown.withColumn("_plain", plain).join(unique, "_plain").select("userId", "knownId")


def unified_visit_history(diner_documents: DataFrame, feed_visits: DataFrame) -> DataFrame:
    """Document visits (source 'document') and feed visits (source 'feed') in one table.

    Visits are not matched between the two sources.
    """
    from_documents = actual_document_visits(diner_documents).select(
        F.lit("document").alias("source"), F.lit(None).cast("long").alias("receipt_no"),
        *typed_visit_fields("userID", "placeID", "restRating", "foodRating", "serviceRating", "salesAmount", "visitDate"))
    known = diner_documents.where(F.col("userID").isNotNull()).select(F.col("userID").alias("userId")).distinct()
    fixed = feed_visits.join(repaired_ids(feed_visits, known), "userId", "left").withColumn(
        "userId", F.coalesce("knownId", "userId")).withColumn("source", F.lit("feed"))
    return from_documents.unionByName(fixed.select(*HISTORY_COLUMNS))


# Reference SQL (DuckDB).
_VISIT = ", ".join(f"v.{f}" for f in VISIT_FIELDS)
UNIFIED_VISIT_HISTORY_SQL = (
    "WITH docs AS (SELECT row_number() OVER () AS d, * FROM diner_documents), "
    "n AS (SELECT d, userID, unnest(placeInteractionDetails) AS v FROM docs), "
    f"held AS (SELECT d, userID, {_VISIT}, count(*) AS c FROM n WHERE userID IS NOT NULL GROUP BY ALL), "
    f"kept AS (SELECT * EXCLUDE (c, copy) FROM (SELECT *, unnest(range(c)) AS copy FROM (SELECT userID, "
    f"{', '.join(VISIT_FIELDS)}, max(c) AS c FROM held GROUP BY ALL)) UNION ALL "
    f"SELECT userID, {_VISIT} FROM n WHERE userID IS NULL), "
    "known AS (SELECT DISTINCT userID AS id, lower(regexp_replace(userID, '^\\s+|\\s+$', '', 'g')) AS plain "
    "FROM diner_documents WHERE userID IS NOT NULL), "
    f"feed AS ({MERGE_VISIT_FEED_SQL}) "
    "SELECT 'document' AS source, NULL::BIGINT AS receipt_no, "
    + typed_visit_sql("userID", "placeID", "restRating", "foodRating", "serviceRating", "salesAmount", "visitDate")
    + " FROM kept UNION ALL SELECT 'feed', receipt_no, CASE WHEN userId NOT IN (SELECT id FROM known) AND "
    "(SELECT count(*) FROM known WHERE plain = lower(regexp_replace(userId, '^\\s+|\\s+$', '', 'g'))) = 1 THEN "
    "(SELECT min(id) FROM known WHERE plain = lower(regexp_replace(userId, '^\\s+|\\s+$', '', 'g'))) ELSE userId END, "
    + ", ".join(VISIT_COLUMNS[1:]) + " FROM feed"
)
