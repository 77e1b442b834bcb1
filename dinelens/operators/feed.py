"""The point-of-sale visit feed: receipt-keyed merge, redelivery and lateness reports.

Messages can be redelivered (same receipt, same payload) or corrected (same
receipt, new amount and rating, later event_id).  The feed visits keep, per
receipt, the message with the greatest event_id.  That choice is an arg-max
aggregate, computed partially on each map task, so a hot receipt or place never
lands whole in one task; parsing runs after the merge, on one row per receipt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.functions.times import SECONDS_PER_DAY, day_end, epoch_seconds, floor_seconds, utc_date
from dinelens.operators.ingest import typed_visit_fields, typed_visit_sql, epoch_sql
from dinelens.sources.documents import VISIT_FIELDS

RAW_FEED_FIELDS = ("userID",) + VISIT_FIELDS

FEED_VISIT_COLUMNS = (
    "receipt_no", "event_id", "userId", "placeId", "restRating", "foodRating", "serviceRating",
    "salesAmount", "visitDate", "visitEpochSecond", "visitedDate", "received_at",
)

# Messages received more than this long after the end of their visit's UTC day
# are too late for the daily streaming reports.
LATENESS_ALLOWANCE_SECONDS = 2 * SECONDS_PER_DAY


def latest_per_receipt(feed: DataFrame) -> DataFrame:
    """The raw message with the greatest event_id for each receipt_no."""
    cols = ["event_id", *RAW_FEED_FIELDS, "received_at"]
    best = feed.groupBy("receipt_no").agg(F.max(F.struct(*cols)).alias("_m"))
    return best.select("receipt_no", "_m.*")


def parse_feed(messages: DataFrame, *kept: str) -> DataFrame:
    """Typed feed visit columns from raw messages (receipt_no, event_id, received_at and `kept` stay as they are)."""
    return messages.select(
        "receipt_no",
        "event_id",
        *typed_visit_fields("userID", "placeID", "restRating", "foodRating", "serviceRating",
                            "salesAmount", "visitDate"),
        "received_at", *kept,
    )


def merge_visit_feed(feed: DataFrame) -> DataFrame:
    """Feed visits: one typed row per receipt, the latest arrival winning."""
    return parse_feed(latest_per_receipt(feed)).select(*FEED_VISIT_COLUMNS)


def merge_into(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert typed feed visits by receipt_no: the greater event_id wins; replays change nothing."""
    both = existing.select(*FEED_VISIT_COLUMNS).unionByName(batch.select(*FEED_VISIT_COLUMNS))
    rest = [c for c in FEED_VISIT_COLUMNS if c not in ("receipt_no", "event_id")]
    best = both.groupBy("receipt_no").agg(F.max(F.struct("event_id", *rest)).alias("_m"))
    return best.select("receipt_no", "_m.*").select(*FEED_VISIT_COLUMNS)


def as_visits(feed_visits: DataFrame) -> DataFrame:
    """Feed visits with the columns of the document visits, for unions with them."""
    return feed_visits.select(
        "userId", "placeId", "restRating", "foodRating", "serviceRating",
        "salesAmount", "visitDate", "visitEpochSecond", "visitedDate",
    )


def on_time(epoch: Column, received_at: Column) -> Column:
    """True when a message has a visit time and arrived within the allowance after its UTC day."""
    deadline_micros = (day_end(utc_date(epoch)) + LATENESS_ALLOWANCE_SECONDS) * F.lit(1_000_000)
    return epoch.isNotNull() & (F.unix_micros(received_at) <= deadline_micros)


def with_timing(feed: DataFrame) -> DataFrame:
    """Raw messages with their visit epoch, UTC visit day and on-time flag."""
    epoch = epoch_seconds("visitDate")
    return (
        feed.withColumn("visitEpochSecond", epoch)
        .withColumn("visitedDate", utc_date("visitEpochSecond"))
        .withColumn("onTime", on_time(F.col("visitEpochSecond"), F.col("received_at")))
    )


def late_messages(feed: DataFrame) -> DataFrame:
    """Messages too late for the daily reports ('late') or without a usable time ('bad_time')."""
    timed = with_timing(feed).where(~F.col("onTime"))
    late_seconds = floor_seconds("received_at") - day_end("visitedDate")
    return timed.select(
        "event_id", "receipt_no",
        F.when(F.col("visitEpochSecond").isNull(), F.lit("bad_time")).otherwise(F.lit("late")).alias("reason"),
        F.when(F.col("visitEpochSecond").isNotNull(), late_seconds).alias("lateSeconds"),
        *RAW_FEED_FIELDS, "received_at",
    )


def feed_redelivery_report(feed: DataFrame) -> DataFrame:
    """Receipts delivered more than once, whether their content changed, first and last event."""
    payload = F.to_json(F.struct(*RAW_FEED_FIELDS))
    per = feed.groupBy("receipt_no").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.min(payload) != F.max(payload)).alias("changed"),
        F.min("event_id").alias("firstEvent"),
        F.max("event_id").alias("lastEvent"),
    )
    return per.where(F.col("messages") >= 2)


def feed_arrival_lag_daily(feed: DataFrame) -> DataFrame:
    """Per UTC visit day: message count, lateness counts and the spread of arrival lag."""
    timed = with_timing(feed).where(F.col("visitEpochSecond").isNotNull())
    lag = floor_seconds("received_at") - F.col("visitEpochSecond")
    return timed.withColumn("_lag", lag).groupBy("visitedDate").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_lag") > 3600, 1)).alias("lateOver1h"),
        F.count(F.when(~F.col("onTime"), 1)).alias("lateOver2d"),
        F.max("_lag").alias("maxLag"),
        F.min("_lag").alias("minLag"),
    )


# Reference SQL (DuckDB).
_FEED_LATEST = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_no ORDER BY event_id DESC) AS rn "
    "FROM visit_feed) WHERE rn = 1"
)

MERGE_VISIT_FEED_SQL = (
    "SELECT receipt_no, event_id, "
    + typed_visit_sql("userID", "placeID", "restRating", "foodRating", "serviceRating", "salesAmount", "visitDate")
    + ", received_at FROM (" + _FEED_LATEST + ")"
)

FEED_REDELIVERY_REPORT_SQL = (
    "SELECT receipt_no, count(*) AS messages, "
    "count(DISTINCT row(userID, placeID, restRating, foodRating, serviceRating, salesAmount, visitDate)::VARCHAR) > 1 "
    "AS changed, min(event_id) AS firstEvent, max(event_id) AS lastEvent "
    "FROM visit_feed GROUP BY receipt_no HAVING count(*) >= 2"
)

_TIMED_FEED = (
    "SELECT *, CAST(DATE '1970-01-01' + CAST(floor(e / 86400) AS INTEGER) AS DATE) AS visitedDate, "
    "floor(epoch_us(received_at) / 1000000)::BIGINT AS recv_s, "
    "(floor(e / 86400) * 86400 + 86399)::BIGINT AS day_end_s FROM ("
    "SELECT *, (" + epoch_sql("visitDate") + ") AS e FROM visit_feed)"
)

FEED_ARRIVAL_LAG_DAILY_SQL = (
    "SELECT visitedDate, count(*) AS messages, count(*) FILTER (WHERE recv_s - e > 3600) AS lateOver1h, "
    "count(*) FILTER (WHERE epoch_us(received_at) > (day_end_s + 172800) * 1000000) AS lateOver2d, "
    "max(recv_s - e) AS maxLag, min(recv_s - e) AS minLag FROM (" + _TIMED_FEED + ") WHERE e IS NOT NULL "
    "GROUP BY visitedDate"
)

STREAM_LATE_VISIT_QUARANTINE_SQL = (
    "SELECT event_id, receipt_no, CASE WHEN e IS NULL THEN 'bad_time' ELSE 'late' END AS reason, "
    "CASE WHEN e IS NULL THEN NULL ELSE recv_s - day_end_s END AS lateSeconds FROM (" + _TIMED_FEED + ") "
    "WHERE e IS NULL OR epoch_us(received_at) > (day_end_s + 172800) * 1000000"
)

# On-time messages, latest per receipt, typed: the input of the daily streaming reports.
ON_TIME_FEED_SQL = (
    "SELECT receipt_no, event_id, "
    + typed_visit_sql("userID", "placeID", "restRating", "foodRating", "serviceRating", "salesAmount", "visitDate")
    + ", received_at FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_no ORDER BY event_id DESC) "
    "AS rn FROM (" + _TIMED_FEED + ") WHERE e IS NOT NULL AND epoch_us(received_at) <= (day_end_s + 172800) * 1000000) "
    "WHERE rn = 1)"
)
