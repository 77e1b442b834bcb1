"""Feed visits with what was known about diner and restaurant when the visit took place.

Documents that landed after a visit never show in its row, so analyses and models built on the
result can't look ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators import profiles
from dinelens.operators.feed import MERGE_VISIT_FEED_SQL, merge_visit_feed
from dinelens.operators.ingest import USER_COLUMNS

VISIT_PART = (
    "receipt_no", "userId", "placeId", "restRating", "foodRating", "serviceRating", "salesAmount",
    "visitEpochSecond", "visitedDate",
)
PROFILE_PART = tuple(c for c in USER_COLUMNS if c not in ("userId", "landed_at"))

#: Feed messages of one diner or restaurant that one task joins.
KEY_ROWS = 1_000_000


def _join_version(visits: DataFrame, messages: DataFrame, versions: DataFrame, key: str, key_rows: int) -> DataFrame:
    """Each visit with the one version of its `key` that held at the visit's instant, or NULLs.

    `messages` has the keys of at least all visits.  A key with more than `key_rows` of them is
    split over several tasks, each with a copy of the key's few versions.  Visits without a key
    match nothing and are spread by receipt.
    """
    # At most one key per `key_rows` messages.
    busy = F.broadcast(messages.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.ceil(F.count(F.lit(1)) / key_rows).cast("int").alias("_parts")).where("_parts > 1"))
    parts = F.when(F.col(key).isNull(), F.lit(1 << 20)).otherwise(F.coalesce("_parts", F.lit(1)))
    dealt = visits.join(busy, key, "left").withColumn("_part", F.pmod(F.xxhash64("receipt_no"), parts).cast("int"))
    copies = versions.join(busy, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).withColumnRenamed(key, "_key")
    at = F.timestamp_seconds("visitEpochSecond")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return dealt.drop("_parts").join(
        copies.drop("_parts").withColumnRenamed("_part", "_copy"),
        (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_copy")) & held, "left",
    ).drop("_part", "_copy", "_key", "valid_from", "valid_to")


def visits_with_profiles_as_of(visit_feed: DataFrame, users: DataFrame, places: DataFrame,
                               key_rows: int = KEY_ROWS) -> DataFrame:
    """One row per receipt: the visit, the diner's profile and the restaurant's cuisines of that moment.

    `profileFrom` and `placeFrom` tell when those versions landed.  A side is NULL throughout if
    the visit has no time, no id or an unknown one, or came before the first document.
    """
    diner = profiles.user_profile_history(users).select(
        "userId", F.col("valid_from").alias("profileFrom"), *PROFILE_PART, "valid_from", "valid_to")
    place = profiles.place_document_history(places).select(
        "placeId", F.col("valid_from").alias("placeFrom"), "servedCuisines", "valid_from", "valid_to")
    visits = merge_visit_feed(visit_feed).select(*VISIT_PART)
    ids = visit_feed.select(F.col("userID").alias("userId"), F.col("placeID").alias("placeId"))
    known = _join_version(visits, ids, diner, "userId", key_rows)
    return _join_version(known, ids, place, "placeId", key_rows).select(
        *VISIT_PART, "profileFrom", *PROFILE_PART, "placeFrom", "servedCuisines")


# Reference SQL (DuckDB).
def _held_sql(version: str) -> str:
    return (f"epoch_us({version}.valid_from) <= v.visitEpochSecond * 1000000 AND "
            f"({version}.valid_to IS NULL OR epoch_us({version}.valid_to) > v.visitEpochSecond * 1000000)")


VISITS_WITH_PROFILES_AS_OF_SQL = (
    f"SELECT {', '.join('v.' + c for c in VISIT_PART)}, u.valid_from AS profileFrom, "
    f"{', '.join('u.' + c for c in PROFILE_PART)}, p.valid_from AS placeFrom, p.servedCuisines "
    f"FROM ({MERGE_VISIT_FEED_SQL}) v "
    f"LEFT JOIN ({profiles.USER_PROFILE_HISTORY_SQL}) u ON u.userId = v.userId AND {_held_sql('u')} "
    f"LEFT JOIN ({profiles.PLACE_DOCUMENT_HISTORY_SQL}) p ON p.placeId = v.placeId AND {_held_sql('p')}"
)
