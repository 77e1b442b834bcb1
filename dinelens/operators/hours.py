"""Opening hours: parse day groups and time ranges into rows, and ask who is open when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Day names of opening-hour texts, Monday first; a range past midnight ends on the next one.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

TIME_RANGE = r"^([0-9]{2}):([0-9]{2})-([0-9]{2}):([0-9]{2})$"


def open_hours_expanded(latest_places: DataFrame) -> DataFrame:
    """One distinct row per (placeId, weekday, opens, closes), minutes after midnight."""
    groups = latest_places.select("placeId", F.explode("openHours").alias("oh"))
    days = groups.select(
        "placeId", F.explode(F.split(F.col("oh.days"), ";")).alias("day"), F.col("oh.hours").alias("hours")
    ).where(F.col("day").isin(*WEEKDAYS))
    ranges = days.select("placeId", "day", F.explode(F.split(F.col("hours"), ";")).alias("range")).where(
        F.col("range").rlike(TIME_RANGE)
    )

    def minutes(h: int, m: int):
        hh = F.regexp_extract("range", TIME_RANGE, h).cast("int")
        mm = F.regexp_extract("range", TIME_RANGE, m).cast("int")
        return F.when((hh < 24) & (mm < 60), hh * 60 + mm)

    out = ranges.select("placeId", "day", minutes(1, 2).alias("opens"), minutes(3, 4).alias("closes"))
    return out.where(F.col("opens").isNotNull() & F.col("closes").isNotNull()).distinct()


def places_open_at(hours: DataFrame, day: str, minute: int) -> DataFrame:
    """Distinct places open on `day` at `minute` after midnight, counting ranges past midnight."""
    if day not in WEEKDAYS:
        raise ValueError(f"unknown weekday {day!r}")
    if not 0 <= minute < 1440:
        raise ValueError("minute must be within 0..1439")
    previous = WEEKDAYS[(WEEKDAYS.index(day) - 1) % 7]
    m = F.lit(minute)
    same_day = (F.col("closes") > F.col("opens")) & (F.col("day") == day) & (F.col("opens") <= m) & (m < F.col("closes"))
    overnight = (F.col("closes") <= F.col("opens")) & (
        ((F.col("day") == day) & (m >= F.col("opens"))) | ((F.col("day") == previous) & (m < F.col("closes")))
    )
    return hours.where(same_day | overnight).select("placeId").distinct()


MINUTES_PER_DAY = 1440


def visits_outside_open_hours(visits: DataFrame, hours: DataFrame) -> DataFrame:
    """Per place and local weekday: timed visits, and those at a minute when the place is closed.

    Date and time are the ones written in visitDate; times in UTC ('Z') tell no local
    time and are left out, as are places without known hours.  Visits are first counted per
    place and minute of the week, so a busy place brings at most 10,080 rows to the join.  Opening
    hours join as one list of weekly intervals per place, never visit by interval.
    """
    text = F.upper("visitDate")
    local = visits.where(F.col("visitEpochSecond").isNotNull() & F.col("placeId").isNotNull() & ~text.endswith("Z")).select(
        "placeId", F.weekday(F.substring(text, 1, 10).cast("date")).alias("_day"),
        (F.substring(text, 12, 2).cast("int") * 60 + F.substring(text, 15, 2).cast("int")).alias("_minute"))
    counted = local.groupBy("placeId", "_day", "_minute").agg(F.count(F.lit(1)).alias("_visits"))
    day = F.array_position(F.array(*map(F.lit, WEEKDAYS)), F.col("day")).cast("int") - 1
    length = F.pmod(F.col("closes") - F.col("opens") - 1, F.lit(MINUTES_PER_DAY)) + 1  # equal times: a whole day
    begins = day * MINUTES_PER_DAY + F.col("opens")
    weekly = hours.groupBy("placeId").agg(F.collect_set(F.struct(begins.alias("begins"), length.alias("length"))).alias("_open"))
    at = F.col("_day") * MINUTES_PER_DAY + F.col("_minute")
    closed = ~F.exists("_open", lambda o: F.pmod(at - o["begins"], F.lit(7 * MINUTES_PER_DAY)) < o["length"])
    return counted.join(weekly, "placeId").groupBy("placeId", "_day").agg(
        F.sum("_visits").alias("visits"), F.sum(F.when(closed, F.col("_visits")).otherwise(0)).alias("outside")).select(
        "placeId", F.array(*map(F.lit, WEEKDAYS))[F.col("_day")].alias("day"), "visits", "outside")


def open_hours_sql(latest_places_sql: str) -> str:
    """Reference SQL (DuckDB) of the expanded opening hours over a latest-places query."""
    return (
        f"WITH lp AS ({latest_places_sql}), g AS (SELECT placeId, unnest(openHours) AS oh FROM lp), "
        "d AS (SELECT placeId, unnest(string_split(oh.days, ';')) AS day, oh.hours AS hours FROM g), "
        "r AS (SELECT placeId, day, unnest(string_split(hours, ';')) AS rng FROM d "
        "WHERE day IN ('Mon','Tue','Wed','Thu','Fri','Sat','Sun') AND hours IS NOT NULL), "
        "m AS (SELECT placeId, day, CAST(substr(rng, 1, 2) AS INT) AS oh_, CAST(substr(rng, 4, 2) AS INT) AS om, "
        "CAST(substr(rng, 7, 2) AS INT) AS ch, CAST(substr(rng, 10, 2) AS INT) AS cm FROM r "
        "WHERE regexp_full_match(rng, '[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}')) "
        "SELECT DISTINCT placeId, day, oh_ * 60 + om AS opens, ch * 60 + cm AS closes FROM m "
        "WHERE oh_ < 24 AND om < 60 AND ch < 24 AND cm < 60"
    )


def places_open_at_sql(latest_places_sql: str, day: str, minute: int) -> str:
    previous = WEEKDAYS[(WEEKDAYS.index(day) - 1) % 7]
    return (
        f"SELECT DISTINCT placeId FROM ({open_hours_sql(latest_places_sql)}) WHERE "
        f"(closes > opens AND day = '{day}' AND opens <= {minute} AND {minute} < closes) OR "
        f"(closes <= opens AND ((day = '{day}' AND {minute} >= opens) OR (day = '{previous}' AND {minute} < closes)))"
    )


def visits_outside_open_hours_sql(feed_visits_sql: str, latest_places_sql: str) -> str:
    """Reference SQL: every visit against every interval of its place."""
    days = ", ".join(f"'{d}'" for d in WEEKDAYS)
    before = " ".join(f"WHEN '{d}' THEN '{WEEKDAYS[i - 1]}'" for i, d in enumerate(WEEKDAYS))
    return (
        f"WITH h AS ({open_hours_sql(latest_places_sql)}), v AS (SELECT receipt_no, placeId, "
        f"([{days}])[isodow(CAST(substr(visitDate, 1, 10) AS DATE))] AS day, "
        "CAST(substr(visitDate, 12, 2) AS INT) * 60 + CAST(substr(visitDate, 15, 2) AS INT) AS m "
        f"FROM ({feed_visits_sql}) WHERE visitEpochSecond IS NOT NULL AND upper(visitDate) NOT LIKE '%Z' "
        "AND placeId IN (SELECT placeId FROM h)) "
        "SELECT placeId, day, count(*) AS visits, count(*) FILTER (NOT EXISTS (SELECT 1 FROM h WHERE h.placeId = v.placeId "
        "AND ((h.closes > h.opens AND h.day = v.day AND h.opens <= m AND m < h.closes) OR (h.closes <= h.opens AND ("
        f"(h.day = v.day AND m >= h.opens) OR (h.day = CASE v.day {before} END AND m < h.closes)))))) AS outside "
        "FROM v GROUP BY placeId, day"
    )
