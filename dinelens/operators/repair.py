"""Visit times that ingest can't read, repaired where the text still tells the time.

Reports by date lose visits whose time doesn't parse.  Most of these texts have outer white
space, a space for the 'T', an offset without colon, or no offset at all.  The last kind gets the
offset that the diner's readable visits mostly have, and is marked as a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.parsing import strip_white
from dinelens.functions.times import epoch_seconds
from dinelens.operators.ingest import epoch_sql, with_base

# Date and time with one space between them; a time followed by +HHMM; a time with nothing after it.
SPACED = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:)"
PLAIN_OFFSET = r"^(.{10}[Tt]\d{2}:\d{2}(?::\d{2}(?:\.\d*)?)?[+-]\d{2})(\d{2})$"
NO_OFFSET = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}(:\d{2}(\.\d*)?)?$"
# The offset at the end of a readable time: sign, hours, minutes, seconds.
OFFSET = r"([+-])(\d{2})(?::(\d{2}))?(?::(\d{2}))?$"


def _offset_seconds(text: str):
    """Offset from UTC in seconds of a readable visit time (0 for 'Z')."""
    def part(group: int):
        return F.coalesce(F.regexp_extract(text, OFFSET, group).try_cast("int"), F.lit(0))

    size = part(2) * 3600 + part(3) * 60 + part(4)
    return F.when(F.upper(text).endswith("Z"), 0).when(F.regexp_extract(text, OFFSET, 1) == "-", -size).otherwise(size)


def usual_offsets(visits: DataFrame) -> DataFrame:
    """Per diner (userId), the most frequent offset in seconds of their readable visits; ties go to the smallest."""
    readable = visits.where(F.col("userId").isNotNull() & F.col("visitEpochSecond").isNotNull())
    counted = readable.groupBy("userId", _offset_seconds("visitDate").alias("_offset")).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy("userId").agg(F.min(F.struct(-F.col("_n"), "_offset")).getField("_offset").alias("usualOffset"))


def repair_visit_times(visits: DataFrame) -> DataFrame:
    """One row per visit whose time is present but unreadable, with the epoch second of the repaired text.

    `repairedEpochSecond` stays NULL where the text can't be repaired (impossible dates, 'unknown',
    or no offset and no readable visit of the same diner).
    """
    text = F.regexp_replace(strip_white("visitDate"), SPACED, "$1T$2")
    text = F.regexp_replace(text, PLAIN_OFFSET, "$1:$2")
    broken = visits.where(F.col("visitDate").isNotNull() & F.col("visitEpochSecond").isNull()).select(
        "userId", "placeId", "visitDate", text.alias("_text"))
    # Only texts without offset need the diner's habits; the others would only crowd the join.
    bare = F.col("_text").rlike(NO_OFFSET) & F.col("userId").isNotNull()
    guessed = broken.where(bare).join(usual_offsets(visits), "userId", "left").withColumn(
        "repairedEpochSecond", epoch_seconds(F.concat("_text", F.lit("Z"))) - F.col("usualOffset"))
    fixed = broken.where(~bare).withColumn("repairedEpochSecond", epoch_seconds("_text"))
    columns = ["userId", "placeId", "visitDate", "repairedEpochSecond"]
    return guessed.select(*columns, F.col("repairedEpochSecond").isNotNull().alias("offsetGuessed")).unionByName(
        fixed.select(*columns, F.lit(False).alias("offsetGuessed")))


# Reference SQL (DuckDB): the offset is what the time reads as in UTC less its true epoch second.
_LOCAL = "regexp_replace(upper(visitDate), '(Z|[+-]\\d\\d(:\\d\\d)?(:\\d\\d)?)$', '') || 'Z'"
REPAIR_VISIT_TIMES_SQL = with_base(
    "SELECT userId, placeId, visitDate, coalesce(plain, guess) AS repairedEpochSecond, "
    "plain IS NULL AND guess IS NOT NULL AS offsetGuessed FROM ("
    f"SELECT b.*, ({epoch_sql('b.t')}) AS plain, ({epoch_sql('b.z')}) - o.off AS guess FROM bad b "
    "LEFT JOIN usual o ON o.userId = b.userId)",
    extra_ctes=(
        f"local AS (SELECT userId, visitEpochSecond AS e, {_LOCAL} AS l FROM visits WHERE userId IS NOT NULL AND "
        "visitEpochSecond IS NOT NULL), "
        f"usual AS (SELECT userId, off FROM (SELECT userId, ({epoch_sql('l')}) - e AS off, count(*) AS n FROM local GROUP BY "
        "ALL) QUALIFY row_number() OVER (PARTITION BY userId ORDER BY n DESC, off) = 1), "
        "bad AS (SELECT userId, placeId, visitDate, t, CASE WHEN regexp_matches(t, 'T[0-9:.]+$') THEN t || 'Z' END AS z FROM ("
        "SELECT *, regexp_replace(regexp_replace(upper(trim(visitDate, E' \\t\\n\\r')), '^(\\S{10}) (\\S)', '\\1T\\2'), "
        "'(T.*[+-]\\d\\d)(\\d\\d)$', '\\1:\\2') AS t FROM visits WHERE visitDate IS NOT NULL AND visitEpochSecond IS NULL))"
    ),
)
