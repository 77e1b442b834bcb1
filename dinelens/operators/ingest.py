"""Curated tables from raw documents: visits (fact), users and places (dimensions).

All three are narrow projections of the raw records: one generator (`explode`)
and per-row expressions, so they pipeline inside one codegen stage with no
shuffle.  Nothing is deduplicated here; later operators decide how repeats count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.parsing import decimal_number, whole_number
from dinelens.functions.times import epoch_seconds, utc_date
from dinelens.sources.documents import PROFILE_FIELDS

VISIT_COLUMNS = (
    "userId", "placeId", "restRating", "foodRating", "serviceRating",
    "salesAmount", "visitDate", "visitEpochSecond", "visitedDate",
)

# Raw profile names that the diner dimension renames; all others keep their name.
PROFILE_RENAMES = {
    "birth_year": "birthYear",
    "dress_preference": "dressPreference",
    "drink_level": "drinkLevel",
    "marital_status": "maritalStatus",
}

USER_COLUMNS = (
    ("userId",)
    + tuple(PROFILE_RENAMES.get(f, f) for f in PROFILE_FIELDS)
    + ("favoriteCuisines", "userPaymentMethods", "landed_at")
)

PLACE_COLUMNS = ("placeId", "servedCuisines", "acceptedPayments", "parkingType", "openHours", "landed_at")


def typed_visit_fields(user: str, place: str, rest: str, food: str, service: str,
                       amount: str, visit_date: str) -> list:
    """Columns of a typed visit from raw text columns (shared by documents and the feed)."""
    epoch = epoch_seconds(visit_date)
    return [
        F.col(user).alias("userId"),
        F.col(place).alias("placeId"),
        whole_number(rest).alias("restRating"),
        whole_number(food).alias("foodRating"),
        whole_number(service).alias("serviceRating"),
        decimal_number(amount).alias("salesAmount"),
        F.col(visit_date).alias("visitDate"),
        epoch.alias("visitEpochSecond"),
        utc_date(epoch).alias("visitedDate"),
    ]


def visits(diner_documents: DataFrame) -> DataFrame:
    """One typed row per nested visit; NULL or empty histories give none, repeats are kept."""
    nested = diner_documents.select(
        F.col("userID").alias("_user"), F.explode("placeInteractionDetails").alias("v")
    )
    return nested.select(
        *typed_visit_fields(
            "_user", "v.placeID", "v.restRating", "v.foodRating", "v.serviceRating",
            "v.salesAmount", "v.visitDate",
        )
    )


def raw_visits(diner_documents: DataFrame) -> DataFrame:
    """Nested visits as raw text, one row per element, with the document's userID."""
    return diner_documents.select(
        F.col("userID").alias("userId"), F.explode("placeInteractionDetails").alias("v")
    ).select("userId", "v.*")


def users(diner_documents: DataFrame) -> DataFrame:
    """The diner dimension: one row per document, profile columns renamed, visits left out."""
    cols = [F.col("userID").alias("userId")]
    cols += [F.col(f).alias(PROFILE_RENAMES.get(f, f)) for f in PROFILE_FIELDS]
    cols += [
        F.col("favCuisine").alias("favoriteCuisines"),
        F.col("userPaymentMethods"),
        F.col("landed_at"),
    ]
    return diner_documents.select(*cols)


def places(place_documents: DataFrame) -> DataFrame:
    """The place dimension: documents copied unchanged; ids stay text so leading zeros survive."""
    return place_documents.select(*PLACE_COLUMNS)


def place_cuisines(places_df: DataFrame) -> DataFrame:
    """One row per place document and served-cuisine entry (repeats kept, NULL/empty arrays none)."""
    return places_df.select("placeId", F.explode("servedCuisines").alias("cuisines"))


# Reference SQL (DuckDB) that states what the visits are, over the raw tables.
# `{epoch}` is filled with the time-parsing expression of `text`.
EPOCH_SQL_TEMPLATE = r"""
CASE WHEN regexp_full_match(upper({t}), '(\d{{4}})-(\d{{2}})-(\d{{2}})T(\d{{2}}):(\d{{2}})(:(\d{{2}})(\.\d{{0,9}})?)?(Z|([+-])(\d{{2}})(:(\d{{2}})(:(\d{{2}}))?)?)')
 AND CAST(substr({t}, 6, 2) AS INT) BETWEEN 1 AND 12
 AND CAST(substr({t}, 9, 2) AS INT) BETWEEN 1 AND day(last_day(make_date(CAST(substr({t}, 1, 4) AS INT), CAST(substr({t}, 6, 2) AS INT), 1)))
 AND CAST(substr({t}, 12, 2) AS INT) < 24 AND CAST(substr({t}, 15, 2) AS INT) < 60
 AND coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), 'T\d\d:\d\d:(\d\d)', 1), '') AS INT), 0) < 60
 AND coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), '[+-](\d\d)(:(\d\d))?(:(\d\d))?$', 3), '') AS INT), 0) < 60
 AND coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), '[+-](\d\d)(:(\d\d))?(:(\d\d))?$', 5), '') AS INT), 0) < 60
 AND (CASE WHEN upper({t}) LIKE '%Z' THEN 0 ELSE
        coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), '[+-](\d\d)(:(\d\d))?(:(\d\d))?$', 1), '') AS INT), 0) * 3600
      + coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), '[+-](\d\d)(:(\d\d))?(:(\d\d))?$', 3), '') AS INT), 0) * 60
      + coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), '[+-](\d\d)(:(\d\d))?(:(\d\d))?$', 5), '') AS INT), 0) END) <= 64800
THEN CAST(
   (make_date(CAST(substr({t}, 1, 4) AS INT), CAST(substr({t}, 6, 2) AS INT), 1) - DATE '1970-01-01') AS BIGINT) * 86400
 + (CAST(substr({t}, 9, 2) AS BIGINT) - 1) * 86400
 + CAST(substr({t}, 12, 2) AS BIGINT) * 3600 + CAST(substr({t}, 15, 2) AS BIGINT) * 60
 + coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), 'T\d\d:\d\d:(\d\d)', 1), '') AS BIGINT), 0)
 - (CASE WHEN upper({t}) LIKE '%Z' THEN 0 ELSE
     (CASE WHEN regexp_extract(upper({t}), '([+-])(\d\d)(:(\d\d))?(:(\d\d))?$', 1) = '-' THEN -1 ELSE 1 END) * (
        coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), '[+-](\d\d)(:(\d\d))?(:(\d\d))?$', 1), '') AS INT), 0) * 3600
      + coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), '[+-](\d\d)(:(\d\d))?(:(\d\d))?$', 3), '') AS INT), 0) * 60
      + coalesce(TRY_CAST(nullif(regexp_extract(upper({t}), '[+-](\d\d)(:(\d\d))?(:(\d\d))?$', 5), '') AS INT), 0)) END)
END
"""


def epoch_sql(text: str) -> str:
    """DuckDB expression for the epoch second of a visit time text column."""
    return EPOCH_SQL_TEMPLATE.format(t=text)


def _whole_sql(t: str) -> str:
    s = f"regexp_replace({t}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def _decimal_sql(t: str) -> str:
    s = f"regexp_replace({t}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def typed_visit_sql(user: str, place: str, rest: str, food: str, service: str, amount: str, vdate: str) -> str:
    """DuckDB select list of a typed visit from raw text columns."""
    e = epoch_sql(vdate)
    return (
        f"{user} AS userId, {place} AS placeId, {_whole_sql(rest)} AS restRating, "
        f"{_whole_sql(food)} AS foodRating, {_whole_sql(service)} AS serviceRating, "
        f"{_decimal_sql(amount)} AS salesAmount, {vdate} AS visitDate, "
        f"({e}) AS visitEpochSecond, "
        f"CAST(DATE '1970-01-01' + CAST(floor(({e}) / 86400) AS INTEGER) AS DATE) AS visitedDate"
    )


VISITS_SQL = (
    "SELECT "
    + typed_visit_sql("userID", "v.placeID", "v.restRating", "v.foodRating", "v.serviceRating",
                      "v.salesAmount", "v.visitDate")
    + " FROM (SELECT userID, unnest(placeInteractionDetails) AS v FROM diner_documents)"
)

PLACE_CUISINES_SQL = (
    "SELECT placeId, unnest(servedCuisines) AS cuisines FROM place_documents"
)

USERS_SQL = (
    "SELECT userID AS userId, activity, ambience, birth_year AS birthYear, budget, "
    "dress_preference AS dressPreference, drink_level AS drinkLevel, height, hijos, interest, "
    "latitude, longitude, marital_status AS maritalStatus, personality, religion, smoker, "
    "transport, weight, favCuisine AS favoriteCuisines, userPaymentMethods, landed_at "
    "FROM diner_documents"
)

# Common table expressions that other reference queries build on.
BASE_CTES = (
    f"visits AS ({VISITS_SQL}), place_cuisines AS ({PLACE_CUISINES_SQL}), users AS ({USERS_SQL})"
)


def with_base(select_sql: str, extra_ctes: str = "") -> str:
    """Prefix a reference query with the shared visits, place_cuisines and users CTEs."""
    ctes = BASE_CTES + (", " + extra_ctes if extra_ctes else "")
    return f"WITH {ctes} {select_sql}"


INGEST_USER_DOCUMENTS_SQL = with_base("SELECT * FROM visits")
INGEST_USERS_SQL = with_base("SELECT * FROM users")
INGEST_PLACE_DOCUMENTS_SQL = (
    "SELECT placeId, servedCuisines, acceptedPayments, parkingType, openHours, landed_at FROM place_documents"
)
EXPLODE_PLACE_CUISINES_SQL = PLACE_CUISINES_SQL
NORMALIZE_VISIT_TIME_SQL = (
    "SELECT visitDate, " + epoch_sql("visitDate") + " AS visitEpochSecond FROM ("
    "SELECT v.visitDate AS visitDate FROM (SELECT unnest(placeInteractionDetails) AS v FROM diner_documents) "
    "UNION SELECT visitDate FROM visit_feed) WHERE visitDate IS NOT NULL"
)
