"""Current and historical versions of diner and restaurant documents.

Documents are re-sent over time, so a dimension keeps either the latest version
per id (as an upsert would leave it) or every version with its validity
interval.  "Latest" is an arg-min aggregate over a struct key rather than a
window: it runs as a partial (map-side) aggregate, so ids with many versions
never concentrate into one sort, and exact repeats collapse for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.operators.ingest import PLACE_COLUMNS, USER_COLUMNS, with_base


def _as_text(df: DataFrame, name: str):
    """A column as comparable text: strings as they are, arrays and structs as JSON."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(F.col(name))
    if isinstance(dtype, T.StringType):
        return F.col(name)
    return F.col(name).cast("string")


def _pick_smallest(df: DataFrame, keys: list[str], order_cols: list, out_cols: list[str]) -> DataFrame:
    """One row per key: the row whose order values (columns as text, NULL first) are smallest."""
    order = [
        (c if not isinstance(c, str) else _as_text(df, c)).alias(f"_o{i}") for i, c in enumerate(order_cols)
    ]
    payload = F.struct(*[F.col(c) for c in out_cols if c not in keys]).alias("_row")
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, payload)).alias("_best"))
    return picked.select(*keys, "_best._row.*").select(*out_cols)


def latest_versions(df: DataFrame, key: str, tie_columns: list[str], columns: tuple[str, ...]) -> DataFrame:
    """Per non-NULL key, the row with the greatest landed_at; ties go to the smallest text tuple."""
    newest_first = -F.unix_micros("landed_at")
    return _pick_smallest(df.where(F.col(key).isNotNull()), [key], [newest_first, *tie_columns], list(columns))


def latest_user_profiles(users: DataFrame) -> DataFrame:
    """Current diner dimension: one row per userId, the latest landed document."""
    tie = [c for c in USER_COLUMNS if c != "landed_at"]
    return latest_versions(users, "userId", tie, USER_COLUMNS)


def latest_place_profiles(places: DataFrame) -> DataFrame:
    """Current place dimension: one row per placeId, the latest landed document."""
    tie = ["servedCuisines", "acceptedPayments", "parkingType", "openHours"]
    return latest_versions(places, "placeId", tie, PLACE_COLUMNS)


def _history(df: DataFrame, key: str, tie_columns: list[str], columns: tuple[str, ...]) -> DataFrame:
    versions = _pick_smallest(df.where(F.col(key).isNotNull()), [key, "landed_at"], tie_columns, list(columns))
    w = Window.partitionBy(key).orderBy("landed_at")
    return versions.withColumn("valid_from", F.col("landed_at")).withColumn(
        "valid_to", F.lead("landed_at").over(w)
    )


def user_profile_history(users: DataFrame) -> DataFrame:
    """Every version of each diner's profile with [valid_from, valid_to) and is_current."""
    tie = [c for c in USER_COLUMNS if c != "landed_at"]
    hist = _history(users, "userId", tie, USER_COLUMNS)
    return hist.withColumn("is_current", F.col("valid_to").isNull())


def place_versions(places: DataFrame) -> DataFrame:
    """Every version of each restaurant document (all columns) with [valid_from, valid_to)."""
    tie = ["servedCuisines", "acceptedPayments", "parkingType", "openHours"]
    return _history(places, "placeId", tie, PLACE_COLUMNS)


def place_document_history(places: DataFrame) -> DataFrame:
    """Every version of each restaurant's cuisines with [valid_from, valid_to)."""
    tie = ["servedCuisines", "acceptedPayments", "parkingType", "openHours"]
    hist = _history(places, "placeId", tie, PLACE_COLUMNS)
    return hist.select("placeId", "servedCuisines", "valid_from", "valid_to")


def place_cuisines_as_of(history: DataFrame, at) -> DataFrame:
    """Place cuisines as they stood at instant `at` (a timestamp literal or column)."""
    at = F.lit(at) if not hasattr(at, "alias") else at
    current = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return current.select("placeId", F.explode("servedCuisines").alias("cuisines"))


def _tie_sql(cols: list[str], array_cols: set[str]) -> str:
    return ", ".join(f"to_json({c}) ASC NULLS FIRST" if c in array_cols else f"{c} ASC NULLS FIRST" for c in cols)


_USER_ARRAYS = {"favoriteCuisines", "userPaymentMethods"}
_PLACE_ARRAYS = {"servedCuisines", "acceptedPayments", "parkingType", "openHours"}
_USER_TIE = [c for c in USER_COLUMNS if c != "landed_at"]
_PLACE_TIE = ["servedCuisines", "acceptedPayments", "parkingType", "openHours"]

# Latest diner versions over the `users` relation (usable as a CTE body).
LATEST_USERS_SELECT = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY landed_at DESC, "
    + _tie_sql(_USER_TIE, _USER_ARRAYS) + ") AS rn FROM users WHERE userId IS NOT NULL) WHERE rn = 1"
)

LATEST_USER_PROFILES_SQL = with_base(LATEST_USERS_SELECT)

LATEST_PLACE_PROFILES_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT placeId, servedCuisines, acceptedPayments, parkingType, openHours, "
    "landed_at, row_number() OVER (PARTITION BY placeId ORDER BY landed_at DESC, "
    + _tie_sql(_PLACE_TIE, _PLACE_ARRAYS) + ") AS rn FROM place_documents WHERE placeId IS NOT NULL) WHERE rn = 1"
)

USER_PROFILE_HISTORY_SQL = with_base(
    "SELECT *, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY userId ORDER BY landed_at) AS valid_to, "
    "lead(landed_at) OVER (PARTITION BY userId ORDER BY landed_at) IS NULL AS is_current FROM ("
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY userId, landed_at ORDER BY "
    + _tie_sql(_USER_TIE, _USER_ARRAYS) + ") AS rn FROM users WHERE userId IS NOT NULL) WHERE rn = 1)"
)

PLACE_DOCUMENT_HISTORY_SQL = (
    "SELECT placeId, servedCuisines, landed_at AS valid_from, "
    "lead(landed_at) OVER (PARTITION BY placeId ORDER BY landed_at) AS valid_to FROM ("
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId, landed_at ORDER BY "
    + _tie_sql(_PLACE_TIE, _PLACE_ARRAYS) + ") AS rn FROM place_documents WHERE placeId IS NOT NULL) WHERE rn = 1)"
)
