"""Declared schemas and readers of the raw inputs.

Raw diner and restaurant documents arrive as nested records (JSON Lines or
Parquet).  Scalars are declared as text so quoted and bare numbers both load;
typing happens in the operators.  Reading with a declared schema skips the
schema-inference pass, which matters at scale: inference would scan the input
once more before the real job starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

PROFILE_FIELDS = (
    "activity", "ambience", "birth_year", "budget", "dress_preference", "drink_level",
    "height", "hijos", "interest", "latitude", "longitude", "marital_status",
    "personality", "religion", "smoker", "transport", "weight",
)

VISIT_FIELDS = ("placeID", "restRating", "foodRating", "serviceRating", "salesAmount", "visitDate")

VISIT_STRUCT = T.StructType([T.StructField(f, _S) for f in VISIT_FIELDS])

DINER_DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("userID", _S)]
    + [T.StructField(f, _S) for f in PROFILE_FIELDS]
    + [
        T.StructField("favCuisine", T.ArrayType(_S)),
        T.StructField("userPaymentMethods", T.ArrayType(_S)),
        T.StructField("placeInteractionDetails", T.ArrayType(VISIT_STRUCT)),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

OPEN_HOURS_STRUCT = T.StructType([T.StructField("days", _S), T.StructField("hours", _S)])

PLACE_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("placeId", _S),
        T.StructField("servedCuisines", T.ArrayType(_S)),
        T.StructField("acceptedPayments", T.ArrayType(_S)),
        T.StructField("parkingType", T.ArrayType(_S)),
        T.StructField("openHours", T.ArrayType(OPEN_HOURS_STRUCT)),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

VISIT_FEED_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("receipt_no", T.LongType()),
     T.StructField("userID", _S)]
    + [T.StructField(f, _S) for f in VISIT_FIELDS]
    + [T.StructField("received_at", T.TimestampType())]
)

REPORT_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("stats_type", _S),
        T.StructField("start_date", _S),
        T.StructField("end_date", _S),
        T.StructField("user_id", _S),
        T.StructField("number_of_restaurants", _S),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SAVED_RECOMMENDATION_SCHEMA = T.StructType(
    [
        T.StructField("userId", _S),
        T.StructField("placeId", _S),
        T.StructField("cuisines", _S),
        T.StructField("restRating", T.IntegerType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "diner_documents": DINER_DOCUMENT_SCHEMA,
    "place_documents": PLACE_DOCUMENT_SCHEMA,
    "visit_feed": VISIT_FEED_SCHEMA,
    "report_requests": REPORT_REQUEST_SCHEMA,
    "saved_recommendations": SAVED_RECOMMENDATION_SCHEMA,
}


def read_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read raw records at `path` with a declared schema (`fmt` is 'parquet' or 'json')."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported document format: {fmt!r}")


def table_path(root: str, name: str) -> str:
    """Location of one raw table under a landing folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed raw table from a folder of Parquet tables, with its declared schema."""
    return read_documents(spark, table_path(root, name), SCHEMAS[name], "parquet")


def diner_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "diner_documents")


def place_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "place_documents")


def visit_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visit_feed")


def report_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_requests")


def saved_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "saved_recommendations")
