"""Curated tables on storage: schemas, readers and writers.

Readers pass declared schemas, so no inference pass runs and partition keys
keep their declared types (a place id such as '007' stays text).  Writers
replace exactly what a job owns: a whole table, one partition folder, or the
partitions a job wrote (dynamic partition overwrite).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.sources.documents import OPEN_HOURS_STRUCT

_S = T.StringType()

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("userId", _S), T.StructField("placeId", _S),
        T.StructField("restRating", T.IntegerType()), T.StructField("foodRating", T.IntegerType()),
        T.StructField("serviceRating", T.IntegerType()), T.StructField("salesAmount", T.DoubleType()),
        T.StructField("visitDate", _S), T.StructField("visitEpochSecond", T.LongType()),
        T.StructField("visitedDate", T.DateType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in (
        "userId", "activity", "ambience", "birthYear", "budget", "dressPreference", "drinkLevel", "height",
        "hijos", "interest", "latitude", "longitude", "maritalStatus", "personality", "religion", "smoker",
        "transport", "weight")]
    + [
        T.StructField("favoriteCuisines", T.ArrayType(_S)),
        T.StructField("userPaymentMethods", T.ArrayType(_S)),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("placeId", _S),
        T.StructField("servedCuisines", T.ArrayType(_S)),
        T.StructField("acceptedPayments", T.ArrayType(_S)),
        T.StructField("parkingType", T.ArrayType(_S)),
        T.StructField("openHours", T.ArrayType(OPEN_HOURS_STRUCT)),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

FEED_VISITS_SCHEMA = T.StructType(
    [T.StructField("receipt_no", T.LongType()), T.StructField("event_id", T.LongType())]
    + [f for f in VISITS_SCHEMA.fields if f.name != "visitedDate"]
    + [T.StructField("visitedDate", T.DateType()), T.StructField("received_at", T.TimestampType())]
)

RECOMMENDATIONS_SCHEMA = T.StructType(
    [
        T.StructField("userId", _S), T.StructField("placeId", _S), T.StructField("cuisines", _S),
        T.StructField("restRating", T.IntegerType()),
    ]
)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_files(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str) -> DataFrame:
    """The files under `path`, whose folders are listed here and now.

    Spark lists thousands of folders in a task each, which takes far longer than the listing; here
    a task lists many.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table with its columns in the order of `schema`, whichever of them names its folders."""
    return read_files(spark, path, schema, "parquet").select(*schema.names)


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """The visits table; its `visitedDate` folders let date filters prune whole days."""
    return read_parquet(spark, path, VISITS_SCHEMA)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, USERS_SCHEMA)


def read_places(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, PLACES_SCHEMA)


def read_stored_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Recommendation rows written by an earlier run (JSON Lines partitioned by userId)."""
    return read_files(spark, path, RECOMMENDATIONS_SCHEMA, "json")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop path object and file system of a location (driver-side metadata only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (),
                dynamic: bool = False) -> None:
    """Replace a table (or, with `dynamic`, only the partitions present in `df`).

    Partitioned writes first rebalance on the partition keys: AQE splits a busy
    day into several tasks and merges quiet ones, so file sizes stay even and
    no key becomes one giant task.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.save(path)


def _folder_writer(root: str, key: str, fmt: str, escapes: dict[int, str], no_value: str) -> Callable:
    """A task function that writes rows, sorted by their folder value `_folder`, to one file per folder under `root`.

    Files get their names once they are complete, and a repeated task replaces its own.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}.{fmt}"
        folder = out = draft = None
        for batch in batches:
            runs = pc.run_end_encode(batch.column("_folder"))
            rows = batch.drop_columns(["_folder"])
            start = 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                found = f"{root}/{key}={value.translate(escapes) if value else no_value}"
                if found != folder:
                    if out is not None:
                        out.close()
                        os.replace(draft, f"{folder}/{name}")
                    folder, draft = found, f"{found}/.{name}-{uuid.uuid4().hex}"
                    os.makedirs(folder, exist_ok=True)
                    out = open(draft, "wb") if fmt == "json" else pq.ParquetWriter(draft, rows.schema, store_schema=False)
                part = rows.slice(start, end - start)
                if fmt == "json":
                    out.write("".join(f"{line}\n" for line in part.column(0).to_pylist()).encode())
                else:
                    out.write_batch(part)
                start = end
        if out is not None:
            out.close()
            os.replace(draft, f"{folder}/{name}")
        yield from ()

    return write


def _write_folders(df: DataFrame, path: str, key: str, order: list[Column], fmt: str) -> None:
    """Replace a table that has one folder per value of `key`; each task of `df` writes its rows in `order`.

    On a mounted folder, Hadoop starts a process for every folder and file that it creates, which
    takes far longer than writing a few rows.  There the tasks create the files themselves, and
    `_SUCCESS` follows once all are complete.  Other stores get Spark's partitioned write.
    """
    spark = df.sparkSession
    target, fs = hadoop_fs(spark, path)
    root = fs.makeQualified(target).toUri()
    if root.getScheme() != "file" or fmt not in ("json", "parquet"):
        df.sortWithinPartitions(key, *order).write.mode("overwrite").format(fmt).partitionBy(key).option(
            "partitionOverwriteMode", "static").save(path)
        return
    spark.createDataFrame([], df.schema).write.mode("overwrite").format(fmt).partitionBy(key).option(
        "partitionOverwriteMode", "static").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(path)
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    escapes = {c: names.escapePathName(chr(c)) for c in range(1, 128)}
    folder, no_value, name = root.getPath(), names.DEFAULT_PARTITION_NAME(), names.escapePathName(key)
    kept = [F.col(c) for c in df.columns if c != key]
    rows = df.sortWithinPartitions(key, *order).select(
        F.col(key).cast("string").alias("_folder"), *([F.to_json(F.struct(*kept)).alias("_line")] if fmt == "json" else kept))
    rows.mapInArrow(_folder_writer(folder, name, fmt, escapes, no_value), "done boolean").collect()
    marker, fs = hadoop_fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    fs.create(marker).close()


#: Rows of one key that one task writes.
KEY_ROWS = 1_000_000


def write_key_folders(df: DataFrame, path: str, key: str, key_rows: int = KEY_ROWS) -> None:
    """Replace a Parquet table that has one folder per value of `key`.

    With very many keys the number of files costs more than their bytes, so keys are dealt
    out evenly over all tasks, however small they are.  A key with more than
    `key_rows` rows is split over several tasks and files.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # At most one key per `key_rows` rows of the table.
    busy = F.broadcast(df.groupBy(F.col(key).alias("_key")).agg(F.ceil(F.count(F.lit(1)) / key_rows).alias("_parts")).where("_parts > 1"))
    part = F.pmod(F.spark_partition_id(), F.coalesce("_parts", F.lit(1))).alias("_part")
    dealt = df.join(busy, F.col(key).eqNullSafe(F.col("_key")), "left").select(*df.columns, part).repartition(tasks, key, "_part")
    _write_folders(dealt.drop("_part"), path, key, [], "parquet")


def write_sorted_single_file(df: DataFrame, path: str, order: list[Column], fmt: str = "json") -> None:
    """Replace a report with one file whose rows follow `order` (for small reports only)."""
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").format(fmt).save(path)


def partition_folder(spark: SparkSession, base: str, key: str, value: str | None) -> str:
    """The folder of one partition value, escaped as Spark escapes it, so no value can name another folder.

    NULL and empty values share one folder.
    """
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{base.rstrip('/')}/{names.getPartitionPathString(key, value or None)}"


def write_partition_folder(df: DataFrame, base: str, key: str, value: str, order: list[Column],
                           fmt: str = "json") -> None:
    """Replace the single folder `base/key=value` with `df` (sorted), even when `df` is empty.

    Other folders under `base` are left alone; the key is not repeated in the records.
    """
    target = partition_folder(df.sparkSession, base, key, value)
    rows = df.drop(key).repartition(1)
    (rows.sortWithinPartitions(*order) if order else rows).write.mode("overwrite").format(fmt).save(target)


def read_key_folder(spark: SparkSession, base: str, schema: T.StructType, key: str, value: str | None) -> DataFrame:
    """The rows of one key from a table with a folder per key; empty if the key has none.

    Only that folder is listed and read, however many keys the table has.
    """
    folder = partition_folder(spark, base, key, value)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(folder).select(*schema.names)


def write_partitioned_sorted(df: DataFrame, path: str, key: str, order: list[Column], fmt: str = "json",
                             dynamic: bool = False) -> None:
    """Write a report partitioned by `key`, each folder's rows sorted by `order`."""
    out = df.repartition(key)
    if dynamic:
        out.sortWithinPartitions(key, *order).write.mode("overwrite").format(fmt).partitionBy(key).option(
            "partitionOverwriteMode", "dynamic").save(path)
    else:
        _write_folders(out, path, key, order, fmt)
