"""The previous row of an ordered sequence, without putting a whole group in one task.

A `lag` window partitioned by a key sorts each key's rows in one task, so a
key holding a large share of the data becomes one giant task.  Here the rows
are range-partitioned on (keys, order), which splits a hot key across many
partitions of even size; `lag` runs inside each partition, and the first row
of a partition takes its predecessor from the last row of the partition
before it when both belong to the same key.  Only one row per partition (its
first and last keys) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def lag_over_sorted(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                    partitions: int | None = None) -> DataFrame:
    """`df` plus column `name`: `value` of the previous row with the same keys in `order`
    (NULL for a key's first row)."""
    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Reliable checkpoint: both passes below must see the same partitions.
    ordered = df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order).checkpoint(
        eager=True)
    pos = ordered.select("*", F.spark_partition_id().alias("_pid"),
                         F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"))
    w = Window.partitionBy("_pid", *keys).orderBy("_pos")
    local = pos.withColumn(name, F.lag(value).over(w))

    edges = pos.groupBy("_pid").agg(
        F.min_by(F.struct(*keys), "_pos").alias("_first"),
        F.min("_pos").alias("_first_pos"),
        F.max_by(F.struct(*keys, F.col(value).alias("_v")), "_pos").alias("_last"),
    ).collect()
    carries, previous = [], None
    for row in sorted(edges, key=lambda r: r["_pid"]):
        first = tuple(row["_first"])
        if previous is not None and tuple(previous[: len(keys)]) == first:
            carries.append((row["_pid"], row["_first_pos"], previous[len(keys)]))
        previous = tuple(row["_last"])
    value_type = df.schema[value].dataType
    carry_schema = T.StructType([
        T.StructField("_pid", T.IntegerType()), T.StructField("_cpos", T.LongType()),
        T.StructField("_carry", value_type),
    ])
    carry_df = spark.createDataFrame(carries, carry_schema)
    # One row per partition at most: a bounded broadcast.
    stitched = local.join(F.broadcast(carry_df), "_pid", "left").withColumn(
        name, F.when(F.col("_pos") == F.col("_cpos"), F.col("_carry")).otherwise(F.col(name)))
    return stitched.drop("_pid", "_pos", "_cpos", "_carry")


def row_number_over_sorted(df: DataFrame, keys: list[str], order: list, name: str,
                           partitions: int | None = None) -> DataFrame:
    """`df` plus column `name`: 1-based position of each row within its keys, in `order`.

    Rows are range-partitioned on (keys, order), so a large group spans many
    tasks; each row's number is its position inside its partition plus the
    rows of its group in earlier partitions.  One row per (partition, group)
    reaches the driver, which suits groups of a small domain (such as
    cuisines) over any number of rows.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order).checkpoint(
        eager=True)
    pos = ordered.select("*", F.spark_partition_id().alias("_pid"),
                         F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"))
    counts = pos.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start"))
    rows = sorted(counts.collect(), key=lambda r: r["_pid"])
    seen: dict[tuple, int] = {}
    offsets = []
    for r in rows:
        group = tuple(r[k] for k in keys)
        offsets.append((r["_pid"], *group, seen.get(group, 0) - r["_start"]))
        seen[group] = seen.get(group, 0) + r["_n"]
    schema = T.StructType(
        [T.StructField("_pid", T.IntegerType())]
        + [T.StructField(k, df.schema[k].dataType) for k in keys]
        + [T.StructField("_shift", T.LongType())]
    )
    shifts = spark.createDataFrame(offsets, schema)
    # One row per (partition, group): bounded by partitions plus groups.
    cond = [pos["_pid"] == shifts["_pid"]] + [pos[k].eqNullSafe(shifts[k]) for k in keys]
    joined = pos.join(F.broadcast(shifts), cond, "inner")
    return joined.select(
        *[pos[c] for c in df.columns],
        (pos["_pos"] + shifts["_shift"] + F.lit(1)).cast("int").alias(name),
    )
