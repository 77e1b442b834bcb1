"""The range-partitioned lag equals a plain lag window, also when one key spans many partitions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dinelens.operators.sequences import lag_over_sorted


def test_hot_key_across_partitions(spark):
    rng = random.Random(3)
    # Made-up sequence: one key with most rows, a few small keys, a NULL key and repeated times.
    rows = [("hot", 1, rng.randint(0, 10_000)) for _ in range(400)]
    rows += [(f"k{i}", 1, rng.randint(0, 100)) for i in range(30) for _ in range(3)]
    rows += [(None, 1, 5), (None, 1, 7), ("hot", 2, 1)]
    df = spark.createDataFrame(rows, "k string, d int, t int")
    got = lag_over_sorted(df, ["k", "d"], ["t"], "t", "prev", partitions=16)
    w = Window.partitionBy("k", "d").orderBy("t")
    expected = df.withColumn("prev", F.lag("t").over(w))

    def gaps(frame):
        return sorted((r["k"] or "", r["d"], r["t"], -1 if r["prev"] is None else r["t"] - r["prev"])
                      for r in frame.collect())

    assert gaps(got) == gaps(expected)


def test_numbering_across_partitions(spark):
    from dinelens.operators.sequences import row_number_over_sorted
    rng = random.Random(5)
    # Made-up rows: one big group, small groups, a NULL group, tied values.
    rows = [("big", float(rng.randint(0, 50)), f"p{i:04d}") for i in range(500)]
    rows += [(f"g{i}", float(rng.randint(0, 3)), f"q{i}{j}") for i in range(20) for j in range(4)]
    rows += [(None, 1.0, "n1"), (None, None, "n2")]
    df = spark.createDataFrame(rows, "c string, s double, p string")
    order = [F.col("s").desc_nulls_last(), F.col("p").asc()]
    got = row_number_over_sorted(df, ["c"], order, "rn", partitions=16)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("c").orderBy(*order)))
    assert sorted(((r["c"], r["p"], r["rn"]) for r in got.collect()), key=str) == \
        sorted(((r["c"], r["p"], r["rn"]) for r in expected.collect()), key=str)
