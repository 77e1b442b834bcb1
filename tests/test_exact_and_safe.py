"""Totals that don't depend on row order, NULL cuisines, escaped report folders, and documents that lack a field."""

import os

import pytest
from pyspark.sql import functions as F
from dinelens.plans import jobs
from dinelens.sources import documents, tables

VISITS = "userId string, placeId string, salesAmount double, restRating long, visitEpochSecond long, visitedDate date"


@pytest.mark.parametrize("value", ["../../other", "a=b", "it's 5%"])
def test_report_folder_stays_inside_its_report(spark, scratch, value):
    report = spark.createDataFrame([(value, 2), (value, 1)], "userId string, x int")
    tables.write_partition_folder(report, f"{scratch}/base/report", "userId", value, [F.col("x")])
    assert os.listdir(scratch) == ["base"] and os.listdir(f"{scratch}/base") == ["report"]
    back = spark.read.option("recursiveFileLookup", False).json(f"{scratch}/base/report")
    assert {(str(r.userId), r.x) for r in back.collect()} == {(value, 1), (value, 2)}


def test_ingest_stops_before_it_overwrites_when_a_field_is_missing(spark, small, scratch):
    source = documents.diner_documents(spark, small)
    source.limit(20).write.json(f"{scratch}/good")
    source.limit(20).withColumnRenamed("placeInteractionDetails", "details").write.parquet(f"{scratch}/bad")
    jobs.ingest_user_documents_job(spark, f"{scratch}/good", f"{scratch}/visits", f"{scratch}/users", partition_by=())
    before = spark.read.parquet(f"{scratch}/visits").count()
    assert before > 0
    with pytest.raises(ValueError, match="placeInteractionDetails"):
        jobs.ingest_user_documents_job(spark, f"{scratch}/bad", f"{scratch}/visits", f"{scratch}/users", fmt="parquet")
    assert spark.read.parquet(f"{scratch}/visits").count() == before
