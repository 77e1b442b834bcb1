"""Strict ISO-8601 visit-time parsing and UTC day arithmetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dinelens.functions.times import day_end, day_start, epoch_seconds, utc_date

# (text, epoch second or None)
CASES = [
    ("2020-05-09T22:14:40.000-07:00", 1589087680),
    ("2020-05-09T22:14:40.000", None),
    ("2020-05-10T05:14:40Z", 1589087680),
    ("2020-05-10t05:14:40z", 1589087680),
    ("2020-05-10T05:14+05:30", 1589067840),
    ("2020-05-10T05:14:40+05", 1589069680),
    ("2020-05-10T05:14:40+05:30:15", 1589067865),
    ("2020-05-10T05:14:40.999999999Z", 1589087680),
    ("1969-12-31T23:59:59.500Z", -1),
    ("2020-05-10T05:14:40.1234567891Z", None),
    ("2020-05-10 05:14:40Z", None),
    ("2020-05-10T05:14:40+0530", None),
    ("2020-05-10T05:14:40+19:00", None),
    ("2020-05-10T05:14:40+18:00", 1589022880),
    ("2020-02-30T00:00:00Z", None),
    ("2020-02-29T00:00:00Z", 1582934400),
    ("2020-05-10T23:59:60Z", None),
    ("2020-05-10T24:00:00Z", None),
    (" 2020-05-10T05:14:40Z", None),
    ("unknown", None),
    ("", None),
    (None, None),
]


def test_epoch_seconds_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = {r["t"]: r["e"] for r in df.select("t", epoch_seconds("t").alias("e")).collect()}
    for text, expected in CASES:
        assert got[text] == expected, text


def test_day_bounds(spark):
    row = spark.createDataFrame([(dt.date(2020, 5, 9),)], "d date").select(
        day_start("d").alias("s"), day_end("d").alias("e")).first()
    assert (row["s"], row["e"]) == (1588982400, 1589068799)


@pytest.mark.parametrize("epoch,day", [(0, dt.date(1970, 1, 1)), (-1, dt.date(1969, 12, 31)),
                                       (1589068799, dt.date(2020, 5, 9)), (1589068800, dt.date(2020, 5, 10))])
def test_utc_date(spark, epoch, day):
    got = spark.createDataFrame([(epoch,)], "e long").select(utc_date("e").alias("d")).first()["d"]
    assert got == day


def test_independent_of_session_zone(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES if t], "t string")
    expr = df.select("t", epoch_seconds("t").alias("e"), utc_date(epoch_seconds("t")).alias("d"))
    before = sorted(expr.collect(), key=lambda r: r["t"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        after = sorted(expr.collect(), key=lambda r: r["t"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_works_with_ansi_on_and_off(spark):
    df = spark.createDataFrame([("2020-13-01T00:00:00Z",), ("9999-99-99T99:99:99Z",)], "t string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert [r[0] for r in df.select(epoch_seconds("t")).collect()] == [None, None]
    spark.conf.unset("spark.sql.ansi.enabled")
