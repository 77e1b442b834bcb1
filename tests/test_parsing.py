"""Typed reads of raw rating and amount text."""

from dinelens.functions.parsing import decimal_number, whole_number


def test_whole_number(spark):
    cases = [("2", 2), (" 2", 2), ("2 ", 2), ("\t1\n", 1), ("+1", 1), ("-3", -3), ("3", 3),
             ("two", None), ("", None), ("2.0", None), ("99999999999", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(whole_number("t")).collect()]
    assert got == [e for _, e in cases]


def test_decimal_number(spark):
    cases = [("34.70", 34.7), ("35", 35.0), ("-12.00", -12.0), (" 7.5 ", 7.5), (".5", 0.5),
             ("12,50", None), ("n/a", None), ("", None), ("1e3", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(decimal_number("t")).collect()]
    assert got == [e for _, e in cases]
