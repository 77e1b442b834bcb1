"""Sketches, sampling, graph and models checked against exact brute force on the test tables."""

import math

import pytest
from pyspark.sql import functions as F

from dinelens.operators import approx
from dinelens.plans import runners
from dinelens.plans.landing import Landing


@pytest.fixture(scope="module")
def land(spark, medium):
    return Landing(spark, medium)


def test_distinct_diners_within_bound(spark, land):
    fv = land.feed_visits()
    exact = {r[0]: r[1] for r in fv.where("placeId is not null").groupBy("placeId").agg(
        F.countDistinct("userId")).collect()}
    est = {r[0]: r[1] for r in approx.approx_distinct_diners_per_place(fv).collect()}
    assert set(est) == set(exact)
    for place, value in exact.items():
        bound = 2 if value < 40 else 0.05 * value
        assert abs(est[place] - value) <= bound, place


def test_quantiles_within_bound(spark, land):
    fv, pc = land.feed_visits(), land.place_cuisines()
    got = {r["cuisines"]: r for r in approx.approx_sales_quantiles_by_cuisine(fv, pc).collect()}
    joined = fv.where("salesAmount is not null and placeId is not null").join(pc, "placeId")
    per = joined.groupBy("cuisines").agg(F.sort_array(F.collect_list("salesAmount")).alias("a")).collect()
    for row in per:
        amounts = row["a"]
        r = got[row["cuisines"]]
        assert r["rows"] == len(amounts)
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            exact = amounts[max(0, math.ceil(q * len(amounts)) - 1)]
            assert abs(r[name] - exact) <= 0.02 * abs(exact) + 1e-9, (row["cuisines"], name)


def test_heavy_hitters(spark, land):
    fv = land.feed_visits()
    total = fv.count()
    exact = {r[0]: r[1] / total for r in fv.where("placeId is not null").groupBy("placeId").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_heavy_hitter_places(fv).collect()}
    assert {p for p, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[p] >= 0.009 and abs(s - exact[p]) <= 0.001 for p, s in got.items())


def test_sample_is_repeatable_and_sized(spark, medium, land):
    a = runners.sample_visits_by_cuisine(spark, medium, seed=5)
    b = runners.sample_visits_by_cuisine(spark, medium, seed=5)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    population = land.feed_visits().where("placeId is not null").join(land.place_cuisines(), "placeId")
    sizes = {r[0]: r[1] for r in population.groupBy("cuisines").count().collect()}
    drawn = {r[0]: r[1] for r in a.groupBy("cuisines").count().collect()}
    for cuisine, m in sizes.items():
        assert abs(drawn.get(cuisine, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 2, cuisine


def test_sample_does_not_depend_on_how_tables_are_stored(land):
    cuisines = land.place_cuisines()
    draws = [approx.sample_visits_by_cuisine(land.feed_visits(), approx.number_equal_cuisines(c), fraction=0.05)
             for c in (cuisines, cuisines.repartition(5).orderBy(F.desc("placeId")))]
    first, second = (sorted(map(tuple, d.collect()), key=str) for d in draws)
    assert first and first == second


def test_heavy_hitters_count_visits_without_a_place(spark):
    visits = spark.createDataFrame([("a",)] * 3 + [("b",)] + [(None,)] * 4, "placeId string")
    assert {tuple(r) for r in approx.approx_heavy_hitter_places(visits, 0.2).collect()} == {("a", 0.375)}
