"""Hand-worked cases for restated leaderboards, repaired times, profiles as of a visit, daily runs,
removal of personal data and fair ratings.

All rows are made up for the tests.
"""

import datetime as dt
import os

import numpy as np
import pytest
from dinelens.operators import as_of, fair_ratings, forget, ingest, repair, restated
from dinelens.plans import jobs
from dinelens.plans.landing import Landing
from dinelens.sources import documents

UTC = dt.timezone.utc


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def diners(spark, *docs):
    """Documents from (userID, landed, budget, visits as (place, amount, time))."""
    rows = []
    for user, landed, budget, visits in docs:
        d = dict.fromkeys(documents.DINER_DOCUMENT_SCHEMA.names)
        d |= {"userID": user, "landed_at": at(landed), "budget": budget,
              "placeInteractionDetails": [(p, "1", "1", "1", amount, when) for p, amount, when in visits]}
        rows.append(tuple(d.values()))
    return spark.createDataFrame(rows, documents.DINER_DOCUMENT_SCHEMA)


def places(spark, *docs):
    return spark.createDataFrame([(i, c, None, None, None, at(landed)) for i, landed, c in docs], documents.PLACE_DOCUMENT_SCHEMA)


def messages(spark, *rows):
    """Feed messages from (receipt, userID, placeID, rating, time), received on the visit's day."""
    return spark.createDataFrame([(i, receipt, u, p, rating, "1", "1", "10", when, at("2023-03-10"))
                                  for i, (receipt, u, p, rating, when) in enumerate(rows)],
                                 "event_id long, receipt_no long, userID string, placeID string, restRating string, foodRating "
                                 "string, serviceRating string, salesAmount string, visitDate string, received_at timestamp")


def test_later_documents_restate_ranks_and_sales(spark):
    noon = "2023-03-01T12:00:00Z"
    docs = diners(spark, ("U1", "2023-03-02", None, [("a", "10", noon), ("b", "8", noon), ("c", "1", noon)]),
                  ("U2", "2023-04-02", None, [("b", "5", noon), ("d", "7", "2023-04-02T12:00:00Z")]))
    served = places(spark, *((p, "2023-01-01", ["thai"]) for p in "abcd"))
    got = {r.placeId: tuple(r)[3:] for r in restated.restated_daily_leaderboards(docs, served, "2023-04-01").collect()}
    assert got == {"a": (1, 2, 10.0, 10.0), "b": (2, 1, 8.0, 13.0)}
    assert restated.restated_daily_leaderboards(docs.where("userID = 'U1'"), served, "2023-04-01").count() == 0


def test_each_repair_of_a_visit_time(spark):
    readable = [("p", "1", "2023-03-01T12:00:00" + z) for z in ("+09:00", "+09:00", "Z", "+00:00", "-03:00")]
    broken = {" 2023-03-01T12:00:00Z\t": (0, False), "2023-03-01 12:00:00+01:00": (-3600, False),
              "2023-03-01T12:00:00-0130": (5400, False), "2023-03-01T12:00": (0, True), " 2023-03-01 12:00:00.5 ": (0, True),
              "2023-02-30T12:00:00": (None, False), "unknown": (None, False), "2023-03-01  12:00:00Z": (None, False)}
    docs = diners(spark, ("U1", "2023-04-01", None, readable + [("p", "1", t) for t in broken]),
                  (None, "2023-04-01", None, [("q", "1", "2023-03-01T12:00:00")]))
    noon = int(at("2023-03-01T12:00:00").timestamp())
    got = repair.repair_visit_times(ingest.visits(docs)).collect()
    # +09:00 and UTC occur twice each: the smaller offset wins.
    assert {r.visitDate: (r.repairedEpochSecond, r.offsetGuessed) for r in got if r.placeId == "p"} == {
        t: (None if s is None else noon + s, guessed) for t, (s, guessed) in broken.items()}
    assert [tuple(r)[3:] for r in got if r.placeId == "q"] == [(None, False)]


@pytest.mark.parametrize("key_rows", [1, 1_000_000])
def test_visits_see_only_earlier_documents(spark, key_rows):
    docs = diners(spark, ("U1", "2023-03-02", "low", []), ("U1", "2023-03-02", "low", []), ("U1", "2023-03-05", "high", []))
    served = places(spark, ("a", "2023-03-03", ["thai"]), ("a", "2023-03-06", None))
    feed = messages(spark, (1, "U1", "a", "1", "2023-03-01T00:00:00Z"), (2, "U1", "a", "1", "2023-03-04T23:59:59Z"),
                    (3, "U1", "a", "1", "2023-03-05T00:00:00Z"), (4, "u1", "a", "1", "2023-03-07T00:00:00Z"),
                    (5, None, None, "1", "2023-03-07T00:00:00Z"), (6, "U1", "a", "1", "unknown"))
    got = as_of.visits_with_profiles_as_of(feed, ingest.users(docs), ingest.places(served), key_rows)
    seen = {r.receipt_no: (r.budget, r.servedCuisines, r.placeFrom is not None) for r in got.collect()}
    assert seen == {1: (None, None, False), 2: ("low", ["thai"], True), 3: ("high", ["thai"], True), 4: (None, None, True),
                    5: (None, None, False), 6: (None, None, False)}


def test_a_failed_daily_run_leaves_the_earlier_one(spark, scratch):
    day = "2023-03-01"
    visits = [("a", "10", f"{day}T12:00:00Z"), ("b", "5", f"{day}T14:00:00Z")]
    diners(spark, ("U1", day, None, visits), ("U2", day, None, []), (None, day, None, [])).write.parquet(f"{scratch}/d")
    places(spark, ("a", day, ["thai"]), ("b", day, ["thai"])).write.parquet(f"{scratch}/p")
    run = [f"{scratch}/d", f"{scratch}/p", f"{scratch}/out", day, 1]
    got = {r.output: tuple(r)[1:] for r in jobs.daily_report_run_job(spark, *run).collect()}
    assert got == {"users": (3, 2, None), "visits": (2, 1, 2), "places": (2, None, 2), "top3PlaceByCuisine": (2, None, 2),
                   "topNPlaceByCuisine": (1, None, 1), "averageUserVisit": (1, 1, None), "placeRecommended": (4, 2, 2),
                   "placeNotVisited": (2, 1, 2)}
    runs = jobs.VersionedTable(spark, f"{scratch}/out")
    first = runs.current_path()
    spark.read.parquet(f"{scratch}/d").drop("smoker").write.parquet(f"{scratch}/bad")
    with pytest.raises(ValueError, match="smoker"):
        jobs.daily_report_run_job(spark, f"{scratch}/bad", *run[1:])
    assert runs.current_path() == first and os.path.isdir(f"{first}/visits")
    again = {r.output: tuple(r)[1:] for r in jobs.daily_report_run_job(spark, *run).collect()}
    assert again == got and runs.current_path() != first


def test_fair_ratings_solve_the_least_squares_problem(spark, small):
    visits = Landing(spark, small).feed_visits()
    rows = [r for r in visits.select("userId", "placeId", "restRating").collect()
            if r.userId is not None and r.placeId is not None and r.restRating in (0, 1, 2)]
    place = {p: i for i, p in enumerate(sorted({r.placeId for r in rows}))}
    diner = {u: i + len(place) for i, u in enumerate(sorted({r.userId for r in rows}))}
    mean = sum(r.restRating for r in rows) / len(rows)
    system, above = 5.0 * np.eye(len(place) + len(diner)), np.zeros(len(place) + len(diner))
    for r in rows:
        both = [place[r.placeId], diner[r.userId]]
        system[np.ix_(both, both)] += 1
        above[both] += r.restRating - mean
    exact = mean + np.linalg.solve(system, above)
    got = fair_ratings.fair_place_ratings(visits, 5.0).collect()
    assert len(got) == len(place)
    assert max(abs(r.fairRating - exact[place[r.placeId]]) for r in got) <= fair_ratings.TOLERANCE


def test_equal_ratings_stay_as_they_are(spark):
    feed = messages(spark, *((i, f"U{i % 3}", f"p{i % 2}", "2", "2023-03-01T00:00:00Z") for i in range(7)), (9, None, "p0", "0", None))
    from dinelens.operators.feed import merge_visit_feed
    got = fair_ratings.fair_place_ratings(merge_visit_feed(feed)).collect()
    assert sorted(map(tuple, got)) == [("p0", 4, 2.0, 2.0), ("p1", 3, 2.0, 2.0)]
    assert fair_ratings.fair_place_ratings(merge_visit_feed(feed.where("false"))).collect() == []
