"""Hand-worked cases for document checks, keyed tables, opening hours, the visit history and recommendation checks.

All rows are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from dinelens.operators import evaluate, hours, ingest, profiles, quality, retention, unified
from dinelens.operators.feed import merge_visit_feed
from dinelens.plans import jobs
from dinelens.sources import documents, tables

NO_PROFILE = {f: None for f in documents.PROFILE_FIELDS}


def visit(place="p1", rest="1", amount="10", when="2023-03-01T12:00:00+00:00"):
    return (place, rest, "1", "1", amount, when)


def diner(user, visits, favorites=None, landed="2023-04-01 00:00:00"):
    return dict(NO_PROFILE, userID=user, favCuisine=favorites, userPaymentMethods=None,
                placeInteractionDetails=visits, landed_at=F.to_timestamp(F.lit(landed)))


def diners(spark, *docs):
    schema = documents.DINER_DOCUMENT_SCHEMA
    plain = spark.createDataFrame([tuple(None if f == "landed_at" else d[f] for f in schema.names) for d in docs], schema)
    return plain.withColumn("landed_at", F.to_timestamp(F.lit("2023-04-01 00:00:00")))


def places(spark, *docs):
    rows = [(i, cuisines, None, None, open_hours, None) for i, cuisines, open_hours in docs]
    return spark.createDataFrame(rows, documents.PLACE_DOCUMENT_SCHEMA).withColumn(
        "landed_at", F.to_timestamp(F.lit("2023-04-01 00:00:00")))


# --- document checks -------------------------------------------------------------


def test_a_missing_nested_field_stops_ingest_before_it_replaces_tables(spark, scratch):
    good = diners(spark, diner("U1", [visit()]))
    good.write.parquet(f"{scratch}/good")
    jobs.ingest_user_documents_job(spark, f"{scratch}/good", f"{scratch}/visits", f"{scratch}/users", fmt="parquet")
    renamed = F.transform("placeInteractionDetails", lambda v: F.struct(
        *(v[f].alias("price" if f == "salesAmount" else f.upper()) for f in documents.VISIT_FIELDS)))
    good.withColumn("placeInteractionDetails", renamed).drop("smoker").write.parquet(f"{scratch}/bad")
    with pytest.raises(ValueError, match=r"smoker, placeInteractionDetails.salesAmount$"):
        jobs.ingest_user_documents_job(spark, f"{scratch}/bad", f"{scratch}/visits", f"{scratch}/users", fmt="parquet")
    assert tables.read_visits(spark, f"{scratch}/visits").first().salesAmount == 10.0
    places(spark, ("p1", ["x"], None)).drop("openHours").write.parquet(f"{scratch}/places")
    with pytest.raises(ValueError, match="openHours"):
        jobs.ingest_place_documents_job(spark, f"{scratch}/places", f"{scratch}/out", fmt="parquet")
    assert not os.path.exists(f"{scratch}/out")


# --- tables by key ---------------------------------------------------------------

IDS = ["007", "7", " U1 ", "U1", "u1", "a/b=c", "100%", "..", "", None]


def test_each_id_has_its_own_folder_and_reads_back_exactly(spark, scratch):
    docs = diners(spark, *(diner(i, [visit()] * (n + 1)) for n, i in enumerate(IDS)))
    docs.write.parquet(f"{scratch}/d")
    places(spark, ("01", ["x"], None), ("1", None, None), (None, ["y"], None)).write.parquet(f"{scratch}/p")
    for _ in range(2):
        jobs.write_tables_by_key_job(spark, f"{scratch}/d", f"{scratch}/p", f"{scratch}/out")
        got = {(r.tableName, r.id): r["rows"] for r in jobs.count_tables_by_key(spark, f"{scratch}/out").collect()}
        assert got == ({("visits", i): n + 1 for n, i in enumerate(IDS[:-2])} | {("users", i): 1 for i in IDS[:-2]}
                       | {("visits", None): 19, ("users", None): 2} | {("places", i): 1 for i in ("01", "1", None)})
    stored = tables.read_visits(spark, f"{scratch}/out/visits")
    expected = ingest.visits(docs).withColumn("userId", F.when(F.col("userId") != "", F.col("userId")))
    assert stored.exceptAll(expected).count() == expected.exceptAll(stored).count() == 0


def test_a_report_on_one_diner_reads_only_that_folder(spark, scratch):
    base = f"{scratch}/visits"
    tables.write_key_folders(ingest.visits(diners(spark, *(diner(f"U{i}", [visit()] * 3) for i in range(9)))), base, "userId")
    own = tables.read_key_folder(spark, base, tables.VISITS_SCHEMA, "userId", "U3")
    assert [(r.userId, r.visits) for r in quality.user_visit_summary(own).collect()] == [("U3", 3)]
    assert own.inputFiles() and all("/userId=U3/" in f for f in own.inputFiles())
    assert tables.read_key_folder(spark, base, tables.VISITS_SCHEMA, "userId", "U99").count() == 0


def test_a_folder_per_key_costs_one_file_and_no_listing_task_of_its_own(spark, scratch):
    rows = ingest.visits(diners(spark, *(diner(f"U{i}", [visit()] * 3) for i in range(40))))
    tables.write_key_folders(rows, f"{scratch}/visits", "userId")
    assert {len(os.listdir(f"{scratch}/visits/userId=U{i}")) for i in range(40)} == {1}
    assert os.path.exists(f"{scratch}/visits/_SUCCESS")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "lists the folders")
    tables.read_visits(spark, f"{scratch}/visits")
    stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert stages and all(tracker.getStageInfo(s).numTasks <= most < 40 for s in stages)


def test_a_report_with_a_folder_per_key_costs_one_file_each(spark, scratch):
    # Made-up rows; NULL fields are left out, and each file keeps the order asked for.
    rows = spark.createDataFrame([("a/b", 2, None), ("a/b", 1, "é"), (None, 3, "x"), ("", 4, "y")], "k string, n int, t string")
    for _ in range(2):
        tables.write_partitioned_sorted(rows, f"{scratch}/out", "k", [F.col("n")])
    found = {}
    for folder in ("k=a%2Fb", "k=__HIVE_DEFAULT_PARTITION__"):
        files = os.listdir(f"{scratch}/out/{folder}")
        assert len(files) == 1
        with open(f"{scratch}/out/{folder}/{files[0]}", encoding="utf-8") as f:
            found[folder] = f.read().splitlines()
    assert found["k=a%2Fb"] == ['{"n":1,"t":"é"}', '{"n":2}']
    assert sorted(found["k=__HIVE_DEFAULT_PARTITION__"]) == ['{"n":3,"t":"x"}', '{"n":4,"t":"y"}']


def test_a_busy_key_is_split_over_files(spark, scratch):
    rows = ingest.visits(diners(spark, *(diner(u, [visit()] * 5) for u in ["U1", None] * 20 + ["U2"]))).repartition(8)
    tables.write_key_folders(rows, f"{scratch}/visits", "userId", key_rows=30)
    files = {u: len([f for f in os.listdir(f"{scratch}/visits/userId={u}") if f.endswith(".parquet")])
             for u in ("U1", "U2", "__HIVE_DEFAULT_PARTITION__")}
    assert files["U1"] > 1 and files["__HIVE_DEFAULT_PARTITION__"] > 1 and files["U2"] == 1
    assert tables.read_visits(spark, f"{scratch}/visits").count() == 205


def test_rejected_documents_leave_the_curated_tables(spark, scratch):
    diners(spark, diner("U1", [visit(), visit(place=None)]), diner(None, [visit()] * 4)).write.parquet(f"{scratch}/d")
    places(spark, ("p1", ["x"], None), (None, ["y"], None)).write.parquet(f"{scratch}/p")
    counts = jobs.reject_unkeyed_documents_job(spark, f"{scratch}/d", f"{scratch}/p", f"{scratch}/q", f"{scratch}/c")
    assert sorted((r.source, r.documents, r.rejected, r.rejected_visits) for r in counts.collect()) == [
        ("diner", 2, 1, 4), ("place", 2, 1, 0)]
    assert tables.read_visits(spark, f"{scratch}/c/visits").count() == 2
    assert [r.userId for r in tables.read_users(spark, f"{scratch}/c/users").collect()] == ["U1"]
    assert [r.placeId for r in tables.read_places(spark, f"{scratch}/c/places").collect()] == ["p1"]
    assert spark.read.parquet(f"{scratch}/q/diner_documents").first().userID is None


# --- opening hours ---------------------------------------------------------------

@pytest.mark.parametrize("when, day, closed", [
    ("2023-03-06T11:00:00+09:00", "Mon", 0), ("2023-03-06T10:59:59+09:00", "Mon", 1), ("2023-03-06T14:59:59-03:00", "Mon", 0),
    ("2023-03-06T15:00:00+00:00", "Mon", 1), ("2023-03-12T23:30:00+00:00", "Sun", 0), ("2023-03-13T01:59:00+00:00", "Mon", 0),
    ("2023-03-13T02:00:00+00:00", "Mon", 1), ("2023-03-08T08:00:00+00:00", "Wed", 0), ("2023-03-09T07:59:00+00:00", "Thu", 0),
    ("2023-03-09T08:00:00+00:00", "Thu", 1)])
def test_visits_at_opening_closing_and_midnight(spark, when, day, closed):
    docs = places(spark, ("p1", None, [("Mon;", "11:00-15:00;"), ("Sun;", "22:00-02:00;"), ("Wed;", "08:00-08:00")]),
                  ("p2", None, None))
    visits = ingest.visits(diners(spark, diner("U1", [visit(when=when), visit(when=when, place="p2"),
                                                      visit(when=when[:19] + "Z"), visit(when="unknown")])))
    got = hours.visits_outside_open_hours(visits, hours.open_hours_expanded(docs)).collect()
    assert [tuple(r) for r in got] == [("p1", day, 1, closed)]


# --- visit history ---------------------------------------------------------------

def feed(spark, *users):
    rows = [(i, i, u, *visit(), None) for i, u in enumerate(users)]
    return merge_visit_feed(spark.createDataFrame(rows, documents.VISIT_FEED_SCHEMA))


def test_sending_a_document_again_changes_nothing(spark):
    twice, other = visit(), visit(amount="11")
    first = diner("U1", [twice, twice, other])
    later = diner("U1", [twice, other, visit(rest=None), visit(rest=None)])

    def history(*docs):
        return sorted(map(str, unified.unified_visit_history(diners(spark, *docs), feed(spark)).collect()))
    once = history(first, later, diner(None, [twice]))
    assert len(once) == 2 + 1 + 2 + 1
    assert history(first, later, later, first, diner(None, [twice])) == once
    assert len(history(first, later, diner(None, [twice]), diner(None, [twice]))) == len(once) + 1


def test_ids_are_repaired_only_if_one_diner_fits(spark):
    known = diners(spark, *(diner(i, None) for i in ("U1", "Ab", "aB", "u2 ")))
    got = unified.unified_visit_history(known, feed(spark, "U1", "u1", " U1\t", "ab", "Ab", "U2", "U9", None)).orderBy("receipt_no")
    assert [r.userId for r in got.collect()] == ["U1", "U1", "U1", "ab", "Ab", "u2 ", "U9", None]


def test_a_copied_first_visit_is_no_return(spark):
    def at(day, hour=12):
        return visit(when=f"2023-03-{day:02}T{hour}:00:00+00:00")
    visits = ingest.visits(diners(spark, diner("copied", [at(1), at(1)]), diner("same day", [at(1), at(1, 13)]),
                                  diner("week", [at(1), at(8), at(30)]), diner("late", [at(8, 13), at(1)]),
                                  diner("copied", [at(1)]), diner(None, [at(1), at(2)])))
    assert [tuple(r) for r in retention.place_visit_funnel(visits).collect()] == [("p1", 4, 2, 3)]


# --- recommendations ---------------------------------------------------------------

def test_stored_rows_are_judged_for_known_and_unknown_diners(spark):
    docs = diners(spark, diner("fan", [visit("p1", None)], ["thai"]), diner("other", [visit("p2"), visit("p3")], ["none"]))
    cuisines = ingest.place_cuisines(places(spark, ("p1", ["thai"], None), ("p2", ["thai", "bar"], None), ("p3", ["bar"], None)))
    rows = {("fan", "p1", "thai", None): (True, True, False), ("fan", "p2", "thai", 1): (False, True, True),
            ("fan", "p2", "bar", 1): (False, True, False), ("fan", "p2", "thai", 2): (False, False, False),
            ("nobody", "p1", "thai", None): (False, True, True), ("other", "p1", "thai", None): (False, True, True)}
    saved = spark.createDataFrame([(*r, None) for r in [*rows, *rows]], documents.SAVED_RECOMMENDATION_SCHEMA)
    got = evaluate.audit_saved_recommendations(saved, ingest.visits(docs), profiles.latest_user_profiles(ingest.users(docs)), cuisines)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == rows and got.count() == len(rows)


@pytest.mark.parametrize("later_rating", ["0", "2"])
def test_later_ratings_do_not_change_a_backtest(spark, later_rating):
    after = "2023-04-02T12:00:00+00:00"
    docs = diners(spark, diner("U1", [visit("p1"), visit("p2", later_rating, when=after), visit("p1", when=after),
                                      visit("p4", later_rating, when=after)], ["thai"]),
                  diner("U2", [visit("p2", "1"), visit("p3", "2")], ["thai"]), diner("U3", [visit("p3", when=after)], ["thai"]))
    cuisines = ingest.place_cuisines(places(spark, *((f"p{i}", ["thai"], None) for i in range(1, 5))))
    got = evaluate.backtest_recommendations(ingest.visits(docs), profiles.latest_user_profiles(ingest.users(docs)), cuisines,
                                            "2023-04-01", n=2)
    assert sorted(map(tuple, got.collect())) == [("U1", 2, 2, 1), ("U3", 1, 2, 1)]
