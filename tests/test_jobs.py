"""Batch jobs: parameter checks before any read, output layout, ordering and overwrite rules."""

import json
import os

import pytest

from dinelens.plans import jobs
from dinelens.plans.landing import Landing
from dinelens.operators import feed

MISSING = "/nonexistent/never-read"


@pytest.fixture(scope="module")
def curated(spark, small, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("curated"))
    jobs.ingest_user_documents_job(spark, f"{small}/diner_documents.parquet", f"{base}/visits", f"{base}/users",
                                   fmt="parquet")
    jobs.ingest_place_documents_job(spark, f"{small}/place_documents.parquet", f"{base}/places", fmt="parquet")
    return base


def _json_lines(folder):
    rows = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".json"):
            with open(os.path.join(folder, name)) as fh:
                rows += [json.loads(line) for line in fh if line.strip()]
    return rows


@pytest.mark.parametrize("call", [
    lambda s: jobs.top_places_job(s, MISSING, MISSING, MISSING, start=None, end="2023-03-02"),
    lambda s: jobs.top_places_job(s, MISSING, MISSING, MISSING, start="2023-03-01", end="2023-03-02", n=None),
    lambda s: jobs.avg_hours_job(s, MISSING, MISSING, day=None),
    lambda s: jobs.recommend_job(s, MISSING, MISSING, MISSING, MISSING, user_id=None),
    lambda s: jobs.recommend_unvisited_job(s, MISSING, MISSING, MISSING, MISSING, user_id=None),
])
def test_missing_parameters_fail_before_reading(spark, call):
    with pytest.raises(ValueError):
        call(spark)


def test_ingest_round_trip_equals_direct(spark, small, curated):
    from dinelens.sources import tables
    stored = tables.read_visits(spark, f"{curated}/visits")
    direct = Landing(spark, small).visits()
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    assert any(d.startswith("visitedDate=") for d in os.listdir(f"{curated}/visits"))


def test_top_places_writes_one_sorted_file(spark, curated, scratch):
    out = f"{scratch}/topthree"
    jobs.top_places_job(spark, f"{curated}/visits", f"{curated}/places", out, "2023-03-01", "2023-04-14", 3)
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    assert len(files) == 1
    rows = _json_lines(out)
    keys = [(r["cuisines"], -(r.get("totalSales") or float("-inf")), r["placeId"]) for r in rows]
    assert keys == sorted(keys)
    # A rerun replaces the report rather than adding to it.
    jobs.top_places_job(spark, f"{curated}/visits", f"{curated}/places", out, "2023-03-01", "2023-04-14", 3)
    assert _json_lines(out) == rows


def test_day_report_replaces_only_its_folder(spark, curated, scratch):
    out = f"{scratch}/avgVisit"
    jobs.avg_hours_job(spark, f"{curated}/visits", out, day="2023-03-10")
    jobs.avg_hours_job(spark, f"{curated}/visits", out, day="2023-03-11")
    assert {"visitedDate=2023-03-10", "visitedDate=2023-03-11"} <= set(os.listdir(out))
    rows = _json_lines(f"{out}/visitedDate=2023-03-11")
    assert rows and all("visitedDate" not in r for r in rows)
    assert [r["userId"] for r in rows] == sorted(r["userId"] for r in rows)


def test_unvisited_folder_replaced_even_when_empty(spark, curated, scratch):
    out = f"{scratch}/placeNotVisited"
    folder = f"{out}/userId=nobody"
    os.makedirs(folder)
    with open(f"{folder}/part-stale.json", "w") as fh:
        fh.write('{"placeId": "stale"}\n')
    # The stale file is made up for the test; the store folder does not exist.
    jobs.recommend_unvisited_job(spark, f"{curated}/visits", f"{curated}/users", f"{curated}/places", out,
                                 user_id="nobody", stored_path=f"{scratch}/no-store-here")
    assert not os.path.exists(f"{folder}/part-stale.json")
    assert len(_json_lines(folder)) > 0


def test_merge_feed_job_is_idempotent(spark, small, scratch):
    table = f"{scratch}/feed_visits"
    first = jobs.merge_visit_feed_job(spark, f"{small}/visit_feed.parquet", table)
    again = jobs.merge_visit_feed_job(spark, f"{small}/visit_feed.parquet", table)
    direct = feed.merge_visit_feed(Landing(spark, small).visit_feed)
    assert sorted(first.collect(), key=lambda r: r["receipt_no"]) == \
        sorted(again.collect(), key=lambda r: r["receipt_no"])
    assert sorted(map(tuple, first.select(*direct.columns).collect()), key=str) == \
        sorted(map(tuple, direct.collect()), key=str)


def test_request_log_job_validates_first(spark, curated, small, scratch):
    out = f"{scratch}/reports"
    checked = jobs.serve_report_requests_job(spark, f"{small}/report_requests.parquet", f"{curated}/visits",
                                             f"{curated}/users", f"{curated}/places", out)
    assert checked.where("valid").count() > 0
    assert os.path.isdir(f"{out}/users/placeRecommended")


def test_profile_merges_are_order_free_and_replay_safe(spark, small, scratch):
    from pyspark.sql import functions as F
    from dinelens.operators import profiles
    land = Landing(spark, small)
    docs = land.diner_documents
    bound = docs.select(F.unix_micros("landed_at").cast("double").alias("m")).approxQuantile("m", [0.5], 0.001)[0]
    first = docs.where(F.unix_micros("landed_at") <= F.lit(int(bound)))
    second = docs.where(F.unix_micros("landed_at") > F.lit(int(bound)))
    latest_path, history_path = f"{scratch}/users", f"{scratch}/history"
    jobs.merge_latest_profiles_job(spark, first, latest_path)
    jobs.merge_latest_profiles_job(spark, second, latest_path)
    merged = jobs.merge_latest_profiles_job(spark, second, latest_path)
    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(merged) == rows(land.latest_users())
    jobs.merge_user_history_job(spark, first, history_path)
    jobs.merge_user_history_job(spark, second, history_path)
    history = jobs.merge_user_history_job(spark, second, history_path)
    assert rows(history) == rows(profiles.user_profile_history(land.users()))


def test_a_diner_without_recommendations_has_an_empty_folder(spark, scratch):
    from pyspark.sql import functions as F
    from dinelens.sources import documents
    # Made-up diners: U1 has been to the only Thai place, U2 has not.
    details = [("p1", "2", "1", "1", "10", "2023-03-01T12:00:00Z")]
    rows = [(user, *[None] * len(documents.PROFILE_FIELDS), ["thai"], None, visits, None)
            for user, visits in (("U1", details), ("U2", None))]
    spark.createDataFrame(rows, documents.DINER_DOCUMENT_SCHEMA).withColumn("landed_at", F.current_timestamp()).write.parquet(
        f"{scratch}/d")
    spark.createDataFrame([("p1", ["thai"], None, None, None, None)], documents.PLACE_DOCUMENT_SCHEMA).write.parquet(f"{scratch}/p")
    jobs.ingest_user_documents_job(spark, f"{scratch}/d", f"{scratch}/visits", f"{scratch}/users", fmt="parquet")
    jobs.ingest_place_documents_job(spark, f"{scratch}/p", f"{scratch}/places", fmt="parquet")
    jobs.recommend_all_users_job(spark, f"{scratch}/visits", f"{scratch}/users", f"{scratch}/places", f"{scratch}/out",
                                 unvisited=True)
    assert os.listdir(f"{scratch}/out/userId=U1") == []
    assert _json_lines(f"{scratch}/out/userId=U2") == [{"placeId": "p1", "cuisines": "thai", "restRating": 2}]


def _same(stored, direct):
    columns = direct.columns
    assert sorted(map(tuple, stored.select(*columns).collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_all_day_reports_have_a_folder_per_day(spark, small, curated, scratch):
    from dinelens.plans import runners
    jobs.avg_hours_all_days_job(spark, f"{curated}/visits", f"{scratch}/gaps")
    gaps = runners.avg_hours_between_visits_all_days(spark, small)
    _same(spark.read.schema(gaps.schema).json(f"{scratch}/gaps"), gaps)
    jobs.daily_top_places_job(spark, f"{curated}/visits", f"{curated}/places", f"{scratch}/top")
    top = runners.daily_top_places_by_cuisine(spark, small)
    _same(spark.read.schema(top.schema).parquet(f"{scratch}/top"), top)
    days = {f"visitedDate={r.visitedDate}" for r in top.select("visitedDate").distinct().collect()}
    assert days == {d for d in os.listdir(f"{scratch}/top") if "=" in d}


def test_bad_visits_get_a_table_of_their_own(spark, small, scratch):
    from dinelens.plans import runners
    jobs.quarantine_bad_visits_job(spark, f"{small}/diner_documents.parquet", f"{small}/place_documents.parquet", f"{scratch}/bad")
    _same(spark.read.parquet(f"{scratch}/bad"), runners.quarantine_bad_visits(spark, small))


def test_place_merges_are_order_free_and_replay_safe(spark, small, scratch):
    from pyspark.sql import functions as F
    from dinelens.operators import profiles
    land = Landing(spark, small)
    later = F.pmod(F.unix_micros("landed_at"), F.lit(2)) == 1
    for batch in (land.place_documents.where(later), land.place_documents.where(~later), land.place_documents.where(later)):
        latest = jobs.merge_latest_places_job(spark, batch, f"{scratch}/places")
        history = jobs.merge_place_history_job(spark, batch, f"{scratch}/history")
    _same(latest, land.latest_places())
    _same(history, profiles.place_document_history(land.places()))
