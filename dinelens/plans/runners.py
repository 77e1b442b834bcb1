"""Report runners: each takes (spark, landing folder) and returns the report DataFrame.

A runner reads the raw tables under the folder through `Landing`, so the
whole report is one lazy plan from the raw scans.  Parameterised reports take
their parameters as keyword arguments; the defaults below are the ones used
when a runner is called with only (spark, root).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelens.functions.times import epoch_seconds
from dinelens.operators import (
    affinity, approx, as_of, cadence, evaluate, fair_ratings, feed, graph, hours, ingest, learn, profiles, quality, recommend,
    repair, requests, restated, retention, sales, unified,
)
from dinelens.plans import jobs
from dinelens.plans.incremental import IncrementalDocumentIngest, landing_bounds
from dinelens.plans.landing import Landing
from dinelens.session import new_work_dir
from dinelens.sources import checks
from dinelens.sources.documents import table_path
from dinelens.streaming import feed_jobs

# Default parameters of the parameterised reports.
INGEST_BATCHES = 4
PERIOD_START = "2023-03-06"
PERIOD_END = "2023-03-19"
TOP_N = 5
GAP_DAY = "2023-03-15"
DINER = "U1"
OPEN_DAY = "Fri"
OPEN_MINUTE = 20 * 60
SAMPLE_SEED = 42
BACKTEST_DAY = "2023-04-01"
BACKTEST_N = 10
RESTATED_CUTOFF = "2023-04-01"
REPORT_DAY = "2023-04-01"
REPORT_N = 10
ACTIVE_SINCE = "2023-04-10"
RATING_WEIGHT = 5.0


def ingest_user_documents(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).visits()


def ingest_users(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).users()


def ingest_place_documents(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).places()


def explode_place_cuisines(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).place_cuisines()


def normalize_visit_time(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    texts = (
        land.diner_documents.select(F.explode("placeInteractionDetails.visitDate").alias("visitDate"))
        .unionByName(land.visit_feed.select("visitDate"))
        .where(F.col("visitDate").isNotNull())
        .distinct()
    )
    return texts.select("visitDate", epoch_seconds("visitDate").alias("visitEpochSecond"))


def latest_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).latest_users()


def latest_place_profiles(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).latest_places()


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    return profiles.user_profile_history(Landing(spark, root).users())


def place_document_history(spark: SparkSession, root: str) -> DataFrame:
    return profiles.place_document_history(Landing(spark, root).places())


def sales_by_place_cuisine(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return sales.sales_by_place_cuisine(land.visits(), land.place_cuisines())


def rank_sales_in_cuisine(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    ranked = sales.number_in_cuisine(sales.sales_by_place_cuisine(land.visits(), land.place_cuisines()))
    return ranked.select("placeId", "cuisines", "totalSales", F.col("RowNo").cast("int"))


def top_three_places_by_cuisine(spark: SparkSession, root: str, start: str = PERIOD_START,
                                end: str = PERIOD_END) -> DataFrame:
    land = Landing(spark, root)
    return sales.top_places_by_cuisine(land.visits(), land.place_cuisines(), start, end, 3)


def topn_places_by_cuisine(spark: SparkSession, root: str, start: str | None = PERIOD_START,
                           end: str | None = PERIOD_END, n: int | None = TOP_N) -> DataFrame:
    land = Landing(spark, root)
    return sales.top_places_by_cuisine(land.visits(), land.place_cuisines(), start, end, n)


def combined_top_places_by_cuisine(spark: SparkSession, root: str, start: str | None = PERIOD_START,
                                   end: str | None = PERIOD_END, n: int | None = TOP_N) -> DataFrame:
    land = Landing(spark, root)
    both = land.visits().unionByName(feed.as_visits(land.feed_visits()))
    return sales.top_places_by_cuisine(both, land.place_cuisines(), start, end, n)


def daily_top_places_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return sales.daily_top_places_by_cuisine(land.visits(), land.place_cuisines())


def cuisine_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return sales.cuisine_sales_daily(land.visits(), land.place_cuisines())


def filter_date_range(spark: SparkSession, root: str, start: str | None = PERIOD_START,
                      end: str | None = PERIOD_END) -> DataFrame:
    return sales.filter_period(Landing(spark, root).visits(), start, end)


def utc_day_bounds(spark: SparkSession, root: str) -> DataFrame:
    return cadence.utc_day_bounds(Landing(spark, root).visits())


def gap_since_previous_visit(spark: SparkSession, root: str) -> DataFrame:
    return cadence.gap_since_previous_visit(Landing(spark, root).visits())


def avg_hours_between_visits(spark: SparkSession, root: str, day: str = GAP_DAY) -> DataFrame:
    return cadence.avg_hours_between_visits(Landing(spark, root).visits(), day)


def avg_hours_between_visits_all_days(spark: SparkSession, root: str) -> DataFrame:
    return cadence.avg_hours_between_visits_all_days(Landing(spark, root).visits())


def place_rating_catalog(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return recommend.place_rating_catalog(land.visits(), land.place_cuisines())


def first_favorite_cuisine(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    catalog = recommend.place_rating_catalog(land.visits(), land.place_cuisines())
    return recommend.first_favorite_cuisine(land.latest_users(), catalog)


def distinct_visited_places(spark: SparkSession, root: str) -> DataFrame:
    return recommend.distinct_visited_places(Landing(spark, root).visits())


def recommend_places(spark: SparkSession, root: str, user_id: str = DINER, n: int | None = None) -> DataFrame:
    land = Landing(spark, root)
    return recommend.recommend_places(land.visits(), land.latest_users(), land.place_cuisines(), user_id, n)


def recommend_unvisited_places(spark: SparkSession, root: str, user_id: str = DINER,
                               n: int | None = None) -> DataFrame:
    land = Landing(spark, root)
    return recommend.recommend_unvisited_places(land.visits(), land.latest_users(), land.place_cuisines(),
                                                user_id, n)


def recommend_places_all_users(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    land = Landing(spark, root)
    return recommend.recommend_all_users(land.visits(), land.latest_users(), land.place_cuisines(), n)


def recommend_unvisited_all_users(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    land = Landing(spark, root)
    return recommend.recommend_all_users(land.visits(), land.latest_users(), land.place_cuisines(), n,
                                         unvisited=True)


def stored_recommendations_for_user(spark: SparkSession, root: str, user_id: str = DINER) -> DataFrame:
    return recommend.stored_recommendations_for_user(Landing(spark, root).saved_recommendations, user_id)


def reuse_or_recompute_recommendations(spark: SparkSession, root: str, user_id: str = DINER) -> DataFrame:
    land = Landing(spark, root)
    return recommend.reuse_or_recompute(land.visits(), land.latest_users(), land.place_cuisines(),
                                        land.saved_recommendations, user_id)


def merge_visit_feed(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).feed_visits()


def feed_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_redelivery_report(Landing(spark, root).visit_feed)


def feed_arrival_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_arrival_lag_daily(Landing(spark, root).visit_feed)


def serve_report_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.serve_report_requests(Landing(spark, root).report_requests)


def top_places_for_requests(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return requests.top_places_for_requests(land.report_requests, land.visits(), land.place_cuisines())


def avg_hours_for_requests(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return requests.avg_hours_for_requests(land.report_requests, land.visits())


def recommend_places_for_requests(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return requests.recommend_for_requests(land.report_requests, land.visits(), land.latest_users(),
                                           land.place_cuisines())


def recommend_unvisited_for_requests(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return requests.recommend_for_requests(land.report_requests, land.visits(), land.latest_users(),
                                           land.place_cuisines(), unvisited=True)


def quarantine_bad_visits(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return quality.quarantine_bad_visits(ingest.raw_visits(land.diner_documents), land.place_documents)


def reject_unkeyed_documents(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return quality.reject_unkeyed_documents(land.diner_documents, land.place_documents)


def orphan_visit_places(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return quality.orphan_visit_places(land.visits(), land.place_documents)


def place_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.place_rating_summary(Landing(spark, root).visits())


def user_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.user_visit_summary(Landing(spark, root).visits())


def favorite_cuisine_share(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return quality.favorite_cuisine_share(land.visits(), land.latest_users(), land.place_cuisines())


def cuisine_reach(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return quality.cuisine_reach(land.visits(), land.latest_users(), land.place_cuisines())


def cuisine_name_variants(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return quality.cuisine_name_variants(land.place_documents, land.diner_documents)


def open_hours_expanded(spark: SparkSession, root: str) -> DataFrame:
    return hours.open_hours_expanded(Landing(spark, root).latest_places())


def places_open_at(spark: SparkSession, root: str, day: str = OPEN_DAY, minute: int = OPEN_MINUTE) -> DataFrame:
    return hours.places_open_at(hours.open_hours_expanded(Landing(spark, root).latest_places()), day, minute)


def approx_distinct_diners_per_place(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_diners_per_place(Landing(spark, root).feed_visits())


def approx_sales_quantiles_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return approx.approx_sales_quantiles_by_cuisine(land.feed_visits(), land.place_cuisines())


def approx_heavy_hitter_places(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_hitter_places(Landing(spark, root).feed_visits())


def sample_visits_by_cuisine(spark: SparkSession, root: str, seed: int = SAMPLE_SEED) -> DataFrame:
    land = Landing(spark, root)
    return approx.sample_visits_by_cuisine(land.feed_visits(), approx.number_equal_cuisines(land.place_cuisines()),
                                           seed=seed)


def stream_ingest_visit_feed(spark: SparkSession, root: str) -> DataFrame:
    stream = feed_jobs.ReceiptStream(spark, table_path(root, "visit_feed"), new_work_dir(spark, "feed-ingest"))
    stream.run()
    return stream.current()


def stream_sales_by_place_cuisine(spark: SparkSession, root: str) -> DataFrame:
    stream = feed_jobs.RunningSales(spark, table_path(root, "visit_feed"), new_work_dir(spark, "feed-sales"))
    stream.run()
    return stream.by_cuisine(Landing(spark, root).place_cuisines())


def _daily(spark: SparkSession, root: str, name: str, report) -> DataFrame:
    job = feed_jobs.DailyFeedReport(spark, table_path(root, "visit_feed"), new_work_dir(spark, name), report)
    job.run(end_of_input=True)
    return job.result()


def stream_daily_top_places(spark: SparkSession, root: str) -> DataFrame:
    report = feed_jobs.daily_top_places(Landing(spark, root).place_cuisines())
    return _daily(spark, root, "feed-daily-top", report).select("visitedDate", "cuisines", "placeId", "totalSales")


def stream_place_visits_hourly(spark: SparkSession, root: str) -> DataFrame:
    out = _daily(spark, root, "feed-hourly", feed_jobs.place_visits_hourly)
    return out.select("placeId", "windowStart", "visits", "diners")


def stream_visit_gaps_by_day(spark: SparkSession, root: str) -> DataFrame:
    out = _daily(spark, root, "feed-gaps", feed_jobs.visit_gaps_by_day)
    return out.select("visitedDate", "userId", "avgTimeBtwnVisitsInHours")


def stream_late_visit_quarantine(spark: SparkSession, root: str) -> DataFrame:
    out = feed_jobs.late_visit_quarantine(spark, table_path(root, "visit_feed"), new_work_dir(spark, "feed-late"))
    return out.select("event_id", "receipt_no", "reason", "lateSeconds")


def incremental_document_ingest(spark: SparkSession, root: str, batches: int = INGEST_BATCHES) -> DataFrame:
    """Ingest the diner documents in landing-time batches, then return the committed visits."""
    docs = Landing(spark, root).diner_documents
    job = IncrementalDocumentIngest(spark, new_work_dir(spark, "incremental-ingest"))
    for bound in landing_bounds(docs, batches):
        job.run(docs, upto_micros=bound)
    while job.run(docs):
        pass
    return job.visits()


def diner_place_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.diner_place_components(Landing(spark, root).visits())


def co_visit_place_rank(spark: SparkSession, root: str) -> DataFrame:
    return graph.co_visit_place_rank(Landing(spark, root).visits())


def rating_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return learn.rating_prediction_model(land.visits(), land.latest_users(), land.place_cuisines(),
                                         land.feed_visits())


def collaborative_place_recommendations(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return learn.collaborative_place_recommendations(land.visits(), land.place_cuisines())


def diner_taste_clusters(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return learn.diner_taste_clusters(land.visits(), land.latest_users())


def sales_forecast_by_place(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    both = land.visits().unionByName(feed.as_visits(land.feed_visits()))
    return learn.sales_forecast_by_place(both)


def place_co_visit_pairs(spark: SparkSession, root: str) -> DataFrame:
    return affinity.place_co_visit_pairs(Landing(spark, root).visits())


def similar_diners_top10(spark: SparkSession, root: str) -> DataFrame:
    return affinity.similar_diners(Landing(spark, root).visits())


def document_schema_check(spark: SparkSession, root: str) -> DataFrame:
    counted = [checks.check_documents(spark, table_path(root, name), name) for name in checks.RECORDS]
    return counted[0].unionByName(counted[1])


def write_tables_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Stores the curated tables with a folder per diner and restaurant and counts the rows read back."""
    out = new_work_dir(spark, "tables-by-key")
    jobs.write_tables_by_key_job(spark, table_path(root, "diner_documents"), table_path(root, "place_documents"), out)
    return jobs.count_tables_by_key(spark, out)


def visits_outside_open_hours(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return hours.visits_outside_open_hours(land.feed_visits(), hours.open_hours_expanded(land.latest_places()))


def unified_visit_history(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return unified.unified_visit_history(land.diner_documents, land.feed_visits())


def backtest_recommendations(spark: SparkSession, root: str, day: str = BACKTEST_DAY, n: int = BACKTEST_N) -> DataFrame:
    land = Landing(spark, root)
    return evaluate.backtest_recommendations(land.visits(), land.latest_users(), land.place_cuisines(), day, n)


def place_visit_funnel(spark: SparkSession, root: str) -> DataFrame:
    return retention.place_visit_funnel(Landing(spark, root).visits())


def audit_saved_recommendations(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return evaluate.audit_saved_recommendations(
        land.saved_recommendations, land.visits(), land.latest_users(), land.place_cuisines())


def request_latency_report(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return requests.request_latency_report(land.report_requests, land.visits())


def visits_with_profiles_as_of(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return as_of.visits_with_profiles_as_of(land.visit_feed, land.users(), land.places())


def repair_visit_times(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_visit_times(Landing(spark, root).visits())


def restated_daily_leaderboards(spark: SparkSession, root: str, cutoff: str = RESTATED_CUTOFF) -> DataFrame:
    land = Landing(spark, root)
    return restated.restated_daily_leaderboards(land.diner_documents, land.place_documents, cutoff)


def cuisine_sales_by_canonical_name(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return quality.cuisine_sales_by_canonical_name(land.visits(), land.place_cuisines())


def daily_report_run(spark: SparkSession, root: str, day: str = REPORT_DAY, n: int = REPORT_N) -> DataFrame:
    return jobs.daily_report_run_job(spark, table_path(root, "diner_documents"), table_path(root, "place_documents"),
                                     new_work_dir(spark, "daily-run"), day, n)


def forget_inactive_diners(spark: SparkSession, root: str, day: str = ACTIVE_SINCE) -> DataFrame:
    return jobs.forget_inactive_diners_job(spark, root, new_work_dir(spark, "without-inactive"), day)


def fair_place_ratings(spark: SparkSession, root: str, w: float = RATING_WEIGHT) -> DataFrame:
    return fair_ratings.fair_place_ratings(Landing(spark, root).feed_visits(), w)
