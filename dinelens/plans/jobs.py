"""Batch jobs: read inputs, compute, write outputs.

Ingest jobs turn raw documents into the curated Parquet tables; report jobs
read those tables and write JSON Lines reports.  Every job checks its
parameters before touching any data, and every write replaces exactly what the
job owns, so rerunning a stopped job leaves the same files as one clean run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelens.functions.times import as_date
from dinelens.operators import cadence, feed, forget, ingest, profiles, quality, recommend, requests, sales
from dinelens.session import stage
from dinelens.sources import checks, documents, tables


def _require(**params) -> None:
    missing = [k for k, v in params.items() if v is None]
    if missing:
        raise ValueError(f"missing required parameter(s): {', '.join(missing)}")


def _date_param(name: str, value) -> _dt.date:
    try:
        return as_date(value)
    except ValueError as exc:
        raise ValueError(f"{name} must be a date written YYYY-MM-DD, got {value!r}") from exc


# --- ingest -----------------------------------------------------------------

def ingest_user_documents_job(spark: SparkSession, documents_path: str, visits_path: str, users_path: str,
                              fmt: str = "json", partition_by: tuple[str, ...] = ("visitedDate",)) -> DataFrame:
    """Split diner documents into the visits fact (by visitedDate) and the users dimension.

    The documents are checked first: a missing field stops the job before it replaces a
    table.  Returns the counts of that check.  Each output is one scan of the documents: the visits
    scan reads the nested history, the users scan only profile columns (for Parquet input).
    """
    counts = checks.check_documents(spark, documents_path, "diner_documents", fmt)
    raw = documents.read_documents(spark, documents_path, documents.DINER_DOCUMENT_SCHEMA, fmt)
    tables.write_table(ingest.visits(raw), visits_path, partition_by=partition_by)
    tables.write_table(ingest.users(raw), users_path)
    return counts


def ingest_place_documents_job(spark: SparkSession, documents_path: str, places_path: str,
                               fmt: str = "json", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Check restaurant documents, load them into the places dimension, and return the counts of the check."""
    counts = checks.check_documents(spark, documents_path, "place_documents", fmt)
    raw = documents.read_documents(spark, documents_path, documents.PLACE_DOCUMENT_SCHEMA, fmt)
    tables.write_table(ingest.places(raw), places_path, partition_by=partition_by)
    return counts


def write_tables_by_key_job(spark: SparkSession, diner_path: str, place_path: str, out_path: str,
                            fmt: str = "parquet") -> None:
    """Store visits and users in one folder per diner and places in one per restaurant, replacing earlier tables.

    `tables.read_key_folder` then reads one diner's rows without listing the others'.
    """
    checks.check_documents(spark, diner_path, "diner_documents", fmt)
    checks.check_documents(spark, place_path, "place_documents", fmt)
    diners = documents.read_documents(spark, diner_path, documents.DINER_DOCUMENT_SCHEMA, fmt)
    places = documents.read_documents(spark, place_path, documents.PLACE_DOCUMENT_SCHEMA, fmt)
    for name, key, rows in (("visits", "userId", ingest.visits(diners)), ("users", "userId", ingest.users(diners)),
                            ("places", "placeId", ingest.places(places))):
        tables.write_key_folders(rows, f"{out_path.rstrip('/')}/{name}", key)


def count_tables_by_key(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows per table and id of the tables that `write_tables_by_key_job` stored."""
    counted = None
    for name, key, schema in (("visits", "userId", tables.VISITS_SCHEMA), ("users", "userId", tables.USERS_SCHEMA),
                              ("places", "placeId", tables.PLACES_SCHEMA)):
        part = tables.read_parquet(spark, f"{out_path.rstrip('/')}/{name}", schema).groupBy(F.col(key).alias("id")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tableName"), "id", "rows")
        counted = part if counted is None else counted.unionByName(part)
    return counted


def reject_unkeyed_documents_job(spark: SparkSession, diner_path: str, place_path: str, quarantine_path: str,
                                 curated_path: str, fmt: str = "parquet") -> DataFrame:
    """Set documents without an id aside, write users, visits and places without them, and return the daily counts.

    Rejected documents are kept unchanged under `quarantine_path`.  The tables under
    `curated_path` are separate from those of the ingest jobs, which keep every document.
    """
    diners = documents.read_documents(spark, diner_path, documents.DINER_DOCUMENT_SCHEMA, fmt)
    places = documents.read_documents(spark, place_path, documents.PLACE_DOCUMENT_SCHEMA, fmt)
    tables.write_table(diners.where(F.col("userID").isNull()), f"{quarantine_path}/diner_documents")
    tables.write_table(places.where(F.col("placeId").isNull()), f"{quarantine_path}/place_documents")
    keyed = diners.where(F.col("userID").isNotNull())
    tables.write_table(ingest.users(keyed), f"{curated_path}/users")
    tables.write_table(ingest.visits(keyed), f"{curated_path}/visits", partition_by=("visitedDate",))
    tables.write_table(ingest.places(places.where(F.col("placeId").isNotNull())), f"{curated_path}/places")
    return quality.reject_unkeyed_documents(diners, places)


def quarantine_bad_visits_job(spark: SparkSession, diner_path: str, place_path: str, quarantine_path: str,
                              fmt: str = "parquet") -> None:
    """Write one row per visit problem to its own table; the visits table keeps every visit."""
    diners = documents.read_documents(spark, diner_path, documents.DINER_DOCUMENT_SCHEMA, fmt)
    places = documents.read_documents(spark, place_path, documents.PLACE_DOCUMENT_SCHEMA, fmt)
    tables.write_table(quality.quarantine_bad_visits(ingest.raw_visits(diners), places), quarantine_path)


# --- reports ------------------------------------------------------------------

def _place_cuisines(spark: SparkSession, places_path: str) -> DataFrame:
    return ingest.place_cuisines(tables.read_places(spark, places_path))


def top_places_job(spark: SparkSession, visits_path: str, places_path: str, out_path: str,
                   start=None, end=None, n: int | None = 3) -> None:
    """Top-n leaderboard for [start, end], written as one JSON Lines file sorted by
    cuisines, totalSales descending, placeId."""
    _require(start=start, end=end, n=n)
    start, end = _date_param("start", start), _date_param("end", end)
    report = sales.top_places_by_cuisine(
        tables.read_visits(spark, visits_path), _place_cuisines(spark, places_path), start, end, int(n))
    order = [F.col("cuisines"), F.col("totalSales").desc_nulls_last(), F.col("placeId")]
    tables.write_sorted_single_file(report, out_path, order)


def avg_hours_job(spark: SparkSession, visits_path: str, out_path: str, day=None) -> None:
    """Visit-gap report for one day, written under visitedDate=<day> (only that folder is replaced)."""
    _require(day=day)
    day = _date_param("day", day)
    report = cadence.avg_hours_between_visits(tables.read_visits(spark, visits_path), day)
    tables.write_partition_folder(report, out_path, "visitedDate", day.isoformat(), [F.col("userId")])


def avg_hours_all_days_job(spark: SparkSession, visits_path: str, out_path: str) -> None:
    """Visit-gap report for every day, partitioned by visitedDate."""
    report = cadence.avg_hours_between_visits_all_days(tables.read_visits(spark, visits_path))
    tables.write_partitioned_sorted(report, out_path, "visitedDate", [F.col("userId")])


def daily_top_places_job(spark: SparkSession, visits_path: str, places_path: str, out_path: str) -> None:
    """Daily leaderboards as Parquet by visitedDate, replacing only the days written."""
    report = sales.daily_top_places_by_cuisine(tables.read_visits(spark, visits_path),
                                               _place_cuisines(spark, places_path))
    tables.write_table(report, out_path, partition_by=("visitedDate",), dynamic=True)


def _rec_order() -> list:
    return [F.col("cuisines"), F.col("restRating").desc_nulls_last(), F.col("placeId")]


def _model(spark, visits_path, users_path, places_path):
    visits = tables.read_visits(spark, visits_path)
    latest = profiles.latest_user_profiles(tables.read_users(spark, users_path))
    return visits, latest, _place_cuisines(spark, places_path)


def recommend_job(spark: SparkSession, visits_path: str, users_path: str, places_path: str, out_path: str,
                  user_id: str | None = None, n: int | None = None) -> None:
    """One diner's recommendations as JSON Lines under userId=<u>, replacing only that folder."""
    _require(user_id=user_id)
    visits, latest, pc = _model(spark, visits_path, users_path, places_path)
    report = recommend.recommend_places(visits, latest, pc, user_id, n)
    tables.write_partition_folder(report, out_path, "userId", user_id, _rec_order())


def recommend_unvisited_job(spark: SparkSession, visits_path: str, users_path: str, places_path: str,
                            out_path: str, user_id: str | None = None, n: int | None = None,
                            stored_path: str | None = None) -> None:
    """One diner's unvisited recommendations under userId=<u>, replacing that folder even when empty.

    With `stored_path`, rows an earlier run stored for the diner are reused when
    there are any; a missing store simply means recomputing.
    """
    _require(user_id=user_id)
    visits, latest, pc = _model(spark, visits_path, users_path, places_path)
    if stored_path is not None:
        stored = (tables.read_stored_recommendations(spark, stored_path)
                  if tables.path_exists(spark, stored_path) else None)
        report = recommend.reuse_or_recompute(visits, latest, pc, stored, user_id)
    else:
        report = recommend.recommend_unvisited_places(visits, latest, pc, user_id, n)
    tables.write_partition_folder(report, out_path, "userId", user_id, _rec_order())


def recommend_all_users_job(spark: SparkSession, visits_path: str, users_path: str, places_path: str,
                            out_path: str, n: int = 10, unvisited: bool = False) -> None:
    """Top-n recommendations per cuisine for every current diner, partitioned by userId.

    The whole output is replaced (static overwrite).  A diner without any
    recommendation gets an empty folder; that takes a diner who knows every place of the cuisine.
    """
    visits, latest, pc = _model(spark, visits_path, users_path, places_path)
    report = recommend.recommend_all_users(visits, latest, pc, n, unvisited)
    tables.write_partitioned_sorted(report, out_path, "userId", _rec_order())
    written = tables.read_files(spark, out_path, "userId string", "json")
    for row in latest.select("userId").join(written, "userId", "left_anti").toLocalIterator():
        folder, fs = tables.hadoop_fs(spark, tables.partition_folder(spark, out_path, "userId", row["userId"]))
        fs.mkdirs(folder)


# --- request log ----------------------------------------------------------------

REPORT_FOLDERS = {
    "top3PlaceByCuisine": "places/topthree",
    "topNPlaceByCuisine": "places/topN",
    "averageUserVisit": "users/avgVisit",
    "placeRecommended": "users/placeRecommended",
    "placeNotVisited": "users/placeNotVisited",
}


def serve_report_requests_job(spark: SparkSession, requests_path: str, visits_path: str, users_path: str,
                              places_path: str, out_root: str) -> DataFrame:
    """Validate the request log, then answer every valid request in one job per report kind.

    Validation reads only the request log; reports whose kind has no valid
    request are not computed at all.  Outputs are partitioned by request_id
    under each report's folder.
    """
    reqs = tables.read_parquet(spark, requests_path, documents.REPORT_REQUEST_SCHEMA)
    checked = requests.serve_report_requests(reqs)
    kinds = {r["report"] for r in checked.where("valid").select("report").distinct().collect()}
    if not kinds:
        return checked
    visits, latest, pc = _model(spark, visits_path, users_path, places_path)
    out = out_root.rstrip("/")
    for kind in sorted(kinds & {"top3PlaceByCuisine", "topNPlaceByCuisine"}):
        asked = reqs.where(F.lower("stats_type") == kind.lower())
        tables.write_partitioned_sorted(requests.top_places_for_requests(asked, visits, pc),
                                        f"{out}/{REPORT_FOLDERS[kind]}", "request_id",
                                        [F.col("cuisines"), F.col("totalSales").desc_nulls_last(), F.col("placeId")])
    if "averageUserVisit" in kinds:
        tables.write_partitioned_sorted(requests.avg_hours_for_requests(reqs, visits),
                                        f"{out}/{REPORT_FOLDERS['averageUserVisit']}", "request_id",
                                        [F.col("userId")])
    if "placeRecommended" in kinds:
        tables.write_partitioned_sorted(requests.recommend_for_requests(reqs, visits, latest, pc),
                                        f"{out}/{REPORT_FOLDERS['placeRecommended']}", "request_id", _rec_order())
    if "placeNotVisited" in kinds:
        tables.write_partitioned_sorted(requests.recommend_for_requests(reqs, visits, latest, pc, unvisited=True),
                                        f"{out}/{REPORT_FOLDERS['placeNotVisited']}", "request_id", _rec_order())
    return checked


# --- the day's whole work ---------------------------------------------------------

def daily_report_run_job(spark: SparkSession, diner_path: str, place_path: str, out_path: str, day=None,
                         n: int | None = 10, fmt: str = "parquet") -> DataFrame:
    """Check and ingest all documents, write the five reports of `day`, and return the counts of what was written.

    All outputs go to a new version folder that becomes the current one only after the last of them
    is complete.  If anything fails, readers of `VersionedTable(spark, out_path).current_path()` keep
    the whole earlier run.
    """
    _require(day=day, n=n)
    day = _date_param("day", day)
    runs = VersionedTable(spark, out_path)
    run = runs.next_path()
    users, visits, places = (f"{run}/{name}" for name in ("users", "visits", "places"))
    report = {kind: f"{run}/reports/{folder}" for kind, folder in REPORT_FOLDERS.items()}
    ingest_place_documents_job(spark, place_path, places, fmt)
    ingest_user_documents_job(spark, diner_path, visits, users, fmt)
    top_places_job(spark, visits, places, report["top3PlaceByCuisine"], day, day, 3)
    top_places_job(spark, visits, places, report["topNPlaceByCuisine"], day, day, n)
    avg_hours_job(spark, visits, report["averageUserVisit"], day)
    recommend_all_users_job(spark, visits, users, places, report["placeRecommended"])
    recommend_all_users_job(spark, visits, users, places, report["placeNotVisited"], unvisited=True)
    runs.finish(run)
    return count_daily_outputs(spark, run)


def count_daily_outputs(spark: SparkSession, run_path: str) -> DataFrame:
    """Rows, distinct diners and distinct restaurants of each output of one daily run, read back from its files."""
    top = "placeId string, cuisines string, totalSales double"
    stored = {
        "users": tables.read_users(spark, f"{run_path}/users"),
        "visits": tables.read_visits(spark, f"{run_path}/visits"),
        "places": tables.read_places(spark, f"{run_path}/places"),
    }
    for kind, folder in REPORT_FOLDERS.items():
        schema = {"averageUserVisit": "userId string, avgTimeBtwnVisitsInHours double",
                  "placeRecommended": tables.RECOMMENDATIONS_SCHEMA,
                  "placeNotVisited": tables.RECOMMENDATIONS_SCHEMA}.get(kind, top)
        stored[kind] = tables.read_files(spark, f"{run_path}/reports/{folder}", schema, "json")
    counted = None
    for name, rows in stored.items():
        ids = [(F.count_distinct(key) if key in rows.columns else F.lit(None).cast("long")).alias(alias)
               for key, alias in (("userId", "diners"), ("placeId", "places"))]
        part = rows.agg(F.count(F.lit(1)).alias("rowCount"), *ids).select(
            F.lit(name).alias("output"), "rowCount", "diners", "places")
        counted = part if counted is None else counted.unionByName(part)
    return counted


# --- removal of personal data --------------------------------------------------------

def forget_inactive_diners_job(spark: SparkSession, in_root: str, out_root: str, day=None) -> DataFrame:
    """Write copies of the four tables that name diners, without those inactive since `day`, and return who they were.

    The copies lie under `out_root` with the names they have under `in_root`, which stays as it is.
    """
    _require(day=day)
    day = _date_param("day", day)
    land = {name: documents.read_table(spark, in_root, name) for name in forget.ID_COLUMNS}
    found = stage(forget.inactive_diners(land, day), "inactive-diners")
    for name, rows in land.items():
        tables.write_table(forget.without_diners(rows, name, found), documents.table_path(out_root, name))
    return found


# --- receipt-keyed feed table -------------------------------------------------------

class VersionedTable:
    """A table replaced by writing whole new versions side by side.

    Each write goes to `path/version=<n>`; readers take the highest version that
    finished (it has Spark's `_SUCCESS` marker), so a stopped write is never
    read and a rerun simply writes the next version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[tuple[int, bool]]:
        if not tables.path_exists(self.spark, self.path):
            return []
        p, fs = tables.hadoop_fs(self.spark, self.path)
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("version="):
                done = bool(fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")))
                found.append((int(name.split("=", 1)[1]), done))
        return sorted(found)

    def current_path(self) -> str | None:
        done = [v for v, ok in self._versions() if ok]
        return f"{self.path}/version={done[-1]:010d}" if done else None

    def read(self, schema) -> DataFrame | None:
        current = self.current_path()
        return None if current is None else tables.read_parquet(self.spark, current, schema)

    def next_path(self) -> str:
        versions = self._versions()
        return f"{self.path}/version={(versions[-1][0] + 1 if versions else 1):010d}"

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        target = self.next_path()
        tables.write_table(df, target, partition_by=partition_by)
        return target

    def finish(self, target: str) -> None:
        """Make a version that holds several outputs in folders of their own the current one."""
        marker, fs = tables.hadoop_fs(self.spark, f"{target}/_SUCCESS")
        fs.create(marker).close()


def merge_visit_feed_job(spark: SparkSession, feed_path: str, table_path: str) -> DataFrame:
    """Upsert feed messages into the receipt-keyed visits table (Parquet by visitedDate).

    The merge keeps, per receipt, the row with the greatest event_id across the
    current table and the new messages, so replaying a batch changes nothing.
    """
    table = VersionedTable(spark, table_path)
    batch = feed.merge_visit_feed(tables.read_parquet(spark, feed_path, documents.VISIT_FEED_SCHEMA))
    existing = table.read(tables.FEED_VISITS_SCHEMA)
    merged = batch if existing is None else feed.merge_into(existing, batch)
    table.write(merged, partition_by=("visitedDate",))
    return table.read(tables.FEED_VISITS_SCHEMA)


def merge_latest_profiles_job(spark: SparkSession, diner_batch: DataFrame, users_table_path: str) -> DataFrame:
    """Merge a batch of diner documents into the current users table: newer landed_at wins."""
    table = VersionedTable(spark, users_table_path)
    existing = table.read(tables.USERS_SCHEMA)
    incoming = ingest.users(diner_batch)
    both = incoming if existing is None else existing.unionByName(incoming)
    table.write(profiles.latest_user_profiles(both))
    return table.read(tables.USERS_SCHEMA)


def merge_latest_places_job(spark: SparkSession, place_batch: DataFrame, places_table_path: str) -> DataFrame:
    """Merge a batch of restaurant documents into the current places table: newer landed_at wins."""
    table = VersionedTable(spark, places_table_path)
    existing = table.read(tables.PLACES_SCHEMA)
    incoming = ingest.places(place_batch)
    both = incoming if existing is None else existing.unionByName(incoming)
    table.write(profiles.latest_place_profiles(both))
    return table.read(tables.PLACES_SCHEMA)


def _history_input(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    if existing is None:
        return incoming
    return existing.drop("valid_from", "valid_to", "is_current").unionByName(incoming, allowMissingColumns=True)


def merge_user_history_job(spark: SparkSession, diner_batch: DataFrame, history_path: str) -> DataFrame:
    """Append a landing batch to the diner profile history and close superseded versions.

    Versions are keyed by (userId, landed_at); recomputing validity over the
    stored versions plus the batch makes a replayed batch a no-op.
    """
    from pyspark.sql import types as T
    schema = T.StructType(tables.USERS_SCHEMA.fields + [
        T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType())])
    table = VersionedTable(spark, history_path)
    both = _history_input(table.read(schema), ingest.users(diner_batch))
    table.write(profiles.user_profile_history(both))
    return table.read(schema)


def merge_place_history_job(spark: SparkSession, place_batch: DataFrame, history_path: str) -> DataFrame:
    """Append a landing batch to the restaurant document history and close superseded versions."""
    from pyspark.sql import types as T
    stored_schema = T.StructType(tables.PLACES_SCHEMA.fields + [
        T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())])
    table = VersionedTable(spark, history_path)
    existing = table.read(stored_schema)
    both = _history_input(existing, ingest.places(place_batch))
    versions = profiles.place_versions(both)
    table.write(versions)
    return profiles.place_document_history(table.read(stored_schema).select(*ingest.PLACE_COLUMNS))
