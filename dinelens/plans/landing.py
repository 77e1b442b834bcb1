"""The curated model derived from a landing folder of raw tables.

`Landing(spark, root)` reads the raw tables under `root` with their declared
schemas and exposes the curated relations the reports use (visits, users,
places, place cuisines, feed visits).  Every relation is a lazy DataFrame, so a
report compiles to one Catalyst plan from the raw scans to its result and reads
only the columns it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators import feed, ingest, profiles
from dinelens.sources import documents


@dataclass
class Landing:
    spark: SparkSession
    root: str

    def raw(self, name: str) -> DataFrame:
        return documents.read_table(self.spark, self.root, name)

    @property
    def diner_documents(self) -> DataFrame:
        return self.raw("diner_documents")

    @property
    def place_documents(self) -> DataFrame:
        return self.raw("place_documents")

    @property
    def visit_feed(self) -> DataFrame:
        return self.raw("visit_feed")

    @property
    def report_requests(self) -> DataFrame:
        return self.raw("report_requests")

    @property
    def saved_recommendations(self) -> DataFrame:
        return self.raw("saved_recommendations")

    def visits(self) -> DataFrame:
        return ingest.visits(self.diner_documents)

    def users(self) -> DataFrame:
        return ingest.users(self.diner_documents)

    def places(self) -> DataFrame:
        return ingest.places(self.place_documents)

    def place_cuisines(self) -> DataFrame:
        return ingest.place_cuisines(self.places())

    def latest_users(self) -> DataFrame:
        return profiles.latest_user_profiles(self.users())

    def latest_places(self) -> DataFrame:
        return profiles.latest_place_profiles(self.places())

    def feed_visits(self) -> DataFrame:
        return feed.merge_visit_feed(self.visit_feed)
