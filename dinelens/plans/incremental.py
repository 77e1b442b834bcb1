"""Incremental ingest of diner documents, batch by batch as they land.

Each run takes the documents that landed after the last committed bound,
appends their visits to the visits table and merges their profiles into the
users table.  Progress is a commit record written last:

* visits and users are written under `batch=<n>`, and a rerun of an uncommitted
  batch replaces that whole folder, so nothing of a stopped run is left behind;
* the users of a batch are those of the last committed batch merged with the new
  documents, the latest landed version per id winning;
* readers only see batches with a commit record, so a stopped run is invisible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.operators import ingest
from dinelens.operators.ingest import VISIT_COLUMNS
from dinelens.operators.profiles import latest_user_profiles
from dinelens.sources import tables

PROGRESS_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("upto_micros", T.LongType())])


class IncrementalDocumentIngest:
    def __init__(self, spark: SparkSession, state_path: str):
        self.spark = spark
        root = state_path.rstrip("/")
        self.visits_path = f"{root}/visits"
        self.users_path = f"{root}/users"
        self.progress_path = f"{root}/progress"

    def last_committed(self) -> tuple[int, int | None]:
        """(last batch number, landed_at bound in epoch microseconds) of committed batches."""
        if not tables.path_exists(self.spark, self.progress_path):
            return 0, None
        row = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).agg(
            F.max("batch"), F.max("upto_micros")).first()
        return (int(row[0]), int(row[1])) if row[0] is not None else (0, None)

    def pending(self, diner_documents: DataFrame, upto_micros: int | None = None) -> DataFrame:
        """Documents landed after the committed bound (and at or before `upto_micros`)."""
        _, last = self.last_committed()
        landed = F.unix_micros("landed_at")
        new = diner_documents if last is None else diner_documents.where(landed > F.lit(last))
        return new if upto_micros is None else new.where(landed <= F.lit(int(upto_micros)))

    def write_batch(self, batch: int, docs: DataFrame) -> None:
        """Stage one batch: its visits and the merged users (not yet visible to readers)."""
        tables.write_table(ingest.visits(docs), f"{self.visits_path}/batch={batch}", partition_by=("visitedDate",))
        known, incoming = self.users(), ingest.users(docs)
        merged = incoming if known is None else known.unionByName(incoming)
        tables.write_table(latest_user_profiles(merged), f"{self.users_path}/batch={batch}")

    def commit(self, batch: int, upto_micros: int) -> None:
        record = self.spark.createDataFrame([(batch, upto_micros)], PROGRESS_SCHEMA)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.progress_path}/batch={batch:010d}")

    def run(self, diner_documents: DataFrame, upto_micros: int | None = None) -> bool:
        """Process one batch of newly landed documents; False when nothing new has landed."""
        last_batch, _ = self.last_committed()
        docs = self.pending(diner_documents, upto_micros)
        bound = docs.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        if bound is None:
            return False
        batch = last_batch + 1
        docs = docs.where(F.unix_micros("landed_at") <= F.lit(int(bound)))
        self.write_batch(batch, docs)
        self.commit(batch, int(bound))
        return True

    def visits(self) -> DataFrame:
        """The visits of all committed batches."""
        last_batch, _ = self.last_committed()
        if last_batch == 0:
            return self.spark.createDataFrame([], tables.VISITS_SCHEMA)
        schema = T.StructType(tables.VISITS_SCHEMA.fields + [T.StructField("batch", T.LongType())])
        stored = self.spark.read.schema(schema).parquet(self.visits_path)
        return stored.where(F.col("batch") <= F.lit(last_batch)).select(*VISIT_COLUMNS)

    def users(self) -> DataFrame | None:
        """The latest profiles as of the last committed batch; None before the first."""
        last_batch, _ = self.last_committed()
        return None if last_batch == 0 else tables.read_parquet(
            self.spark, f"{self.users_path}/batch={last_batch}", tables.USERS_SCHEMA)


def landing_bounds(diner_documents: DataFrame, batches: int) -> list[int]:
    """Landed_at bounds (epoch microseconds) that split documents into about `batches` runs.

    Uses approximate quantiles, so only `batches` numbers reach the driver.
    """
    probs = [i / batches for i in range(1, batches)]
    micros = diner_documents.select(F.unix_micros("landed_at").cast("double").alias("m"))
    return sorted({int(q) for q in micros.approxQuantile("m", probs, 0.001)})
