"""Incremental document ingest: any batch split, and a stopped run, give the one-shot result."""

from pyspark.sql import functions as F

from dinelens.operators import ingest
from dinelens.operators.profiles import latest_user_profiles
from dinelens.plans.incremental import IncrementalDocumentIngest, landing_bounds
from dinelens.plans.landing import Landing


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_batches_and_a_stopped_run(spark, small, scratch):
    land = Landing(spark, small)
    docs = land.diner_documents
    job = IncrementalDocumentIngest(spark, f"{scratch}/ingest")
    bounds = landing_bounds(docs, 3)
    assert job.run(docs, upto_micros=bounds[0])
    # A run that stops after writing its batch but before committing it.
    last_batch, _ = job.last_committed()
    staged = job.pending(docs, bounds[1])
    job.write_batch(last_batch + 1, staged)
    assert job.last_committed()[0] == last_batch
    # Readers see only the committed first batch.
    first = ingest.visits(docs.where(F.unix_micros("landed_at") <= F.lit(bounds[0])))
    assert _rows(job.visits()) == _rows(first)
    assert _rows(job.users()) == _rows(latest_user_profiles(ingest.users(
        docs.where(F.unix_micros("landed_at") <= F.lit(bounds[0])))))
    # A restart with a smaller batch leaves nothing of the stopped one.
    middle = (bounds[0] + bounds[1]) // 2
    assert job.run(docs, upto_micros=middle)
    part = docs.where(F.unix_micros("landed_at") <= F.lit(middle))
    assert _rows(job.visits()) == _rows(ingest.visits(part))
    assert _rows(job.users()) == _rows(latest_user_profiles(ingest.users(part)))
    # Later runs take everything that is pending, then nothing.
    while job.run(docs):
        pass
    assert not job.run(docs)
    assert _rows(job.visits()) == _rows(land.visits())
    users = job.users()
    assert _rows(users) == _rows(land.latest_users())
