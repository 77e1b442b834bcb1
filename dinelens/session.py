"""Session-level helpers: where jobs may write intermediate state.

Jobs that cut lineage, keep streaming checkpoints or stage tables write under
the cluster's shared checkpoint folder (`spark.checkpoint.dir`).  Only a local
session without that setting (tests, a laptop) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables of this session.

    Uses `spark.checkpoint.dir` (or the context's checkpoint folder) when set.
    A local-mode session without one gets a new private folder, which is then
    registered as the context's checkpoint folder so later calls agree.  A cluster session without one is an error:
    a machine-local folder would be lost with its executor.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if conf and not context_dir:
        # Reliable RDD checkpoints go to the context's folder; point it at the shared one.
        spark.sparkContext.setCheckpointDir(conf)
    if not conf:
        conf = context_dir
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="dinelens-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet under the shared folder and read back.

    Cuts the lineage: later steps read the files, whichever executors are lost.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
