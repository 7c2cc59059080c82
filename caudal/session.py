"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution (runtime re-planning, skew splitting,
# partition coalescing) and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "caudal", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _base_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    When that is unset and Spark runs in local mode (tests, a laptop), a new local folder is made and
    registered as the checkpoint folder. On a cluster an unset setting is an error: a machine-local
    folder would not survive the loss of an executor."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="caudal-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for this run's tables."""
    return f"{_base_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table. Later steps read the files, so a
    lost executor costs no recomputation of what came before."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def results_dir(spark: SparkSession, root: str) -> str:
    """The folder that keeps models, metrics, scores, insights and triage results from run to run.

    It is what ``spark.caudal.results.dir`` says, else a folder for the tables in ``root`` within the
    shared folder, so later sessions on the same tables find it again."""
    own = spark.conf.get("spark.caudal.results.dir", None)
    return own.rstrip("/") if own else f"{_base_dir(spark)}/results-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder with the context if needed."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        spark.sparkContext.setCheckpointDir(base)
    else:
        shared_dir(spark, "checkpoint")
