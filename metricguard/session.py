"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Strict decoding relies on "last occurrence wins" for repeated JSON fields,
# which Spark's JSON-to-VARIANT parser only does with this flag on.  The flag
# is read when an expression is built, so it only has to be on while a plan
# is being declared.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    DUPLICATE_KEYS_CONF: "true",
    # Remove checkpointed intermediate data once no plan refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Files of topic records take a twentieth of the memory their rows need, and Spark sizes
# tasks by bytes of files and shuffles.  These sizes keep a task's rows within a few
# hundred MB, however large the topic is.
RECORD_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(master: str | None = None, app_name: str = "metricguard",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect.

    ``checkpoint_dir`` should name a folder every executor can reach; it is
    only applied when the cluster has not set ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str | None:
    """Return the shared checkpoint folder, setting ``default`` only when unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current and default:
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)
        current = default
    elif current and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on to any session.

    A local session without ``spark.checkpoint.dir`` gets a new temporary
    folder; on a cluster the setting must name a shared one."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    if not ensure_checkpoint_dir(spark) and spark.sparkContext.master.startswith("local"):
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-"))
    return spark


def prepare_for_records(spark: SparkSession) -> SparkSession:
    """``prepare``, and size tasks for topic records unless the session sets its own sizes."""
    for key, value in RECORD_TASK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return prepare(spark)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(prepare(spark))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return f"{root.rstrip('/')}/metricguard/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def last_duplicate_key_wins(spark: SparkSession):
    """Declare plans whose JSON parsing keeps the last of repeated fields."""
    previous = spark.conf.get(DUPLICATE_KEYS_CONF, None)
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(DUPLICATE_KEYS_CONF)
        else:
            spark.conf.set(DUPLICATE_KEYS_CONF, previous)
