"""Spark session defaults, and shared scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

# These settings tune Spark for the workload and do not affect results.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses so well that even a few megabytes on disk are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# The folder of the current thread's innermost ``scratch`` block.
_SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` and ``spark-submit`` options override :data:`SQL_DEFAULTS`."""
    conf = SparkConf().setAppName("galeworks")
    conf.set("spark.ui.enabled", "false")
    conf.set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    conf.setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not context_conf.contains(key) and not conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="galeworks-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch folder, or else in the shared folder."""
    return f"{_SCRATCH.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Create a folder for the block's :func:`new_scratch_path` calls, and delete it on exit.

    Data used after the block must be checkpointed, or written to a path allocated before it.
    """
    sc = spark.sparkContext
    path = new_scratch_path(spark, "scratch")
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make {path}")
    token = _SCRATCH.set(path)
    try:
        yield
    finally:
        _SCRATCH.reset(token)
        fs.delete(hadoop_path, True)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse in the block, giving the planner accurate size statistics."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
