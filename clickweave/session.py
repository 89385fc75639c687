"""Session helpers: building a session and locating shared scratch space.

Jobs that cut lineage or keep state write under the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that setting must point
at shared storage; only a local session without it gets a private
temporary folder (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Folders written by :func:`materialize` in each open :func:`temporary_tables` block.
_open_blocks: list[list[str]] = []


def build_session(app_name: str = "clickweave", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return (sc.getCheckpointDir() or conf).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "(HDFS, S3, ...) before running stateful or iterative jobs")
    path = tempfile.mkdtemp(prefix="clickweave-ckpt-")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written, wherever Spark stores it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end of the block what :func:`materialize` wrote inside it.

    Results that read those tables must be written before the block ends.
    """
    _open_blocks.append([])
    try:
        yield
    finally:
        for path in _open_blocks.pop():
            delete_folder(spark, path)


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once under the shared checkpoint folder and read it back.

    Cuts lineage for frames that several jobs or iterations reuse.  The
    files are on shared storage, so they outlive any executor.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    if _open_blocks:
        _open_blocks[-1].append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
