"""Session helpers: a local session for development and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def local_session(
    app: str = "reviewlens",
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off).

    On a cluster, build the session with the cluster's own settings instead; the jobs
    only rely on ``spark.checkpoint.dir`` naming a folder every executor can reach.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Model tables, stream checkpoints and merged tables live below it, so they survive the
    loss of any executor. When the setting is missing in a local session a fresh temporary
    folder is taken; on a cluster a missing setting is an error, because a machine-local
    folder would not be visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="reviewlens-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: the jobs need a folder shared by all executors"
    )


# Version of the layout of job folders and stream state. Streams resume from the checkpoint
# in their job folder; a change to a stream's state or output layout bumps this version so a
# new run starts from a fresh checkpoint instead of an incompatible one.
LAYOUT_VERSION = 4


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` (local, HDFS or an object store) and its path object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def input_stamp(spark: SparkSession, data_dir: str) -> str:
    """Names, sizes and modification times of the tables in ``data_dir``: it changes when a
    table is replaced."""
    fs, folder = file_system(spark, data_dir)
    tables = []
    for table in fs.listStatus(folder):
        size = fs.getContentSummary(table.getPath()).getLength() if table.isDirectory() else table.getLen()
        tables.append((table.getPath().getName(), size, table.getModificationTime()))
    return repr(sorted(tables))


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A stable folder for one job's tables over one input folder.

    Reruns over the same input reuse (and overwrite) the same folder, and streams resume
    from the checkpoint kept there. Different inputs never share one, so jobs over two data
    sets cannot clobber each other's tables, and a job whose input was replaced starts anew.
    """
    tag = hashlib.sha1((os.path.abspath(data_dir) + input_stamp(spark, data_dir)).encode()).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{shared_dir(spark)}/reviewlens/layout-{LAYOUT_VERSION}/{base}-{tag}/{job}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and return it read back.

    This cuts the lineage like a reliable checkpoint, but computes the input only once (an
    eager checkpoint runs it twice: once to count, once to write), and the planner sees the
    table's real size, so later joins can be broadcast when, and only when, it is small.
    Each call writes a new folder, so concurrent jobs never share one. The folder goes when the
    application ends, or before that with :func:`release`.
    """
    path = f"{shared_dir(df.sparkSession)}/reviewlens/materialized/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    fs, folder = file_system(df.sparkSession, path)
    fs.deleteOnExit(folder)
    read = df.sparkSession.read.parquet(path)
    _written[id(read)] = (weakref.ref(read), path)
    return read


# The folders that :func:`materialize` has written in this run, by the frame that reads them.
_written: dict[int, tuple[weakref.ref, str]] = {}


def release(df: DataFrame | None) -> None:
    """Delete the folder that :func:`materialize` wrote for exactly this frame, once nothing reads
    it any more. Any other frame is left alone."""
    frame, path = _written.pop(id(df), (lambda: None, ""))
    if df is not None and frame() is df:
        fs, folder = file_system(df.sparkSession, path)
        fs.delete(folder, True)
