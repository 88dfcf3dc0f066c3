"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, the session clock is UTC and the web UI stays off.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("starloom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job state: ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is required.  A
    local-mode session without one gets a fresh temporary folder, which is
    fine there because driver and executors share one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="starloom-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir() or path
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder, unique to this run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file calls can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where a report reads the same gold input several times (a scalar
    subquery and the main query), so the chain from bronze runs once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then depend on files that outlive any executor, not on a long chain of
    shuffles, and a table that is read several times is computed once.
    """
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
