"""Session helpers: shared scratch folders and output-location checks."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job scratch output.

    Taken from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  On a cluster a job never invents a
    machine-local folder, since executors on other hosts could not read
    it; only a local-mode session, whose executors share one machine, gets
    a fresh temporary folder when none is set.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if base:
            sc.setCheckpointDir(base)
    if not base and sc.master.startswith("local"):
        # One machine runs every executor, so a local folder is shared by all.
        import tempfile

        base = tempfile.mkdtemp(prefix="lexitally-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through the Hadoop file system Spark uses."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists; reports never overwrite earlier output."""
    if path_exists(spark, path):
        raise FileExistsError(f"output location already exists: {path}")
