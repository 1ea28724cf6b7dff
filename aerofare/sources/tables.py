"""Reading named tables and checking folders through the Hadoop file system.

Paths are plain Hadoop URIs (local, HDFS or object stores), so file checks go
through the cluster's configured file system rather than the local disk.
"""

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's output committer writes this empty file when a write job succeeds.
SUCCESS_MARKER = "_SUCCESS"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of a Hadoop URI, for existence checks and renames."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists at ``path``."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a finished write, marked by ``_SUCCESS``."""
    return path_exists(spark, f"{str(path).rstrip('/')}/{SUCCESS_MARKER}")


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run, under the session's checkpoint folder.

    ``spark.checkpoint.dir`` names shared storage on a cluster; jobs that must
    materialize tables write below it. When the setting is absent (a local
    session), a temporary folder on this machine is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        root = tempfile.mkdtemp(prefix="aerofare-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{str(root).rstrip('/')}/aerofare/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the configured folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
    else:
        work_folder(spark, "checkpoint")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply settings of the session for a while, then restore what was there."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
