"""Session settings the library relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# All inputs are UTC instants; calendar functions (hour, weekday, date_format)
# must therefore be evaluated in UTC whatever the caller's default zone is.
UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every job in the library assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor sees, and
    it must be set: a machine-local folder would lose checkpoints with the
    executor. Only in local mode, when the setting is absent, is a fresh folder
    under the system temporary directory taken and recorded in the session.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for checkpoints and stream state")
        import tempfile

        root = tempfile.mkdtemp(prefix="trafficlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(path: str, spark: SparkSession | None = None):
    """The Hadoop file system serving ``path`` (local, HDFS or an object store), and the path."""
    spark = spark or SparkSession.active()
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(path: str, spark: SparkSession | None = None) -> bool:
    """Whether ``path`` exists, asked of the file system its scheme names."""
    fs, jpath = _file_system(path, spark)
    return bool(fs.exists(jpath))


def delete_folder(path: str, spark: SparkSession) -> None:
    """Delete a folder that the caller made itself, with all it holds."""
    fs, jpath = _file_system(path, spark)
    fs.delete(jpath, True)


def child_folders(path: str, spark: SparkSession | None = None) -> list[str]:
    """Names of the folders directly under ``path``; empty when ``path`` does not exist."""
    fs, jpath = _file_system(path, spark)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def complete(path: str, spark: SparkSession | None = None) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(f"{path.rstrip('/')}/_SUCCESS", spark)


def relative_key(path: str, spark: SparkSession) -> Column:
    """The path of a file being read, relative to the folder ``path`` it was found under."""
    fs, jpath = _file_system(path, spark)
    root = fs.makeQualified(jpath).toUri().getPath().rstrip("/") + "/"
    file = F.col("_metadata.file_path")
    return F.substring(file, F.instr(file, root) + len(root), F.length(file))
