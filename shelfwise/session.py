"""Spark session helpers and the shared work folder.

Jobs that cut lineage or commit tables between runs write under the folder the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session; a private folder is only created when it is unset (local tests).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Optional subfolder of the checkpoint folder that this session's jobs commit work to.
WORK_KEY = "spark.shelfwise.workDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfwise",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is pinned to UTC because crawl times are UTC and the
    run identifiers are derived from them.  The web UI is switched off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        # The place of each column call in Python is not looked up; it costs seconds for the title rules.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only when none is named (local runs)."""
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def use_work_subfolder(spark: SparkSession, name: str) -> str:
    """Keep this session's committed work in ``name`` under the checkpoint folder (a clean slate)."""
    folder = f"{ensure_checkpoint_dir(spark)}/{name.strip('/')}"
    spark.conf.set(WORK_KEY, folder)
    return folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for committed intermediate tables."""
    root = spark.conf.get(WORK_KEY, None) or ensure_checkpoint_dir(spark)
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table of its own in the shared work folder and read it back.

    Cuts lineage for work that several later steps read, and survives lost executors.
    """
    path = work_dir(df.sparkSession, "stored", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint(*values: object) -> str:
    """Short stable tag naming a work folder after the inputs that produced it."""
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in ``folder`` that were written to their end, in order of name."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def written_once(spark: SparkSession, folder: str, name: str, make: Callable[[], DataFrame],
                 partition_by: Sequence[str] = ()) -> str:
    """Path of the table ``name`` in ``folder``, which is made and written only if no earlier job did so to its end."""
    made = [n for n in finished_tables(spark, folder) if n.rpartition(".")[0] == name]
    if made:
        return f"{folder}/{made[0]}"
    path = f"{folder}/{name}.{uuid.uuid4().hex[:12]}"
    make().write.partitionBy(*partition_by).parquet(path)
    return path


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Data files below ``path`` with a text that changes when a file does: its size and time."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(jpath, True)
    files = {}
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return files


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts for ``path``.

    A directory is streamed file by file as it grows.  A single file is turned
    into a glob matching just that file (its last character as a one-letter
    class), since the file source requires a directory or a glob.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(conf)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
