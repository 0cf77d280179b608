"""Session settings and the shared working folder.

Jobs that must persist intermediate tables (lineage cuts, published reports,
quarantine tables) write under the folder named by ``spark.checkpoint.dir``.
On a cluster this is the shared location the operators configured; only when
it is unset (local runs, tests) a private folder is created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Folders that this run named for its own tables; nothing outside them is ever deleted.
_own_folders: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerline") -> SparkSession:
    """A session with the settings the jobs are written for.

    ANSI mode stays on so that casts and arithmetic fail instead of silently
    producing NULL; adaptive execution coalesces small shuffles and splits
    skewed join partitions at runtime.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def workspace(spark: SparkSession) -> str:
    """The shared folder for tables a job writes.

    Uses ``spark.checkpoint.dir``. Where it is unset, a local session gets a
    private folder; on a cluster that is an error, as other machines could not
    read it.
    """
    configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the workspace for one table written by this run."""
    path = f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(path)
    return path


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder below a :func:`scratch_path` of this run; any other path is refused."""
    if ".." in path.split("/") or not any(path == own or path.startswith(own + "/") for own in _own_folders):
        raise PermissionError(f"{path} was not made by this run, so it is not deleted")
    fs, found = hadoop_path(spark, path)
    fs.delete(found, True)
