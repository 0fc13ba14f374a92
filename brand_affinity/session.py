"""Shared storage for intermediate results.

Iterative stages (pruning rounds, model epochs) cut their lineage by
checkpointing into the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage that survives the loss of executors.
Each run takes a fresh sub-folder, so a restarted run never reads what a
stopped one left behind.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    (a single machine, as in tests) that names none gets a fresh temporary
    folder; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="brand-affinity-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "so iterative stages can cut their lineage"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created itself (never a caller's path)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def path_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Modification time, bytes and number of files of a file or folder; it changes when the data there do."""
    fs, hpath = _fs_path(spark, path)
    summary = fs.getContentSummary(hpath)
    return fs.getFileStatus(hpath).getModificationTime(), summary.getLength(), summary.getFileCount()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    fs, hpath = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def checkpoint(df, look=None):
    """Materialize `df` into the shared checkpoint folder and cut its lineage.

    The result keeps the hash partitioning of a statically planned `df`. With `look`,
    returns it and what `look` finds in the rows, which it reads while they are cached.
    """
    checkpoint_root(df.sparkSession)
    # Cached first, so writing the checkpoint reads the rows just computed
    # instead of running the plan a second time.
    df = df.persist()
    try:
        kept = df.checkpoint(eager=True)
        return kept if look is None else (kept, look(df))
    finally:
        df.unpersist()


class RunTables:
    """Parquet tables one run writes to shared storage and removes again.

    Reading a table back from its files gives Catalyst fresh size estimates
    (a checkpoint keeps the estimate of the plan that produced it). `plain`
    returns the table and a handle for `drop`, which removes only what this
    run wrote.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = run_folder(spark, label)
        self._tag = uuid.uuid4().hex[:12]
        self._count = 0

    def _next(self, name: str) -> tuple[str, str]:
        self._count += 1
        return f"brand_affinity_{name}_{self._tag}_{self._count}", f"{self.folder}/{name}-{self._count}"

    def plain(self, df):
        _, path = self._next("plain")
        df.write.parquet(path)
        return self.spark.read.parquet(path), (None, path)

    def drop(self, handle) -> None:
        _, path = handle
        remove_own_folder(self.spark, path)


#: Rows of reduced events or ratings that make a task worth starting.
TASK_ROWS = 50_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for `rows` rows: the session's shuffle partitions, or fewer where those would be nearly empty."""
    return max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS)))


@contextmanager
def static_partitioning(spark, partitions: int | None = None):
    """Plan without adaptive execution inside an iterative loop.

    A checkpoint keeps the hash partitioning of the plan it materializes only
    when that plan is static; with adaptive execution the partitioning is
    decided at run time and the checkpoint reports it as unknown. Inside the
    loops the partition counts are fixed explicitly, so adaptive planning has
    nothing to add there, and switching it off lets every iteration reuse the
    device partitioning of its input instead of shuffling it again.
    `partitions` also sets how many partitions a shuffle makes.
    The previous settings are restored on exit.
    """
    settings = {"spark.sql.adaptive.enabled": "false"}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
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
