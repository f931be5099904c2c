"""Session settings the library relies on, and where stateful jobs keep files."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every query needs for correct results:
# * calendar labels and timestamp arithmetic assume UTC wall-clock time;
# * in JSON properties a later duplicate key wins.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to ``spark``."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "starmart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and the required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Streams keep the state of every session: on disk, not in executor memory.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session (one machine) may leave it unset: it then gets a fresh
    folder once.  On a cluster files in a machine's own folder would be missing
    on every other machine, so an unset folder is an error there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/starmart/{purpose}-{uuid.uuid4().hex}"


#: Folders that ``materialize`` made inside the innermost ``temporary_tables``.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job itself made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """What ``materialize`` writes inside is removed at the end.  For jobs that
    store their results themselves, and so leave no second copy of the data."""
    made: list[str] = []
    token = _TEMPORARY.set(made)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for path in made:
            remove_own_dir(spark, path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back: later steps start
    from shared files, so a lost executor costs no recomputation of ``df``."""
    path = new_work_dir(df.sparkSession, purpose)
    if (made := _TEMPORARY.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
