"""Where jobs keep their tables, quarantines and streaming checkpoints.

Jobs write under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting of the session, so that every executor and
a restarted driver see the same files. Only a local session without that
setting gets a fresh private folder, which is then recorded as the
session's checkpoint folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_TASKS_KEY = "earshot.decode.tasks"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also registered for ``DataFrame.checkpoint``.

    A local session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if sc.getCheckpointDir() is None:
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
        else:
            raise RuntimeError(
                f"Set {_CHECKPOINT_KEY} to a folder shared by all executors before running jobs."
            )
    return (configured or sc.getCheckpointDir()).rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to as many tasks as the session setting ``earshot.decode.tasks`` names.

    A table of few files is scanned by few tasks. Where its rows take long to
    parse, the setting spreads them over the cluster, at the cost of a shuffle.
    Unset, tables are read as they are.
    """
    tasks = df.sparkSession.conf.get(_TASKS_KEY, None)
    return df.repartition(int(tasks)) if tasks else df


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start streaming queries with ``partitions`` state partitions (default: the cluster's cores).

    A streaming query fixes its number of shuffle and state partitions in its
    checkpoint when it first starts, from the session setting at that moment;
    restarts keep the recorded number. The setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
