"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor. A table that a lazy result may still read is never
deleted here: that is left to the retention rule of the folder.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dayshare.sources import files


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dayshare-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is cheap to rescan and has a known size."""
    return _write_and_reload(frame, new_folder(frame.sparkSession, prefix))


@contextmanager
def scratch_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a variant of :func:`materialize` that writes to a scratch directory, which is deleted on exit."""
    scratch_dir = new_folder(spark, "scratch")
    try:
        yield lambda frame, prefix: _write_and_reload(
            frame, f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"
        )
    finally:
        file_system, path = files.resolve(spark, scratch_dir)
        file_system.delete(path, True)


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(files.literal(path))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
