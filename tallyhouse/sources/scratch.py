"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _StagingDir(Folder):
    """A staging directory with a generated unique name. This is the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_scratch_path(spark, label))

    def remove(self) -> None:
        self._storage.delete(self._locate(), True)


_active_staging_dirs: ContextVar[list[_StagingDir]] = ContextVar("stages_in_scope")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder until Python exits. On a
    cluster such a folder would be a different one on every machine, so there the setting is required.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
        spark.conf.set(CHECKPOINT_SETTING, root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    Besides truncating lineage, this gives the optimizer accurate size statistics and enables column
    pruning in downstream steps.
    """
    staging_dir = _StagingDir(df.sparkSession, label)
    df.write.parquet(staging_dir.path)
    _active_staging_dirs.get([]).append(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the staging directories that :func:`materialize` created within the block or decorated job.

    Use this for jobs that write their results to tables. A lazily evaluated DataFrame still needs its intermediate
    results, so jobs that return one leave cleanup to the checkpoint directory's retention policy.
    """
    staging_dirs: list[_StagingDir] = []
    token = _active_staging_dirs.set(staging_dirs)
    try:
        yield
    finally:
        _active_staging_dirs.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], label: str = "stage"
) -> DataFrame:
    """Call ``build_df``, :func:`materialize` its result, and delete any intermediate results it materialized."""
    outer_staging_dirs = _active_staging_dirs.get([])
    with scratch_scope():
        result_df = materialize(build_df(), label)
        outer_staging_dirs.append(_active_staging_dirs.get().pop())
    return result_df


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of a DataFrame, preserving its partitions and the row order within them."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
