"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage, outlives the loss of any executor and gives the optimizer its real
size. Results may be read lazily long after a function has returned, so the last version of each
table stays; the shared folder is expected to have a retention policy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtally.session import is_local
from airtally.sources.filesystem import OwnedParquetFolder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/airtally/{label}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airtally-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once."""
    return OwnedParquetFolder(df, new_scratch_path(df.sparkSession, label)).read()


@contextmanager
def stored_briefly(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits."""
    folder = OwnedParquetFolder(df, new_scratch_path(df.sparkSession, label))
    try:
        yield folder.read()
    finally:
        folder.remove()


class IterationState:
    """Checkpointed state of an iterative algorithm. Only the latest version is kept."""

    def __init__(self, label: str):
        self._label = label
        self._current: OwnedParquetFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize and return the next version, which may be derived from the current one."""
        previous = self._current
        self._current = OwnedParquetFolder(
            df, new_scratch_path(df.sparkSession, self._label)
        )
        if previous:
            previous.remove()
        return self._current.read()
