"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from postlens.filesystem import TemporaryFolder
from postlens.session import configure, is_local
from postlens.sources.formats import PARQUET, FileFormat

_application_dirs: dict[str, str] = {}
_scoped_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = TemporaryFolder(spark, tempfile.gettempdir())
        temp_dir.remove_at_exit()
        checkpoint_dir = temp_dir.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, deleted when the scratch scope or application ends."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_dirs:
        temp_dir = TemporaryFolder(spark, checkpoint_dir)
        temp_dir.remove_at_exit()
        _application_dirs[checkpoint_dir] = temp_dir.path
    return (
        f"{_scoped_dir.get() or _application_dirs[checkpoint_dir]}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running jobs."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_dir.set(temp_dir.path)
    try:
        yield
    finally:
        _scoped_dir.reset(token)
        temp_dir.remove()


def materialize(
    rows: DataFrame,
    *partition_by: str,
    session: SparkSession | None = None,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Write ``rows`` to a scratch table (Parquet by default) and return a DataFrame that reads from it.

    Like a checkpoint, this computes the data once and truncates lineage. It also enables downstream
    column pruning and gives Spark the actual table size for broadcast join decisions. The result is
    bound to ``session`` if one is given.
    """
    spark = configure(session or rows.sparkSession)
    path = new_scratch_path(spark)
    file_format.write(rows, path, *partition_by)
    return file_format.reader(spark).load(path, schema=rows.schema)
