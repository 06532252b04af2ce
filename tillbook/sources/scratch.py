"""Scratch space in the shared directory configured by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import settings
from tillbook.sources.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = _scoped_folder.get() or _application_folder(spark)
    return f"{folder.path}/{label}-{uuid4().hex}"


def application_path(spark: SparkSession, label: str) -> str:
    """Return a scratch path that persists until application exit, ignoring any `scratch_scope`."""
    return f"{_application_folder(spark).path}/{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    Unlike caching, this truncates the lineage and survives executor loss. It also gives the
    planner accurate size statistics and allows column pruning on later reads.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_job(
    spark: SparkSession, label: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and clean up its intermediate files.

    Shuffle files are deleted after each step, and scratch tables when the job finishes.
    """
    path = scratch_path(spark, label)
    with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch tables on exit. Results used later must not depend on them."""
    folder = TemporaryFolder(spark, _application_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, shared_folder)
    return _application_folders[key]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"
