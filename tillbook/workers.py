"""Set up a Spark session's Python workers to run this library's code."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from tillbook.sources import files
from tillbook.sources.scratch import application_path

# By default, Spark lets an Arrow batch of long strings reach 64 MB, and a worker uses many times
# that much memory to process it.
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_applications: set[str] = set()
_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors once per application and cap the Arrow batch size if unset."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _prepared_applications:
            _distribute_package(spark)
            _prepared_applications.add(sc.applicationId)


def _distribute_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was imported from a `--py-files` archive, which the executors already have.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{application_path(spark, package_dir.name)}.zip"
    files.write_bytes_atomically(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualified_uri(spark, zip_path))
