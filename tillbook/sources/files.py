"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def require_outside(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Raise ValueError if the input is inside the output directory that a job will overwrite."""
    source, target = (
        _qualified_folder(spark, path) for path in (input_path, output_dir)
    )
    if source.startswith(target):
        raise ValueError(
            f"The input {input_path} must lie outside the output {output_dir}."
        )


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves identically across processes and libraries."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def contains_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is, or directly contains, an entry that Spark would not ignore."""
    return any(not name.startswith(("_", ".")) for name in list_names(spark, path))


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """List the names of a directory's immediate children.

    A file yields its own name, and a missing path yields nothing.
    """
    file_system, hadoop_path = _resolve(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return (entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file with `text`. An interrupted write may leave it empty."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file using `write_bytes_atomically`."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise FileExistsError if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(content))
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


class TemporaryFolder:
    """A new, uniquely named directory under `parent` that is deleted on application exit.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/tillbook-{uuid4().hex}"
        self._file_system, self._folder = _resolve(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)


def _qualified_folder(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
