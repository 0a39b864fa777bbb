"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import posixpath
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *parts)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of files committed by ``publish_text``, skipping hidden files."""
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new, small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically write a new small file by renaming a temporary file.

    Raises ``FileExistsError`` instead of overwriting an existing file.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = join(posixpath.dirname(path), f"_draft-{generate_unique_name()}")
    write_text(spark, temp_path, text)
    if not fs.rename(_get_filesystem_and_path(spark, temp_path)[1], hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def generate_unique_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:12]}"


class OwnedFolder:
    """A uniquely named directory created by this object. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = prefix + generate_unique_name()
        self.path = join(parent, self.name)
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_on_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
