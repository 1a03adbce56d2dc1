"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop FileSystem API, so they work on any path Spark can read.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, normalized path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within the same file system."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def move_data_files(
    spark: SparkSession, source_folder: str, target_folder: str
) -> None:
    """Move data files from the source folder to the target, merging subfolders that exist in both."""
    for name in list_folder(spark, source_folder):
        if is_folder(spark, f"{target_folder}/{name}"):
            move_data_files(spark, f"{source_folder}/{name}", f"{target_folder}/{name}")
        elif not name.startswith(("_", ".")):
            rename(spark, f"{source_folder}/{name}", f"{target_folder}/{name}")


class ManagedFolder:
    """A uniquely named folder owned by the library. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
