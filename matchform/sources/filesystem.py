"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the data files at the given paths with Spark, without opening them."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "length", "modificationTime")


class FileSystem:
    """Wrapper around the file system for ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, in the format used by ``list_files``."""
        return self._storage.makeQualified(self._path(path)).toString()

    def count(self, directory: str) -> int:
        """Return the number of part files in a directory."""
        return len(self._children(directory, "part-*"))

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob pattern, fetched in a single call."""
        if not self._storage.exists(self._path(directory)):
            return []
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        jvm_paths = file_util.stat2Paths(self._children(directory, pattern))
        paths = (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(jvm_paths)
            .mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in paths.split("\n") if path)

    def size(self, directory: str) -> int:
        """Return the total size of a directory in bytes."""
        return self._storage.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._storage.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a file, overwriting any existing content."""
        stream = self._storage.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
        target = self._path(path)
        tmp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        self.write_text(tmp_path, text)
        if self._storage.exists(target) or not self._storage.rename(
            self._path(tmp_path), target
        ):
            raise FileExistsError(f"{path} was written by another job")

    def put(self, src: str, dst: str) -> None:
        """Atomically rename the staged file ``src`` to ``dst``, overwriting any existing file."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_cls = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        source, target = (
            self._storage.makeQualified(self._path(path)) for path in (src, dst)
        )
        self._storage.mkdirs(target.getParent())
        file_context = context_cls.getFileContext(
            self._storage.getUri(), self._storage.getConf()
        )
        file_context.rename(source, target, options)

    @contextmanager
    def draft_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique path for a hidden staging directory, and delete the directory on exit."""
        staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._storage.delete(self._path(staging_dir), True)

    def _children(self, directory: str, pattern: str):
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return self._storage.listStatus(self._path(directory), glob_filter)
