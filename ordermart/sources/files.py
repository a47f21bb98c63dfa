"""File utilities for any file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `df`, keeping the file listing in the JVM."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    ).toDF("uri")


class HadoopFileSystem:
    """Wrapper for path operations on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        fs, path = self._locate(pattern)
        return bool(fs.globStatus(path))

    def require(self, pattern: str) -> str:
        """Return the path or pattern unchanged, or raise `FileNotFoundError` if nothing matches."""
        if not self.exists(pattern):
            raise FileNotFoundError(f"No such file or folder: {pattern}")
        return pattern

    def is_file(self, location: str) -> bool:
        """Return whether the path points to a single file."""
        fs, path = self._locate(location)
        return fs.isFile(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match the glob pattern."""
        fs, path = self._locate(pattern)
        return [status.getPath().toString() for status in fs.globStatus(path) or ()]

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def touch(self, location: str) -> None:
        """Create an empty marker file."""
        fs, path = self._locate(location)
        fs.create(path, False).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file, raising `OSError` on failure."""
        fs, path = self._locate(source)
        if not fs.rename(path, self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    @contextmanager
    def working_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a temporary directory that is deleted on success and kept for recovery on failure."""
        temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
        fs, path = self._locate(temp_dir)
        fs.mkdirs(path)
        yield temp_dir
        fs.delete(path, True)

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path
