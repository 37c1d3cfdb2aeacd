"""Utilities for marker and small metadata files on any file system configured in Spark."""

import re
import uuid
from pathlib import PurePosixPath
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every file in a scan's file index, including files with no rows.

    Equivalent to ``inputFiles``, but avoids a Py4J call per file.
    """
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(self._root, name)

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._fs.makeQualified(self._root).toString()

    def arrow_uri(self) -> str:
        """Return the percent-encoded URI for accessing the folder with PyArrow on an executor."""
        return quote(self.uri(), safe=":/@")

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def files_like(self, pattern: str) -> list[str]:
        """Return the names of top-level files that match a glob pattern."""
        entries = self._fs.listStatus(self._root, self._hadoop.GlobFilter(pattern))
        return [entry.getPath().getName() for entry in entries if entry.isFile()]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str = "") -> None:
        """Create a file atomically. The file must not already exist."""
        temp_name = str(PurePosixPath(name).with_name(f".{uuid.uuid4().hex}"))
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not already exist."""
        if self.has(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"could not create {self.path}/{new_name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder. These are the only folders that the library ever removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self, marker: str | None = None) -> None:
        """Remove the folder, deleting its completion ``marker`` file first if one is given."""
        if marker:
            self._fs.delete(self._at(marker), False)
        self._fs.delete(self._root, True)

    def remove_on_exit(self) -> None:
        """Schedule the folder for removal when the Spark application exits."""
        self._fs.deleteOnExit(self._root)
