"""Helpers for listing, renaming and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file that Spark listed for ``df``. The list stays in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._entry(name)).getLength()
            if self.has(name)
            else 0
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._entry(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        matches = self._system.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, so that readers never see partial content."""
        temp_name = f"_{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")


class NewFolder(Folder):
    """A newly created, uniquely named folder under ``parent``. Only folders created this way can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")
        self._system.mkdirs(self._entry(""))

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder, or only the entry ``name`` if given."""
        self._system.delete(self._entry(name), True)
        self._system.cancelDeleteOnExit(self._entry(name))


class TemporaryFolder(NewFolder):
    """A new folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "forecourt-")
        self._system.deleteOnExit(self._entry(""))
