"""Hadoop file system directory operations that Spark's readers and writers don't provide."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Name prefixes of the files that Spark and its committers write to an output directory.
_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging")


class Folder:
    """A directory on the Hadoop file system resolved from its path. It need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._location = self._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, which resolves identically on every node."""
        return self._file_system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._file_system.exists(self._location):
            return []
        # Fetch all paths in a single JVM call rather than one call per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._location)
        )
        listing = self._jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString(
            "\0"
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, which must exist."""
        return self._file_system.getContentSummary(self._location).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file in the directory. As it has no content, readers never see a partial write."""
        self._file_system.create(self._location.suffix(f"/{name}")).close()

    def delete(self) -> None:
        """Delete the directory recursively. Use only on directories that the caller has just created."""
        self._file_system.delete(self._location, True)


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``path`` contains anything but Spark output."""
    unexpected = [
        name
        for name in Folder(df.sparkSession, path).names()
        if not name.startswith(_OUTPUT_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]!r}, which is not the output of an earlier run."
        )
    return df.write.mode("overwrite")
