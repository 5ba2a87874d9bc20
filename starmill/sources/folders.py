"""A minimal wrapper around the Hadoop FileSystem API, for any storage that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. No method deletes or moves files."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._as_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        self._files = self._as_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._as_path(self.path(relative_path)))

    def names(self, relative_path: str, starting: str = "") -> list[str]:
        """Return a subfolder's sorted entry names with the prefix ``starting``, or [] if it does not exist."""
        if not self.exists(relative_path):
            return []
        statuses = self._files.listStatus(
            self._as_path(self.path(relative_path)), self._as_filter(f"{starting}*")
        )
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, relative_path: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(
            self._as_path(self.path(relative_path))
        ).getLength()

    def touch(self, relative_path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._as_path(self.path(relative_path)), False).close()
