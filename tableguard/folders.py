"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class StoragePath:
    """A path on the cluster's storage: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._as_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that don't know the cluster's default file system."""
        return self._system.makeQualified(self._location).toUri().toString()

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._location).isFile()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match the pattern."""
        statuses = (
            self._system.globStatus(self._as_path(f"{self.path}/{pattern}")) or ()
        )
        return sorted(status.getPath().toString() for status in statuses)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._as_path(f"{self.path}/{name}"), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._as_path(f"{self.path}/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def close_to_others(self) -> None:
        """Restrict this directory to its owner (mode 700) on file systems that support permissions."""
        self._system.setPermission(
            self._location,
            self._jvm.org.apache.hadoop.fs.permission.FsPermission("700"),
        )

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def signature(self) -> str:
        """Return a fingerprint that changes when the path is replaced or files under it are added or removed."""
        status = self._system.getFileStatus(self._location)
        summary = self._system.getContentSummary(self._location)
        return f"{status.getPath()}|{status.getModificationTime()}|{summary.getFileCount()}|{summary.getLength()}"
