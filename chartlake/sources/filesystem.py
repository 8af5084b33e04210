"""Directory listing and small control file I/O on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory addressed by a path or URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._gateway = spark.sparkContext._gateway
        self._new_path = self._hadoop_class("Path")
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def is_at(self, location: str) -> bool:
        """Return whether an absolute location refers to this directory after normalization."""
        return self._system.makeQualified(self._path).equals(self._new_path(location))

    def depth(self) -> int:
        """Return the number of segments in the directory's absolute path."""
        return self._system.makeQualified(self._path).depth()

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._system.exists(self._child(relative_path))

    def has_entry_starting(self, prefix: str) -> bool:
        """Return whether any entry name starts with `prefix`. Listing stops at the first match."""
        if not self._system.exists(self._path):
            return False
        entries = self._system.listStatusIterator(self._path)
        while entries.hasNext():
            if entries.next().getPath().getName().startswith(prefix):
                return True
        return False

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under the directory that match a glob pattern."""
        statuses = self._system.globStatus(self._child(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file in the directory, or None if it does not exist."""
        file_path = self._child(name)
        if not self._system.exists(file_path):
            return None
        stream = self._system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file via a rename, so readers never see a partial write."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        rename_enum = self._hadoop_class("Options").Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop_class("FileUtil").rename(
            self._system, temp_path, self._child(name), options
        )
