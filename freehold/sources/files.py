"""Read and write small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Fully qualify the path; the catalog would resolve a relative one against its own directory.
        qualified_path = self._file_system.makeQualified(self._hadoop_path(path))
        self.path = qualified_path.toString().rstrip("/")
        self.depth = qualified_path.depth()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _entries(self, name: str):
        return (
            self._file_system.listStatus(self._locate(name))
            if self.exists(name)
            else []
        )

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def count(self, name: str) -> int:
        """Return the number of entries in a subfolder, or 0 if it does not exist."""
        return len(self._entries(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted names of the entries in a subfolder."""
        return sorted(entry.getPath().getName() for entry in self._entries(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"_drafts/{uuid.uuid4().hex}")
        target_path = self._locate(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._file_system.mkdirs(target_path.getParent())
        if self.exists(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")
