"""Small-file I/O on any file system Spark is configured for: local, HDFS or an object store."""

import threading
import uuid

from pyspark.sql import SparkSession

# HDFS rejects a rename if the destination exists. On other file systems, this lock provides the
# same guarantee for writers within a single application.
_RENAME_LOCK = threading.Lock()


class FileStore:
    """File operations under a root folder. Relative names are resolved against that root."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(folder))
        self._root = root.getFileSystem(self._configuration).makeQualified(root)

    def path(self, name: str = ".") -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return self._path_class(self._root, name).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def modified_at(self, name: str) -> int:
        """Return the modification time of a file or a folder's listing, in epoch milliseconds."""
        fs, path = self._locate(name)
        return fs.getFileStatus(path).getModificationTime()

    def names_in(self, folder: str) -> list[str]:
        """List the names of a folder's direct children, or return [] if it does not exist."""
        fs, path = self._locate(folder)
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob pattern, or None."""
        fs, path = self._locate(pattern)
        matches = fs.globStatus(path)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise `FileExistsError` if it already exists."""
        fs, path = self._locate(name)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            is_created = not fs.exists(path) and fs.rename(temp_path, path)
        if not is_created:
            error_class = FileExistsError if fs.exists(path) else OSError
            raise error_class(f"could not create {path.toString()}")

    def create_temporary_folder(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        fs, path = self._locate(f"scratch-{uuid.uuid4().hex}")
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return path.toString()

    def _locate(self, name: str):
        path = self._path_class(self._root, name)
        return path.getFileSystem(self._configuration), path
