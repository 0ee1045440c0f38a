"""Basic file operations on any Hadoop-compatible file system available to the Spark session."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark._jvm
        self._path = getattr(self._java, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path (with scheme and authority), which resolves identically on every node."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List the names of this directory's files and subdirectories, or an empty list if it doesn't exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        if not statuses:
            return []
        # Fetch all paths as one string, {dir/a,dir/b}, to avoid several JVM round trips per entry.
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = getattr(self._java, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._system.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to the file, creating any missing parent directories."""
        stream = self._system.create(self._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def head(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of the file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def modified_at(self) -> datetime:
        """Return the file's last modification time in UTC."""
        epoch_millis = self._system.getFileStatus(self._path).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()


class TemporaryFolder(HadoopPath):
    """A new directory that is deleted on application exit, or earlier by calling ``remove``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
