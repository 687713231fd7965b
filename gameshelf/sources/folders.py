"""Directory operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a local path or a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, without a trailing slash."""
        return self._files.makeQualified(self._path).toString().rstrip("/")

    def holds(self, other: "Folder") -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri}/")

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._new_path(self._path, name))

    def add_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str, max_bytes: int | None = None) -> str:
        """Read a small file in full, or the first ``max_bytes`` bytes of a file of any size."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(
                stream.readNBytes(max_bytes) if max_bytes else stream.readAllBytes()
            ).decode(errors="replace")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._new_path(self._path, f"_{uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A new, randomly named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/gameshelf-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
