"""File system operations that Spark's readers and writers don't provide."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, which is resolved from the path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def is_on_local_disk(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path))

    def contains(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path(self.path))
            if self.exists()
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def data_files(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden and metadata files that Spark ignores."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def take_in(self, path: str, name: str, modified_millis: int | None = None) -> None:
        """Move a fully written file here from the same file system, optionally setting its modification time."""
        source_path = self._hadoop_path(path)
        if modified_millis is not None:
            self._file_system.setTimes(source_path, modified_millis, -1)
            if (
                self._file_system.getFileStatus(source_path).getModificationTime()
                != modified_millis
            ):
                raise OSError(f"the file system of {path} can't set modification times")
        if not self._file_system.rename(
            source_path, self._hadoop_path(self.child(name))
        ):
            raise OSError(f"could not move {path} to {self.child(name)}")


class PartFolder(Folder):
    """A directory of Parquet parts, each considered committed only once its ``_SUCCESS`` marker exists."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._made_here: set[str] = set()

    def write_part(self, name: str, df: DataFrame) -> None:
        """Write a part, overwriting any previous attempt."""
        if not self.contains(name):
            self._made_here.add(name)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self.child(name))

    def is_complete(self, name: str) -> bool:
        return self.contains(f"{name}/_SUCCESS")

    def discard_own_parts(self, keep: Iterable[str] = ()) -> None:
        """Delete the parts created by this instance, except those in ``keep``. Pre-existing parts are never deleted."""
        for name in self._made_here - set(keep):
            self._file_system.delete(self._hadoop_path(self.child(name)), True)
            self._made_here.remove(name)
