"""Folder utilities for any file system that Spark can access."""

from contextlib import closing
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from botsieve.session import new_folder_path

# Skip the _SUCCESS marker for folders that are only read after the write has returned.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """A Hadoop path wrapper with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    @property
    def url(self) -> str:
        """The URI in the form PyArrow expects: percent-encoded, with ``s3://`` for ``s3a://``."""
        encoded_uri = self._system.makeQualified(self._path).toUri().toASCIIString()
        return encoded_uri.replace("s3a://", "s3://", 1)

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def children(self) -> list[str]:
        """List file and subfolder names, or return an empty list if the folder is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def numbered(self, partition_col: str) -> list[int]:
        """List the integer values of the ``<partition_col>=<value>`` subfolders, ascending."""
        split_names = (name.partition("=") for name in self.children())
        return sorted(
            int(value) for column, _, value in split_names if column == partition_col
        )

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file into the folder. The file must not already exist."""
        with closing(
            self._system.create(self._path.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(content)

    def read_file(self, name: str) -> bytes | None:
        """Read a small file from the folder, or return ``None`` if it does not exist."""
        file_path = self._path.suffix(f"/{name}")
        if not self._system.exists(file_path):
            return None
        with closing(self._system.open(file_path)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: "Folder") -> None:
        """Rename the folder so that its contents appear at ``target`` atomically."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A folder that did not exist before this run. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_child(self, name: str) -> None:
        """Delete a subfolder, then delete this folder too if it is left empty."""
        self._system.delete(self._path.suffix(f"/{name}"), True)
        if not self.children():
            self.remove()


class ScratchSpace:
    """A context manager for temporary tables in the shared folder, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(spark, new_folder_path(spark, "scratch"))
        self._tables = 0
        self.path = self._folder.path

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that survives executor loss."""
        self._tables += 1
        return _materialize(df, f"{self.path}/table-{self._tables}")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder. The table is not cleaned up."""
    return _materialize(df, new_folder_path(df.sparkSession, purpose))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
