"""A minimal wrapper around the Hadoop FileSystem API that works with any supported URI scheme."""

from contextlib import closing
from functools import partial

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Client for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its URI scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def count(self, pattern: str) -> int:
        """Count the files and directories that match a glob pattern."""
        return len(self._system.globStatus(self._path(pattern)) or ())

    def any_data_file(self, directory: str) -> str | None:
        """Return the path of one data file in the directory, or None. Marker and hidden files are ignored."""
        statuses = self._system.globStatus(self._path(f"{directory}/[^_.]*"))
        return statuses[0].getPath().toString() if statuses else None

    def parquet_rows(self, path: str) -> int:
        """Read the row count from a Parquet file's footer."""
        file = self._java("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
            self._path(path), self._settings
        )
        options = (
            self._java("org.apache.parquet.HadoopReadOptions")
            .builder(self._settings)
            .build()
        )
        with closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
                file, options
            )
        ) as reader:
            return reader.getRecordCount()

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary file and renaming it."""
        with closing(self._system.create(self._path(f"{path}.partial"))) as stream:
            stream.write(text.encode())
        self.rename(f"{path}.partial", path)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)
