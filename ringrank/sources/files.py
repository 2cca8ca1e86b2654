"""File utilities for any Hadoop-compatible file system. None of them deletes data."""

from uuid import uuid4

from pyspark.sql import SparkSession


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes if a data file at `path` is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    fingerprint = files.selectExpr(
        "count(1)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return "{} files, {}".format(*fingerprint.first())


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._status().isFile()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._status().getModificationTime()

    def is_empty(self) -> bool:
        """Return whether the directory is missing, empty or contains only hidden entries."""
        return all(name.startswith(("_", ".")) for name in self.names())

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def parquet_rows(self) -> int | None:
        """Return the row count from the Parquet footer, or None if the file isn't Parquet."""
        stream = self._system.open(self._path)
        try:
            if bytes(stream.readNBytes(4)) != b"PAR1":
                return None
        finally:
            stream.close()
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_class.open(self._system.getConf(), self._path)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create the file atomically; fail if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self._path} was written by another run in the meantime"
            )

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to `target`; fail if the target already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"{self._path} can't become {target._path}, which may be taken"
            )

    def _status(self):
        if not self.exists():
            raise FileNotFoundError(f"{self._path} doesn't exist")
        return self._system.getFileStatus(self._path)
