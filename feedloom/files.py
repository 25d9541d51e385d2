"""Small-file I/O on any file system Spark is configured for (HDFS, object stores, local)."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

# Options for every Parquet write. By default Spark shreds a VARIANT into typed columns inferred per file,
# so an integer would be read back as a decimal if its file also contains fractional values.
PARQUET_OPTIONS = {
    "spark.sql.variant.inferShreddingSchema": "false",
    "partitionOverwriteMode": "static",
}


class HadoopPath:
    """A file or directory addressed by a Hadoop URI. ``path / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    def handles(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this URI."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.handles()
        return file_system.exists(path)

    def make_folder(self) -> None:
        file_system, path = self.handles()
        if not file_system.mkdirs(path):
            raise OSError(f"can't create {self}")

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        file_system, path = self.handles()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self.handles()
        return file_system.getContentSummary(path).getLength()

    def read_text(self) -> str:
        file_system, path = self.handles()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        file_system, path = self.handles()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.uri)


class CommitLog:
    """An append-only log of numbered JSON files. Adding an entry commits a change, and the latest is current."""

    def __init__(self, log_dir: HadoopPath) -> None:
        self._folder = log_dir

    def count(self) -> int:
        """Count the commits. Versions are contiguous, so exponential search finds the latest even in a long log."""
        upper_bound = 1
        while self._note(upper_bound).exists():
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._note(n).exists(),
            )
            - 1
        )

    def latest(self) -> dict | None:
        version = self.count()
        return json.loads(self._note(version).read_text()) if version else None

    def add(self, entry: dict) -> None:
        self._note(self.count() + 1).create_text(json.dumps(entry))

    def _note(self, version: int) -> HadoopPath:
        return self._folder / f"{version:08d}.json"
