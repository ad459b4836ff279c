"""File operations missing from the DataFrame API, for any file system that Spark is configured to use."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Documents and marts are repetitive text, which zstd compresses much better than Spark's default codec.
PARQUET_CODEC = "zstd"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema``. The optimizer recognises it as empty and eliminates joins with it."""
    return spark.range(0).limit(0).drop("id").to(schema)


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration, including its credentials and retry settings."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._filesystem = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def arrow_uri(self) -> str:
        """Return the folder URI in the format expected by ``pyarrow.fs.FileSystem.from_uri``."""
        return re.sub(
            r"\As3a:",
            "s3:",
            self._filesystem.makeQualified(self._path).toUri().toASCIIString(),
        )

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this application."""
        self._filesystem.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion on application exit. Use only on folders created by this application."""
        self._filesystem.deleteOnExit(self._path)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file. Because it has no content, it appears atomically on every file system."""
        self._filesystem.create(self._path.suffix(f"/{name}"), False).close()

    def markers(self) -> list[str]:
        """List the marker names in descending order. Names consist of letters, digits and hyphens."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._filesystem.listStatus(self._path)
        )
        # Fetch the listing as a single "{path,path}" string to avoid several JVM calls per file.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            re.findall(rf"/{re.escape(self._path.getName())}/([\w-]+)[,}}]", listing),
            reverse=True,
        )
