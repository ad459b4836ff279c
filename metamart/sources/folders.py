"""Readers for folder-based storage: one folder per dataset under a base path, each containing three files."""

import os
import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, islice
from types import MappingProxyType

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, split_part, try_validate_utf8
from pyspark.sql.pandas.types import to_arrow_schema

from metamart.schemas import parse_schema
from metamart.session import get_shuffle_partitions, temporary_settings
from metamart.sources.descriptors import DEFAULT_TARGET, DeploymentTarget
from metamart.sources.documents import CATALOG, DESCRIPTOR, MANIFEST, Documents
from metamart.storage.filesystem import HadoopFolder, empty_dataframe

# Path of each document relative to its dataset's folder.
DEFAULT_LAYOUT = MappingProxyType(
    {
        MANIFEST: "dbt/manifest.json",
        CATALOG: "dbt/catalog.json",
        DESCRIPTOR: "descriptor.toml",
    }
)

_FILE_SCHEMA = parse_schema("datasource content:binary")
_CONCURRENT_READS = 32
_NAMES_PER_BATCH = 10_000
# If a mounted base path has more entries than this, file discovery runs on the executors instead of the driver.
MAX_FOLDERS_MATCHED = 1000
# Placeholder body for files that are not valid UTF-8. It is neither JSON nor TOML, so the file is marked unreadable.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def read_folders(
    base: str,
    registry: DataFrame,
    target: DeploymentTarget = DEFAULT_TARGET,
    layout: Mapping[str, str] = DEFAULT_LAYOUT,
    by_name: bool = False,
) -> Documents:
    """Read the documents of the registered datasets under ``base``, using each folder name as the datasource.

    Uses ``scan_files`` by default, or ``fetch_files`` if ``by_name`` is set. Set it when the base path is too large
    to list or its folder names contain colons, which Hadoop globs cannot match.
    """
    spark = registry.sparkSession
    if not HadoopFolder(spark, base).exists():
        raise FileNotFoundError(f"storage base not found: {base}")

    def read_files(relative_path: str) -> DataFrame:
        return (
            fetch_files(registry, base, relative_path)
            if by_name
            else scan_files(spark, base, relative_path)
        )

    def read_bodies(artifact: str) -> DataFrame:
        body = coalesce(
            try_validate_utf8(col("content").cast("string")), lit(_REPLACEMENT_CHAR)
        )
        return (
            read_files(layout[artifact])
            .select("datasource", body.alias("body"))
            .repartition("datasource")
        )

    return Documents(registry, read_bodies, target)


def scan_files(spark: SparkSession, base: str, relative_path: str) -> DataFrame:
    """Read every ``<base>/<datasource>/<relative_path>`` as ``(datasource, content)`` in a single scan.

    Zero-length files are treated as missing and produce no row.
    """
    if (base_uri := HadoopFolder(spark, base).arrow_uri()).startswith("file:"):
        _, root = FileSystem.from_uri(base_uri)
        if _has_many_entries(root):
            return _scan_mounted_folder(spark, root, relative_path)
    pattern = f"{_escape_glob(base.rstrip('/'))}/*/{_escape_glob(relative_path)}"
    # By default, Spark launches one listing task per file and one read task per few dozen files.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    try:
        with temporary_settings(spark, listing_conf):
            files_df = spark.read.format("binaryFile").load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_dataframe(spark, _FILE_SCHEMA)
    folder_name = split_part("path", lit("/"), lit(-2 - relative_path.count("/")))
    return files_df.select(folder_name.alias("datasource"), "content").coalesce(
        get_shuffle_partitions(spark)
    )


def fetch_files(registry: DataFrame, base: str, relative_path: str) -> DataFrame:
    """Read the registered datasets' files directly by path, without listing. The output format matches ``scan_files``.

    Executors open the files through Arrow file systems, which take credentials from the executor environment.
    """
    spark = registry.sparkSession
    base_uri = HadoopFolder(spark, base).arrow_uri()
    schema = to_arrow_schema(_FILE_SCHEMA)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(base_uri)

        def read_file(name: str) -> bytes | None:
            try:
                with filesystem.open_input_stream(
                    f"{root}/{name}/{relative_path}"
                ) as file:
                    return file.read() or None
            except (FileNotFoundError, NotADirectoryError):
                return None

        with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
            for names in batched(
                (name for batch in batches for name in batch[0].to_pylist()),
                _CONCURRENT_READS,
            ):
                yield pa.record_batch(
                    [names, list(pool.map(read_file, names))], schema=schema
                )

    folder_names_df = registry.select("datasource").where(
        ~col("datasource").rlike(r"/|\A\.{0,2}\z")
    )
    repartitioned_df = folder_names_df.repartition(
        get_shuffle_partitions(spark), "datasource"
    ).distinct()
    return repartitioned_df.mapInArrow(fetch_partition, _FILE_SCHEMA).where(
        "content is not null"
    )


def _has_many_entries(root: str) -> bool:
    if not os.path.isdir(root):
        return False
    with os.scandir(root) as entries:
        return any(islice(entries, MAX_FOLDERS_MATCHED, None))


def _scan_mounted_folder(
    spark: SparkSession, root: str, relative_path: str
) -> DataFrame:
    """Stream a listing of the base path only, then distribute the folder names across tasks that read the files.

    With a glob, the driver would visit each folder sequentially and keep an entry in memory for every file.
    """
    schema = pa.schema({"datasource": pa.binary(), "content": pa.binary()})
    root_bytes = os.fsencode(root)
    relative_path_bytes = os.fsencode(relative_path)

    def list_folders(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with os.scandir(root_bytes) as entries:
            for entry_batch in batched(entries, _NAMES_PER_BATCH):
                yield pa.record_batch(
                    {"datasource": [entry.name for entry in entry_batch]}
                )

    def read_file(name: bytes) -> bytes | None:
        try:
            with open(
                b"/".join((root_bytes, name, relative_path_bytes)), "rb", buffering=0
            ) as file:
                return file.read() or None
        except (FileNotFoundError, NotADirectoryError, IsADirectoryError):
            return None

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names in batched(
            (name for batch in batches for name in batch[0].to_pylist()),
            _CONCURRENT_READS,
        ):
            yield pa.record_batch([names, list(map(read_file, names))], schema=schema)

    folder_names_df = spark.range(0, 1, 1, 1).mapInArrow(
        list_folders, "datasource binary"
    )
    repartitioned_df = folder_names_df.repartition(
        spark.sparkContext.defaultParallelism, "datasource"
    )
    files_df = repartitioned_df.mapInArrow(
        read_partition, "datasource binary, content binary"
    ).where("content is not null")
    return files_df.withColumn("datasource", col("datasource").cast("string"))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
