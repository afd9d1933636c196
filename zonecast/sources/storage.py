"""File and folder operations on any Hadoop-compatible file system."""

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

SUCCESS_MARKER = "_SUCCESS"

# The Parquet magic number, followed by the first byte of the header after it.
_PARQUET_MAGIC = b"PAR1\x15"
_TEXT_FILE_PATTERN = r"(?i)\.(csv|txt)(\.(gz|bz2|zst))?$"
_MAX_CONCURRENT_CALLS = 32


def join(folder: str, *parts: str) -> str:
    """Append components to a path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run. Never pass an externally supplied path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def touch_in_order(spark: SparkSession, folder: str) -> None:
    """Set increasing modification times on a folder's files in name order, starting from now."""
    names = list_names(spark, folder)
    start_ms = time.time_ns() // 1_000_000 + 1

    def set_mtime(name: str, mtime_ms: int) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, join(folder, name))
        file_system.setTimes(hadoop_path, mtime_ms, -1)

    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(set_mtime, names, range(start_ms, start_ms + len(names))))
    # Wait until the last assigned time has passed, so files touched later get newer timestamps.
    time.sleep(max(0.0, (start_ms + len(names)) / 1000 - time.time()))


def write_json(
    spark: SparkSession, folder: str, name: str, content: dict[str, Any]
) -> None:
    """Atomically create a small JSON file."""
    temp_path = join(folder, f"_draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    move(spark, temp_path, join(folder, name))


def read_json(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Read a file written by :func:`write_json`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, join(folder, name))
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def pin_settings(
    spark: SparkSession, folder: str, subject: str, settings: dict[str, Any]
) -> None:
    """Record a resumable job's settings in its folder, and raise if a later run's differ."""
    name = f"_{subject}.json"
    if not exists(spark, join(folder, name)):
        write_json(spark, folder, name, settings)
    elif read_json(spark, folder, name) != settings:
        raise ValueError(
            f"{folder} holds work on another {subject}; choose a new output location"
        )


def is_parquet(spark: SparkSession, path: str, file_format: str | None = None) -> bool:
    """Return whether the files under a path are Parquet rather than text, based on magic bytes.

    Raises ``ValueError`` for mixed formats or a mismatch with ``file_format`` ("parquet" or
    "text"), if given. Input declared as Parquet skips detection, as the reader validates each file.
    """
    if (
        file_format == "parquet"
        or not file_format
        and path.rstrip("/").endswith(".parquet")
    ):
        return True
    first_file = (
        list_data_files(spark, path)
        .filter("length > 0")
        .select("_metadata.file_path")
        .first()
    )
    if first_file is None:
        return False
    detected_format = (
        "parquet"
        if _read_magic_bytes(spark, unquote(first_file[0])) == _PARQUET_MAGIC
        else "text"
    )
    if file_format not in (None, detected_format):
        raise ValueError(f"{path} holds {detected_format} files, not {file_format}")
    if detected_format == "text":
        lines = spark.read.option("recursiveFileLookup", "true").text(path)
        lines_to_check = lines.filter(
            ~col("_metadata.file_name").rlike(_TEXT_FILE_PATTERN)
        )
        if not lines_to_check.filter(
            col("value").startswith(_PARQUET_MAGIC.decode())
        ).isEmpty():
            raise ValueError(f"{path} holds both text and Parquet files")
    return detected_format == "parquet"


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List path, mtime and size of non-hidden files under a path or glob, without opening them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.drop("content")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes whenever a file under ``path`` is added, removed or rewritten."""
    (digest,) = list_data_files(spark, path).select(bit_xor(xxhash64("*"))).first()
    return f"{(digest or 0) % 2**64:016x}"


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all existing output and writes a success marker."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether an :func:`overwrite_writer` write to this folder completed."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the folders that match a glob pattern and pass :func:`is_complete`."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, join(pattern, SUCCESS_MARKER)
    )
    markers = file_system.globStatus(marker_glob) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    overwrite_writer(df).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table_if_stale(df: DataFrame, path: str, version: str) -> DataFrame:
    """Like :func:`write_table`, but skip the write if this ``version`` is already complete."""
    spark = df.sparkSession
    marker = f"_edition-{version}.json"
    if not exists(spark, join(path, marker)):
        overwrite_writer(df).parquet(path)
        write_json(spark, path, marker, {})
    return spark.read.schema(df.schema).parquet(path)


def _read_magic_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(_PARQUET_MAGIC)))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
