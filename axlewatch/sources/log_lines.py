"""Read raw CSV log lines from a drop folder (batch or streaming) or an archive.

Every source returns rows of ``file_path``, ``block`` and ``content``, the line's bytes without the
line feed. A *block* is a part of a log read by a single task. Its lines are ordered and contiguous,
and later blocks have higher numbers. A row with null ``content`` is a placeholder indicating that
the file exists. Rows read by Spark's text source also include ``file_size``.
"""

import io
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    floor,
    lit,
    posexplode,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from axlewatch.functions.concurrency import run_concurrently
from axlewatch.functions.rows import union_all
from axlewatch.sources.files import Folder, list_input_files, escape_glob_path
from axlewatch.sources.write_limits import open_stream_with_limits

# Spark's text source strips a leading UTF-8 BOM, even though these bytes are valid cp1252 text.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_LINES_PER_BLOCK = 50_000
_BYTES_PER_BLOCK = 8 * 1024 * 1024

_LISTING_OPTIONS = {
    "pathGlobFilter": "*.csv",
    # Disable partition discovery for subfolders named like ``a=b``.
    "recursiveFileLookup": "true",
    # On a mounted disk, Hadoop's checksum file lookup fails for names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_TEXT_READ_OPTIONS = {**_LISTING_OPTIONS, "format": "text", "lineSep": "\n"}


def read_folder_lines(folder: Folder) -> DataFrame:
    """Read lines from a folder's top-level ``*.csv`` files."""
    scan, hidden_lines = run_concurrently(
        folder.spark,
        lambda: folder.spark.read.load(
            escape_glob_path(folder.path), **_TEXT_READ_OPTIONS
        ),
        lambda: _hidden(folder),
    )
    return union_all(
        [
            _scan_to_lines(scan, folder),
            _build_placeholder_rows(_listed(scan, folder)),
            *hidden_lines,
        ]
    )


def stream_folder_lines(folder: Folder, files_per_batch: int) -> DataFrame:
    """Stream lines from unprocessed logs of any age, except those of :func:`read_skipped_log_lines`."""
    limits = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}

    def read_stream(session: SparkSession) -> DataFrame:
        scan = session.readStream.load(
            escape_glob_path(folder.path), **_TEXT_READ_OPTIONS, **limits
        )
        return _scan_to_lines(scan, folder)

    return open_stream_with_limits(folder.spark, read_stream)


def read_skipped_log_lines(
    folder: Folder, processed_files: DataFrame | None = None
) -> DataFrame:
    """Read hidden and empty logs, for which Spark's text source returns no rows.

    Logs whose ``file_path`` is in ``processed_files`` are excluded.
    """
    files = folder.spark.read.load(
        escape_glob_path(folder.path), "binaryFile", **_LISTING_OPTIONS
    )
    visible_files = _filter_visible_files(files, col("_metadata.file_path"), folder)
    bom_size = len(BYTE_ORDER_MARK)
    # Use two separate filters so that Spark only opens files that are exactly the size of a BOM.
    non_empty_files = union_all(
        visible_files.filter(condition).select("file_path")
        for condition in (
            col("length") != bom_size,
            (col("_metadata.file_size") == bom_size)
            & (col("content") != BYTE_ORDER_MARK),
        )
    )
    empty_files = _listed(files, folder).join(non_empty_files, "file_path", "left_anti")
    return union_all(
        [
            _build_placeholder_rows(
                _exclude_processed_files(empty_files, processed_files)
            ),
            *_hidden(folder, processed_files),
        ]
    )


def filter_archived_logs(archive: DataFrame) -> DataFrame:
    """Filter an archive to top-level ``*.csv`` files, replacing null content with empty bytes."""
    path = col("file_path")
    logs = archive.filter(path.endswith(".csv") & ~path.contains("/"))
    return logs.withColumn("content", coalesce("content", lit(b"")))


def read_archived_lines(archive: DataFrame) -> DataFrame:
    """Read lines from :func:`filter_archived_logs`, in blocks that can be parsed independently."""
    lines = split(decode("content", "ISO-8859-1"), "\n")
    return (
        filter_archived_logs(archive)
        .select("file_path", posexplode(lines))
        .select(
            "file_path",
            floor(col("pos") / _LINES_PER_BLOCK).alias("block"),
            encode("col", "ISO-8859-1").alias("content"),
            lit(None).cast("bigint").alias("file_size"),
        )
    )


def _filter_visible_files(df: DataFrame, uri: Column, folder: Folder) -> DataFrame:
    """Keep rows from non-hidden top-level files and add the file name as ``file_path``."""
    depth = len(re.findall("[^/]+", folder.uri()))
    name = substring_index(uri, "/", -1)
    is_hidden = name.startswith(".") | name.startswith("_")
    top_level = df.filter(
        uri.rlike(rf"\A(?>[^/]+/+){{{depth}}}(?>[^/]+)\z") & ~is_hidden
    )
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return top_level.withColumn(
        "file_path", when(name.contains("%"), decoded).otherwise(name)
    )


def _scan_to_lines(scan: DataFrame, folder: Folder) -> DataFrame:
    return _filter_visible_files(scan, col("_metadata.file_path"), folder).select(
        "file_path",
        col("_metadata.file_block_start").alias("block"),
        col("value").cast("binary").alias("content"),
        col("_metadata.file_size").alias("file_size"),
    )


def _listed(scan: DataFrame, folder: Folder) -> DataFrame:
    return _filter_visible_files(list_input_files(scan), col("uri"), folder).select(
        "file_path"
    )


def _build_placeholder_rows(files: DataFrame) -> DataFrame:
    return files.selectExpr("file_path", "-1L AS block", "BINARY(NULL) AS content")


def _exclude_processed_files(
    files: DataFrame, processed_files: DataFrame | None
) -> DataFrame:
    return (
        files
        if processed_files is None
        else files.join(processed_files, "file_path", "left_anti")
    )


def _hidden(
    folder: Folder, processed_files: DataFrame | None = None
) -> list[DataFrame]:
    """Read lines from logs whose names start with a dot or an underscore.

    Spark's file sources skip these files, so executors read them with PyArrow.
    """
    names = folder.files_like("{.csv,[._]*.csv}")
    if not names:
        return []
    uri = folder.arrow_uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for name in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            with io.BufferedReader(
                file_system.open_input_file(f"{root}/{name}")
            ) as reader:
                for block, lines in enumerate(
                    iter(partial(reader.readlines, _BYTES_PER_BLOCK), [])
                ):
                    block_keys = {
                        "file_path": [name] * len(lines),
                        "block": [block] * len(lines),
                    }
                    contents = [line.removesuffix(b"\n") for line in lines]
                    yield pa.record_batch(block_keys | {"content": contents})

    files = _exclude_processed_files(
        folder.spark.createDataFrame(pa.table({"file_path": names})), processed_files
    )
    schema = "file_path string, block bigint, content binary"
    return [
        _build_placeholder_rows(files),
        files.repartition("file_path").mapInArrow(read_files, schema),
    ]
