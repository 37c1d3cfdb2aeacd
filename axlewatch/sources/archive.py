"""Extract archive rows (``file_path``, ``content``) into a drop folder on the executors."""

from collections.abc import Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from axlewatch.sources.files import Folder


def restore_logs(archive: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``file_path`` under a shared ``folder``.

    Use this to replay an archived delivery through the folder-based jobs. Writes are idempotent,
    so task retries are safe.
    """
    target = Folder(archive.sparkSession, folder)
    target.create()
    uri = target.arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_path"].to_pylist(), batch["content"], strict=True
            ):
                path = PurePosixPath(root, name)
                if ".." in PurePosixPath(name).parts or not path.is_relative_to(root):
                    raise ValueError(f"archived path leads out of the folder: {name!r}")
                file_system.create_dir(str(path.parent))
                with file_system.open_output_stream(
                    str(path), compression=None
                ) as stream:
                    stream.write(content.as_buffer() or b"")
            yield batch.select(["file_path"])

    files = archive.select("file_path", "content")
    # Creating files is slower than their compressed size suggests, so repartition to use all cores.
    parallelism = archive.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, "file_path")
    written_files = files.mapInArrow(write_files, "file_path string")
    written_files.write.save(format="noop", mode="append")
