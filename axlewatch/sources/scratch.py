"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from axlewatch.sources.files import TemporaryFolder, escape_glob_path

# Skip costly dictionary encoding for short-lived files. Small row groups balance the read tasks.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_checkpoint_root_lock = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the Spark context.

    If neither is set, a local session uses a temporary directory and any other session fails.
    """
    context = spark.sparkContext
    with _checkpoint_root_lock:
        root = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not root:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="axlewatch-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
    return root


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders and staged tables created within the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that lasts until its :func:`scratch_scope` or the application ends."""
    return create_temporary_folder(spark, label).path


def create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a :func:`scratch_folder` and return a handle that allows early removal."""
    folder = TemporaryFolder(spark, checkpoint_root(spark), label)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(folder.remove)
    else:
        folder.remove_on_exit()
    return folder


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage. Use for results that are reread in full."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer configured for short-lived Parquet files."""
    # Min/max statistics on sensor readings slow down writes and rarely help predicate pushdown.
    float_columns = (name for name, dtype in rows.dtypes if dtype == "float")
    stats_options = {
        f"parquet.column.statistics.enabled#{name}": "false" for name in float_columns
    }
    return rows.write.options(**_SCRATCH_WRITE_OPTIONS, **stats_options)


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table.

    This costs more to write than a checkpoint, but allows column pruning and gives the planner an
    accurate size when it decides whether to use a broadcast join.
    """
    return compute_and_stage(rows.sparkSession, lambda: rows, label)


def stage_with_aggregate(
    rows: DataFrame, label: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Return the :func:`staged` rows and a small ``aggregate`` observed during the write."""
    observation = Observation()
    staged_df = staged(rows.observe(observation, aggregate.alias("value")), label)
    return staged_df, observation.get["value"]


def compute_and_stage(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of ``compute`` and remove any intermediate scratch data it created."""
    path = f"{scratch_folder(spark, label)}/rows"
    with scratch_scope():
        rows = compute()
        scratch_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))
