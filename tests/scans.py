"""Count a job's file scans per folder by inspecting the query plans of its actions."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from fnmatch import fnmatch
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


class RecordedScans:
    """Input files of each scan in the recorded query plans."""

    def __init__(self) -> None:
        self._files: list[list[str]] = []

    def of(self, folder: str) -> int:
        """Count the scans that include a file under ``folder``, which may be a glob pattern."""
        return sum(
            any(fnmatch(path, f"*/{folder}/*") for path in files)
            for files in self._files
        )

    def add(self, df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                self._files.append(list(leaf.relation().inputFiles()))


@contextmanager
def record_scans() -> Iterator[RecordedScans]:
    """Record the file scans of every Parquet write, ``collect`` and ``count`` in the block."""
    scans = RecordedScans()

    def wrap_action(action: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            scans.add(instance if isinstance(instance, DataFrame) else instance._df)
            return action(instance, *args, **kwargs)

        return wrapper

    actions = [
        (DataFrameWriter, "parquet"),
        (DataFrame, "collect"),
        (DataFrame, "count"),
    ]
    with ExitStack() as patches:
        for owner, name in actions:
            patches.enter_context(
                mock.patch.object(owner, name, wrap_action(getattr(owner, name)))
            )
        yield scans
