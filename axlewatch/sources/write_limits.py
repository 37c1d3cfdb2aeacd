"""Spark configuration limits applied during table writes, however the session was created."""

import re
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF_UPPER_LIMITS = {
    # On wide rows, whole-stage codegen emits one huge method that is JIT-compiled late or never.
    "spark.sql.codegen.hugeMethodLimit": 2500,
    # The default open cost of 4 MB per file allows at most 32 logs per task, however small.
    "spark.sql.files.openCostInBytes": 64 * 1024,
    # A file stream runs one listing task per file in a batch, up to this limit.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": 32,
    # A partitioned write sorts each task's entire input, and samples decompress to over 10x.
    "spark.sql.files.maxPartitionBytes": 32 * 1024 * 1024,
}

_SIZE_SUFFIXES = ("", "k", "m", "g", "t", "p")

_active_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}
_settings_lock = threading.Lock()


@contextmanager
def write_limits(spark: SparkSession) -> Iterator[None]:
    """Cap settings at their upper limits, and restore them when the last writer exits.

    The limits affect task sizing and codegen, not results. Streams started in the block keep them.
    """
    with _settings_lock:
        if not _active_writers[spark]:
            overrides = {
                key: limit
                for key, limit in _CONF_UPPER_LIMITS.items()
                if _get_numeric_setting(spark, key) > limit
            }
            _original_settings[spark] = {
                key: spark.conf.get(key, None) for key in overrides
            }
            for key, limit in overrides.items():
                spark.conf.set(key, limit)
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _restore_settings(spark, _original_settings.pop(spark))


def open_stream_with_limits(
    spark: SparkSession, read_stream: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a file stream whose file listing and splitting use the limits for its whole lifetime.

    A file stream uses the settings of the session that opened it. So ``read_stream`` runs in a
    cloned session, and a global temp view exposes the stream to the caller's session, whose
    settings are left unchanged.
    """
    stream_session = spark.newSession()
    with write_limits(spark):
        for key, value in (
            spark.conf.getAll.items() - stream_session.conf.getAll.items()
        ):
            stream_session.conf.set(key, value)
    view = f"axlewatch_{uuid.uuid4().hex}"
    read_stream(stream_session).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _get_numeric_setting(spark: SparkSession, key: str) -> int:
    """Parse a setting such as ``65535`` or ``128MB`` into an integer."""
    number, unit = re.fullmatch(
        r"(.*?)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_SUFFIXES.index(unit)


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
