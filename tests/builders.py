"""Builders for small test inputs. Unspecified columns default to null."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from axlewatch.operators.cleaning import clean_samples
from axlewatch.operators.features import FEATURE_COLUMNS, build_features
from axlewatch.schema import CHANNELS

START_TIME = datetime(2024, 4, 1, 10)
MINUTES_PER_DAY = 24 * 60
NAN, INF = float("nan"), float("inf")

RAW_SCHEMA = pa.schema(
    [
        ("locoid", pa.int64()),
        ("devicetime", pa.timestamp("us")),
        ("faultnum", pa.int16()),
        *((name, pa.float32()) for name in CHANNELS),
        ("panto_up", pa.int8()),
        ("source_file", pa.string()),
        ("received_at", pa.timestamp("us")),
    ]
)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes)


def sample(minutes: float | None, **overrides) -> dict:
    """Build a sample row, defaulting to unit 1 with no fault."""
    ts = None if minutes is None else at(minutes)
    defaults = {
        "locoid": 1,
        "faultnum": 0,
        "source_file": "log",
        "received_at": ts or START_TIME,
    }
    return {**defaults, "devicetime": ts, **overrides}


def series(channel: str, values: Iterable[float | None], **overrides) -> list[dict]:
    """Build one sample per minute from the given readings of a single channel."""
    return [
        sample(minute, **{channel: value}, **overrides)
        for minute, value in enumerate(values)
    ]


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping timestamps timezone-naive."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return from_arrow(spark, pa.Table.from_pylist(list(rows), RAW_SCHEMA))


def make_clean_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_samples(make_raw_df(spark, rows))


def make_feature_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return build_features(make_clean_df(spark, rows))


def minute(minutes: int, tags: str = "", score: int = 0, **overrides) -> dict:
    """Build a scored one-minute row, defaulting to unit 1, stationary and with no fault."""
    flags = {
        "anomaly_rule": score // 3,
        "anomaly_mad": score % 3 // 2,
        "anomaly_ml": score % 3 % 2,
    }
    scoring = {
        "anomaly_types": tags,
        "anomaly_score": score,
        "is_anomaly": int(score >= 2),
    }
    defaults = {"locoid": 1, "sample_count": 1, "fault_count": 0, "pct_moving": 0}
    return {**defaults, **flags, **scoring, "ts": at(minutes), **overrides}


def make_minute_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    types = dict.fromkeys(FEATURE_COLUMNS, pa.float64()) | dict.fromkeys(
        minute(0), pa.int64()
    )
    types |= {
        "ts": pa.timestamp("us"),
        "anomaly_types": pa.string(),
        "pct_moving": pa.float64(),
    }
    return from_arrow(spark, pa.Table.from_pylist(list(rows), pa.schema(types)))


def column(df: DataFrame, name: str, order_by: str = "ts") -> list:
    """Collect the values of one column, sorted by ``order_by``."""
    return [row[0] for row in df.orderBy(order_by).select(name).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_logs(folder: Path, logs: Mapping[str, str | bytes]) -> str:
    """Write log files to ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in logs.items():
        (folder / name).parent.mkdir(exist_ok=True)
        data = content if isinstance(content, bytes) else content.encode("cp1252")
        (folder / name).write_bytes(data)
    return str(folder)


def data_files(folder: str) -> set[Path]:
    """Return a table's Parquet file paths. Spark gives each file it writes a unique name."""
    return set(Path(folder).rglob("*.parquet"))


@contextmanager
def override_split_size(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily set Spark's maximum input split size to ``size`` bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
