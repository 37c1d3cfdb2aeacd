"""Storage for cleaned samples, partitioned by date.

Each date is subpartitioned into *lots*, groups of complete logs that were ingested together. New
logs are appended as new lots, and a redelivered log rewrites only the lot that contains it. This
avoids both creating a partition per small log and rewriting a whole day for one correction.

An undeclared column keeps the type it was first stored with. If a later delivery needs a wider
type, its values go to a sibling column such as ``notch AS double``. Siblings are coalesced on read,
so existing files never need migrating. If a number does not round-trip to its original text, such
as ``007``, a sibling preserves that text. Results therefore do not depend on how logs were batched.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    spark_partition_id,
    try_element_at,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from axlewatch.functions.rows import quote_identifier, union_all
from axlewatch.schema import (
    DECIMAL_TEXT,
    EXTRA_TYPES,
    SAMPLE_TYPES,
    SIBLING_SEPARATOR,
    TEXT,
)
from axlewatch.sources.scratch import scratch_scope, staged
from axlewatch.sources.tables import FILE_NUMBER_COLUMN, StoredTable, get_distinct_dates
from axlewatch.sources.write_limits import write_limits

# A delivery replaces all stored samples that have the same source file and date.
REPLACEMENT_KEY = ["source_file", "date"]

ROWS_PER_LOT = 5_000_000
TARGET_FILE_BYTES = 128 * 1024 * 1024

_MAX_NAMED_LOTS = 5_000

# Skip the shuffle if output files average enough rows and no task has too many rows to sort.
_LEAST_FILE_ROWS = 20_000
_MAX_ROWS_PER_TASK = 2_000_000

# Temporary column holding the lot in which a redelivered log is already stored.
_EXISTING_LOT_COLUMN = f"lot{SIBLING_SEPARATOR}home"


def create_empty_samples(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the base sample schema."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in SAMPLE_TYPES.items()
    )
    return spark.range(0).selectExpr(*columns)


class SampleStore:
    """A table of cleaned samples that supports idempotent upserts of deliveries."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_lot: int = ROWS_PER_LOT
    ) -> None:
        self._table = StoredTable(
            spark, path, ["date", "lot"], ["locoid", "devicetime"]
        )
        self._rows_per_lot = rows_per_lot

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read samples for the given dates (default: all). Columns missing from a log are null."""
        return _merge_sibling_columns(self._table.read(dates).drop("lot"))

    def read_logs(self, log_keys: DataFrame) -> DataFrame:
        """Read samples, including their ``lot``, for staged (``source_file``, ``date``) keys."""
        stored = _merge_sibling_columns(self._table.read(get_distinct_dates(log_keys)))
        return stored.join(log_keys, REPLACEMENT_KEY, "left_semi")

    def date_count(self) -> int:
        return self._table.partition_count()

    def create(self) -> None:
        """Initialize an empty table with the declared columns if none exists yet."""
        if self._table.schema() is None:
            self._table.append(
                create_empty_samples(self._table.spark).withColumn("lot", lit(""))
            )

    def recover(self) -> None:
        """Complete a merge that was interrupted during the partition swap."""
        self._table.recover()

    def overwrite(self, samples: DataFrame) -> None:
        """Overwrite the entire store with the given cleaned samples."""
        rows_by_date = dict(samples.groupBy("date").count().collect())
        self._table.overwrite(self._in_new_lots(samples, rows_by_date))

    def merge(
        self,
        delivery: DataFrame,
        rows_by_date: Mapping[date, int] | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert cleaned samples, replacing those with the same ``source_file`` and ``date``.

        Pass approximate row counts as ``rows_by_date`` to avoid an extra pass over the delivery.
        Pass the ``replaced`` samples from :meth:`read_logs` to avoid looking them up in the store;
        only their ``source_file``, ``date`` and ``lot`` columns are required.
        """
        self.recover()
        is_grouped = False
        if rows_by_date is None:
            rows_by_date, is_grouped = self._measure(delivery)
        incoming = self._in_new_lots(delivery, rows_by_date)
        schema = self._table.schema()
        if schema is None:
            self._table.append(incoming, is_grouped)
            return

        incoming = _rename_sibling_columns(incoming, schema)
        stored = self._table.read_as_is(rows_by_date)
        if replaced is None:
            incoming_keys = delivery.select(*REPLACEMENT_KEY).distinct()
            existing_lots = _get_existing_lots(stored).join(
                incoming_keys, REPLACEMENT_KEY
            )
        else:
            existing_lots = _get_existing_lots(replaced)
        redelivered_logs = staged(existing_lots, "resent")
        affected_lots = redelivered_logs.select(
            col(_EXISTING_LOT_COLUMN).alias("lot")
        ).distinct()
        lot_names = [row.lot for row in affected_lots.take(_MAX_NAMED_LOTS + 1)]
        if not lot_names:
            self._table.append(union_all([stored.limit(0), incoming]), is_grouped)
            return

        # An IN filter enables partition pruning; fall back to a semi join if there are too many lots.
        if len(lot_names) <= _MAX_NAMED_LOTS:
            affected_rows = stored.filter(col("lot").isin(lot_names))
        else:
            affected_rows = stored.join(affected_lots, "lot", "left_semi")
        unchanged_rows = self._table.without(
            affected_rows, redelivered_logs.select(*REPLACEMENT_KEY)
        )
        with_lots = incoming.join(redelivered_logs, REPLACEMENT_KEY, "left")
        with_lots = with_lots.withColumn(
            "lot", coalesce(_EXISTING_LOT_COLUMN, "lot")
        ).drop(_EXISTING_LOT_COLUMN)
        upsert_rows = union_all([stored.limit(0), self._table.group(with_lots)])
        self._table.rewrite_partitions(
            upsert_rows, grouped=True, carried=unchanged_rows
        )

    def files_by_date(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the number of data ``files`` and their total ``bytes`` for each ``date``."""
        day = regexp_extract("path", r"/date=([^/]+)/lot=[^/]+/[^/]+$", 1).cast("date")
        return (
            self._table.data_files(dates)
            .groupBy(day.alias("date"))
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        )

    @scratch_scope()
    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        dates: Collection[date] | None = None,
        spare_files: int = 1,
    ) -> None:
        """Compact small files into files of about ``target_bytes``, without changing any rows.

        A date is skipped if its average file size, with ``spare_files`` excluded from the count, is
        at least half the target. Small-file overhead inflates sizes, so a date may need a second pass.
        """
        if spare_files < 1:
            raise ValueError("a date's last file is seldom full, so one must be spare")
        self.recover()
        self._table.require()
        adjusted_file_count = col("files") - spare_files
        needs_compaction = adjusted_file_count * target_bytes > 2 * col("bytes")
        while (
            fragmented_dates := self.files_by_date(dates)
            .filter(needs_compaction)
            .collect()
        ):
            with write_limits(self._table.spark):
                self._rewrite(
                    {
                        row.date: max(1, row.bytes // target_bytes)
                        for row in fragmented_dates
                    }
                )

    def _measure(self, samples: DataFrame) -> tuple[dict[date, int], bool]:
        """Return row counts by date and whether the samples can be written without a shuffle."""
        task_counts = samples.groupBy(
            spark_partition_id().alias("task"), "date"
        ).count()
        task_counts = task_counts.withColumn(
            "load", F.sum("count").over(Window.partitionBy("task"))
        )
        with write_limits(samples.sparkSession):
            date_stats = (
                task_counts.groupBy("date")
                .agg(F.sum("count"), F.count("*"), F.max("load"))
                .collect()
            )
        rows_by_date = {day: num_rows for day, num_rows, _, _ in date_stats}
        num_files = sum(
            num_tasks * math.ceil(num_rows / self._rows_per_lot)
            for _, num_rows, num_tasks, _ in date_stats
        )
        has_enough_rows = sum(rows_by_date.values()) >= num_files * _LEAST_FILE_ROWS
        return rows_by_date, has_enough_rows and all(
            task_rows <= _MAX_ROWS_PER_TASK for *_, task_rows in date_stats
        )

    def _in_new_lots(
        self, samples: DataFrame, rows_by_date: Mapping[date, int]
    ) -> DataFrame:
        lots_by_date = {
            day: math.ceil(num_rows / self._rows_per_lot)
            for day, num_rows in rows_by_date.items()
        }
        return samples.withColumn("lot", _generate_lot_name(lots_by_date))

    def _rewrite(self, lots_by_date: Mapping[date, int]) -> None:
        """Repartition each date into the given number of new lots. Oversized lots get multiple files."""
        samples = self._table.read(lots_by_date).withColumn(
            "lot", _generate_lot_name(lots_by_date)
        )
        row_fraction = col("count") / F.sum("count").over(Window.partitionBy("date"))
        num_files = greatest(
            floor(row_fraction * _lookup_count_by_date(lots_by_date)), lit(1)
        )
        file_counts = (
            samples.groupBy("date", "lot")
            .count()
            .select("lot", num_files.alias(FILE_NUMBER_COLUMN))
        )
        file_number = pmod(xxhash64("locoid", "devicetime"), col(FILE_NUMBER_COLUMN))
        numbered = samples.join(staged(file_counts, "lot-files"), "lot").withColumn(
            FILE_NUMBER_COLUMN, file_number
        )
        self._table.rewrite_partitions(numbered, may_empty=list(lots_by_date))


def _get_existing_lots(stored: DataFrame) -> DataFrame:
    return stored.select(
        *REPLACEMENT_KEY, col("lot").alias(_EXISTING_LOT_COLUMN)
    ).distinct()


def _lookup_count_by_date(counts: Mapping[date, int]) -> Column:
    counts_above_one = {day: count for day, count in counts.items() if count > 1}
    days = lit(list(counts_above_one)).cast("array<date>")
    values = lit(list(counts_above_one.values()))
    return coalesce(try_element_at(map_from_arrays(days, values), "date"), lit(1))


def _generate_lot_name(lots_by_date: Mapping[date, int]) -> Column:
    """Generate a new, unique lot name. Rows with the same source file and date share a lot."""
    lot_index = pmod(xxhash64("source_file"), _lookup_count_by_date(lots_by_date))
    return concat_ws("_", lit(uuid.uuid4().hex[:16]), unix_date("date"), lot_index)


def _rename_sibling_columns(
    delivery: DataFrame, stored_schema: StructType
) -> DataFrame:
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    names = []
    for name, dtype in delivery.dtypes:
        stored_dtype = stored_types.get(name, dtype)
        if dtype == stored_dtype:
            names.append(name)
        elif dtype in EXTRA_TYPES and stored_dtype in EXTRA_TYPES:
            names.append(f"{name}{SIBLING_SEPARATOR}{dtype}")
        else:
            raise TypeError(
                f"column {name!r} is stored as {stored_dtype} but delivered as {dtype}"
            )
    return delivery.toDF(*names)


def _merge_sibling_columns(stored: DataFrame) -> DataFrame:
    """Coalesce siblings into one column per name: base columns first, then the rest alphabetically."""
    siblings_by_name = defaultdict(dict)
    for column, dtype in stored.dtypes:
        name, _, variant = (
            column.rpartition(SIBLING_SEPARATOR)
            if SIBLING_SEPARATOR in column
            else (column, "", dtype)
        )
        siblings_by_name[name][variant] = quote_identifier(column)
    names = [name for name in SAMPLE_TYPES if name in siblings_by_name]
    names += sorted(siblings_by_name.keys() - SAMPLE_TYPES.keys())
    return stored.selectExpr(
        *(
            f"{_coalesce_siblings_sql(siblings_by_name[name])} AS {quote_identifier(name)}"
            for name in names
        )
    )


def _coalesce_siblings_sql(siblings: Mapping[str, str]) -> str:
    dtypes = [variant for variant in siblings if variant not in (TEXT, DECIMAL_TEXT)]
    if len(dtypes) == 1:
        return siblings[dtypes[0]]
    widest_type = max(
        dtypes + ["double"] * (DECIMAL_TEXT in siblings), key=EXTRA_TYPES.index
    )
    text_first_variants = sorted(siblings, key=dtypes.__contains__)
    return f"coalesce({', '.join(f'CAST({siblings[variant]} AS {widest_type})' for variant in text_first_variants)})"
