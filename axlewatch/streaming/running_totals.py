"""A merge-on-read table of time buckets that supports streaming upserts.

Parquet has no in-place updates, and rewriting a daily partition for every batch would cost far more
than the batch itself. Instead, each batch appends a new revision of only the changed buckets, with
the superseded revision's batch ID in ``replaces``. Superseded revisions are filtered out on read
and removed by periodic compaction.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from axlewatch.operators.cleaning import with_date
from axlewatch.operators.features import BUCKET_KEY, add_totals
from axlewatch.operators.measures import Measure, required_totals
from axlewatch.sources.scratch import stage_with_aggregate
from axlewatch.sources.tables import bucket_table, get_distinct_dates
from axlewatch.streaming.job import with_batch_id

BATCHES_PER_COMPACTION = 16

_REVISION_KEY = [*BUCKET_KEY, "batch_id"]

# The totals for this many buckets fit within Spark's default 10 MB broadcast threshold.
_MAX_BROADCAST_BUCKETS = 10_000


class RunningTotals:
    """Running totals for ``measures`` per unit and bucket, plus columns derived by ``describe``.

    Storing totals lets a late sample be merged into its bucket without rereading earlier samples.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        measures: Sequence[Measure],
        describe: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._table = bucket_table(spark, path)
        self._measures = measures
        self._describe = describe

    def is_new(self) -> bool:
        """Return True if no batch has started writing to the table."""
        return self._table.schema() is None

    def add(
        self, batch_df: DataFrame, batch_id: int, dates: Iterable[date] | None = None
    ) -> None:
        """Upsert a batch's totals, given as one row per bucket with a date column.

        Stage ``batch_df`` first unless the table :meth:`is_new`, in which case it is read only once.
        Pass its ``dates``, if known, to avoid an extra scan.

        Retries are idempotent: buckets whose latest revision already includes the batch are skipped.
        """
        self._table.recover()
        if self.is_new():
            revisions_df = _with_null_replaces(batch_df)
        else:
            dates = get_distinct_dates(batch_df) if dates is None else dates
            joined_df = batch_df.join(
                self._latest_revisions(batch_df, dates), BUCKET_KEY, "left"
            )
            unapplied_df = joined_df.filter(
                f"replaces IS NULL OR replaces < {batch_id}"
            )
            revisions_df = add_totals(unapplied_df, "stored", self._measures).drop(
                "stored"
            )
        self._table.append(with_batch_id(self._describe(revisions_df), batch_id))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.compact(since=batch_id + 1 - BATCHES_PER_COMPACTION)

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Return the latest revision of each bucket, optionally filtered to ``dates``."""
        revisions_df = self._table.read(dates)
        replaced_df = revisions_df.selectExpr(*BUCKET_KEY, "replaces AS batch_id")
        return revisions_df.join(replaced_df, _REVISION_KEY, "left_anti").select(
            *revisions_df.columns
        )

    def compact(self, since: int = 0) -> None:
        """Compact date partitions revised in batch ``since`` or later to one row per bucket."""
        dates = get_distinct_dates(
            self._table.read().filter(f"batch_id >= {since} AND replaces IS NOT NULL")
        )
        self._table.rewrite_partitions(_with_null_replaces(self.read(dates)))

    def _latest_revisions(
        self, buckets_df: DataFrame, dates: Iterable[date]
    ) -> DataFrame:
        """Return the latest ``stored`` totals and batch ID for input buckets already in the table.

        Few buckets are ever updated, so match on keys first and read totals only for matching dates.
        Spark cannot estimate how small the result is and would shuffle the batch without a hint.
        """
        latest_keys_df = (
            self._table.read_as_is(dates)
            .join(buckets_df, BUCKET_KEY, "left_semi")
            .groupBy(*BUCKET_KEY)
            .agg(F.max("batch_id").alias("batch_id"))
        )
        staged_keys_df, num_buckets = stage_with_aggregate(
            latest_keys_df, "revisited", count("*")
        )
        revisions_df = self._table.read_as_is(
            get_distinct_dates(with_date(staged_keys_df))
        )
        totals_sql = ", ".join(total.name for total in required_totals(self._measures))
        matched_df = revisions_df.join(
            staged_keys_df, _REVISION_KEY, "left_semi"
        ).selectExpr(
            *BUCKET_KEY, "batch_id AS replaces", f"struct({totals_sql}) AS stored"
        )
        return (
            broadcast(matched_df)
            if num_buckets <= _MAX_BROADCAST_BUCKETS
            else matched_df
        )


def _with_null_replaces(df: DataFrame) -> DataFrame:
    return df.withColumn("replaces", lit(None).cast("bigint"))
