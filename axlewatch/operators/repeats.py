"""Deduplicate samples by unit and timestamp so that overlapping logs are not double-counted."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from axlewatch.functions.rows import quote_identifier, aggregate_for_skewed_join
from axlewatch.operators.cleaning import (
    nullify_non_finite,
    nullify_zero_fixes,
    drop_null_timestamps,
    with_date,
)
from axlewatch.schema import CHANNELS
from axlewatch.sources.scratch import staged

DEDUP_KEY = ["locoid", "devicetime"]


class DeduplicationResult(NamedTuple):
    """Cleaned samples, split into one ``kept`` row per key and the ``dropped`` duplicates.

    Each dropped row also has ``kept_source_file`` and a ``conflicting`` flag, which is true if its
    fault code or any reading, as logged, differs from the kept row's.
    """

    kept: DataFrame
    dropped: DataFrame


def deduplicate_samples(raw: DataFrame) -> DeduplicationResult:
    """Keep one sample per key: the latest ``received_at``, then the greatest ``source_file``.

    Rows are kept whole. Remaining ties are broken by row content, so the result does not depend on
    input order. Samples with a null timestamp are excluded from both outputs.

    Duplicates are found by counting keys only, and only rows with duplicate keys are ranked. The
    kept row is chosen by aggregation, so a hot key from a stuck clock does not overload one task.
    """
    samples = nullify_non_finite(drop_null_timestamps(raw))
    duplicate_keys = (
        samples.groupBy(*DEDUP_KEY).count().filter("count > 1").drop("count")
    )
    duplicate_keys = staged(duplicate_keys, "repeated-instants")

    row = struct(*map(quote_identifier, samples.columns))
    readings = array(
        *(name for name in ("faultnum", *CHANNELS) if name in samples.columns)
    )
    # The row ID (`ticket`) breaks ties between identical rows. Staging keeps it stable on retries.
    priority = struct(
        "received_at",
        "source_file",
        readings.alias("readings"),
        xxhash64(to_json(row)).alias("content"),
        monotonically_increasing_id().alias("ticket"),
    )
    candidates = samples.join(duplicate_keys, DEDUP_KEY, "left_semi")
    candidates = staged(
        candidates.select(*DEDUP_KEY, row.alias("row"), priority.alias("merit")),
        "rivals",
    )
    with_best = candidates.join(
        aggregate_for_skewed_join(candidates, DEDUP_KEY, F.max("merit").alias("best")),
        DEDUP_KEY,
    )

    is_kept = expr("merit.ticket = best.ticket")
    deduplicated = samples.join(duplicate_keys, DEDUP_KEY, "left_anti")
    deduplicated = with_best.filter(is_kept).select("row.*").unionByName(deduplicated)
    duplicates = with_best.filter(~is_kept).select(
        "row.*",
        col("best.source_file").alias("kept_source_file"),
        expr("NOT (merit.readings <=> best.readings) AS conflicting"),
    )
    cleaned = (
        with_date(nullify_zero_fixes(df), "devicetime")
        for df in (deduplicated, duplicates)
    )
    return DeduplicationResult(*cleaned)


def samples_with_duplicate_stats(dedup_result: DeduplicationResult) -> DataFrame:
    """Return the deduplicated samples with a ``dropped_rows`` count and a ``conflicting`` flag."""
    duplicate_stats = dedup_result.dropped.groupBy(*DEDUP_KEY).agg(
        count("*").alias("dropped_rows"), bool_or("conflicting").alias("conflicting")
    )
    samples = dedup_result.kept.join(duplicate_stats, DEDUP_KEY, "left")
    return samples.fillna({"dropped_rows": 0, "conflicting": False})
