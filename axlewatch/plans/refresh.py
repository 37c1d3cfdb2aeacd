"""Incrementally apply late-arriving and corrected logs to stored tables.

The sample store is updated last. Until then it still records which minutes the previous versions
of the logs covered, so a run that fails at any point can safely be retried.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, struct, to_date

from axlewatch.functions.clock import get_bucket_start, add_minutes
from axlewatch.functions.rows import fingerprint, union_all
from axlewatch.operators import features, scoring
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.operators.measures import required_columns, select_measures
from axlewatch.operators.runs import group_into_runs
from axlewatch.plans.derived_tables import FEW_DATES
from axlewatch.plans.warehouse import Warehouse
from axlewatch.schema import SAMPLE_COLUMNS
from axlewatch.settings import (
    DEFAULT_DETECTOR,
    DEFAULT_FEATURES,
    DetectorSettings,
    FeatureSettings,
)
from axlewatch.sources.files import Folder
from axlewatch.sources.sample_store import REPLACEMENT_KEY, SampleStore
from axlewatch.sources.scratch import scratch_scope, staged
from axlewatch.sources.tables import StoredTable, get_distinct_dates
from axlewatch.sources.write_limits import write_limits

_RATE = "temp_motor1_1_rate"


class DeliveryNameConflictError(ValueError):
    """The delivery name is already used by a delivery with different samples."""


class _FeatureUpdate(NamedTuple):
    """Intermediate results of a feature update, passed on so later steps need not recompute them."""

    replaced: DataFrame
    stale: DataFrame
    dates: list[date]


@scratch_scope()
def refresh_features(
    warehouse: Warehouse,
    delivery: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Merge cleaned samples into the store, update the feature table, and return that table."""
    update = _update_features(warehouse, delivery, settings)
    warehouse.samples().merge(delivery, replaced=update.replaced)
    return warehouse.features(settings).read().drop("date")


@scratch_scope()
def refresh_scores(
    warehouse: Warehouse,
    delivery: DataFrame,
    delivery_name: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    detector: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Like :func:`refresh_features`, but also rescore affected units and return the changed alarms.

    A unit's full history is rescored, since its baselines depend on all of its minutes. The changes
    are written to ``alarm_changes/<delivery_name>``, which a rerun does not overwrite. Reusing a
    name for different samples raises :class:`DeliveryNameConflictError` before anything is written.
    """
    warehouse.scored().require()
    _reserve_delivery_name(warehouse, delivery, delivery_name)
    update = _update_features(warehouse, delivery, settings)
    units = staged(_distinct_units(update.stale), "units")
    table = warehouse.scored()
    table.recover()
    old_scores = table.read().join(units, "locoid", "left_semi")
    unit_features = (
        warehouse.features(settings).read().join(units, "locoid", "left_semi")
    )
    with write_limits(warehouse.spark):
        new_scores = scoring.detect_anomalies(unit_features, detector)

    changes_table = warehouse.table(f"alarm_changes/{delivery_name}")
    with table.draft(new_scores) as draft:
        if not changes_table.exists():
            changes_table.overwrite(scoring.alarm_changes(old_scores, draft.rows))
        dates = draft.partitions
        delete_only_dates = sorted(set(update.dates).difference(dates))
        retained = table.without(table.read(dates + delete_only_dates), units)
        table.swap_in(
            draft,
            may_empty=delete_only_dates,
            grouped=len(dates) <= FEW_DATES,
            carried=retained,
        )
    warehouse.samples().merge(delivery, replaced=update.replaced)
    return changes_table.read()


def _reserve_delivery_name(
    warehouse: Warehouse, delivery: DataFrame, name: str
) -> None:
    fingerprint_folder = Folder(
        warehouse.spark, f"{warehouse.path}/alarm_changes/_fingerprints"
    )
    columns = [column for column in SAMPLE_COLUMNS if column in delivery.columns]
    (digest,) = delivery.agg(fingerprint(columns)).first()
    if not fingerprint_folder.has(name):
        fingerprint_folder.add_file(name, digest)
    elif fingerprint_folder.read_text(name) != digest:
        raise DeliveryNameConflictError(
            f"another delivery is already named {name!r}; choose a new name"
        )


def _update_features(
    warehouse: Warehouse, delivery: DataFrame, settings: FeatureSettings
) -> _FeatureUpdate:
    """Upsert or delete the feature rows of stale buckets by rewriting their date partitions."""
    store = warehouse.samples()
    table = warehouse.features(settings)
    table.require()
    if _RATE not in table.schema().names:
        raise ValueError(
            "only a feature table with temp_motor1_1_mean can be refreshed"
        )
    store.recover()
    table.recover()
    delivery_keys = staged(delivery.select(*REPLACEMENT_KEY).distinct(), "resent")
    replaced = _replaced_buckets(store, delivery_keys, settings)
    stale_runs, new_features = _recompute_buckets(
        store, delivery, delivery_keys, replaced, settings
    )
    changed_rates = _changed_rates(table, stale_runs, new_features)

    # Drop the stale runs and correct the rates that follow them in one pass over the stored rows.
    rate_updates = changed_rates.filter("is_stored").selectExpr(
        "locoid AS unit", "ts AS first_ts", "ts AS last_ts", "new"
    )
    changes = staged(union_all([stale_runs, rate_updates]), "edits")
    dates = get_distinct_dates(with_date(changes, "first_ts"))
    existing = table.read(dates)
    retained = table.joined(existing, changes, _run_join_condition(), "left").filter(
        "unit IS NULL OR new IS NOT NULL"
    )
    upserts = union_all([existing.limit(0), with_date(new_features)]).join(
        changed_rates, BUCKET_KEY, "left"
    )
    columns = table.schema().names
    retained, upserts = (
        _with_new_rate(rows).select(*columns) for rows in (retained, upserts)
    )
    table.rewrite_partitions(
        table.group(upserts), may_empty=dates, grouped=True, carried=retained
    )
    return _FeatureUpdate(replaced, stale_runs, dates)


def _replaced_buckets(
    store: SampleStore, delivery_keys: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Return the buckets covered by the stored version of each redelivered log, with its ``lot``."""
    ts = get_bucket_start("devicetime", settings.width_minutes).alias("ts")
    buckets = store.read_logs(delivery_keys).select(
        *REPLACEMENT_KEY, "lot", "locoid", ts
    )
    with write_limits(buckets.sparkSession):
        return staged(buckets.distinct(), "replaced")


def _recompute_buckets(
    store: SampleStore,
    delivery: DataFrame,
    delivery_keys: DataFrame,
    replaced: DataFrame,
    settings: FeatureSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return runs of buckets that lose or gain samples, and new features for the non-empty ones."""
    measures = select_measures(settings.measures)
    columns = required_columns(measures)
    ts = get_bucket_start("devicetime", settings.width_minutes).alias("ts")
    affected_buckets = replaced.select(*BUCKET_KEY).unionByName(
        delivery.select("locoid", ts)
    )
    stale_runs = staged(
        _collapse_into_runs(affected_buckets.distinct(), settings.width_minutes),
        "stale",
    )

    last_minute = add_minutes(col("last_ts"), settings.width_minutes - 1)
    date_col = explode(sequence(to_date("first_ts"), to_date(last_minute))).alias(
        "date"
    )
    retained_samples = (
        store.read(get_distinct_dates(stale_runs.select(date_col)))
        .join(delivery_keys, REPLACEMENT_KEY, "left_anti")
        .select(*columns, ts)
        .join(stale_runs, _run_join_condition(), "left_semi")
        .drop("ts")
    )
    samples = retained_samples.unionByName(delivery.select(*columns))
    buckets = features.measure_buckets(samples, measures, settings)
    with write_limits(buckets.sparkSession):
        return stale_runs, staged(
            features.with_energy_efficiency(buckets, settings), "fresh"
        )


def _changed_rates(
    table: StoredTable, stale_runs: DataFrame, new_features: DataFrame
) -> DataFrame:
    """Return the ``new`` temperature rates that differ from the stored ones.

    Recomputed buckets have no stored rate yet. The row after a changed one may be days later, so
    four columns are read over the full history of the affected units.
    """
    series_columns = [*BUCKET_KEY, "temp_motor1_1_mean"]
    unchanged = (
        table.read()
        .select(
            *series_columns,
            col(_RATE).alias("stored_rate"),
            lit(True).alias("is_stored"),
        )
        .join(_distinct_units(stale_runs), "locoid", "left_semi")
        .join(stale_runs, _run_join_condition(), "left_anti")
    )
    merged = unchanged.unionByName(
        new_features.select(*series_columns), allowMissingColumns=True
    )
    changed = features.with_temperature_rate(merged).filter(
        f"NOT ({_RATE} <=> stored_rate)"
    )
    return staged(
        changed.select(*BUCKET_KEY, "is_stored", struct(_RATE).alias("new")), "rates"
    )


def _with_new_rate(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_RATE, expr(f"IF(new IS NULL, {_RATE}, new.{_RATE})"))


def _collapse_into_runs(buckets: DataFrame, width_minutes: int) -> DataFrame:
    """Collapse distinct buckets into contiguous runs per ``unit``, ``first_ts`` to ``last_ts``.

    A log covers far fewer runs than buckets, so the runs can be broadcast even for a large
    delivery. Runs are split at hour boundaries to keep the join key selective for very busy units.
    """
    buckets = buckets.selectExpr(
        "locoid AS unit", "DATE(ts) AS date", "hour(ts) AS hour", "ts"
    )
    return (
        group_into_runs(buckets, ["unit", "date", "hour"], width_minutes)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select("unit", "first_ts", "last_ts")
    )


def _run_join_condition() -> Column:
    """Return the range join condition that matches a bucket to the run containing it."""
    same_hour = (
        "locoid = unit AND DATE(ts) = DATE(first_ts) AND hour(ts) = hour(first_ts)"
    )
    return expr(f"{same_hour} AND ts BETWEEN first_ts AND last_ts")


def _distinct_units(runs: DataFrame) -> DataFrame:
    return runs.selectExpr("unit AS locoid").distinct()
