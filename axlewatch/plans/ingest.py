"""Load CSV logs into the sample store."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from axlewatch.functions.concurrency import run_concurrently
from axlewatch.functions.rows import fingerprint
from axlewatch.operators import log_records
from axlewatch.plans.warehouse import Warehouse
from axlewatch.sources.scratch import staged
from axlewatch.sources.write_limits import write_limits

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A validated batch of log files.

    ``files`` holds each file's validation result and row counts, ``rejected_lines`` the validation
    errors, ``extra_columns`` the type of each undeclared column, and ``samples`` the rows to store.
    ``fingerprint`` changes whenever a file name, header or record changes.
    """

    files_found: int
    files_accepted: int
    fingerprint: str
    records_by_date: dict[date, int]
    files: DataFrame
    rejected_lines: DataFrame
    extra_columns: DataFrame
    samples: DataFrame


def validate_delivery(records: DataFrame) -> Delivery:
    """Validate parsed logs, reading them only once so the stored data matches what was checked."""
    with write_limits(records.sparkSession):
        records = staged(records, "records")
        summary = staged(log_records.summarize(records), "summary")
    files = log_records.file_validation_results(summary)
    extra_columns = log_records.extra_column_types(summary)
    (
        (files_found, files_accepted, rows_read, rows_stored, digest),
        date_counts,
        extra_column_rows,
    ) = run_concurrently(
        records.sparkSession,
        log_records.delivery_totals(files, fingerprint(files.columns)).first,
        log_records.records_by_date(summary).collect,
        extra_columns.collect,
    )
    logger.info(
        "accepted %d of %d CSV files, with %d of %d rows",
        files_accepted,
        files_found,
        rows_stored,
        rows_read,
    )
    return Delivery(
        files_found=files_found,
        files_accepted=files_accepted,
        fingerprint=digest,
        records_by_date=dict(date_counts),
        files=files,
        rejected_lines=log_records.rejected_records(records),
        extra_columns=extra_columns.drop("spelling"),
        samples=log_records.accepted_samples(
            records, summary, sorted(extra_column_rows)
        ),
    )


def ingest(records: DataFrame, warehouse: Warehouse, name: str = "") -> Delivery:
    """Validate parsed logs and merge the accepted files, replacing their previously loaded rows.

    Validation results are recorded in the ledger under ``name``. Nothing is written if there are
    no CSV files. An interrupted run can be completed by rerunning it.
    """
    delivery = validate_delivery(records)
    if not delivery.files_found:
        logger.warning("no CSV files to ingest")
        return delivery
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.samples().merge(delivery.samples, delivery.records_by_date),
        lambda: record_validation_results(delivery, warehouse, name),
    )
    return delivery


def record_validation_results(
    delivery: Delivery, warehouse: Warehouse, name: str
) -> None:
    """Record a delivery in the ledger, treating an identical name and content as a rerun."""
    delivery_key = f"{name} {delivery.fingerprint}"
    warehouse.ledger().record(delivery_key, delivery.files, delivery.rejected_lines)


def read_file_load_history(warehouse: Warehouse) -> DataFrame:
    """Return the status (e.g. repaired or broken) and stored sample stats of each delivered log."""
    ledger = warehouse.ledger()
    return log_records.file_load_history(
        ledger.verdicts(), ledger.quarantine(), warehouse.samples().read()
    )


def stored_file_stats(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Return an ingested delivery's per-file validation result, stored row count and time range."""
    samples = warehouse.samples().read() if delivery.files_found else delivery.samples
    return log_records.with_stored_sample_stats(delivery.files, samples)


def stored_extra_columns(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Return an ingested delivery's undeclared columns with their types in the stored schema.

    A stored type is wider than the delivery's own if another delivery required type widening.
    """
    if not delivery.files_found:
        return delivery.extra_columns
    stored_types = dict(warehouse.samples().read().dtypes)
    names = [
        row.column_name
        for row in delivery.extra_columns.select("column_name").collect()
    ]
    type_rows = [(name, stored_types[log_records.stored_name(name)]) for name in names]
    types_df = warehouse.spark.createDataFrame(
        type_rows, "column_name string, stored_type string"
    )
    return delivery.extra_columns.drop("stored_type").join(types_df, "column_name")
