"""Queries that read, validate and ingest raw CSV logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from axlewatch.functions.concurrency import run_concurrently
from axlewatch.operators import log_records
from axlewatch.operators.sample_audits import date_inventory, store_inventory
from axlewatch.plans.ingest import ingest, read_file_load_history, stored_extra_columns
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import inputs
from axlewatch.queries.common_sql import (
    DECLARED_NAMES_SQL,
    INVENTORY_SQL,
    LOGS_SQL,
    expand_template,
    log_records_sql,
)
from axlewatch.schema import CHANNELS, DECLARED_COLUMNS, SAMPLE_COLUMNS
from axlewatch.sources.archive import restore_logs
from axlewatch.sources.csv_logs import (
    LogFolder,
    parse_archived_headers,
    parse_archived_records,
)
from axlewatch.sources.sample_store import create_empty_samples
from axlewatch.sources.scratch import (
    create_temporary_folder,
    scratch_folder,
    scratch_scope,
    staged,
)
from axlewatch.streaming.replay import replay_logs


def restore_log_folder(
    spark: SparkSession, data_dir: str, archive_name: str = "log_files"
) -> LogFolder:
    """Restore the logs in an archive table to a new scratch folder."""
    log_dir = scratch_folder(spark, "logs")
    restore_logs(inputs.table(spark, data_dir, archive_name), log_dir)
    return LogFolder(spark, log_dir)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_archived_records(inputs.table(spark, data_dir, "log_files"))


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared columns of all logs, accepted or not, with non-finite values as null."""
    records_df = _records(spark, data_dir).filter("line_no > 0")
    return records_df.select("file_path", "line_no", *DECLARED_COLUMNS)


CSV_TYPED_SCAN_SQL = f"""
WITH {LOGS_SQL}
SELECT * EXCLUDE (reason) REPLACE ({expand_template("if(isfinite(#), #, NULL) AS #", CHANNELS)})
FROM records"""


def csv_legacy_encoding_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and non-null values of undeclared columns, decoded from cp1252."""
    exploded_extras = explode("extras").alias("column_name", "text")
    return (
        _records(spark, data_dir)
        .select("file_path", "line_no", exploded_extras)
        .dropna()
    )


CSV_LEGACY_ENCODING_SCAN_SQL = f"""
WITH {LOGS_SQL}
SELECT file_path, line_no, name AS column_name, text FROM cells
WHERE text IS NOT NULL AND name NOT IN {DECLARED_NAMES_SQL}"""


def csv_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and time range per CSV file and unit in a landing folder."""
    return log_records.file_unit_stats(restore_log_folder(spark, data_dir).read())


CSV_DIRECTORY_SCAN_SQL = f"""
WITH {LOGS_SQL}
SELECT file_path, locoid, count(*) AS records, min(devicetime) AS first_time,
    max(devicetime) AS last_time
FROM records GROUP BY ALL"""


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and row counts of each log file in a folder."""
    return log_records.file_audit(restore_log_folder(spark, data_dir).read())


INGEST_FILE_AUDIT_SQL = (
    f"WITH {LOGS_SQL} SELECT file_path, ok, records, stored_rows FROM files"
)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row delivery summary: files found and accepted, rows read and stored."""
    return log_records.delivery_totals(
        log_records.file_audit(_records(spark, data_dir))
    )


INGEST_AUDIT_SQL = f"""
WITH {LOGS_SQL}
SELECT count(*) AS files_found, count(*) FILTER (ok) AS files_accepted,
    {expand_template("coalesce(sum(#), 0)::BIGINT AS #", ["records", "stored_rows"])}
FROM files"""


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that cause file rejections, and return their positions and reasons."""
    rejected_df = log_records.rejected_records(_records(spark, data_dir))
    return (
        Warehouse.temporary(spark)
        .table("ingest/quarantine")
        .overwrite(rejected_df)
        .drop("line")
    )


CSV_REJECTED_RECORDS_SQL = f"""
WITH {LOGS_SQL}
SELECT file_path, line_no, reason FROM records JOIN files USING (file_path)
WHERE has_time AND reason IS NOT NULL
UNION ALL SELECT file_path, 0, 'header' FROM files WHERE NOT has_time"""


def flag_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which undeclared columns of each accepted log are 0/1 flags."""
    return log_records.detect_flag_columns(_records(spark, data_dir))


_EXTRA_CELLS_SQL = f"""{LOGS_SQL},
extra_cells AS (
    SELECT file_path, name AS column_name, text, number
    FROM (SELECT DISTINCT file_path, unnest(names) AS name FROM headers)
    JOIN files USING (file_path) LEFT JOIN cells USING (file_path, name)
    WHERE ok AND name NOT IN {DECLARED_NAMES_SQL}
)"""

FLAG_COLUMN_DETECTION_SQL = f"""
WITH {_EXTRA_CELLS_SQL}
SELECT file_path, column_name, count(text) AS filled,
    filled = count(*) FILTER (number IN (0, 1)) AS is_flag
FROM extra_cells GROUP BY file_path, column_name"""


def extra_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logs and return the stored data type of each undeclared column."""
    warehouse = Warehouse.temporary(spark)
    delivery = ingest(_records(spark, data_dir), warehouse)
    return stored_extra_columns(delivery, warehouse)


EXTRA_COLUMN_TYPES_SQL = f"""
WITH {_EXTRA_CELLS_SQL}
SELECT column_name, count(DISTINCT file_path) AS files, count(text) AS filled,
    CASE filled
        WHEN count(*) FILTER (number IN (0, 1)) THEN 'tinyint'
        WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?[0-9]+'))
            THEN 'bigint'
        WHEN count(number) THEN 'double'
        ELSE 'string'
    END AS stored_type
FROM extra_cells GROUP BY column_name"""


def legacy_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the crew remarks in accepted logs and count each distinct value."""
    return log_records.text_value_counts(_records(spark, data_dir), "remark")


LEGACY_TEXT_VALUES_SQL = f"""
WITH {LOGS_SQL}
SELECT text AS remark, count(*) AS records, count(DISTINCT locoid) AS units,
    len(regexp_extract_all(text, chr(65533)))::INT AS replaced_chars
FROM cells JOIN records USING (file_path, line_no) JOIN files USING (file_path)
WHERE ok AND name = 'remark' AND text IS NOT NULL GROUP BY text"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each distinct header with its missing and undeclared columns."""
    return log_records.header_drift(
        parse_archived_headers(inputs.table(spark, data_dir, "log_files"))
    )


CSV_HEADER_DRIFT_SQL = f"""
WITH {LOGS_SQL}
SELECT array_to_string(names, ',') AS header, count(*) AS files,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen,
    coalesce(array_to_string(list_sort(
        list_filter({DECLARED_NAMES_SQL}, lambda n: n NOT IN names)
    ), ';'), '') AS missing_columns,
    coalesce(array_to_string(list_sort(
        list_filter(list_distinct(names), lambda n: n NOT IN {DECLARED_NAMES_SQL})
    ), ';'), '') AS extra_columns
FROM headers JOIN logs USING (file_path) GROUP BY names"""


def ingest_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder of logs into a new sample store, and read the store back."""
    return _ingest_and_read_samples(spark, data_dir, "log_files").select(
        *SAMPLE_COLUMNS
    )


INGEST_CSV_FOLDER_SQL = (
    f"WITH {LOGS_SQL} SELECT {expand_template('#', SAMPLE_COLUMNS)} FROM samples"
)


def reingest_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two deliveries into one store and return its inventory by source file and date."""
    return store_inventory(
        _ingest_and_read_samples(spark, data_dir, "log_files", "log_files_resent")
    )


REINGEST_RESENT_FILES_SQL = f"""
WITH earlier AS (WITH {LOGS_SQL} {INVENTORY_SQL}),
later AS (WITH {log_records_sql("log_files_resent")} {INVENTORY_SQL})
FROM later UNION ALL FROM earlier ANTI JOIN later USING (source_file, date)"""


def delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two deliveries and return each log file's load status and row counts."""
    warehouse = _ingest_archives(spark, data_dir, "log_files", "log_files_resent")
    return (
        read_file_load_history(warehouse)
        if warehouse
        else spark.createDataFrame([], _LEDGER_SCHEMA)
    )


_LEDGER_SCHEMA = (
    "file_path string, deliveries int, status string, stored_rows bigint, carried_rows bigint, "
    "quarantined bigint"
)

_VERSIONS_SQL = """
SELECT file_path, ok, stored_rows AS own_rows, if(has_time, count(reason), 1) AS bad_lines
FROM files LEFT JOIN records USING (file_path) GROUP BY file_path, ok, stored_rows, has_time"""

DELIVERY_LEDGER_SQL = f"""
WITH versions AS (
    SELECT *, 1 AS delivery FROM (WITH {LOGS_SQL} {_VERSIONS_SQL})
    UNION ALL SELECT *, 2 FROM (WITH {log_records_sql("log_files_resent")} {_VERSIONS_SQL})
), held AS (
    SELECT source_file || '.csv' AS file_path, sum(row_count)::BIGINT AS held_rows
    FROM ({REINGEST_RESENT_FILES_SQL}) GROUP BY 1
)
SELECT file_path, count(*)::INT AS deliveries,
    CASE WHEN bool_and(ok) THEN 'loaded' WHEN NOT bool_or(ok) THEN 'rejected'
        WHEN arg_min(ok, delivery) THEN 'stale' ELSE 'repaired' END AS status,
    coalesce(held_rows, 0) AS stored_rows,
    stored_rows - arg_max(own_rows, delivery) AS carried_rows,
    arg_max(bad_lines, delivery) AS quarantined
FROM versions LEFT JOIN held USING (file_path) GROUP BY file_path, held_rows"""


def compact_sample_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store in batches, compact its small files and return row and file counts per date."""
    warehouse = Warehouse.temporary(spark)
    replay_logs(inputs.table(spark, data_dir, "log_files"), warehouse)
    store = warehouse.samples()
    before_df = staged(store.files_by_date(), "files").selectExpr(
        "date", "files AS files_before"
    )
    store.compact()
    after_df = store.files_by_date().toDF("date", "files_after", "bytes_after")
    return date_inventory(store.read()).join(before_df, "date").join(after_df, "date")


def _ingest_archives(
    spark: SparkSession, data_dir: str, *archive_names: str
) -> Warehouse | None:
    """Ingest each archive as a delivery into a new warehouse; return None if there are no logs."""
    warehouse = Warehouse.temporary(spark)
    files_found = 0
    for archive_name in archive_names:
        with scratch_scope():
            temp_dir = create_temporary_folder(spark, "logs")
            restore_logs(inputs.table(spark, data_dir, archive_name), temp_dir.path)
            run_ingest = partial(
                ingest, LogFolder(spark, temp_dir.path).read(), warehouse, archive_name
            )
            # The lines are already staged, so the many restored logs can be deleted during parsing.
            delivery, _ = run_concurrently(spark, run_ingest, temp_dir.remove)
            files_found += delivery.files_found
    return warehouse if files_found else None


def _ingest_and_read_samples(
    spark: SparkSession, data_dir: str, *archive_names: str
) -> DataFrame:
    warehouse = _ingest_archives(spark, data_dir, *archive_names)
    return warehouse.samples().read() if warehouse else create_empty_samples(spark)
