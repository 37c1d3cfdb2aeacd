"""Validate parsed CSV records per file and convert the records of accepted files into samples.

A single invalid record rejects the whole file: a partially corrupt log cannot be trusted, and a
corrected copy can be redelivered.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    regexp_count,
    regexp_replace,
    sort_array,
    to_date,
    try_element_at,
    when,
)

from axlewatch.functions import csv_text
from axlewatch.functions.numeric import total
from axlewatch.functions.rows import quote_identifier, string_literal
from axlewatch.operators.cleaning import (
    nullify_zero_fixes,
    drop_null_timestamps,
    with_date,
)
from axlewatch.schema import (
    DECIMAL_TEXT,
    DECLARED_COLUMNS,
    EXTRA_TYPES,
    RESERVED_COLUMNS,
    SIBLING_SEPARATOR,
    TEXT,
)
from axlewatch.sources.scratch import staged


def _is_file_valid() -> Column:
    return bool_and(col("reason").isNull())


def _source_file() -> Column:
    return regexp_replace("file_path", r"\.csv\z", "").alias("source_file")


def summarize(records: DataFrame) -> DataFrame:
    """Aggregate validation statistics by file, date and undeclared column.

    Rows with a null ``column_name`` hold the record-level statistics.
    """
    text = col("text")
    is_bit = text.isin("0", "1")
    number = col("number")

    def all_match(condition: Column) -> Column:
        return count_if(condition) == count(text)

    null_entry = "named_struct('key', STRING(NULL), 'value', STRING(NULL))"
    entries_sql = f"inline(concat(array({null_entry}), map_entries(extras))) AS (column_name, text)"
    record_columns = [
        "file_path",
        "line_no",
        "reason",
        "checksum",
        "time_format",
        "devicetime",
    ]
    return (
        records.selectExpr(*record_columns, entries_sql)
        # Most values are 0/1 flags, which need no parsing.
        .withColumn("number", when(~is_bit, csv_text.parse_number(text, "double")))
        .groupBy(
            "file_path",
            "time_format",
            to_date("devicetime").alias("date"),
            "column_name",
        )
        .agg(
            _is_file_valid().alias("ok"),
            count_if(col("line_no") > 0).alias("records"),
            bit_xor("checksum").alias("checksum"),
            count(text).alias("filled"),
            all_match(is_bit | (number == 0) | (number == 1)).alias("fits_tinyint"),
            all_match(is_bit | csv_text.is_integer(text)).alias("fits_bigint"),
            all_match(is_bit | number.isNotNull()).alias("fits_double"),
            all_match(is_bit | text.rlike(r"^-?[1-9]\d*$")).alias("prints_as_integer"),
            all_match(number.cast("string") == text).alias("prints_as_double"),
        )
    )


def file_validation_results(summary: DataFrame) -> DataFrame:
    """Return each file's :func:`file_audit` columns, ``checksum`` and stored ``time_format``."""
    timestamped_count = total(when(col("date").isNotNull(), col("records")))
    return (
        summary.filter("column_name IS NULL")
        .groupBy("file_path", "time_format")
        .agg(
            bool_and("ok").alias("ok"),
            F.sum("records").alias("records"),
            when(bool_and("ok"), timestamped_count).otherwise(0).alias("stored_rows"),
            bit_xor("checksum").alias("checksum"),
        )
        .withColumn("time_format", expr("IF(stored_rows > 0, time_format, NULL)"))
    )


def records_by_date(summary: DataFrame) -> DataFrame:
    """Count the records in a summary by date, including those from rejected files."""
    return (
        summary.filter("column_name IS NULL AND date IS NOT NULL")
        .groupBy("date")
        .sum("records")
    )


def file_audit(records: DataFrame) -> DataFrame:
    """Return each file's validation status, record count and number of rows to store."""
    return records.groupBy("file_path").agg(
        _is_file_valid().alias("ok"),
        count_if(col("line_no") > 0).alias("records"),
        when(_is_file_valid(), count("devicetime")).otherwise(0).alias("stored_rows"),
    )


def delivery_totals(audit: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a :func:`file_audit` result into one row of totals, plus any ``extra_aggs``."""
    return audit.agg(
        count("*").alias("files_found"),
        count_if("ok").alias("files_accepted"),
        total("records").alias("records"),
        total("stored_rows").alias("stored_rows"),
        *extra_aggs,
    )


def with_stored_sample_stats(files: DataFrame, samples: DataFrame) -> DataFrame:
    """Add each file's ``stored_rows``, ``first_time`` and ``last_time`` from the stored samples."""
    stats = samples.groupBy("source_file").agg(
        count("*").alias("stored_rows"),
        F.min("devicetime").alias("first_time"),
        F.max("devicetime").alias("last_time"),
    )
    keyed = files.drop("stored_rows").select("*", _source_file())
    return (
        keyed.join(stats, "source_file", "left")
        .drop("source_file")
        .fillna(0, ["stored_rows"])
    )


def file_load_history(
    ledger: DataFrame, quarantine: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return each ledger file's delivery count, status, and stored and quarantined row counts.

    A file is ``loaded`` if every version was accepted and ``rejected`` if none was. Otherwise it is
    ``repaired`` if the latest version was accepted and ``stale`` if not. ``carried_rows`` counts
    the stored rows that come from an earlier version.
    """
    status = (
        when(bool_and("ok"), "loaded")
        .when(max_by("ok", "delivery"), "repaired")
        .when(bool_or("ok"), "stale")
        .otherwise("rejected")
    )
    files = ledger.groupBy("file_path").agg(
        count_distinct("identity").cast("int").alias("deliveries"),
        status.alias("status"),
        max_by("stored_rows", "delivery").alias("latest_rows"),
    )
    return (
        with_stored_sample_stats(files, samples)
        .join(quarantine.groupBy("file_path").count(), "file_path", "left")
        .selectExpr(
            "file_path",
            "deliveries",
            "status",
            "stored_rows",
            "stored_rows - latest_rows AS carried_rows",
            "coalesce(count, 0) AS quarantined",
        )
    )


def file_unit_stats(records: DataFrame) -> DataFrame:
    """Return the record count and time range per file and unit, including rejected files."""
    return (
        records.filter("line_no > 0")
        .groupBy("file_path", "locoid")
        .agg(
            count("*").alias("records"),
            F.min("devicetime").alias("first_time"),
            F.max("devicetime").alias("last_time"),
        )
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the lines that failed validation. An invalid header is listed once, as line 0."""
    return records.filter(
        "reason != 'header' OR (reason = 'header' AND line_no = 0)"
    ).select("file_path", "line_no", "reason", "line")


def accepted_samples(
    records: DataFrame, summary: DataFrame, extras: Iterable[Row]
) -> DataFrame:
    """Return cleaned samples from accepted files, with types from :func:`extra_column_types`."""
    rejected_files = summary.filter("column_name IS NULL AND NOT ok").select(
        "file_path"
    )
    accepted_records = records.join(rejected_files, "file_path", "left_anti")
    samples = accepted_records.select(_source_file(), *DECLARED_COLUMNS, "extras")
    samples = with_date(nullify_zero_fixes(drop_null_timestamps(samples)), "devicetime")
    extra_exprs = (column for extra in extras for column in _stored_columns(extra))
    return samples.selectExpr(*samples.drop("extras").columns, *extra_exprs)


def stored_name(header_name: str) -> str:
    """Return an undeclared column's stored name, appending ``_`` if it is empty or reserved."""
    is_reserved = (
        header_name.rstrip("_") in ("", *RESERVED_COLUMNS)
        or SIBLING_SEPARATOR.lower() in header_name
    )
    return f"{header_name}_" if is_reserved else header_name


def _stored_columns(extra: Row) -> Iterator[str]:
    """Yield SQL for an undeclared column's typed value, plus its raw text if the cast is lossy."""
    name = stored_name(extra.column_name)
    dtype = extra.stored_type
    text = f"try_element_at(extras, {string_literal(extra.column_name)})"
    value = (
        f"TINYINT(DOUBLE({text}))" if dtype == "tinyint" else f"CAST({text} AS {dtype})"
    )
    yield f"{value} AS {quote_identifier(name)}"
    if extra.spelling:
        text_if_lossy = f"IF(STRING({value}) = {text}, NULL, {text})"
        yield f"{text_if_lossy} AS {quote_identifier(name + SIBLING_SEPARATOR + extra.spelling)}"


def detect_flag_columns(records: DataFrame) -> DataFrame:
    """Count values per accepted file and undeclared column, and check whether all are 0 or 1."""
    return _extra_columns_by_file(summarize(records)).select(
        "file_path", "column_name", "filled", col("fits_tinyint").alias("is_flag")
    )


def extra_column_types(summary: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each undeclared column across all accepted files.

    ``spelling`` is the suffix of the sibling column that preserves raw text if the cast is lossy.
    """
    *numeric_types, widest_type = EXTRA_TYPES
    candidate_types = [
        when(bool_and(f"fits_{dtype}"), dtype) for dtype in numeric_types
    ]
    sibling_suffix = (
        when(bool_and("fits_bigint"), when(~bool_and("prints_as_integer"), TEXT))
        .when(bool_and("fits_tinyint"), DECIMAL_TEXT)
        .when(bool_and("fits_double") & ~bool_and("prints_as_double"), TEXT)
    )
    return (
        _extra_columns_by_file(summary)
        .groupBy("column_name")
        .agg(
            count("*").alias("files"),
            F.sum("filled").alias("filled"),
            coalesce(*candidate_types, lit(widest_type)).alias("stored_type"),
            sibling_suffix.alias("spelling"),
        )
    )


def _extra_columns_by_file(summary: DataFrame) -> DataFrame:
    checks = (
        bool_and(name).alias(name)
        for name, dtype in summary.dtypes
        if dtype == "boolean"
    )
    # Every record lists all of its file's extra columns, so each group's `ok` covers the whole file.
    return (
        summary.filter("column_name IS NOT NULL")
        .groupBy("file_path", "column_name")
        .agg(F.sum("filled").alias("filled"), *checks)
        .filter("ok")
    )


def text_value_counts(records: DataFrame, column: str = "remark") -> DataFrame:
    """Count records and units per distinct value of an undeclared column in accepted files.

    ``replaced_chars`` is the number of Unicode replacement characters in the value.
    """
    text = try_element_at("extras", lit(column)).alias("text")
    counts = staged(
        records.groupBy("file_path", "locoid", text).agg(
            count("*").alias("records"), _is_file_valid().alias("ok")
        ),
        "texts",
    )
    rejected_files = counts.filter(~col("ok")).select("file_path").distinct()
    return (
        counts.filter(col("text").isNotNull())
        .join(rejected_files, "file_path", "left_anti")
        .groupBy("text")
        .agg(F.sum("records").alias("records"), count_distinct("locoid").alias("units"))
        .withColumn("replaced_chars", regexp_count("text", lit("\ufffd")))
        .withColumnRenamed("text", column)
    )


def header_drift(headers: DataFrame) -> DataFrame:
    """Report schema drift per distinct header: when it was seen, and missing or extra columns."""
    declared = lit(list(DECLARED_COLUMNS))

    def join_sorted(names: Column) -> Column:
        return array_join(sort_array(names), ";")

    header_stats = headers.groupBy(array_join("names", ",").alias("header")).agg(
        count("names").alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        join_sorted(array_except(declared, F.min("names"))).alias("missing_columns"),
        join_sorted(array_except(F.min("names"), declared)).alias("extra_columns"),
    )
    return header_stats.filter("files > 0")
