"""Parse cp1252 CSV logs into typed, validated *records*, using each file's own header.

A record is one non-empty line after the header:

==========================  ======================================================================
``file_path``, ``line_no``  source location; 1-based, counting the header and empty lines
``reason``                  validation failure that rejects the file; null for a valid line
``line``                    raw line text, set only when ``reason`` is set
``checksum``                hash of the line number and text
``time_format``             the file's timestamp format: the first to match its first timestamp
39 declared columns         null if missing, non-finite, unparseable or absent from the header
``extras``                  undeclared columns, as a map from name to text
==========================  ======================================================================

Every file also has a placeholder row with ``line_no`` 0 and no values, so that empty and
header-only files appear in the output.

Spark's CSV source applies one schema to all files in a scan and provides no line numbers, so the
logs are scanned once as text instead. One aggregation computes each block's first line number and
its file's header. That metadata is joined back to the lines, which are then split, mapped to
columns and validated with column expressions. A file's result depends only on its own content.

Logs are read from a folder or from an *archive*, a table of ``file_path``, ``modified_at`` and
``content``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    endswith,
    explode,
    expr,
    get,
    length,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from axlewatch.functions import csv_text
from axlewatch.functions.concurrency import run_concurrently
from axlewatch.functions.csv_text import FieldSplitter, count_commas, has_quotes
from axlewatch.functions.numeric import finite_sql
from axlewatch.functions.rows import string_literal
from axlewatch.functions.time_formats import ISO, parse_timestamp
from axlewatch.functions.windows import whole
from axlewatch.schema import CHANNELS, DECLARED_COLUMNS
from axlewatch.sources import log_lines
from axlewatch.sources.files import Folder
from axlewatch.sources.scratch import staged
from axlewatch.sources.write_limits import write_limits

# Matches Spark's CSV column limit. A wider first line is an invalid header and rejects the file.
MAX_COLUMNS = 20_480

# Below this many lines per task, shuffling costs more than parsing in place.
_LEAST_SHARE = 2_000
# Number of low bits in ``place`` that hold the row index within a partition.
_ROW_BITS = 33
# Number of lines to search for a log's first timestamp before falling back to the whole log.
_OPENING_LINES = 4

_BLOCK = ["file_path", "block"]
_KEYS = ("locoid", "devicetime", "faultnum")

# Line-level validation failures that reject the whole file. The first match takes precedence.
_REASON = """CASE
    WHEN lacks_time_column THEN 'header'
    WHEN line_no = 0 THEN NULL
    WHEN has_too_many_fields THEN 'too_many_fields'
    WHEN locoid IS NULL THEN 'locoid'
    WHEN faultnum IS NULL THEN 'faultnum'
    WHEN has_time AND devicetime IS NULL THEN 'devicetime'
    WHEN exists(readings, reading -> reading IS NULL) THEN 'reading'
END"""


@dataclass(frozen=True)
class LogFolder:
    """Reader for the top-level ``*.csv`` files in a drop folder.

    ``time_formats`` lists the accepted timestamp formats: ``ISO`` or patterns supported by
    :mod:`axlewatch.functions.time_formats`. Spark lists the folder and splits large logs by
    ``spark.sql.files.maxPartitionBytes``, which does not affect the results.
    """

    spark: SparkSession
    path: str
    time_formats: Sequence[str] = (ISO,)

    def folder(self) -> Folder:
        folder = Folder(self.spark, self.path)
        if not folder.has("."):
            raise FileNotFoundError(f"there is no folder {self.path}")
        return folder

    def read(self) -> DataFrame:
        """Read records from all logs currently in the folder."""
        return parse_records(
            materialize_lines(log_lines.read_folder_lines(self.folder())),
            self.time_formats,
        )


def parse_archived_records(
    archive: DataFrame, time_formats: Sequence[str] = (ISO,)
) -> DataFrame:
    """Parse an archive's top-level ``*.csv`` files into records."""
    return parse_records(
        materialize_lines(log_lines.read_archived_lines(archive)), time_formats
    )


def parse_archived_headers(archive: DataFrame) -> DataFrame:
    """Return each archived log's ``file_path``, ``modified_at`` and header ``names``, if any."""
    blocks = _compute_block_metadata(
        _decode_lines(log_lines.read_archived_lines(archive))
    )
    headers = blocks.filter("opens_file AND header != ''")
    names = headers.select(
        "file_path", _parse_header_names(_build_splitter(blocks)).alias("names")
    )
    file_metadata = log_lines.filter_archived_logs(archive).select(
        "file_path", "modified_at"
    )
    return file_metadata.join(names, "file_path", "left")


def materialize_lines(lines: DataFrame) -> DataFrame:
    """Decode and stage :mod:`~axlewatch.sources.log_lines` rows in one pass, preserving order."""
    with write_limits(lines.sparkSession):
        return staged(_decode_lines(lines), "lines")


def parse_records(lines: DataFrame, time_formats: Sequence[str] = (ISO,)) -> DataFrame:
    """Parse the output of :func:`materialize_lines` into records."""
    blocks = _compute_block_metadata(lines)
    splitter, balanced_lines = run_concurrently(
        lines.sparkSession,
        lambda: _build_splitter(blocks),
        lambda: _repartition_if_skewed(lines, blocks),
    )
    layouts = staged(_build_header_layouts(blocks, splitter), "layouts")
    blocks = blocks.select(
        *_BLOCK, "opens_file", "first_place", "first_no", "header_no", "layout"
    )

    def parse_blocks(block_metadata: DataFrame) -> DataFrame:
        return _map_fields_to_columns(
            _add_line_numbers(balanced_lines, block_metadata).join(layouts, "layout"),
            splitter,
        )

    if len(time_formats) == 1:
        return _validate_records(
            parse_blocks(blocks).withColumn("format_no", lit(0)), time_formats
        )
    leading_rows = parse_blocks(blocks).filter(
        col("line_no") <= col("header_no") + _OPENING_LINES
    )
    leading_times = staged(_first_times(leading_rows), "first-times")
    unresolved_blocks = staged(
        blocks.join(leading_times, "file_path", "left_anti"), "undecided"
    )
    first_times = leading_times.unionByName(
        _first_times(parse_blocks(unresolved_blocks))
    )
    formats = first_times.select(
        "file_path", _first_matching_format_index(time_formats)
    )
    with_formats = blocks.join(formats, "file_path", "left").fillna(0, ["format_no"])
    return _validate_records(
        parse_blocks(staged(with_formats, "formats")), time_formats
    )


def _decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each ``line``, strip its line ending and add ``place``, consecutive within a block."""
    content = col("content")
    size = length("content")
    stripped = content.substr(lit(1), size - endswith(content, lit(b"\r")).cast("int"))
    return lines.select(
        *_BLOCK,
        "file_size",
        monotonically_increasing_id().alias("place"),
        (size + 1).alias("bytes"),
        csv_text.decode_cp1252(stripped).alias("line"),
    )


def _compute_block_metadata(lines: DataFrame) -> DataFrame:
    """Compute each block's first row ID and line number, and its log's ``header`` and ``header_no``."""
    line = col("line")
    blocks = lines.groupBy(*_BLOCK).agg(
        F.min("place").alias("first_place"),
        F.count(line).alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.max("file_size").alias("file_size"),
        F.min(when(line != "", struct("place", line))).alias("opening"),
        F.max(when(has_quotes(line), count_commas(line))).alias("commas_with_quotes"),
    )
    ordered_window = Window.partitionBy("file_path").orderBy("block")
    file_window = whole(ordered_window)
    # The byte count is one too high if the last line has no trailing line feed.
    unread_bytes = F.max("file_size").over(file_window) - F.sum("bytes").over(
        file_window
    )
    numbered = blocks.withColumns(
        {
            "opens_file": row_number().over(ordered_window) == 1,
            "first_no": F.sum("lines").over(ordered_window) - col("lines") + 1,
            "lost_mark": unread_bytes >= len(log_lines.BYTE_ORDER_MARK) - 1,
            "commas_with_quotes": F.max("commas_with_quotes").over(file_window),
        }
    )
    header_candidate = expr(
        "struct(first_no + opening.place - first_place AS number, opening.line)"
    )
    first_line = F.min(when(col("opening").isNotNull(), header_candidate)).over(
        file_window
    )
    bom = lit(log_lines.BYTE_ORDER_MARK.decode("cp1252"))
    header_with_bom = concat_ws(
        "", bom, when(first_line["number"] == 1, first_line["line"])
    )
    with_headers = numbered.withColumns(
        {
            "header_no": when(col("lost_mark"), 1).otherwise(first_line["number"]),
            "header": coalesce(
                when(col("lost_mark"), header_with_bom), first_line["line"], lit("")
            ),
        }
    )
    return staged(
        with_headers.withColumn("layout", xxhash64("header")).drop("opening"), "blocks"
    )


def _repartition_if_skewed(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Repartition lines across all cores if one task read more than twice the per-core average.

    Spark packs the largest logs into one task, and parsing costs far more than reading. A delivery
    that is already balanced is not shuffled.
    """
    task_counts = blocks.groupBy(shiftright("first_place", _ROW_BITS)).agg(
        F.sum("lines").alias("read")
    )
    max_lines, total_lines = (
        count or 0 for count in task_counts.agg(F.max("read"), F.sum("read")).first()
    )
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    is_skewed = max_lines > 2 * max(total_lines / parallelism, _LEAST_SHARE)
    return lines.repartition(parallelism, "place") if is_skewed else lines


def _build_splitter(blocks: DataFrame) -> FieldSplitter:
    """Build a field splitter sized for the logs that contain quotes."""
    width = count_commas(col("header")) + 1
    max_sizes = blocks.filter("commas_with_quotes IS NOT NULL").agg(
        F.max(when(width <= MAX_COLUMNS, width)), F.max("commas_with_quotes")
    )
    return FieldSplitter(*(size or 0 for size in max_sizes.first()))


def _parse_header_names(splitter: FieldSplitter) -> Column:
    is_header = count_commas(col("header")) < MAX_COLUMNS
    names = splitter.fields(csv_text.lower_cp1252(col("header")))
    return when(is_header, names).otherwise(array())


def _build_header_layouts(blocks: DataFrame, splitter: FieldSplitter) -> DataFrame:
    """Compute 0-based column positions per distinct header. Duplicate names use the first match."""

    def find_positions(column_names: Column) -> Column:
        positions = transform(
            column_names, lambda name: array_position("names", name) - 1
        )
        return positions.cast("array<int>")

    extra_names = array_except("names", lit(list(DECLARED_COLUMNS)))
    return (
        blocks.select("layout", "header")
        .distinct()
        .withColumn("names", _parse_header_names(splitter))
        .select(
            "layout",
            "header",
            F.size("names").alias("width"),
            *(
                (array_position("names", key) - 1).alias(f"{key}_place")
                for key in _KEYS
            ),
            find_positions(lit(list(CHANNELS))).alias("channel_places"),
            extra_names.alias("extra_names"),
            find_positions(extra_names).alias("extra_places"),
        )
    )


def _add_line_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return data lines with their ``line_no``, plus each log's first row as placeholder line 0."""
    is_placeholder = expr("opens_file AND place = first_place")
    line_no = when(is_placeholder, 0).otherwise(expr("first_no + place - first_place"))
    numbered = lines.join(blocks, _BLOCK).withColumn("line_no", line_no)
    return numbered.filter("line_no = 0 OR (line_no > header_no AND line != '')")


def _map_fields_to_columns(lines: DataFrame, splitter: FieldSplitter) -> DataFrame:
    """Map fields to columns by header layout. Keys remain strings; invalid readings become null."""

    def get_field(position: Column) -> Column:
        return csv_text.null_if_missing(get("fields", position))

    def parse_reading(position: Column) -> Column:
        text = get_field(position)
        is_valid = coalesce(csv_text.is_number(text), lit(True))
        return when(is_valid, coalesce(text.try_cast("float"), expr("FLOAT('NaN')")))

    line = col("line")
    unquoted = when(has_quotes(line), array_join("fields", ",")).otherwise(line)
    validated = transform("channel_places", parse_reading)
    readings = when(csv_text.is_cast_safe(unquoted), _parse_plain_readings()).otherwise(
        validated
    )
    is_record = col("line_no") > 0
    fields = when(is_record, splitter.fields(col("line"))).otherwise(array())
    extras = map_from_arrays("extra_names", transform("extra_places", get_field))
    text = when(is_record, line).otherwise(col("header"))
    # Passing fields through explode splits each line once, however many later filters read them.
    # The split is a separate step because Spark would evaluate explode's argument without codegen.
    with_fields = lines.withColumns({"fields": fields, "line": text})
    return with_fields.withColumn("fields", explode(array("fields"))).withColumns(
        {
            **{key: get_field(col(f"{key}_place").cast("int")) for key in _KEYS},
            "readings": readings,
            "extras": extras,
            "lacks_time_column": col("devicetime_place") < 0,
            "has_too_many_fields": F.size("fields") > col("width"),
        }
    )


def _parse_plain_readings() -> Column:
    """Parse readings from the ``fields`` of a cast-safe line: NaN if missing, null if invalid.

    Uses one expression per channel because Spark compiles those but interprets lambdas.
    """
    missing_tokens = f"array({', '.join(map(string_literal, csv_text.MISSING_TOKENS))})"
    field_exprs = (
        f"get(fields, get(channel_places, {i}))" for i in range(len(CHANNELS))
    )
    readings = (
        f"IF(NOT array_contains({missing_tokens}, {field}), try_cast({field} AS float), FLOAT('NaN'))"
        for field in field_exprs
    )
    return expr(f"array({', '.join(readings)})")


def _first_times(bound: DataFrame) -> DataFrame:
    """Return the first non-null ``devicetime`` string of each log that has one."""
    first_time = min_by("devicetime", "line_no").alias("devicetime")
    return bound.filter("devicetime IS NOT NULL").groupBy("file_path").agg(first_time)


def _first_matching_format_index(time_formats: Sequence[str]) -> Column:
    """Return the index of the first format that parses ``devicetime``, or null if none does."""
    matches = (
        when(parse_timestamp(col("devicetime"), time_format).isNotNull(), index)
        for index, time_format in enumerate(time_formats)
    )
    return coalesce(*matches).alias("format_no")


def _validate_records(bound: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    timestamps = (
        when(col("format_no") == index, parse_timestamp(col("devicetime"), time_format))
        for index, time_format in enumerate(time_formats)
    )
    typed = bound.withColumns(
        {
            "time_format": get(lit(list(time_formats)), "format_no"),
            "has_time": col("devicetime").isNotNull(),
            "locoid": csv_text.parse_whole_number(col("locoid"), "bigint"),
            "devicetime": coalesce(*timestamps),
            "faultnum": csv_text.parse_whole_number(col("faultnum"), "smallint"),
        }
    )
    return typed.withColumn("reason", expr(_REASON)).selectExpr(
        "file_path",
        "line_no",
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
        "xxhash64(line_no, line) AS checksum",
        "time_format",
        *_KEYS,
        *(
            f"{finite_sql(f'readings[{i}]')} AS {name}"
            for i, name in enumerate(CHANNELS)
        ),
        "extras",
    )
