"""Tests for reading and validating CSV logs."""

import csv
import io
import random
from collections import Counter
from datetime import datetime
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, spark_partition_id

from axlewatch.functions.csv_text import FieldSplitter, is_cast_safe
from axlewatch.functions.time_formats import ISO
from axlewatch.operators import log_records
from axlewatch.sources import csv_logs
from axlewatch.sources.archive import restore_logs
from axlewatch.sources.csv_logs import MAX_COLUMNS, LogFolder, parse_archived_records
from tests.awkward_fleet import ACCEPTED_LOGS, ALL_LOGS, REJECTED_LOGS
from tests.builders import (
    column,
    override_split_size,
    collect_sorted_tuples,
    write_logs,
)

HEADER = "locoid,devicetime,faultnum"


@pytest.fixture(params=["whole files", "split files", "archive"])
def read_logs(request, spark, tmp_path):
    """Return a reader for logs keyed by file name, parametrized over each input mode."""

    def read(logs: dict[str, bytes], time_formats=(ISO,), split_bytes: int = 50):
        if request.param == "archive":
            archive = pa.table(
                {"file_path": list(logs), "content": list(logs.values())}
            )
            return parse_archived_records(spark.createDataFrame(archive), time_formats)
        with override_split_size(
            spark, split_bytes if request.param == "split files" else 1 << 27
        ):
            return LogFolder(
                spark, write_logs(tmp_path / "drop [1]", logs), time_formats
            ).read()

    return read


def split(spark, lines: list[str], splitter: FieldSplitter) -> dict[str, list[str]]:
    lines_df = spark.createDataFrame(pa.table({"line": lines}))
    return dict(lines_df.select("line", splitter.fields(col("line"))).collect())


def test_field_splitting_matches_csv_module_at_every_truncation_point(spark):
    rng, lines = random.Random(0), set()
    for quoting in [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 400:
        fields = [
            "".join(rng.choices('a ,"\\#', k=rng.randint(0, 3))) for _ in range(5)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        lines.update(buffer.getvalue()[:end] for end in range(1, buffer.tell() + 1))
    actual = split(spark, sorted(lines), FieldSplitter(width=5, commas=19))
    assert actual == {line: next(csv.reader([line])) for line in lines}


def test_redundant_quotes_bypass_csv_parser_with_same_result(spark, monkeypatch):
    # Synthetic lines covering every short combination of quotes, commas and special characters.
    lines = [
        "".join(chars)
        for size in range(6)
        for chars in product('",a \r\0\\', repeat=size)
    ]
    quoted = [line for line in lines if '"' in line]
    splitter = FieldSplitter(6, 5)
    lines_df = spark.createDataFrame(pa.table({"line": quoted}))
    parsed = dict(lines_df.select("line", splitter._unquoted(col("line"))).collect())
    assert split(spark, quoted, splitter) == parsed

    monkeypatch.setattr(FieldSplitter, "_unquoted", lambda self, line: lit(["parsed"]))
    expected = {'"1","",2': ["1", "", "2"], '"1,2"': ["parsed"], '"1""2"': ["parsed"]}
    assert split(spark, list(expected), splitter) == expected


def test_extra_fields_are_detected_even_when_empty(spark):
    lines = [
        '"a"' + "," * commas + last
        for commas in range(9)
        for last in ("", "b")
        if commas
    ]
    for line, fields in split(spark, lines, FieldSplitter(width=3, commas=8)).items():
        assert min(len(fields), 4) == min(line.count(",") + 1, 4)


def test_numeric_validation_matches_python_float(spark, tmp_path):
    def is_number(text: str) -> bool:
        try:
            float(text)
        except ValueError:
            return False
        return True

    texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product("07+-. efx", repeat=size)
    ]
    texts += ["-nan(ind)", "-nan", "+INF", "Infinity", "0x1p3", "1d", "ERR"]
    log = "\n".join([f"{HEADER},xu_battery", *(f"1,,0,{text}" for text in texts)])
    records_df = (
        LogFolder(spark, write_logs(tmp_path, {"a.csv": log}))
        .read()
        .filter("line_no > 0")
    )
    expected = [None if is_number(text) else "reading" for text in texts]
    assert column(records_df, "reason", "line_no") == expected


def test_decoding_matches_python_cp1252_for_every_byte(read_logs):
    # Line feed is the line terminator, so it is covered by the line endings instead of as a value.
    values = [b"<%c>" % byte for byte in range(256) if byte != ord("\n")]
    values += [b"".join(values), "é€".encode()]
    lines = (b'1,,0,"%b"\n' % value.replace(b'"', b'""') for value in values)
    log = f"{HEADER},remark\n".encode() + b"".join(lines)
    records_df = read_logs(
        {"a.csv": log, "_hidden.csv": log}, split_bytes=1_000
    ).filter("line_no > 0")
    texts = [value.decode("cp1252", "replace") for value in values]
    assert [
        row[2]
        for row in collect_sorted_tuples(
            records_df, "file_path", "line_no", "extras.remark"
        )
    ] == texts * 2


def test_line_numbers_are_preserved_across_file_splits(read_logs):
    rng, logs, expected = random.Random(1), {}, []
    for name, prefix in product(["a", "_a"], [b"", b"\n\r\n" * 9, b"\xef\xbb\xbfcab,"]):
        name = f"{name}{len(prefix)}.csv"
        lines = [
            rng.choice([b"", b"\r", b"x%d" % n, b"x\ry%d\r" % n]) for n in range(20)
        ]
        logs[name] = prefix + b"\n".join([b"devicetime", *lines])
        numbered_lines = enumerate(lines, prefix.count(b"\n") + 2)
        expected += [
            (name, n, text)
            for n, line in numbered_lines
            if (text := line.decode().rstrip())
        ]
    records_df = read_logs(logs, split_bytes=16).filter("reason IS NOT NULL")
    assert collect_sorted_tuples(records_df, "file_path", "line_no", "line") == sorted(
        expected
    )


def test_large_log_is_parsed_without_partition_skew(spark, tmp_path):
    large_log = "\n".join([HEADER, *(f"{line_no},,0" for line_no in range(2, 20_002))])
    folder = write_logs(
        tmp_path / "drop", {"dump.csv": large_log.encode(), "bare.csv": HEADER.encode()}
    )
    records_df = LogFolder(spark, folder).read().filter("line_no > 0")
    parsed = records_df.select(
        "line_no", "locoid", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in parsed) == [
        (line_no, line_no) for line_no in range(2, 20_002)
    ]
    rows_per_task = len(parsed) / spark.sparkContext.defaultParallelism
    assert max(Counter(row.task for row in parsed).values()) <= 2 * rows_per_task


def test_oversized_header_rejects_only_its_own_file(spark, tmp_path):
    # Synthetic log with CR-only line endings, so the whole file is read as a single line.
    cr_only_log = f"{HEADER}\r" + '"1","","0"\r' * MAX_COLUMNS
    logs = {"fused.csv": cr_only_log, "good.csv": f'{HEADER}\n"1",,0'}
    audit_df = log_records.file_audit(
        LogFolder(spark, write_logs(tmp_path, logs)).read()
    )
    assert collect_sorted_tuples(audit_df) == [
        ("fused.csv", False, 0, 0),
        ("good.csv", True, 1, 0),
    ]


def test_validates_files_independently_and_reports_rejected_lines(read_logs):
    records_df = read_logs(ALL_LOGS, split_bytes=200).checkpoint()
    ok_by_file = dict(
        collect_sorted_tuples(log_records.file_audit(records_df), "file_path", "ok")
    )
    assert ok_by_file == dict.fromkeys(ACCEPTED_LOGS, True) | dict.fromkeys(
        REJECTED_LOGS, False
    )
    rejected_df = log_records.rejected_records(records_df)
    assert collect_sorted_tuples(
        rejected_df, "file_path", "line_no", "reason"
    ) == sorted(
        (name, *line) for name, (_, lines) in REJECTED_LOGS.items() for line in lines
    )
    assert column(rejected_df.filter("line_no = 5"), "line", "line_no") == [
        "9.5,never,0.5,hot"
    ]

    extras = column(
        records_df.filter("file_path = 'quoting.csv' AND line_no > 0"),
        "extras",
        "line_no",
    )
    assert [row["remark"] for row in extras] == [
        'a, "b" \\',
        "€ ° �� ",
        '5" pipe',
        'long, "remark" ' * 2_000,
        "cut, short",
    ]
    assert [row["état €"] for row in extras] == ["1", "1.0", None, "0", None]


def test_columns_resolve_by_name_and_null_markers_parse_as_null(spark, tmp_path):
    null_markers = ["", "NA", "N/A", "NaN", "nan", "NULL", "null"]
    logs = {
        "a.csv": f"{HEADER},odometerK\n"
        + "".join(f"1,,0,{text}\n" for text in null_markers),
        "b.csv": "ODOMETERK,faultnum,devicetime,locoid\n2.5,3,2024-04-03T10:15:20.250,2\n",
    }
    records_df = (
        LogFolder(spark, write_logs(tmp_path, logs)).read().filter("line_no > 0")
    )
    assert collect_sorted_tuples(
        records_df, "locoid", "devicetime", "faultnum", "odometerk", "reason"
    ) == [
        *[(1, None, 0, None, None)] * len(null_markers),
        (2, datetime(2024, 4, 3, 10, 15, 20, 250_000), 3, 2.5, None),
    ]


def test_parses_custom_timestamp_format(spark, tmp_path):
    log = (
        f"{HEADER}\n1,10/03/2024 02:30,0\n1,31/02/2024 02:30,0\n1,2024-03-10 02:30:00,0"
    )
    records_df = LogFolder(
        spark, write_logs(tmp_path, {"a.csv": log}), ["dd/MM/yyyy HH:mm"]
    ).read()
    assert collect_sorted_tuples(
        records_df.filter("line_no > 0"), "line_no", "devicetime", "reason"
    ) == [
        (2, datetime(2024, 3, 10, 2, 30), None),
        (3, None, "devicetime"),
        (4, None, "devicetime"),
    ]


def test_infers_format_per_log_from_first_timestamp(read_logs):
    timestamps = {
        "iso.csv": ["2024-03-10T02:30:00"],
        "day first.csv": ["NA", "", "13/03/2024", "04/03/2024"],
        "month first.csv": ["03/13/2024", "04/03/2024"],
        "mixed.csv": ["10/03/2024", "2024-03-10 02:30:00"],
    }
    logs = {
        name: "\n".join([HEADER, *(f"1,{t},0" for t in values)])
        for name, values in timestamps.items()
    }
    formats = [ISO, "dd/MM/yyyy", "MM/dd/yyyy"]
    records_df = read_logs(
        {name: log.encode() for name, log in logs.items()}, formats, split_bytes=8
    )
    timestamped_df = records_df.filter("devicetime IS NOT NULL OR reason IS NOT NULL")
    assert collect_sorted_tuples(
        timestamped_df, "file_path", "line_no", "devicetime", "reason"
    ) == [
        ("day first.csv", 4, datetime(2024, 3, 13), None),
        ("day first.csv", 5, datetime(2024, 3, 4), None),
        ("iso.csv", 2, datetime(2024, 3, 10, 2, 30), None),
        ("mixed.csv", 2, datetime(2024, 3, 10), None),
        ("mixed.csv", 3, None, "devicetime"),
        ("month first.csv", 2, datetime(2024, 3, 13), None),
        ("month first.csv", 3, datetime(2024, 4, 3), None),
    ]


def test_flag_detection_uses_all_records(spark, tmp_path):
    log = f"{HEADER},both,ones,gappy,blank,late,text\n" + "1,,0,0,1.0,0,,1,0\n" * 1_500
    folder = write_logs(tmp_path, {"a.csv": log + "1,,0,1,1.0,,,2,x\n"})
    flags_df = log_records.detect_flag_columns(LogFolder(spark, folder).read())
    assert collect_sorted_tuples(flags_df, "column_name", "filled", "is_flag") == [
        ("blank", 0, True),
        ("both", 1_501, True),
        ("gappy", 1_500, True),
        ("late", 1_501, False),
        ("ones", 1_501, True),
        ("text", 1_501, False),
    ]


@pytest.mark.parametrize("name", ["../escaped.csv", "{outside}/escaped.csv"])
def test_restore_logs_rejects_path_traversal(spark, tmp_path, name):
    files = pa.table({"file_path": [name.format(outside=tmp_path)], "content": [b"x"]})
    with pytest.raises(PythonException, match="leads out of the folder"):
        restore_logs(spark.createDataFrame(files), str(tmp_path / "drop"))
    assert not (tmp_path / "escaped.csv").exists()


def test_cast_safe_fast_path_matches_per_field_validation(spark, tmp_path):
    # Synthetic readings: valid numbers, malformed numbers and Java-specific numeric literals.
    tokens = [
        "1",
        *"+-. \teEfD",
        "0x1p",
        "nan",
        "NaN",
        "NA",
        "null",
        "inf",
        "Infinity",
        "9" * 40,
    ]
    texts = [
        "".join(parts) for size in range(4) for parts in product(tokens, repeat=size)
    ]
    lines = [
        f"1,2024-04-01T10:00:00,0,{quote}{text}{quote},"
        for text in texts
        for quote in ("", '"')
    ]
    lines_df = spark.createDataFrame(
        pa.table({"line": ["-1.5,NA,door", "1f", "0x1p3", "\t1"]})
    )
    assert collect_sorted_tuples(lines_df.filter(is_cast_safe(col("line")))) == [
        ("-1.5,NA,door",)
    ]

    header = f"{HEADER},xu_battery,remark"
    logs = {
        name: "\n".join([header, *(line + remark for line in lines)])
        for name, remark in {"plain.csv": "", "worded.csv": "axle 2f"}.items()
    }
    records_df = LogFolder(spark, write_logs(tmp_path, logs)).read()
    fast_path_rows, slow_path_rows = (
        collect_sorted_tuples(
            records_df.filter(col("file_path") == name),
            "line_no",
            "reason",
            "xu_battery",
        )
        for name in logs
    )
    assert fast_path_rows == slow_path_rows
    assert {reason for _, reason, _ in fast_path_rows} == {None, "reading"}


def test_format_inference_fully_scans_only_logs_without_early_timestamp(
    spark, tmp_path, monkeypatch
):
    lines_scanned = Counter()
    original_first_times = csv_logs._first_times

    def spy_first_times(lines_df):
        lines_scanned.update(column(lines_df, "file_path", "line_no"))
        return original_first_times(lines_df)

    monkeypatch.setattr(csv_logs, "_first_times", spy_first_times)
    logs = {
        "early.csv": f"{HEADER}\n" + "1,13/03/2024,0\n" * 100,
        "late.csv": f"{HEADER}\n" + "1,,0\n" * 99 + "1,03/13/2024,0",
    }
    folder = LogFolder(
        spark, write_logs(tmp_path, logs), [ISO, "dd/MM/yyyy", "MM/dd/yyyy"]
    )
    counts_df = (
        folder.read()
        .filter("devicetime IS NOT NULL")
        .groupBy("file_path", "devicetime")
        .count()
    )
    day = datetime(2024, 3, 13)
    assert collect_sorted_tuples(counts_df) == [
        ("early.csv", day, 100),
        ("late.csv", day, 1),
    ]
    assert lines_scanned["early.csv"] < 10 < 100 < lines_scanned["late.csv"]
