"""Tests for parsing timestamps with format patterns."""

from datetime import datetime
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from axlewatch.functions.time_formats import ISO, parse_timestamp

DATES = [
    "2024-04-03",
    "2024-02-29",
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    "0001-01-01",
]
DATES += ["1582-10-10", "2024-4-03", "12024-04-03", "2024-03-10"]
TIMES_OF_DAY = [
    "10:15:20",
    "02:30:00",
    "24:00:00",
    "10:60:00",
    "23:59:60",
    "10:15",
    "1:15:20",
    "",
]
SUFFIXES = ["", " ", ".", ".5", ".1234567890", "\tjunk", "Z", "+01:00", "\r", " ", '"']


def parse_timestamps(
    spark, texts: list[str], time_format: str
) -> list[datetime | None]:
    df = spark.createDataFrame(pa.table({"text": texts}))
    return (
        df.select(parse_timestamp(col("text"), time_format))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_iso_format_accepts_only_complete_valid_timestamps_without_timezone(spark):
    def parse_expected(date_str: str, time_str: str, suffix: str) -> datetime | None:
        if (
            len(time_str) != 8
            or suffix not in ("", " ", ".5", ".1234567890")
            or time_str >= "24"
        ):
            return None
        try:
            return datetime.fromisoformat(f"{date_str} {time_str}{suffix}".strip())
        except ValueError:
            return None

    cases = list(product(DATES, TIMES_OF_DAY, SUFFIXES))
    actual = parse_timestamps(
        spark,
        [f"{date_str}T{time_str}{suffix}" for date_str, time_str, suffix in cases],
        ISO,
    )
    assert actual == [parse_expected(*case) for case in cases]


@pytest.mark.parametrize(
    ("form", "pattern"),
    [
        ("{0}/{1}/{2}", "yyyy/MM/dd"),
        ("{1}/{2}/{0}", "MM/dd/yyyy"),
        ("{2}.{1}.{0}", "dd.MM.yyyy"),
    ],
)
def test_custom_date_formats_match_iso_parsing(spark, form, pattern):
    cases = list(product(["", " ", "+", '"'], DATES, " T", TIMES_OF_DAY, SUFFIXES))
    reformatted = [
        prefix + form.format(*date_str.split("-")) + "".join(rest)
        for prefix, date_str, *rest in cases
    ]
    iso_results = parse_timestamps(spark, list(map("".join, cases)), ISO)
    assert (
        any(iso_results)
        and parse_timestamps(spark, reformatted, f"{pattern} HH:mm:ss") == iso_results
    )


@pytest.mark.parametrize(
    ("pattern", "written"),
    [
        ("d MMM yy", "%-d %b %y"),
        ("M/d/yyyy h:mm a", "%-m/%-d/%Y %-I:%M %p"),
        ("dd-MMM-yyyy hh:mm:ss a", "%d-%b-%Y %I:%M:%S %p"),
        ("yyyyMMdd'T'HHmmss[.SSS]", "%Y%m%dT%H%M%S.%f"),
        ("H:mm '(on)' d.M.yyyy", "%-H:%M (on) %-d.%-m.%Y"),
    ],
)
def test_pattern_parsing_matches_strptime(spark, pattern, written):
    month_hours = product(range(1, 13), (0, 2, 11, 12, 23))
    texts = [
        datetime(2024, month, 10, hour, 7, 9, 250).strftime(written)
        for month, hour in month_hours
    ]
    expected = [datetime.strptime(text, written.replace("%-", "%")) for text in texts]
    assert parse_timestamps(spark, [*texts, f"{texts[0]}x"], pattern) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    "pattern",
    ["MM/dd", "yyyy-MM-dd z", "yyyy-MM-dd hh:mm", "yyyy-MM-dd-dd", "yyyy-MM-dd[ HH]"],
)
def test_rejects_ambiguous_or_unsupported_patterns(spark, pattern):
    with pytest.raises(ValueError, match="time format"):
        parse_timestamp(lit(""), pattern)
