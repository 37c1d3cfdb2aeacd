"""Tests for sample and log audits, using inputs small enough to verify by hand."""

import pyarrow as pa

from axlewatch.operators import log_records, sample_audits, sample_steps
from axlewatch.schema import CHANNELS
from axlewatch.sources.csv_logs import parse_archived_headers, parse_archived_records
from tests.builders import (
    INF,
    NAN,
    at,
    make_clean_df,
    from_arrow,
    make_raw_df,
    sample,
    series,
    collect_sorted_tuples,
)

HEADER = b"locoid,devicetime,faultnum,Remark"


def archive(spark, *contents: bytes):
    rows = [
        {"file_path": f"{i}.csv", "modified_at": at(i), "content": content}
        for i, content in enumerate(contents)
    ]
    return from_arrow(spark, pa.Table.from_pylist(rows))


def test_cleaning_audit_counts_invalid_values(spark):
    rows = [
        sample(0, latitude=0.0, longitude=0.0),
        sample(1, latitude=0.0, longitude=78.0),
        sample(2, latitude=NAN, longitude=78.0, xu_battery=-INF),
        sample(None, latitude=20.0, longitude=78.0),
    ]
    assert collect_sorted_tuples(
        sample_audits.cleaning_audit(make_raw_df(spark, rows))
    ) == [
        (1, None, 1, 0, 0, 1, 0),
        (1, at(0).date(), 3, 1, 1, 1, 2),
    ]


def test_distinguishes_duplicates_conflicts_and_overlapping_logs(spark):
    rows = [
        sample(0),
        sample(0, xu_battery=NAN),
        sample(1, xaibur=1.0),
        sample(1, xu_battery=1.0),
    ]
    rows += [sample(2), sample(2, source_file="next"), sample(3), sample(None)]
    audit_df = sample_audits.duplicate_sample_audit(make_raw_df(spark, rows))
    assert collect_sorted_tuples(audit_df) == [(1, 7, 4, 3, 1, 1)]


def test_channel_profile_counts_out_of_range_readings(spark):
    samples_df = make_clean_df(
        spark, series("xu_battery", [10.0, 80.0, 120.0, 190.0, NAN])
    )
    channels_df = spark.sql(
        "VALUES ('xu_battery', 80D, 120D) AS t(channel, low_limit, high_limit)"
    )
    profile_df = sample_audits.channel_profile(samples_df, channels_df)
    assert collect_sorted_tuples(
        profile_df.filter("channel IN ('xaibur', 'xu_battery')")
    ) == [
        ("xaibur", 0, 5, None, None, None, 0, 0),
        ("xu_battery", 4, 1, 10, 100, 190, 1, 1),
    ]


def test_flag_duty_cycles_count_activations_across_gaps_and_deduplicate_timestamps(
    spark,
):
    states = [(0, 1), (1, 0), (2, 7), (3, None), (60, 0), (60, 1), (61, 1)]
    samples_df = make_clean_df(
        spark, [sample(offset, panto_up=state) for offset, state in states]
    )
    assert collect_sorted_tuples(
        sample_steps.flag_duty_cycles(samples_df, ["panto_up"])
    ) == [(1, "panto_up", 4, 0.75, 1)]


def test_remarks_are_decoded_and_counted_in_accepted_logs_only(spark):
    # The undefined byte and the malformed second log are synthetic test data.
    valid_log = HEADER + b"\n1,,0,5\x80\n2,,0,5\x80\n1,,0,\x81\n1,,0,NA"
    archive_df = archive(spark, valid_log, HEADER + b"\nx,,0,no")
    assert collect_sorted_tuples(
        log_records.text_value_counts(parse_archived_records(archive_df))
    ) == [
        ("5€", 2, 2, 0),
        ("\N{REPLACEMENT CHARACTER}", 1, 1, 1),
    ]


def test_header_drift_ignores_case_and_quoting(spark):
    archive_df = archive(
        spark, HEADER, b'\r\n"LOCOID",devicetime,faultnum,remark\r\n', b""
    )
    assert collect_sorted_tuples(
        log_records.header_drift(parse_archived_headers(archive_df))
    ) == [
        (HEADER.decode().lower(), 2, at(0), at(1), ";".join(sorted(CHANNELS)), "remark")
    ]
