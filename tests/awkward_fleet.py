"""Synthetic edge-case rows and malformed logs, appended to a copy of a small fleet dataset."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from axlewatch.schema import CHANNELS
from tests.builders import MINUTES_PER_DAY, INF, NAN, START_TIME, at, sample, series

_HEADER = b"locoid,devicetime,faultnum,xtempmotor1_1"
_TIME = b"2024-04-03 10:15:20"

ACCEPTED_LOGS = {
    "header only.csv": _HEADER + b",never_filled",
    "odd [name] 100%+{a,b}.csv": b"\r\n\n"
    + _HEADER
    + b"\r\n\r\n9,"
    + _TIME
    + b",7.0,inf\r\n",
    "_underscore.csv": _HEADER + b"\n9," + _TIME + b",0,71",
    ".dot 5%.csv": _HEADER + b"\n9," + _TIME + b",0,72",
    "unit 9 10:15.csv": _HEADER + b"\n9," + _TIME + b",0,73",
    "short lines.csv": _HEADER
    + b",xu_battery\n9.0,"
    + _TIME
    + b",-1\n9,,0,1e2,+.5\n9,NA,0,1e99",
    "twice named.csv": _HEADER
    + b",XTEMPMOTOR1_1,Mode,mode\n9,"
    + _TIME
    + b",0,70,oops,1,oops\n",
    "clashing names.csv": _HEADER
    + b",date,lot,,a.b`c\n9,"
    + _TIME
    + b",0,70,x,12,1.5,1\n",
    "quoting.csv": (
        b'"LocoId","DeviceTime","FaultNum","Remark","\xc9tat \x80"\n'
        b'"9","2024-03-10T02:30:00.123456","0","a, ""b"" \\",1\n'
        b"9,2024-03-10 02:30:01,0,\x80 \xb0 \x81\x9d ,1.0\n"
        b'9,2024-03-10 02:30:02,0,5" pipe,""\n'
        b'9,2024-03-10 02:30:03,0,"' + b'long, ""remark"" ' * 2_000 + b'",0\n'
        b'9,2024-03-10 02:30:04,0,"cut, short'
    ),
    "sibling names.csv": _HEADER + b",gear,gear AS text\n9," + _TIME + b",0,70,07,x\n",
    "zero fix.csv": (
        b"latitude,longitude,altitude,faultnum,devicetime,locoid\n"
        b"0,0.0,5,0,2024-04-03 23:59:59,9223372036854775807\n0,78,5,0,2024-04-04 00:00:00,9\n"
    ),
}

# Maps each file name to its content and expected (line number, rejection reason) pairs.
REJECTED_LOGS = {
    "no bytes.csv": (b"", [(0, "header")]),
    "_no bytes.csv": (b"", [(0, "header")]),
    "blank.csv": (b"\n\r\n", [(0, "header")]),
    "no time.csv": (b"locoid,faultnum\n9,0\nx,0\n", [(0, "header")]),
    "no fault column.csv": (b"locoid,devicetime\n9," + _TIME, [(2, "faultnum")]),
    "byte order mark.csv": (
        b"\xef\xbb\xbf" + _HEADER + b"\n9," + _TIME + b",0",
        [(2, "locoid")],
    ),
    "only a mark.csv": (b"\xef\xbb\xbf", [(0, "header")]),
    "mark on its own line.csv": (
        b"\xef\xbb\xbf\r\n" + _HEADER + b"\n",
        [(0, "header")],
    ),
    "damaged.csv": (
        b"\n".join(
            [
                _HEADER,
                b"9," + _TIME + b",0,70",
                b"",
                b"9," + _TIME + b",0,70,",
                b"9.5,never,0.5,hot",
                b"9223372036854775808," + _TIME + b",0,70",
                b"9," + _TIME + b",32768,70",
                b"9,2024-02-30 10:00:00,0,70",
                b"9," + _TIME + b"Z,0,70",
                b"9,2024-04-03,0,70",
                b"9," + _TIME + b",0,70f",
                b"9," + _TIME + b",0,70f",
                _HEADER,
            ]
        ),
        [
            (4, "too_many_fields"),
            *((line, "locoid") for line in (5, 6)),
            (7, "faultnum"),
            *((line, "devicetime") for line in (8, 9, 10)),
            *((line, "reading") for line in (11, 12)),
            (13, "locoid"),
        ],
    ),
}

IGNORED_LOGS = dict.fromkeys(
    ("upper.CSV", "a.csv.tmp", "old/a.csv", "day=1/a.csv", "_folder.csv/_a.csv"),
    _HEADER,
)

ALL_LOGS = (
    ACCEPTED_LOGS | {name: log[0] for name, log in REJECTED_LOGS.items()} | IGNORED_LOGS
)


def _edge_case_samples() -> list[dict]:
    constant_readings = dict.fromkeys(CHANNELS, 0.1) | {"gpsspeed": 40.0}
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    return [
        *(
            sample(0, locoid=-5, **dict.fromkeys(CHANNELS, value))
            for value in (NAN, INF, -INF)
        ),
        sample(None, locoid=2, faultnum=9, latitude=0.0, longitude=NAN),
        *(
            sample(minute, locoid=2**63 - 1, **constant_readings)
            for minute in range(-70, 0)
        ),
        *(
            sample(minute, locoid=2**63 - 1, **constant_readings)
            for minute in range(25 * MINUTES_PER_DAY, 25 * MINUTES_PER_DAY + 3)
        ),
        *series(
            "xtempmotor1_1", [70.0] * 12 + [130.0, None, 70.0], locoid=3, gpsspeed=9.0
        ),
        *(
            sample(minute, locoid=3, faultnum=32767)
            for minute in (12, 14, 16.01, 22, 23, 72, 73.5)
        ),
        *(
            sample(1, locoid=4, latitude=zero, longitude=0.0, panto_up=7)
            for zero in (0.0, -0.0)
        ),
        sample(
            2, locoid=4, latitude=95.0, longitude=-181.0, xspeedloco=1.0, panto_up=0
        ),
        sample(
            3, locoid=4, latitude=-90.0, longitude=180.0, xspeedloco=1.0, xu_battery=1.0
        ),
        sample(0, locoid=4, devicetime=dst_gap_time, odometerk=5.0, panto_up=1),
        sample(0, locoid=4, devicetime=dst_gap_time.replace(hour=3), odometerk=0.0),
        sample(
            0, locoid=4, devicetime=datetime(1969, 12, 31, 23, 59, 30), odometerk=1.5
        ),
    ]


def _edge_case_rows() -> dict[str, list[dict]]:
    logs = [
        {"file_path": n, "modified_at": START_TIME, "content": c}
        for n, c in ALL_LOGS.items()
    ]
    valid_log = _HEADER + b",mode\n9," + _TIME + b",0,70,eco\n"
    resent_logs = {
        "damaged.csv": valid_log,
        "zero fix.csv": valid_log,
        "quoting.csv": b"",
    }
    return {
        "telemetry": _edge_case_samples(),
        "telemetry_resent": [sample(None), sample(5, locoid=3, xtempmotor1_1=125.0)],
        "log_files": logs,
        "log_files_resent": [
            {"file_path": name, "modified_at": at(MINUTES_PER_DAY), "content": content}
            for name, content in resent_logs.items()
        ],
        "view_requests": [
            {
                "request_id": 1,
                "start_date": date.min,
                "end_date": date.max,
                "score_threshold": -1,
            },
            {
                "request_id": 2,
                "start_date": date(2030, 1, 1),
                "end_date": date(2031, 1, 1),
            },
            {"request_id": 3, "score_threshold": 99},
            {"request_id": 4},
        ],
        "view_request_units": [
            {"request_id": request_id, "locoid": unit_id}
            for request_id, unit_id in [(3, 3), (3, 3), (3, 4), (4, 404), (404, 3)]
        ],
        "channels": [
            {"channel": "XU_BATTERY", "channel_group": "other", "low_limit": 1e9}
        ],
        "alarm_profiles": [
            {
                "profile_id": -1,
                "temp_motor_max": NAN,
                "battery_min": NAN,
                "mad_threshold": INF,
            },
            {"profile_id": -2, "pressure_min": -INF, "mad_threshold": -1.0},
        ],
    }


def write_edge_case_fleet(source_dir: str, output_dir: Path) -> None:
    """Copy the fleet tables from ``source_dir`` to ``output_dir``, appending the edge-case rows."""
    for name, rows in _edge_case_rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
