"""Pages built for a batch of requests must match those built for each request individually."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from axlewatch.__main__ import main
from axlewatch.functions.concurrency import run_concurrently
from axlewatch.plans.dashboard import dashboard_tables
from axlewatch.plans.derived_tables import REPORT_NAMES
from axlewatch.plans.given_tables import read_scored_table
from tests.builders import MINUTES_PER_DAY, NAN, data_files, minute, make_minute_df
from tests.comparison import assert_same_rows

# Request ID -> (start date, end date, selected units, threshold). Unit 1 reports only on day one.
REQUESTS = {
    1: (None, date(2024, 4, 1), [], None),
    2: (date(2024, 4, 2), date(2024, 4, 3), [3, 2, 1, 3, 404], 0),
    3: (date(2024, 4, 3), date(2024, 4, 2), [2], 3),
    4: (date(2020, 1, 1), date(2030, 1, 1), [], 2),
    5: (date(2024, 4, 2), date(2024, 4, 3), [404, 1, 2, 3], 5),
}
ANOMALY_OUTCOMES = [("", 0)] * 4 + [
    ("ML_ISOLATION", 1),
    ("HIGH_TEMP", 3),
    ("SPEED_JUMP;MAD_X", 5),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Return a directory with a scored table, requests and the pages published from them."""
    folder = tmp_path_factory.mktemp("pages")
    rng = random.Random(0)

    def generate_readings() -> dict:
        column_names = [
            "temp_motor1_1_mean",
            "avg_lat",
            "avg_lon",
            "avg_speed",
            "gps_availability",
        ]
        return {
            name: rng.choice([None, NAN, 1.0, rng.expovariate()])
            for name in column_names
        }

    unit_days = [(1, 0), *((unit, day) for unit in range(2, 14) for day in range(4))]
    rows = [
        minute(
            day * MINUTES_PER_DAY + offset,
            *rng.choice(ANOMALY_OUTCOMES),
            locoid=unit,
            **generate_readings(),
        )
        for unit, day in unit_days
        for offset in range(30 if unit < 5 else 1)
    ]
    make_minute_df(spark, rows).drop("battery_volt_mean").write.parquet(
        str(folder / "scored [1]")
    )

    start_dates, end_dates, unit_lists, thresholds = zip(
        *REQUESTS.values(), strict=True
    )
    request_columns = {
        "start_date": start_dates,
        "end_date": end_dates,
        "score_threshold": pa.array(thresholds, "i4"),
    }
    pq.write_table(
        pa.table({"request_id": list(REQUESTS), **request_columns}), folder / "requests"
    )
    selected_units = [
        {"request_id": request_id, "locoid": unit}
        for request_id, units in enumerate(unit_lists, 1)
        for unit in units
    ]
    pq.write_table(pa.Table.from_pylist(selected_units), folder / "units")
    input_files = data_files(folder)
    assert main(build_views_command(folder, "scored [1]", "pages")) == 0
    assert data_files(folder) - data_files(folder / "pages") == input_files
    return folder


def build_views_command(folder: Path, scored_name: str, output_name: str) -> list[str]:
    paths = {
        "scored": scored_name,
        "requests": "requests",
        "request-units": "units",
        "output": output_name,
    }
    return ["views", *(f"--{option}={folder / name}" for option, name in paths.items())]


def read_keys_by_request(folder: Path) -> dict[int, dict]:
    return {
        row["request_id"]: row
        for row in pq.read_table(folder / "pages/requests").to_pylist()
    }


@pytest.mark.parametrize(
    ("request_id", "units"), [(1, []), (2, [2, 3]), (3, [2]), (5, [2, 3])]
)
def test_batched_pages_match_single_request_dashboard(spark, folder, request_id, units):
    start_date, end_date, _, threshold = REQUESTS[request_id]
    scored_df = read_scored_table(spark, str(folder / "scored [1]"))
    expected_dfs = dashboard_tables(
        scored_df, start_date, end_date, units, 2 if threshold is None else threshold
    )
    expected_dfs["sidebar/bounds"] = expected_dfs["sidebar/bounds"].selectExpr(
        "min_date", "max_date", "total_units AS units_in_range", "max_score"
    )
    request_keys = read_keys_by_request(folder)[request_id]
    expected_tables = run_concurrently(
        spark, *(df.toArrow for df in expected_dfs.values())
    )
    for name, expected in zip(expected_dfs, expected_tables, strict=True):
        page = pq.read_table(folder / "pages" / name)
        key_column = page.column_names[0]
        actual = page.filter(pc.field(key_column) == request_keys[key_column])
        assert_same_rows(actual.select(expected.column_names), expected)


def test_equivalent_requests_share_pages(folder):
    keys_by_request = read_keys_by_request(folder)
    assert keys_by_request[1]["view_id"] == keys_by_request[4]["view_id"]
    assert keys_by_request[2]["selection_id"] == keys_by_request[5]["selection_id"]
    assert len(pq.read_table(folder / "pages/overview/kpis")) == len(REQUESTS) - 1


def test_report_and_dashboard_commands_run_standalone_on_parquet_input(
    folder, tmp_path
):
    scored_path = str(folder / "scored [1]")
    assert (
        main(
            ["report", "--features", scored_path, "--output", str(tmp_path / "reports")]
        )
        == 0
    )
    assert {path.name for path in (tmp_path / "reports").iterdir()} == set(REPORT_NAMES)
    assert len(pq.read_table(tmp_path / "reports/coverage")) == 13
    assert main(["dashboard", "--scored", scored_path, "--output", str(tmp_path)]) == 0
    assert pq.read_table(tmp_path / "dashboard/overview/kpis")[
        "minutes"
    ].to_pylist() == [394]


@pytest.mark.parametrize("scored", ["absent", "hollow", "units"])
def test_missing_or_unscored_input_fails_without_writing(folder, scored):
    (folder / "hollow").mkdir(exist_ok=True)
    output_arg = f"--output={folder / 'nothing'}"
    assert main(build_views_command(folder, scored, "nothing")) == 1
    assert main(["report", f"--features={folder / scored}", output_arg]) == 1
    assert main(["dashboard", f"--scored={folder / scored}", output_arg]) == 1
    assert not (folder / "nothing").exists()
