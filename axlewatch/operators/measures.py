"""Definitions of the measures computed for each time bucket of the feature table.

A measure is a formula over partial aggregates (*totals*): a channel's counts, sums, extremes and
squared deviations. These are mergeable, so the same definitions serve the batch job, the roll-up
to wider buckets, and streams in which a minute spans several micro-batches.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

# SQL template for each statistic. Placeholders name the channel's partial aggregates.
_STATISTICS = {
    "mean": "try_divide({sum}, {count})",
    "min": "{min}",
    "max": "{max}",
    "std": "sqrt(try_divide({squares}, {count} - 1))",
    "span": "{max} - {min}",
    "moving_share": "{moving} / {rows}",
    "filled_share": "FLOAT({count} / {rows})",
    "positives": "{positive}",
    "rows": "{rows}",
}


class Total(NamedTuple):
    """A partial aggregate of a channel, such as its ``sum``."""

    kind: str
    channel: str

    @property
    def name(self) -> str:
        return f"{self.kind}_of_{self.channel}"


@dataclass(frozen=True)
class Measure:
    """A column of the feature table: one statistic of one channel."""

    name: str
    statistic: str
    channel: str

    @property
    def totals(self) -> tuple[Total, ...]:
        """The partial aggregates this measure is computed from, plus those needed to merge them."""
        kinds = re.findall(r"{(\w+)}", _STATISTICS[self.statistic])
        if "squares" in kinds:
            kinds.append("sum")
        return tuple(
            Total(kind, "bucket" if kind == "rows" else self.channel) for kind in kinds
        )

    @property
    def sql(self) -> str:
        names = {total.kind: total.name for total in self.totals}
        return f"{_STATISTICS[self.statistic].format(**names)} AS {self.name}"


def _channel_measures(
    prefix: str, channel: str, *statistics: str
) -> tuple[Measure, ...]:
    return tuple(
        Measure(f"{prefix}_{statistic}", statistic, channel) for statistic in statistics
    )


MOTORS = ("1_1", "1_2", "2_1", "2_2", "3_1", "3_2")

# Feature table columns grouped by category, in output order.
MOVEMENT = (
    Measure("avg_speed", "mean", "gpsspeed"),
    Measure("max_speed", "max", "gpsspeed"),
    Measure("avg_speed_loco", "mean", "xspeedloco"),
    Measure("max_speed_loco", "max", "xspeedloco"),
    Measure("pct_moving", "moving_share", "gpsspeed"),
)
POSITION = (
    Measure("avg_lat", "mean", "latitude"),
    Measure("avg_lon", "mean", "longitude"),
    Measure("gps_availability", "filled_share", "latitude"),
)
MOTOR_TEMPERATURE = (
    *_channel_measures("temp_motor1_1", "xtempmotor1_1", "mean", "max", "std"),
    *_channel_measures("temp_motor1_2", "xtempmotor1_2", "mean", "max"),
    *_channel_measures("temp_motor2_1", "xtempmotor2_1", "mean", "max"),
    *_channel_measures("temp_motor2_2", "xtempmotor2_2", "mean", "max"),
    *_channel_measures("temp_motor3_1", "xtempmotor3_1", "mean", "max"),
    *_channel_measures("temp_motor3_2", "xtempmotor3_2", "mean", "max"),
)
TRANSFORMER_TEMPERATURE = (
    *_channel_measures("temp_trans1_1", "xatmp1oeltr_1", "mean", "max"),
    *_channel_measures("temp_trans1_2", "xatmp1oeltr_2", "mean", "max"),
    *_channel_measures("temp_trans2_1", "xatmp2oeltr_1", "mean", "max"),
    *_channel_measures("temp_trans2_2", "xatmp2oeltr_2", "mean", "max"),
)
CURRENT = (
    *_channel_measures("current_u", "xuprim_1", "mean", "max", "std"),
    *_channel_measures("current_i", "xiprim_1", "mean", "max"),
    *_channel_measures("current_bur", "xaibur", "mean", "max"),
)
PRESSURE = (
    *_channel_measures("pressure_tr1", "xadrucktr_1", "mean", "min", "std"),
    *_channel_measures("pressure_tr2", "xadrucktr_2", "mean", "min"),
    *_channel_measures("pressure_sr1", "xadrucksr_1", "mean"),
    *_channel_measures("pressure_sr2", "xadrucksr_2", "mean"),
    *_channel_measures("pressure_brake", "xprautobkln", "mean"),
    *_channel_measures("pressure_cv1", "xpressurecv_1", "mean"),
    *_channel_measures("pressure_cv2", "xpressurecv_2", "mean"),
)
COUNTER_DELTA = (
    Measure("energy_consumption", "span", "xenergkwh_plus"),
    Measure("distance_km", "span", "odometerk"),
)
BATTERY = (
    *_channel_measures("battery_volt", "xu_battery", "mean", "min"),
    *_channel_measures("temp_be_loco", "xte_be_loco", "mean"),
)
FAULT = (
    Measure("fault_count", "positives", "faultnum"),
    Measure("max_faultnum", "max", "faultnum"),
)
SAMPLE_COUNT = (Measure("sample_count", "rows", "devicetime"),)

ALL_MEASURES = (
    *MOVEMENT,
    *POSITION,
    *MOTOR_TEMPERATURE,
    *TRANSFORMER_TEMPERATURE,
    *CURRENT,
    *PRESSURE,
    *COUNTER_DELTA,
    *BATTERY,
    *FAULT,
    *SAMPLE_COUNT,
)

MEASURE_NAMES = tuple(measure.name for measure in ALL_MEASURES)


def select_measures(names: Iterable[str] | None) -> tuple[Measure, ...]:
    """Return the named measures in table order, or all measures if ``names`` is ``None``."""
    requested = set(MEASURE_NAMES if names is None else names)
    if unknown := requested.difference(MEASURE_NAMES):
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")
    return tuple(measure for measure in ALL_MEASURES if measure.name in requested)


def required_columns(measures: Iterable[Measure]) -> tuple[str, ...]:
    """Return the sample columns needed to compute ``measures``.

    Latitude and longitude are cleaned together, so requiring either includes both.
    """
    columns = ["locoid", "devicetime", *(measure.channel for measure in measures)]
    if "latitude" in columns or "longitude" in columns:
        columns += ["latitude", "longitude"]
    return tuple(dict.fromkeys(columns))


def required_totals(measures: Iterable[Measure]) -> list[Total]:
    """Return the distinct partial aggregates needed to compute ``measures``."""
    return list(
        dict.fromkeys(total for measure in measures for total in measure.totals)
    )
