"""Job configuration, with default values for the fleet."""

import math
import re
from dataclasses import dataclass
from numbers import Real

# A bucket is classified as moving when the fraction of moving samples exceeds this threshold.
MOVING_SHARE = 0.5

# Input features for the per-unit median absolute deviation (MAD) test and the isolation forest.
MAD_FEATURES = ("temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean")
FOREST_FEATURES = (
    "temp_motor1_1_mean",
    "temp_motor1_1_max",
    "temp_motor1_1_std",
    "current_u_mean",
    "current_u_std",
    "pressure_tr1_mean",
    "pressure_tr1_std",
    "energy_consumption",
    "avg_speed",
    "battery_volt_mean",
)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for aggregating samples into time buckets.

    A sample is moving above ``moving_speed`` km/h. Energy efficiency is only computed for buckets
    that cover more than ``min_distance_km``. ``measures`` restricts the table to the named columns.
    Setting ``unit_buckets`` buckets the stored table by unit, which avoids a shuffle in scoring and
    reports. It also determines the number of tasks, so allow roughly one bucket per 500 MB.
    """

    width_minutes: int = 1
    moving_speed: float = 5.0
    min_distance_km: float = 0.1
    measures: tuple[str, ...] | None = None
    unit_buckets: int | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.width_minutes, int) or self.width_minutes < 1:
            raise ValueError(
                f"width_minutes must be a positive integer: {self.width_minutes!r}"
            )
        if self.unit_buckets is not None and self.unit_buckets < 1:
            raise ValueError(f"unit_buckets must be positive: {self.unit_buckets!r}")


@dataclass(frozen=True)
class RuleLimits:
    """Thresholds for the six built-in rules, in °C, °C per bucket, A, V, km/h per bucket and bar."""

    temp_motor_max: float = 120.0
    temp_motor_rate_max: float = 5.0
    current_std_max: float = 50.0
    battery_min: float = 90.0
    speed_jump_max: float = 20.0
    pressure_min: float = 4.0


@dataclass(frozen=True)
class CustomRule:
    """A user-defined rule that emits ``tag`` when ``column`` is strictly above or below ``limit``.

    ``side`` is either ``above`` or ``below``. Missing values never trigger the rule.
    """

    tag: str
    column: str
    side: str
    limit: float

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.tag or ""):
            raise ValueError(
                f"a tag is made of letters, digits and underscores: {self.tag!r}"
            )
        if self.side not in ("above", "below"):
            raise ValueError(
                f"rule {self.tag} must be 'above' or 'below' its limit: {self.side!r}"
            )
        if not isinstance(self.limit, Real) or math.isnan(self.limit):
            raise ValueError(
                f"rule {self.tag} needs a number as its limit: {self.limit!r}"
            )


@dataclass(frozen=True)
class MadSettings:
    """MAD outlier test settings. A baseline requires more than ``min_values`` values."""

    features: tuple[str, ...] = MAD_FEATURES
    threshold: float = 3.5
    scale: float = 1.4826
    min_values: int = 10


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest settings. A unit's model requires more than ``min_rows`` moving buckets."""

    features: tuple[str, ...] = FOREST_FEATURES
    trees: int = 100
    rows_per_tree: int = 256
    contamination: float = 0.01
    seed: int = 42
    min_rows: int = 50
    moving_share: float = MOVING_SHARE

    def __post_init__(self) -> None:
        if not 0 < self.contamination < 1:
            raise ValueError(
                f"contamination must lie between 0 and 1: {self.contamination!r}"
            )


@dataclass(frozen=True)
class DetectorSettings:
    """Settings and weights for the three detection layers. ``forest=None`` disables the forest.

    The rule layer applies the six built-in rules, except those with a tag in ``without_rules``,
    followed by the user-defined ``own_rules`` in order.
    """

    limits: RuleLimits = RuleLimits()
    mad: MadSettings = MadSettings()
    forest: ForestSettings | None = ForestSettings()
    rule_weight: int = 3
    mad_weight: int = 2
    forest_weight: int = 1
    alarm_score: int = 2
    own_rules: tuple[CustomRule, ...] = ()
    without_rules: tuple[str, ...] = ()

    @property
    def max_score(self) -> int:
        return self.rule_weight + self.mad_weight + self.forest_weight


DEFAULT_FEATURES = FeatureSettings()
DEFAULT_LIMITS = RuleLimits()
DEFAULT_MAD = MadSettings()
DEFAULT_FOREST = ForestSettings()
DEFAULT_DETECTOR = DetectorSettings()

# With the default weights the forest alone never triggers an alarm, so jobs that only need the
# per-minute anomaly flag get the same result without it.
DETECTOR_WITHOUT_FOREST = DetectorSettings(forest=None)
