"""First detection layer: threshold rules on per-minute features, including six built-in rules."""

from collections.abc import Callable
from dataclasses import dataclass
from operator import gt, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lower, when

from axlewatch.functions.clock import minutes_between
from axlewatch.functions.numeric import indicator
from axlewatch.functions.rows import any_of, null_as_false, quote_identifier, stack_rows
from axlewatch.functions.windows import change, lag_by_unit
from axlewatch.settings import DEFAULT_LIMITS, DetectorSettings, CustomRule, RuleLimits

# Each rule adds an expression to the query plan, so the rules table must stay small.
MAX_CUSTOM_RULES = 1_000


@dataclass(frozen=True)
class Rule:
    """A threshold rule that emits ``tag`` when ``column`` is strictly above or below a limit.

    ``bound`` is either a numeric threshold or the name of a :class:`RuleLimits` field.
    If ``either_way`` is set, the absolute value of the column is compared.
    """

    tag: str
    column: str
    beyond: Callable[[Column, Column | float], Column]
    bound: str | float
    either_way: bool = False

    @property
    def value(self) -> Column:
        column = quote_identifier(self.column)
        return expr(
            f"DOUBLE(abs({column}))" if self.either_way else f"DOUBLE({column})"
        )

    def limit(self, limits: RuleLimits) -> float:
        return float(
            getattr(limits, self.bound) if isinstance(self.bound, str) else self.bound
        )

    def fires(self, limits: RuleLimits) -> Column:
        """Return whether the rule is violated. A missing reading yields false, never null."""
        return null_as_false(self.beyond(self.value, self.limit(limits)))


HIGH_TEMP = Rule("HIGH_TEMP", "temp_motor1_1_max", gt, "temp_motor_max")
TEMP_SPIKE = Rule(
    "TEMP_SPIKE", "temp_motor1_1_rate", gt, "temp_motor_rate_max", either_way=True
)
CURRENT_UNSTABLE = Rule("CURRENT_UNSTABLE", "current_u_std", gt, "current_std_max")
LOW_BATTERY = Rule("LOW_BATTERY", "battery_volt_min", lt, "battery_min")
SPEED_JUMP = Rule("SPEED_JUMP", "speed_change", gt, "speed_jump_max")
LOW_PRESSURE = Rule("LOW_PRESSURE", "pressure_tr1_min", lt, "pressure_min")

RULES = (HIGH_TEMP, TEMP_SPIKE, CURRENT_UNSTABLE, LOW_BATTERY, SPEED_JUMP, LOW_PRESSURE)

# Measures required to evaluate the six built-in rules.
RULE_MEASURES = (
    "avg_speed",
    "temp_motor1_1_mean",
    "temp_motor1_1_max",
    "current_u_std",
    "pressure_tr1_min",
    "battery_volt_min",
)


def get_rules(settings: DetectorSettings) -> tuple[Rule, ...]:
    """Return the enabled built-in rules followed by the custom rules, in tag output order."""
    if unknown_tags := set(settings.without_rules).difference(
        rule.tag for rule in RULES
    ):
        raise ValueError(f"there is no standard rule {', '.join(sorted(unknown_tags))}")
    comparators = {"above": gt, "below": lt}
    custom_rules = (
        Rule(r.tag, r.column, comparators[r.side], r.limit) for r in settings.own_rules
    )
    return (
        *(rule for rule in RULES if rule.tag not in settings.without_rules),
        *custom_rules,
    )


def load_custom_rules(rules_df: DataFrame) -> tuple[CustomRule, ...]:
    """Load custom rules from a DataFrame with ``tag``, ``column``, ``side`` and ``limit``.

    Rules are sorted by ``position`` if that column exists, then by tag.
    """
    sort_cols = (
        [col("position").cast("double")] if "position" in rules_df.columns else []
    )
    fields = ["tag", "column", lower("side"), col("limit").try_cast("double")]
    rows = (
        rules_df.orderBy(*sort_cols, "tag").select(*fields).take(MAX_CUSTOM_RULES + 1)
    )
    if len(rows) > MAX_CUSTOM_RULES:
        raise ValueError(f"a detector takes at most {MAX_CUSTOM_RULES} rules")
    return tuple(CustomRule(*row) for row in rows)


def with_speed_change(features_df: DataFrame) -> DataFrame:
    """Add the absolute change in mean speed since the unit's previous bucket, however old."""
    return features_df.withColumn("speed_change", F.abs(change("avg_speed")))


def rule_flags(
    features_df: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each bucket's temperature rate, speed change, per-rule flags and ``anomaly_rule``."""
    flags = {rule.tag.lower(): rule.fires(limits) for rule in RULES}
    return with_speed_change(features_df).select(
        "locoid",
        "ts",
        "temp_motor1_1_rate",
        "speed_change",
        *(flag.alias(name) for name, flag in flags.items()),
        indicator(any_of(flags.values())).alias("anomaly_rule"),
    )


def rule_alerts(
    features_df: DataFrame,
    limits: RuleLimits = DEFAULT_LIMITS,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Return one row per bucket and violated rule, with its ``tag`` and triggering ``value``."""
    alerts = stack_rows(
        {"tag": rule.tag, "value": when(rule.fires(limits), rule.value)}
        for rule in rules
    )
    return (
        with_speed_change(features_df)
        .select("locoid", "ts", alerts)
        .filter("value IS NOT NULL")
    )


def rule_hit_counts(
    features_df: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the buckets flagged by each rule, including rules with no hits."""
    counts_df = with_speed_change(features_df).agg(
        *(count_if(rule.fires(limits)).alias(rule.tag) for rule in RULES)
    )
    return counts_df.unpivot([], None, "tag", "hits")


def gap_aware_rate_alerts(
    features_df: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return temperature spike and speed jump alerts, rechecked against elapsed time.

    Both rules compare consecutive rows, so a data gap can trigger them, e.g. when a unit cools down
    overnight. An alert is ``confirmed`` if the change per minute also exceeds the limit.
    """
    elapsed_minutes = minutes_between(lag_by_unit("ts"), col("ts"))
    stacked_changes = stack_rows(
        {"tag": rule.tag, "change": rule.value, "limit": rule.limit(limits)}
        for rule in (TEMP_SPIKE, SPEED_JUMP)
    )
    change_per_minute = col("change") / col("elapsed_minutes")
    return (
        with_speed_change(features_df)
        .withColumn("elapsed_minutes", elapsed_minutes)
        .select("locoid", "ts", "elapsed_minutes", stacked_changes)
        .filter(col("change") > col("limit"))
        .select(
            "locoid",
            "ts",
            "tag",
            "change",
            "elapsed_minutes",
            change_per_minute.alias("change_per_minute"),
            (change_per_minute > col("limit")).alias("confirmed"),
        )
    )
