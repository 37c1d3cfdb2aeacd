"""Tune detector settings by backtesting candidates or deriving limits from historical data."""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import batched
from operator import gt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from axlewatch.functions.numeric import double
from axlewatch.functions.rows import any_of, union_all, unpivot_structs
from axlewatch.operators.baselines import with_unit_baselines, z_score
from axlewatch.operators.quantiles import exact_quantiles
from axlewatch.operators.rules import RULES, Rule, with_speed_change
from axlewatch.settings import (
    DEFAULT_DETECTOR,
    DEFAULT_LIMITS,
    DetectorSettings,
    RuleLimits,
)
from axlewatch.sources.scratch import checkpoint_dataframe

PROFILES_PER_PASS = 256

_COUNTS = ("rule_rows", "mad_rows", "anomalies")


def alarm_profile_sweep(
    features: DataFrame,
    profiles: DataFrame,
    defaults: DetectorSettings = DEFAULT_DETECTOR,
    profiles_per_pass: int = PROFILES_PER_PASS,
) -> DataFrame:
    """Count each profile's flagged minutes (by rules, MAD test or either) and affected units.

    A profile has a ``profile_id``, the rule limits and a ``mad_threshold``; null or NaN means the
    default. The tested metrics do not depend on any limit and are computed once. Profiles are
    embedded in the query plan as literals, at most ``profiles_per_pass`` at a time.
    """
    z_scores = array(*(z_score(name, defaults.mad) for name in defaults.mad.features))
    metrics = with_unit_baselines(
        with_speed_change(features), defaults.mad.features
    ).select(
        "locoid",
        *(rule.value.alias(rule.tag) for rule in RULES),
        array_max(z_scores).alias("z_score"),
    )
    default_limits = {
        **asdict(defaults.limits),
        "mad_threshold": defaults.mad.threshold,
    }
    limits = profiles.select("profile_id", *default_limits).fillna(default_limits)

    first_profiles = limits.take(profiles_per_pass + 1)
    if len(first_profiles) <= profiles_per_pass:
        alarms = _count_alarms(metrics, _to_array_literal(first_profiles, limits))
    else:
        metrics = checkpoint_dataframe(metrics)
        alarms = union_all(
            checkpoint_dataframe(
                _count_alarms(metrics, _to_array_literal(batch, limits))
            )
            for batch in batched(limits.toLocalIterator(), profiles_per_pass)
        )
    return profiles.select("profile_id").join(alarms, "profile_id", "left").fillna(0)


def suggested_limits(
    features: DataFrame, alarm_share: float = 0.005, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Suggest a limit for each rule that flags ``alarm_share`` of the minutes it can evaluate.

    Returns the current and suggested limits with their hit counts, to reveal oversensitive rules.
    """
    signs = {rule.tag: 1 if rule.beyond is gt else -1 for rule in RULES}
    # Negate the values of lower-limit rules, so that every rule's alarms lie in the upper tail.
    signed_metrics = checkpoint_dataframe(
        with_speed_change(features).select(
            *((rule.value * signs[rule.tag]).alias(rule.tag) for rule in RULES)
        )
    )
    cutoffs = exact_quantiles(signed_metrics, signed_metrics.columns, 1 - alarm_share)

    def compare_limits(rule: Rule) -> Column:
        value = col(rule.tag)
        sign = signs[rule.tag]
        cutoff = double(cutoffs[rule.tag])
        return struct(
            count(value).alias("minutes"),
            lit(rule.limit(limits)).alias("present_limit"),
            count_if(value > rule.limit(limits) * sign).alias("present_hits"),
            (cutoff * sign).alias("suggested_limit"),
            count_if(value > cutoff).alias("suggested_hits"),
        ).alias(rule.tag)

    return unpivot_structs(signed_metrics.agg(*map(compare_limits, RULES)), [], "tag")


def _to_array_literal(profiles: Sequence[Row], template_df: DataFrame) -> Column:
    structs = array(*(struct(*map(lit, profile)) for profile in profiles))
    return structs.cast(f"array<{template_df.schema.simpleString()}>")


def _count_alarms(metrics: DataFrame, profiles: Column) -> DataFrame:
    violates_rule = any_of(
        rule.beyond(col(rule.tag), col(rule.bound)) for rule in RULES
    )
    is_outlier = col("z_score") > col("mad_threshold")
    return (
        metrics.select("*", inline(profiles))
        .filter(violates_rule | is_outlier)
        .groupBy("profile_id", "locoid")
        .agg(
            count_if(violates_rule).alias("rule_rows"),
            count_if(is_outlier).alias("mad_rows"),
            count("*").alias("anomalies"),
        )
        .groupBy("profile_id")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            count("*").alias("alarmed_units"),
        )
    )
