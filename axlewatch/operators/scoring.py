"""Combine the rule, MAD and isolation forest layers into a score and tags for each bucket."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    split,
    when,
)
from pyspark.sql.types import NumericType

from axlewatch.functions.numeric import double, indicator, percent, total
from axlewatch.functions.rows import any_of, quote_identifier
from axlewatch.functions.windows import ordered_unit_window, whole
from axlewatch.models.unit_forests import isolation_forest_scores
from axlewatch.operators.baselines import mad_tag, with_unit_baselines, z_score
from axlewatch.operators.features import BUCKET_KEY, is_moving
from axlewatch.operators.rules import RULE_MEASURES, get_rules, with_speed_change
from axlewatch.settings import DEFAULT_DETECTOR, DetectorSettings
from axlewatch.sources.scratch import staged

FOREST_TAG = "ML_ISOLATION"

SCORE_COLUMNS = (
    "anomaly_rule",
    "anomaly_mad",
    "anomaly_ml",
    "anomaly_types",
    "speed_change",
    "anomaly_score",
    "is_anomaly",
)

_TAG_SEPARATOR = ";"


def all_tags(settings: DetectorSettings = DEFAULT_DETECTOR) -> list[str]:
    """Return all tags the detector can emit, in output order."""
    forest_tags = [FOREST_TAG] if settings.forest else []
    rule_tags = [rule.tag for rule in get_rules(settings)]
    return [*rule_tags, *map(mad_tag, settings.mad.features), *forest_tags]


def required_measures(settings: DetectorSettings = DEFAULT_DETECTOR) -> tuple[str, ...]:
    """Return the measures required for scoring, not accounting for custom rules."""
    forest_measures = (
        ("pct_moving", *settings.forest.features) if settings.forest else ()
    )
    return (*RULE_MEASURES, *settings.mad.features, *forest_measures)


def join_tags(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the tags whose condition is true. Yields an empty string if none match."""
    return concat_ws(
        _TAG_SEPARATOR, *(when(cond, tag) for tag, cond in conditions.items())
    )


def split_tags() -> Column:
    """Return a scored row's tags as an array."""
    return array_remove(split("anomaly_types", _TAG_SEPARATOR), "")


def has_tag(tag: str) -> Column:
    """Return whether a scored row has ``tag``."""
    return expr(f"array_contains(split(anomaly_types, '{_TAG_SEPARATOR}'), '{tag}')")


def score_without_forest(settings: DetectorSettings = DEFAULT_DETECTOR) -> Column:
    """Return the weighted score from the rule and MAD layers only."""
    return (
        col("anomaly_rule") * settings.rule_weight
        + col("anomaly_mad") * settings.mad_weight
    )


def restrict_to_available_features(
    df: DataFrame, settings: DetectorSettings
) -> DetectorSettings:
    """Return settings with the MAD and forest features limited to the numeric columns of ``df``.

    The forest is disabled if none of its features remain. Rules are never skipped, as that would
    hide anomalies. A missing or non-numeric rule column or a duplicate tag raises ``ValueError``.
    """
    numeric = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }

    def filter_available(names: Sequence[str]) -> tuple[str, ...]:
        return tuple(name for name in dict.fromkeys(names) if name in numeric)

    available = (
        numeric | {"speed_change"}
        if "avg_speed" in numeric
        else numeric - {"speed_change"}
    )
    for rule in get_rules(settings):
        if rule.column not in available:
            raise ValueError(
                f"rule {rule.tag} needs the numeric column {rule.column!r}"
            )
    forest = settings.forest
    forest = forest and replace(forest, features=filter_available(forest.features))
    forest = forest if forest and forest.features else None
    if forest and "pct_moving" not in numeric:
        raise ValueError("the forest needs the numeric column 'pct_moving'")
    mad = replace(settings.mad, features=filter_available(settings.mad.features))
    restricted = replace(settings, mad=mad, forest=forest)
    if duplicate_tags := [
        tag for tag, count in Counter(all_tags(restricted)).items() if count > 1
    ]:
        raise ValueError(f"a tag is used more than once: {', '.join(duplicate_tags)}")
    return restricted


def detect_anomalies(
    features_df: DataFrame,
    settings: DetectorSettings = DEFAULT_DETECTOR,
    with_isolation_score: bool = False,
) -> DataFrame:
    """Add per-layer flags, tags, speed change, score and ``is_anomaly`` to each feature row.

    Settings are first passed through :func:`restrict_to_available_features`, and existing score
    columns are replaced. If requested, ``isolation_score`` is appended; it is null where no forest
    applies.

    Forest scores are materialized eagerly so Spark knows how small they are when planning the join
    to the wide rows. This scans ``features_df`` separately, so it should come from a stored table.
    """
    features_df = features_df.drop(*SCORE_COLUMNS, "isolation_score")
    settings = restrict_to_available_features(features_df, settings)
    df = (
        with_speed_change(features_df)
        if "avg_speed" in features_df.columns
        else features_df
    )
    df = with_unit_baselines(
        df, settings.mad.features, history=whole(ordered_unit_window())
    )
    if settings.forest:
        forest_df = isolation_forest_scores(features_df, settings.forest)
        forest_df = (
            forest_df if with_isolation_score else forest_df.filter("anomaly_ml = 1")
        )
        df = df.join(staged(forest_df, "flags"), BUCKET_KEY, "left")
        is_ml_anomaly = col("anomaly_ml").eqNullSafe(1)
    else:
        df = df.withColumn("isolation_score", double(None))
        is_ml_anomaly = lit(False)

    rule_hits = {rule.tag: rule.fires(settings.limits) for rule in get_rules(settings)}
    mad_hits = {
        mad_tag(name): z_score(name, settings.mad) > settings.mad.threshold
        for name in settings.mad.features
    }
    flagged_df = df.withColumns(
        {
            "anomaly_rule": indicator(any_of(rule_hits.values())),
            "anomaly_mad": indicator(any_of(mad_hits.values())),
            "anomaly_ml": indicator(is_ml_anomaly),
            "anomaly_types": join_tags(
                {**rule_hits, **mad_hits, FOREST_TAG: is_ml_anomaly}
            ),
        }
    )
    score = score_without_forest(settings) + col("anomaly_ml") * settings.forest_weight
    scored_df = flagged_df.withColumns(
        {"anomaly_score": score, "is_anomaly": indicator(score >= settings.alarm_score)}
    )
    added_cols = [name for name in SCORE_COLUMNS if name in scored_df.columns]
    added_cols += ["isolation_score"] * with_isolation_score
    return scored_df.selectExpr(
        *map(quote_identifier, features_df.columns), *added_cols
    )


def anomaly_summary(
    df: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Summarize scored data in one row: totals, anomalies, and rows seen and flagged per layer."""
    forest_rows = lit(0)
    if settings.forest:
        moving_count = count_if(is_moving(settings.forest.moving_share))
        forest_rows = when(moving_count > settings.forest.min_rows, moving_count)
    mad_hits = sum(
        (indicator(has_tag(mad_tag(name))) for name in settings.mad.features), lit(0)
    )
    unit_aggs = {
        "total_rows": F.count("*"),
        "anomalies": F.sum("is_anomaly"),
        "rule_rows": F.sum("anomaly_rule"),
        "mad_rows": F.sum("anomaly_mad"),
        "mad_hits": F.sum(mad_hits),
        "forest_rows": forest_rows,
        "ml_rows": F.sum("anomaly_ml"),
    }
    fleet_df = (
        df.groupBy("locoid")
        .agg(*(column.alias(name) for name, column in unit_aggs.items()))
        .agg(*(total(name).alias(name) for name in unit_aggs))
    )
    rows, anomalies, *layers = map(col, unit_aggs)
    return fleet_df.select(
        rows, anomalies, percent(anomalies, rows).alias("anomaly_pct"), *layers
    )


def alarm_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the minutes whose tags differ between scoring runs. A missing minute has no tags."""
    old_df = before_df.select(*BUCKET_KEY, col("anomaly_types").alias("old_types"))
    new_df = after_df.select(*BUCKET_KEY, col("anomaly_types").alias("new_types"))
    old_tags = coalesce("old_types", lit(""))
    new_tags = coalesce("new_types", lit(""))
    change = (
        when(old_tags == "", "raised")
        .when(new_tags == "", "cleared")
        .otherwise("retagged")
    )
    changed_df = old_df.join(new_df, BUCKET_KEY, "full").filter(old_tags != new_tags)
    return changed_df.withColumn("change", change)
