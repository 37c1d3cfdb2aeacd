"""Build anomaly episodes, sample extracts and maintenance scorecards from scored minutes."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    map_from_arrays,
    sequence,
    to_date,
    unix_date,
    when,
)

from axlewatch.functions.clock import get_bucket_start, minutes_between, add_minutes
from axlewatch.functions.numeric import percent
from axlewatch.functions.windows import unit_window
from axlewatch.operators.cleaning import nullify_non_finite
from axlewatch.operators.runs import group_into_runs
from axlewatch.operators.scoring import all_tags, has_tag, join_tags, split_tags
from axlewatch.settings import DEFAULT_DETECTOR, DetectorSettings
from axlewatch.sources.scratch import checkpoint_dataframe, staged


def anomaly_episodes(
    scored: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Group each unit's consecutive anomalous minutes into episodes.

    A normal or missing minute ends an episode.
    """
    return (
        group_into_runs(scored.filter("is_anomaly = 1"), ["locoid"], max_gap_minutes=1)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("minutes"),
            F.max("anomaly_score").alias("peak_score"),
            join_tags({tag: bool_or(has_tag(tag)) for tag in all_tags(settings)}).alias(
                "anomaly_types"
            ),
            F.sum("fault_count").alias("fault_samples"),
        )
        .drop("run")
    )


def episode_samples(
    samples: DataFrame, episodes: DataFrame, margin_minutes: int = 5
) -> DataFrame:
    """Return the samples within ``margin_minutes`` of each episode, labelled with its ``start_ts``.

    Episodes are exploded to one row per minute. This turns a range join into an equi-join, which
    distributes even the busiest unit across the cluster.
    """
    last_offset = minutes_between(col("start_ts"), col("end_ts")) + margin_minutes
    offsets = explode(sequence(lit(-margin_minutes), last_offset)).alias("offset")
    episode_minutes = episodes.select("locoid", "start_ts", offsets).select(
        "locoid", "start_ts", add_minutes(col("start_ts"), col("offset")).alias("ts")
    )
    bucketed_samples = samples.withColumn("ts", get_bucket_start("devicetime"))
    return bucketed_samples.join(
        staged(episode_minutes, "covered"), ["locoid", "ts"]
    ).drop("ts")


def summarise_episode_samples(extracts: DataFrame) -> DataFrame:
    """Return the sample count, time range and worst finite readings for each episode."""
    readings = nullify_non_finite(extracts)
    return readings.groupBy("locoid", "start_ts").agg(
        count("*").alias("samples"),
        F.min("devicetime").alias("first_time"),
        F.max("devicetime").alias("last_time"),
        F.max("xtempmotor1_1").alias("max_temp"),
        F.max("xuprim_1").alias("max_current"),
        F.min("xadrucktr_1").alias("min_pressure"),
        F.min("xu_battery").alias("min_battery"),
    )


def tag_cooccurrence(
    scored: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Compute the same-minute co-occurrence count, Jaccard index and lift for each tag pair.

    Minutes are pre-aggregated by tag set, so with ten tags at most 1,024 rows pass through the
    unpartitioned window.
    """
    tags = sorted(all_tags(settings))
    global_window = Window.partitionBy()

    def count_tagged_minutes(tag: str) -> Column:
        return F.sum(when(has_tag(tag), col("minutes"))).over(global_window)

    pairs = ", ".join(
        f"('{a}' AS tag_a, '{b}' AS tag_b)" for a, b in combinations(tags, 2)
    )
    tag_sets = scored.groupBy("anomaly_types").agg(count("*").alias("minutes"))
    with_totals = tag_sets.select(
        "minutes",
        split_tags().alias("tags"),
        F.sum("minutes").over(global_window).alias("all_minutes"),
        map_from_arrays(lit(tags), array(*map(count_tagged_minutes, tags))).alias(
            "tagged"
        ),
    )
    return (
        with_totals.selectExpr("*", f"inline(array({pairs}))")
        .filter("array_contains(tags, tag_a) AND array_contains(tags, tag_b)")
        .groupBy("tag_a", "tag_b")
        .agg(
            F.sum("minutes").alias("minutes"),
            expr("first(tagged[tag_a]) AS with_a"),
            expr("first(tagged[tag_b]) AS with_b"),
            first("all_minutes").alias("all_minutes"),
        )
        .selectExpr(
            "tag_a",
            "tag_b",
            "minutes",
            "minutes / (with_a + with_b - minutes) AS jaccard",
            "(minutes / with_a) / (with_b / all_minutes) AS lift",
        )
    )


def daily_unit_health(scored: DataFrame) -> DataFrame:
    """Build a daily scorecard per unit, with a rolling seven-day anomaly rate and a fleet rank.

    Ranks come from a histogram of at most 1,441 counts per date, so no task sorts the whole fleet.
    """
    window_7d = unit_window().orderBy(unix_date("date")).rangeBetween(-6, 0)
    daily_stats = checkpoint_dataframe(
        scored.groupBy("locoid", to_date("ts").alias("date"))
        .agg(
            count("*").alias("minutes"),
            F.sum("is_anomaly").alias("anomalies"),
            F.sum("fault_count").alias("fault_samples"),
        )
        .withColumn(
            "anomaly_rate_7d",
            percent(
                F.sum("anomalies").over(window_7d), F.sum("minutes").over(window_7d)
            ),
        )
    )
    rank_window = Window.partitionBy("date").orderBy(desc("anomalies"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        daily_stats.groupBy("date", "anomalies")
        .count()
        .select("date", "anomalies", rank.cast("int").alias("fleet_rank"))
    )
    return daily_stats.join(ranks, ["date", "anomalies"]).select(
        *daily_stats.columns, "fleet_rank"
    )
