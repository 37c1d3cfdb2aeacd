"""The second detection layer: robust outliers by median and median absolute deviation (MAD)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    stddev_samp,
    struct,
    to_date,
    transform,
    try_divide,
    unix_date,
    when,
)

from axlewatch.functions.numeric import double, exact_median, sorted_median
from axlewatch.functions.rows import null_as_false, stack_rows, unpivot_structs
from axlewatch.functions.windows import unit_window
from axlewatch.operators.quantiles import exact_quantiles
from axlewatch.operators.selection import median_and_mad_by_group
from axlewatch.schema import CHANNELS
from axlewatch.settings import DEFAULT_MAD, MAD_FEATURES, MadSettings
from axlewatch.sources.scratch import checkpoint_dataframe, staged


def mad_tag(feature: str) -> str:
    return f"MAD_{feature.upper()}"


def robust_z(
    value: Column, n: Column, median: Column, mad: Column, settings: MadSettings
) -> Column:
    """Return the distance from the median in scaled MADs; null if too few values or MAD is 0."""
    has_baseline = (n > settings.min_values) & (mad > 0)
    return when(has_baseline, F.abs(value - median) / (mad * settings.scale))


def baseline_columns(feature: str) -> dict[str, Column]:
    """Return a feature's ``n``, ``median`` and ``mad`` columns from :func:`with_unit_baselines`."""
    return {stat: col(f"{feature}_{stat}") for stat in ("n", "median", "mad")}


def z_score(feature: str, settings: MadSettings = DEFAULT_MAD) -> Column:
    """Return the robust z-score of a feature. Requires its baseline columns."""
    return robust_z(col(feature), settings=settings, **baseline_columns(feature))


def with_unit_baselines(
    features: DataFrame,
    names: Sequence[str] = MAD_FEATURES,
    history: WindowSpec | None = None,
) -> DataFrame:
    """Add the count, median and MAD of the named features over each unit's history.

    Window functions let both medians reuse the shuffle that the rules need, and avoid a join. If
    each unit is already sorted, passing a ``history`` window with that ordering saves a pass.
    """
    history = history or unit_window()
    base_stats, mads = {}, {}
    for name in names:
        value = col(name)
        base_stats[f"{name}_n"] = count(value).over(history)
        base_stats[f"{name}_median"] = exact_median(value).over(history)
        mads[f"{name}_mad"] = exact_median(F.abs(value - col(f"{name}_median"))).over(
            history
        )
    return features.withColumns(base_stats).withColumns(mads)


def unit_baselines(
    features: DataFrame, names: Sequence[str] = MAD_FEATURES
) -> DataFrame:
    """Return one row per unit with the columns added by :func:`with_unit_baselines`."""
    columns = [column for name in names for column in baseline_columns(name).values()]
    return with_unit_baselines(features, names).select("locoid", *columns).distinct()


def median_mad_baselines(
    features: DataFrame, names: Sequence[str] = MAD_FEATURES
) -> DataFrame:
    """Compute the exact median and unscaled MAD for each unit and feature with non-null values.

    Matches :func:`with_unit_baselines` without loading a unit's full history into one task.
    """
    return _exact_baselines(
        staged(features.select("locoid", *names), "readings"), "feature"
    )


def channel_baselines(
    samples: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute the exact median and MAD for each unit and channel with non-null values.

    Expects stored, cleaned samples. A unit's sample count is not bounded by the time range, so a
    window function would not scale.
    """
    return _exact_baselines(samples.select("locoid", *channels), "channel")


def _exact_baselines(readings: DataFrame, label_col: str) -> DataFrame:
    names = readings.drop("locoid").columns
    values = readings.select(
        "locoid", posexplode(array(*names)).alias("place", "value")
    )
    return median_and_mad_by_group(values, ["locoid", "place"]).select(
        "locoid", get(lit(names), "place").alias(label_col), "n", "median", "mad"
    )


def mad_outliers(features: DataFrame, settings: MadSettings = DEFAULT_MAD) -> DataFrame:
    """Return one row per bucket and feature that is an outlier against the unit's full history."""
    feature_scores = stack_rows(
        {
            "feature": name,
            "value": col(name),
            "z_score": z_score(name, settings),
            "tag": mad_tag(name),
        }
        for name in settings.features
    )
    return (
        with_unit_baselines(features, settings.features)
        .select("locoid", "ts", feature_scores)
        .filter(col("z_score") > settings.threshold)
    )


def trailing_mad_outliers(
    features: DataFrame, days: int = 7, settings: MadSettings = DEFAULT_MAD
) -> DataFrame:
    """Find outliers against a baseline of the preceding ``days`` dates, as a daily run would.

    Each unit's day is collected into one row of at most 1,440 readings per feature, so that a
    baseline is sorted once per day rather than once per minute.
    """
    readings = features.unpivot(
        ["locoid", "ts"], list(settings.features), "feature", "value"
    )
    daily = (
        readings.filter("value IS NOT NULL")
        .groupBy("locoid", "feature", unix_date(to_date("ts")).alias("day"))
        .agg(collect_list(struct("ts", "value")).alias("readings"))
    )
    trailing_window = (
        Window.partitionBy("locoid", "feature").orderBy("day").rangeBetween(-days, -1)
    )
    history = sort_array(flatten(collect_list("readings.value").over(trailing_window)))
    deviations = sort_array(
        transform("history", lambda value: F.abs(value - col("median")))
    )
    baselines = (
        daily.withColumn("history", history)
        .withColumn("median", sorted_median(col("history")))
        .withColumn("deviations", deviations)
        .withColumn("mad", sorted_median(col("deviations")))
        .withColumn("baseline_n", size("history").cast("bigint"))
    )
    z = robust_z(col("value"), col("baseline_n"), col("median"), col("mad"), settings)
    return (
        baselines.select(
            "locoid", "feature", "baseline_n", "median", "mad", inline("readings")
        )
        .select("locoid", "ts", "feature", "value", "baseline_n", z.alias("z_score"))
        .filter(col("z_score") > settings.threshold)
    )


def fleet_peer_outliers(
    features: DataFrame, settings: MadSettings = DEFAULT_MAD
) -> DataFrame:
    """Compare each unit's median with the fleet's to detect units that deviate consistently."""
    names = settings.features

    def unit_median(name: str) -> Column:
        return when(count(name) > settings.min_values, F.median(name)).alias(name)

    def compute_fleet_medians(df: DataFrame) -> dict[str, Column]:
        quantiles = exact_quantiles(df, names, 0.5)
        return {name: double(median) for name, median in quantiles.items()}

    unit_medians = checkpoint_dataframe(
        features.groupBy("locoid").agg(*map(unit_median, names))
    )
    fleet_medians = compute_fleet_medians(unit_medians)
    fleet_mads = compute_fleet_medians(
        unit_medians.withColumns(
            {name: F.abs(col(name) - fleet_medians[name]) for name in names}
        )
    )
    feature_stats = stack_rows(
        {
            "feature": name,
            "unit_median": col(name),
            "fleet_median": fleet_medians[name],
            "fleet_mad": fleet_mads[name],
        }
        for name in names
    )
    z = try_divide(
        expr("unit_median - fleet_median"), col("fleet_mad") * settings.scale
    )
    return (
        unit_medians.select("locoid", feature_stats)
        .filter("unit_median IS NOT NULL")
        .withColumns(
            {"z_score": z, "is_outlier": null_as_false(F.abs(z) > settings.threshold)}
        )
    )


def sigma_clipped_baselines(
    features: DataFrame,
    names: Sequence[str] = MAD_FEATURES,
    n_sigma: float = 3.0,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute each unit's mean and standard deviation after iterative sigma clipping.

    This gives a baseline even where the MAD is 0. Iterations after convergence are no-ops, so all
    of them are chained as window functions over one shuffle instead of running as separate jobs.
    """
    history = unit_window()
    null_removed_exprs = (f"INT(NULL) AS {name}_removed" for name in names)
    df = features.selectExpr("locoid", *names, *null_removed_exprs)
    clip_stats = {}
    for name in names:
        clip_stats[f"{name}_centre"] = avg(name).over(history)
        clip_stats[f"{name}_reach"] = stddev_samp(name).over(history) * n_sigma
    for iteration in range(1, max_iterations + 1):
        clip_exprs = []
        for name in names:
            is_outlier = (
                f"{name}_reach > 0 AND abs({name} - {name}_centre) > {name}_reach"
            )
            clip_exprs.append(f"IF({is_outlier}, NULL, {name}) AS {name}")
            clip_exprs.append(
                f"IF({is_outlier}, {iteration}, {name}_removed) AS {name}_removed"
            )
        df = df.withColumns(clip_stats).selectExpr("locoid", *clip_exprs)

    summaries = df.groupBy("locoid").agg(
        *(
            struct(
                (count(name) + count(f"{name}_removed")).alias("n"),
                count(name).alias("kept"),
                coalesce(F.max(f"{name}_removed"), lit(0)).alias("rounds"),
                avg(name).alias("clipped_mean"),
                stddev_samp(name).alias("clipped_std"),
            ).alias(name)
            for name in names
        )
    )
    return unpivot_structs(summaries, ["locoid"], "feature").filter("n > 0")
