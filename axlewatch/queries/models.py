"""Queries for model training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from axlewatch.models import fleet_forest, forest_inputs, motor_heat, unit_forests
from axlewatch.operators import reliability
from axlewatch.operators.cleaning import clean_samples
from axlewatch.operators.features import build_features
from axlewatch.plans import training
from axlewatch.plans.warehouse import Warehouse
from axlewatch.queries import inputs
from axlewatch.queries.common_sql import MINUTES_SQL, TRAINING_ROWS_SQL, expand_template
from axlewatch.settings import FOREST_FEATURES


def moving_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features of moving minutes for units with enough training data."""
    return forest_inputs.training_rows(inputs.minutes(spark, data_dir))


MOVING_TRAINING_ROWS_SQL = f"WITH {TRAINING_ROWS_SQL} FROM training"


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the training rows with per-unit medians."""
    return forest_inputs.impute_training_rows(inputs.minutes(spark, data_dir))


MEDIAN_IMPUTATION_SQL = f"WITH {TRAINING_ROWS_SQL} FROM filled"


def forest_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the isolation forest training matrix, imputed and standardised per unit."""
    return forest_inputs.training_matrix(inputs.minutes(spark, data_dir))


_STANDARDISE_SQL_TEMPLATE = (
    "coalesce((# - avg(#) OVER unit) / nullif(stddev_pop(#) OVER unit, 0), 0) AS #"
)

FOREST_TRAINING_MATRIX_SQL = f"""
WITH {TRAINING_ROWS_SQL}
SELECT locoid, ts, {expand_template(_STANDARDISE_SQL_TEMPLATE, FOREST_FEATURES)}
FROM filled WINDOW unit AS (PARTITION BY locoid)"""


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest per unit and flag the most anomalous 1% of its moving minutes."""
    return unit_forests.isolation_forest_scores(inputs.minutes(spark, data_dir))


def explain_forest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each minute flagged by the forest."""
    return unit_forests.explain_flags(inputs.minutes(spark, data_dir))


def fleet_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all moving minutes, including those of new units, with one fleet-wide forest."""
    return fleet_forest.fleet_forest_scores(inputs.minutes(spark, data_dir))


def stored_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save forests on historical data, then score the holdout with the saved models."""
    train_df, holdout_df = (
        build_features(clean_samples(df)) for df in inputs.split(spark, data_dir)
    )
    warehouse = Warehouse.temporary(spark)
    training.train_forests(train_df, warehouse)
    return training.score_with_stored_forests(holdout_df, warehouse)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each unit's feature drift between the training and holdout periods."""
    return reliability.feature_drift(
        inputs.minutes(spark, data_dir), inputs.HOLDOUT_START_DATE
    )


FEATURE_DRIFT_SQL = f"""
WITH {MINUTES_SQL},
sides AS (
    SELECT locoid, feature, list(value) FILTER (NOT is_later) AS earlier,
        list(value) FILTER (is_later) AS later
    FROM (
        SELECT locoid, ts >= '{inputs.HOLDOUT_START_DATE}' AS is_later,
            {expand_template("#::FLOAT::DOUBLE AS #", FOREST_FEATURES)}
        FROM minutes WHERE pct_moving > 0.5
    ) UNPIVOT (value FOR feature IN ({expand_template("#", FOREST_FEATURES)}))
    GROUP BY ALL
)
SELECT locoid, feature, len(earlier) AS n_before, len(later) AS n_after,
    list_median(earlier) AS median_before, list_median(later) AS median_after,
    list_max([
        abs(len([v FOR v IN earlier IF v <= x]) / len(earlier)
            - len([v FOR v IN later IF v <= x]) / len(later))
        FOR x IN earlier || later
    ]) AS drift
FROM sides WHERE earlier IS NOT NULL AND later IS NOT NULL"""


def operating_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster minutes into four operating regimes by speed, current and brake pressure."""
    return training.train_regimes(
        inputs.minutes(spark, data_dir), Warehouse.temporary(spark)
    )


def fault_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical data and predict the risk of a fault within ten minutes on the holdout."""
    minutes_df = inputs.minutes(spark, data_dir)
    return training.train_fault_risk(
        minutes_df, Warehouse.temporary(spark), inputs.HOLDOUT_START_DATE
    )


def motor_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-unit linear regression of motor temperature on load and time."""
    return motor_heat.motor_temperature_model(inputs.minutes(spark, data_dir))


# Partial regression: regress temperature and elapsed days on load, then regress the temperature
# residuals on the elapsed-day residuals.
MOTOR_TEMPERATURE_MODEL_SQL = f"""
WITH {MINUTES_SQL},
used AS (
    SELECT locoid, temp_motor1_1_mean AS heat, current_i_mean AS amperes,
        date_diff('minute', min(ts) OVER (PARTITION BY locoid), ts) / 1440 AS age
    FROM minutes WHERE pct_moving > 0.5 AND heat IS NOT NULL AND amperes IS NOT NULL
),
trends AS (
    SELECT *, if(
        var_pop(amperes) OVER unit > 0 AND sum(rest * rest) OVER unit > 1e-12,
        sum(rest * heat) OVER unit / sum(rest * rest) OVER unit, NULL
    ) AS per_day
    FROM (
        SELECT *, age - regr_intercept(age, amperes) OVER whole
            - amperes * regr_slope(age, amperes) OVER whole AS rest
        FROM used WINDOW whole AS (PARTITION BY locoid)
    ) WINDOW unit AS (PARTITION BY locoid)
)
SELECT locoid, count(*) AS n, avg(heat - per_day * age - per_ampere * amperes) AS intercept,
    per_ampere, per_day, stddev_pop(heat - per_day * age - per_ampere * amperes) AS rmse
FROM (
    SELECT *, regr_slope(heat - per_day * age, amperes) OVER (PARTITION BY locoid) AS per_ampere
    FROM trends
) GROUP BY locoid, per_ampere, per_day HAVING n > 50"""
