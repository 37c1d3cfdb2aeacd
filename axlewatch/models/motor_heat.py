"""Regress each unit's motor temperature on load and time to detect ageing motors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    first,
    stddev_pop,
    var_pop,
    when,
)

from axlewatch.functions.clock import minutes_between
from axlewatch.functions.windows import unit_window
from axlewatch.operators.features import is_moving

# Load and time are treated as collinear when 1 - r^2 between them is below this value.
_COLLINEARITY_TOLERANCE = 1e-12


def motor_temperature_model(features: DataFrame, min_rows: int = 50) -> DataFrame:
    """Fit least squares per unit: temperature = intercept + per_ampere * current + per_day * days.

    Days are measured from the unit's first moving minute with both readings, and a unit needs more
    than ``min_rows`` such minutes. A positive ``per_day`` means the motor is getting hotter at the
    same load. Coefficients are computed from covariances and are null if there is no unique fit.
    """
    window = unit_window()
    temperature = col("temp_motor1_1_mean")
    load = col("current_i_mean")
    days = col("days")
    train_df = features.filter(
        is_moving() & temperature.isNotNull() & load.isNotNull()
    ).withColumn(
        "days", minutes_between(F.min("ts").over(window), col("ts")) / (24 * 60)
    )

    load_var = var_pop(load).over(window)
    days_var = var_pop(days).over(window)
    load_days_cov = covar_pop(load, days).over(window)
    load_temp_cov = covar_pop(load, temperature).over(window)
    days_temp_cov = covar_pop(days, temperature).over(window)
    determinant = load_var * days_var - load_days_cov * load_days_cov
    safe_determinant = when(
        determinant > _COLLINEARITY_TOLERANCE * load_var * days_var, determinant
    )
    slopes = {
        "per_ampere": (days_var * load_temp_cov - load_days_cov * days_temp_cov)
        / safe_determinant,
        "per_day": (load_var * days_temp_cov - load_days_cov * load_temp_cov)
        / safe_determinant,
    }

    residual = temperature - col("per_ampere") * load - col("per_day") * days
    return (
        train_df.withColumns(slopes)
        .groupBy("locoid")
        .agg(
            count("*").alias("n"),
            avg(residual).alias("intercept"),
            *(first(name).alias(name) for name in slopes),
            stddev_pop(residual).alias("rmse"),
        )
        .filter(col("n") > min_rows)
    )
