"""Fleet-wide model of the probability that a unit logs a fault within the next ten minutes.

The model is a logistic regression on *symptom* features. Each is rounded to steps of 0.1 and
clipped between 0 (healthy or missing) and 1 (clearly abnormal), so outliers from one sensor cannot
dominate. Most minutes then share a feature vector, so the regression is fitted on distinct vectors
weighted by count instead of on individual minutes.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, collect_set, exp, floor, lit

from axlewatch.functions.clock import (
    BUCKET_ORIGIN,
    minutes_between,
    add_minutes,
    timestamp_literal,
)
from axlewatch.functions.numeric import total
from axlewatch.functions.rows import stack_rows
from axlewatch.functions.windows import unit_window
from axlewatch.operators.faults import FAULT_HORIZON_MINUTES, fault_follows
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.sources.scratch import checkpoint_dataframe

RECENT_MINUTES = 15

# Per-unit rolling means over the preceding minutes, excluding the current one.
_RECENT_MEANS = {
    "recent_temp": "temp_motor1_1_mean",
    "recent_current": "current_u_mean",
    "recent_pressure": "pressure_tr1_mean",
    "recent_battery": "battery_volt_mean",
    "recent_faults": "fault_count",
}

# Symptom name -> (SQL expression, healthy threshold, critical threshold).
SYMPTOM_FEATURES = {
    "motor_hot": ("temp_motor1_1_max", 90, 130),
    "motor_hotter_than_peer": ("temp_motor1_1_mean - temp_motor2_1_mean", 5, 30),
    "motor_heating": ("temp_motor1_1_mean - recent_temp", 3, 20),
    "current_high": ("current_u_mean", 350, 550),
    "current_unstable": ("current_u_std", 20, 80),
    "current_surging": ("current_u_mean - recent_current", 40, 200),
    "pressure_low": ("pressure_tr1_min", 5.5, 3.5),
    "pressure_below_peer": ("pressure_tr2_mean - pressure_tr1_mean", 0.4, 2),
    "pressure_leaking": ("recent_pressure - pressure_tr1_mean", 0.3, 1.5),
    "battery_low": ("battery_volt_min", 104, 88),
    "battery_sagging": ("recent_battery - battery_volt_mean", 1.5, 10),
    "faulted_lately": ("sign(recent_faults)", 0, 1),
}

_REG_PARAM = 1e-3


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression intercept and per-symptom weights, in log-odds."""

    intercept: float
    weights: Mapping[str, float]

    def risk(self) -> Column:
        """Return the fault probability for rows from :func:`build_labelled_minutes`."""
        terms = (col(name) * weight for name, weight in sorted(self.weights.items()))
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def to_rows(self, spark: SparkSession) -> DataFrame:
        terms = {"intercept": self.intercept, **self.weights}
        rows = stack_rows(
            {"term": term, "weight": weight} for term, weight in terms.items()
        )
        return spark.range(1, numPartitions=1).select(rows)

    @classmethod
    def from_rows(cls, df: DataFrame) -> "RiskModel":
        terms = dict(df.select("term", "weight").collect())
        return cls(terms.pop("intercept"), terms)


def build_labelled_minutes(features: DataFrame) -> DataFrame:
    """Return fault-free minutes with symptoms (no lookahead) and the ``fault_follows`` label."""
    lookback = unit_window().orderBy("minute").rangeBetween(-RECENT_MINUTES, -1)
    symptom_exprs = (
        f"least(greatest(rint(10 * ({expr} - {healthy}) / {critical - healthy}), 0), 10) / 10"
        f" AS {name}"
        for name, (expr, healthy, critical) in SYMPTOM_FEATURES.items()
    )
    return (
        features.withColumn("fault_follows", fault_follows().cast("int"))
        .withColumn(
            "minute", minutes_between(timestamp_literal(BUCKET_ORIGIN), col("ts"))
        )
        .withColumns(
            {
                name: avg(feature).over(lookback)
                for name, feature in _RECENT_MEANS.items()
            }
        )
        .filter("fault_count = 0")
        .selectExpr(*BUCKET_KEY, "fault_follows", *symptom_exprs)
    )


def train_test_split_by_time(
    labelled_df: DataFrame, test_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split at ``test_start``, dropping training rows whose label horizon reaches the test set."""
    ts = col("ts")
    cutoff = timestamp_literal(test_start)
    train_df = labelled_df.filter(ts < add_minutes(cutoff, -FAULT_HORIZON_MINUTES))
    return train_df, labelled_df.filter(ts >= cutoff)


def fit_risk_model(train_df: DataFrame) -> RiskModel:
    """Fit on labelled minutes. Single-class input predicts that class; empty input predicts 0."""
    weighted_df = checkpoint_dataframe(
        train_df.groupBy("fault_follows", *SYMPTOM_FEATURES).count()
    )
    (labels,) = weighted_df.agg(collect_set("fault_follows")).first()
    if len(labels) < 2:
        return RiskModel(math.inf if labels == [1] else -math.inf, {})
    regression = LogisticRegression(
        labelCol="fault_follows", weightCol="count", regParam=_REG_PARAM
    )
    model = regression.fit(
        weighted_df.withColumn("features", array_to_vector(array(*SYMPTOM_FEATURES)))
    )
    # Round for reproducibility: the last digits depend on task completion order.
    intercept, *weights = (
        round(float(w), 5) for w in (model.intercept, *model.coefficients)
    )
    return RiskModel(intercept, dict(zip(SYMPTOM_FEATURES, weights, strict=True)))


def evaluate_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the positive and negative label counts and the ROC AUC.

    Risks are first binned in steps of 1e-6 to limit the rows sorted for the running sum.
    """
    bins = predictions.groupBy(floor(col("risk") * 1_000_000).alias("bin")).agg(
        F.sum("fault_follows").alias("faulty"),
        F.sum(1 - col("fault_follows")).alias("sound"),
    )
    negatives_below = F.sum("sound").over(Window.orderBy("bin")) - col("sound") / 2
    return bins.withColumn("outranked", negatives_below).agg(
        total("faulty").alias("minutes_before_fault"),
        total("sound").alias("other_minutes"),
        F.expr(
            "try_divide(sum(faulty * outranked), DOUBLE(sum(faulty)) * sum(sound)) AS auc"
        ),
    )
