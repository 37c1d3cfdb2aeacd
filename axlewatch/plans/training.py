"""Jobs that train, persist and apply models."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from axlewatch.models import fault_risk, stored_forests
from axlewatch.models.regimes import fit_regimes
from axlewatch.operators.features import BUCKET_KEY
from axlewatch.plans.warehouse import Warehouse
from axlewatch.settings import DEFAULT_FOREST, ForestSettings
from axlewatch.sources.scratch import checkpoint_dataframe

logger = logging.getLogger(__name__)

FORESTS_TABLE = "models/unit_forests"
REGIME_CENTRES_TABLE = "models/regime_centres"
RISK_MODEL_TABLE = "models/fault_risk"
RISK_QUALITY_TABLE = "models/fault_risk_quality"


def train_forests(
    features: DataFrame, warehouse: Warehouse, settings: ForestSettings = DEFAULT_FOREST
) -> None:
    """Fit and store a forest for every unit with enough moving minutes in ``features``."""
    warehouse.table(FORESTS_TABLE).overwrite(
        stored_forests.fit_unit_models(features, settings)
    )


def score_with_stored_forests(
    features: DataFrame, warehouse: Warehouse, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Score moving minutes with the stored models, without retraining."""
    models = warehouse.table(FORESTS_TABLE).read()
    return stored_forests.score_with_models(features, models, settings)


def train_regimes(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit the operating regimes, store their cluster centres, and return each minute's regime."""
    regimes = fit_regimes(features)
    warehouse.table(REGIME_CENTRES_TABLE).overwrite(regimes.centres)
    return regimes.minutes.select(*BUCKET_KEY, "avg_speed", "regime")


def train_fault_risk(
    features: DataFrame, warehouse: Warehouse, test_start_date: date
) -> DataFrame:
    """Fit and store the risk model using a time-based split, and return test set predictions.

    The test set evaluation metrics are stored alongside the model.
    """
    labelled_df = checkpoint_dataframe(fault_risk.build_labelled_minutes(features))
    train_df, test_df = fault_risk.train_test_split_by_time(
        labelled_df, test_start_date
    )
    model_df = fault_risk.fit_risk_model(train_df).to_rows(warehouse.spark)
    model = fault_risk.RiskModel.from_rows(
        warehouse.table(RISK_MODEL_TABLE).overwrite(model_df)
    )
    predictions = test_df.select(
        *BUCKET_KEY, "fault_follows", model.risk().alias("risk")
    )
    metrics = warehouse.table(RISK_QUALITY_TABLE).overwrite(
        fault_risk.evaluate_roc_auc(predictions)
    )
    logger.info("fault risk on held-out minutes: %s", metrics.first().asDict())
    return predictions
