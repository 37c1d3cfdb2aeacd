"""The four-stage pipeline. Each stage reads only persisted data, so it can run independently."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from axlewatch.functions.numeric import total
from axlewatch.functions.rows import union_all
from axlewatch.functions.time_formats import ISO
from axlewatch.plans import derived_tables
from axlewatch.plans.ingest import ingest, record_validation_results, validate_delivery
from axlewatch.plans.refresh import refresh_scores
from axlewatch.plans.warehouse import Warehouse
from axlewatch.settings import (
    DEFAULT_DETECTOR,
    DEFAULT_FEATURES,
    DetectorSettings,
    FeatureSettings,
)
from axlewatch.sources.csv_logs import LogFolder
from axlewatch.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

STAGES = ("ingest", "features", "anomalies", "analysis")


class StageError(RuntimeError):
    """A stage failed. Downstream stages were not started."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage {stage!r} failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class FleetJob:
    """Pipeline that builds samples, features, scores and reports in ``output_folder``.

    Only the ``ingest`` stage needs ``input_folder``, which contains the CSV logs.
    """

    spark: SparkSession
    input_folder: str | None
    output_folder: str
    features: FeatureSettings = DEFAULT_FEATURES
    detector: DetectorSettings = DEFAULT_DETECTOR
    time_formats: Sequence[str] = (ISO,)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.output_folder)

    def run_all(self) -> dict[str, DataFrame]:
        """Run every stage and return the six reports. Invalid logs are quarantined, not fatal."""
        for stage in STAGES:
            self.run_stage(stage)
        return derived_tables.read_reports(self.warehouse)

    def run_stage(self, name: str) -> None:
        """Run one stage by case-insensitive name, overwriting only that stage's output."""
        stage = name.lower()
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {name!r}; the stages are {', '.join(STAGES)}"
            )
        start_time = time.monotonic()
        try:
            match stage:
                case "ingest":
                    self._ingest()
                case "features":
                    derived_tables.write_features(self.warehouse, self.features)
                case "anomalies":
                    derived_tables.write_scores(
                        self.warehouse, self.features, self.detector
                    )
                case "analysis":
                    derived_tables.write_reports(self.warehouse, self.features)
        except Exception as error:
            raise StageError(stage, error) from error
        logger.info("stage %s took %.1f s", stage, time.monotonic() - start_time)

    @scratch_scope()
    def refresh(self, delivery_name: str) -> DataFrame:
        """Incrementally apply the input folder to a completed run and return the changed alarms.

        Only the affected minutes and units are recomputed. The reports are fully rebuilt.
        """
        warehouse = self.warehouse
        warehouse.scored().require()
        delivery = validate_delivery(self._records())
        changes = refresh_scores(
            warehouse, delivery.samples, delivery_name, self.features, self.detector
        )
        record_validation_results(delivery, warehouse, delivery_name)
        derived_tables.write_reports(warehouse, self.features)
        return changes

    def _records(self) -> DataFrame:
        if self.input_folder is None:
            raise ValueError("no input folder was given")
        return LogFolder(self.spark, self.input_folder, self.time_formats).read()

    @scratch_scope()
    def _ingest(self) -> None:
        ingest(self._records(), self.warehouse, self.input_folder)
        # A folder without logs is not an error, and downstream stages still need a store to read.
        self.warehouse.samples().create()

    def stage_outputs(self) -> DataFrame:
        """Return row, unit and anomaly counts for each stage's output tables."""
        warehouse = self.warehouse
        reports = derived_tables.read_reports(warehouse).values()
        outputs = {
            "ingest": warehouse.samples().read(),
            "features": warehouse.features(self.features).read(),
            "anomalies": warehouse.scored().read(),
            "analysis": union_all(reports),
        }
        return union_all(
            df.agg(
                lit(stage).alias("stage"),
                count("*").alias("output_rows"),
                count_distinct("locoid").alias("units"),
                (total("is_anomaly") if stage == "anomalies" else lit(None)).alias(
                    "anomalies"
                ),
            )
            for stage, df in outputs.items()
        )
