"""Generate threshold alerts from a stream, and recompute them when late samples arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, lead, posexplode

from axlewatch.functions.windows import unit_window
from axlewatch.operators import features, rules
from axlewatch.operators.cleaning import with_date
from axlewatch.operators.measures import required_columns, select_measures
from axlewatch.settings import DEFAULT_LIMITS, RuleLimits
from axlewatch.sources.scratch import staged
from axlewatch.sources.tables import bucket_table, get_distinct_dates
from axlewatch.streaming.job import BatchLog, StreamJob
from axlewatch.streaming.running_totals import RunningTotals

_MEASURES = select_measures(rules.RULE_MEASURES)
_UNIT_DAY_KEY = ["locoid", "date"]


class RuleAlertStream(StreamJob):
    """Maintains one row per unit, minute and violated rule, deleting alerts that no longer apply.

    Two rules compare a minute with the unit's previous one, which may be days earlier. So in
    addition to per-minute totals, the job keeps a calendar with one entry per unit-day with data.
    For each updated day, it identifies the previous day needed as input and the next day affected
    by the update. A batch reads and recomputes only those unit-days.
    """

    input_columns = required_columns(_MEASURES)

    def __init__(
        self, spark: SparkSession, folder: str, limits: RuleLimits = DEFAULT_LIMITS
    ) -> None:
        super().__init__(spark, folder)
        self._limits = limits
        self._totals = RunningTotals(spark, f"{folder}/totals", _MEASURES)
        self._calendar = BatchLog(spark, f"{folder}/calendar")
        self._table = bucket_table(spark, f"{folder}/table")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = staged(
            with_date(features.bucket_totals(batch, _MEASURES)), "totals"
        )
        self._totals.add(batch_totals, batch_id)
        batch_days = batch_totals.select(*_UNIT_DAY_KEY).distinct()
        days = staged(
            _with_adjacent_days(batch_days, self._enter(batch_days, batch_id)), "days"
        )

        totals = self._totals.read(get_distinct_dates(days)).join(
            days, _UNIT_DAY_KEY, "left_semi"
        )
        minute_features = features.with_temperature_rate(
            features.measures_from_totals(totals, _MEASURES)
        )
        stale_days = days.filter("is_stale").select(*_UNIT_DAY_KEY)
        alerts = with_date(rules.rule_alerts(minute_features, self._limits))
        self._store(
            stale_days,
            staged(alerts.join(stale_days, _UNIT_DAY_KEY, "left_semi"), "alerts"),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("date")

    def _enter(self, batch_days: DataFrame, batch_id: int) -> DataFrame:
        """Add the batch's new unit-days to the calendar, and return all entries for its units."""

        def read_unit_days() -> DataFrame:
            return self._calendar.read().join(
                batch_days.select("locoid"), "locoid", "left_semi"
            )

        new_days = batch_days
        if batch_id > 0:
            existing_days = read_unit_days().filter(f"batch_id < {batch_id}")
            new_days = batch_days.join(existing_days, _UNIT_DAY_KEY, "left_anti")
        self._calendar.write(new_days, batch_id)
        return read_unit_days()

    def _store(self, stale_days: DataFrame, alerts: DataFrame) -> None:
        """Replace the alerts of stale days, rewriting only the date partitions that changed."""
        self._table.recover()
        if not self._table.exists():
            self._table.overwrite_partitions(alerts)
            return
        existing_df = self._table.read(get_distinct_dates(stale_days)).join(
            stale_days, _UNIT_DAY_KEY, "left_semi"
        )
        changed_df = (
            alerts.unionByName(existing_df)
            .groupBy(*alerts.columns)
            .count()
            .filter("count = 1")
        )
        dates = get_distinct_dates(changed_df)
        if dates:
            self._table.replace(
                stale_days, alerts.filter(col("date").isin(dates)), dates
            )


def _with_adjacent_days(batch_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each updated unit-day along with the unit's previous and next days with data.

    ``is_stale`` marks the updated day and the next one, whose alerts must be recomputed.
    """
    window = unit_window().orderBy("date")
    adjacent_dates = array(lag("date").over(window), "date", lead("date").over(window))
    return (
        calendar.withColumn("around", adjacent_dates)
        .join(batch_days, _UNIT_DAY_KEY, "left_semi")
        .select("locoid", posexplode("around").alias("place", "date"))
        .dropna()
        .groupBy(*_UNIT_DAY_KEY)
        .agg((F.max("place") > 0).alias("is_stale"))
    )
