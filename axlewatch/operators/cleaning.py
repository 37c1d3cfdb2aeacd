"""Clean raw samples: drop rows without a timestamp and set invalid readings to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, to_date, when

from axlewatch.functions.numeric import finite_sql
from axlewatch.functions.rows import null_as_false, quote_identifier
from axlewatch.schema import CHANNELS

_POSITION_COLUMNS = ("latitude", "longitude", "altitude")


def clean_samples(raw: DataFrame) -> DataFrame:
    """Apply all cleaning steps and add each sample's ``date``. Does not deduplicate rows."""
    return with_date(
        nullify_zero_fixes(nullify_non_finite(drop_null_timestamps(raw))), "devicetime"
    )


def drop_null_timestamps(samples: DataFrame) -> DataFrame:
    """Drop samples with a null ``devicetime``."""
    return samples.filter("devicetime IS NOT NULL")


def nullify_non_finite(samples: DataFrame) -> DataFrame:
    """Replace NaN and infinite readings with null."""
    return samples.selectExpr(
        *(
            (
                f"{finite_sql(name)} AS {name}"
                if name in CHANNELS
                else quote_identifier(name)
            )
            for name in samples.columns
        )
    )


def is_zero_fix() -> Column:
    """Return whether the position is (0, 0), which a GPS receiver reports when it has no fix."""
    return null_as_false(expr("latitude = 0 AND longitude = 0"))


def nullify_zero_fixes(samples: DataFrame) -> DataFrame:
    """Set the position of samples at (0, 0) to null, keeping the row and its speed."""
    position_cols = [name for name in _POSITION_COLUMNS if name in samples.columns]
    if "latitude" not in position_cols or "longitude" not in position_cols:
        return samples
    has_fix = ~is_zero_fix()
    return samples.withColumns(
        {name: when(has_fix, col(name)) for name in position_cols}
    )


def with_date(df: DataFrame, timestamp_col: str = "ts") -> DataFrame:
    """Add the calendar ``date`` of a timestamp column, without time zone conversion."""
    return df.withColumn("date", to_date(timestamp_col))
