"""Geographic anomaly hotspots and consistency checks between GPS and wheel speed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    min_by,
    when,
)

from axlewatch.functions.clock import add_minutes
from axlewatch.functions.numeric import great_circle_km, percent, total
from axlewatch.functions.windows import lag_by_unit
from axlewatch.operators.components import connected_components
from axlewatch.sources.scratch import checkpoint_dataframe

CELLS_PER_DEGREE = 8

# Cell IDs are assigned in row-major order. The stride is much larger than any row, so neighbour
# offsets never wrap around to the next row.
_ROW_STRIDE = 1 << 32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def hotspot_grid(
    scored: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count minutes, anomalies and units per grid cell.

    Pre-aggregating by unit reduces skew from busy cells, such as depots, in the final shuffle.
    """
    return (
        scored.filter("avg_lat BETWEEN -90 AND 90 AND avg_lon BETWEEN -180 AND 180")
        .groupBy(
            floor(col("avg_lat") * cells_per_degree).cast("int").alias("cell_lat"),
            floor(col("avg_lon") * cells_per_degree).cast("int").alias("cell_lon"),
            "locoid",
        )
        .agg(
            count("*").alias("unit_minutes"),
            F.sum("is_anomaly").alias("unit_anomalies"),
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.sum("unit_minutes").alias("minutes"),
            F.sum("unit_anomalies").alias("anomalies"),
            percent(F.sum("unit_anomalies"), F.sum("unit_minutes")).alias(
                "anomaly_rate"
            ),
            count("*").alias("units"),
            count_if(col("unit_anomalies") > 0).alias("alarmed_units"),
        )
    )


def hotspot_regions(grid: DataFrame) -> DataFrame:
    """Group adjacent cells whose anomaly rate exceeds the network-wide rate into regions.

    Diagonal cells count as adjacent. A region is keyed by its southernmost, then westernmost cell.
    """
    cells = checkpoint_dataframe(
        grid.select("cell_lat", "cell_lon", "minutes", "anomalies")
    )
    total_minutes, total_anomalies = cells.agg(
        total("minutes"), total("anomalies")
    ).first()

    def multiply(column: str, factor: int) -> Column:
        return col(column).cast("decimal(19)") * factor

    hotspots = cells.filter(
        multiply("anomalies", total_minutes) > multiply("minutes", total_anomalies)
    )
    hotspots = hotspots.withColumn(
        "node", col("cell_lat") * _ROW_STRIDE + col("cell_lon")
    )
    neighbours = array(*(col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    edges = hotspots.select(
        col("node").alias("a"), explode(neighbours).alias("b")
    ).join(hotspots.select(col("node").alias("b")), "b", "left_semi")
    labelled = hotspots.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    regions = labelled.groupBy("component").agg(
        min_by("cell_lat", "node").alias("region_lat"),
        min_by("cell_lon", "node").alias("region_lon"),
        count("*").alias("region_cells"),
        F.sum("anomalies").alias("region_anomalies"),
    )
    members = labelled.select("component", "cell_lat", "cell_lon")
    return members.join(regions, "component").drop("component")


def gps_wheel_distance_check(
    features: DataFrame, jump_km: float = 5.0, min_gps_km: float = 0.1
) -> DataFrame:
    """Compare each unit's GPS track distance with the distance derived from wheel speed.

    Both are summed over steps between consecutive minutes. A step longer than ``jump_km`` is a GPS
    outlier, which is counted but excluded from both sums. A ``wheel_ratio`` that deviates from 1
    suggests a worn or miscalibrated wheel.
    """
    lat = col("avg_lat")
    lon = col("avg_lon")
    speed = col("avg_speed_loco")
    steps = (
        features.dropna(subset=["avg_lat", "avg_lon", "avg_speed_loco"])
        .select(
            "locoid",
            (lag_by_unit("ts") == add_minutes(col("ts"), -1)).alias("adjacent"),
            great_circle_km(lag_by_unit(lat), lag_by_unit(lon), lat, lon).alias(
                "gps_step"
            ),
            ((lag_by_unit(speed) + speed) / 2 / 60).alias("wheel_step"),
        )
        .filter("adjacent")
    )
    is_jump = col("gps_step") > jump_km
    ratio = when(col("gps_km") > min_gps_km, col("wheel_km") / col("gps_km"))
    return (
        steps.groupBy("locoid")
        .agg(
            count("*").alias("steps"),
            count_if(is_jump).alias("jumps"),
            total(when(~is_jump, col("gps_step"))).alias("gps_km"),
            total(when(~is_jump, col("wheel_step"))).alias("wheel_km"),
        )
        .withColumn("wheel_ratio", ratio)
    )
