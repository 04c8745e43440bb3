"""Impute missing air quality readings.

The features are time-weighted means over the surrounding minutes at three levels: the same rover in
the region, all rovers in the cell, and all rovers in the region. A linear regression learns their
weights. A reading's own minute is excluded from its means, so the training data resembles an outage.
"""

from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.common import clamp
from fleetwake.functions.geo import map_cell
from fleetwake.functions.times import MINUTE
from fleetwake.operators.timeline import drop_slice_overlap
from fleetwake.plans.readings import positions
from fleetwake.sources.tables import read_lake_table
from fleetwake.workspace import checkpoint_to_parquet

HOLD_OUT_EVERY_MINUTES = 5
FALLBACK_PREDICTION = 0.5

_CELLS_PER_DEGREE = 128
_EPOCH_MINUTE_SQL = f"unix_seconds(event_time) div {MINUTE}"
_VISIT_KEYS = ["rover_id", "cell_y", "cell_x", "minute"]


class Neighbourhood(NamedTuple):
    """The readings that match a visit on ``keys`` and fall within ``minutes`` of it."""

    name: str
    keys: tuple[str, ...]
    minutes: int


# Ordered from widest to narrowest: a neighbourhood with no readings falls back to the previous one.
NEIGHBOURHOODS = (
    Neighbourhood("region_mean", ("region_y", "region_x"), 15),
    Neighbourhood("cell_mean", ("cell_y", "cell_x"), 4),
    Neighbourhood("rover_mean", ("rover_id", "region_y", "region_x"), 2),
)


def impute_air(samples_df: DataFrame) -> DataFrame:
    """Return the samples with a null ``air_quality_raw``, adding ``predicted_raw`` from a model fitted on the rest.

    ``samples_df`` must also have ``rover_id``, ``event_time`` and a valid position. Training uses visits
    (one row per rover, cell and minute), so its cost does not depend on how often rovers report.
    """
    binned_df = samples_df.select(
        "*", *map_cell(_CELLS_PER_DEGREE), F.expr(f"{_EPOCH_MINUTE_SQL} AS minute")
    )
    visits_df = checkpoint_to_parquet(
        binned_df.groupBy(*_VISIT_KEYS)
        .agg(F.expr("avg(air_quality_raw) AS measured"))
        .selectExpr(
            "*",
            "shiftright(cell_y, 3) AS region_y",
            "shiftright(cell_x, 3) AS region_x",
        )
    )
    overall_mean, value_range = visits_df.selectExpr(
        "avg(measured)", "max(measured) - min(measured)"
    ).first()
    missing_df = binned_df.where("air_quality_raw IS NULL")
    if not value_range:
        fill_value = FALLBACK_PREDICTION if overall_mean is None else overall_mean
        return missing_df.select(
            *samples_df.columns, F.lit(fill_value).alias("predicted_raw")
        )

    assembler = VectorAssembler(
        inputCols=[neighbourhood.name for neighbourhood in NEIGHBOURHOODS],
        outputCol="features",
    )
    features_df = assembler.transform(
        checkpoint_to_parquet(_with_neighbourhood_means(visits_df, overall_mean))
    )
    regression = LinearRegression(labelCol="measured", regParam=1e-4, solver="normal")
    predictions_df = regression.fit(
        features_df.where("measured IS NOT NULL")
    ).transform(features_df)
    return missing_df.join(
        predictions_df.select(*_VISIT_KEYS, "prediction"), _VISIT_KEYS
    ).select(
        *samples_df.columns, clamp(F.col("prediction"), 0.0, 1.0).alias("predicted_raw")
    )


def _with_neighbourhood_means(visits_df: DataFrame, overall_mean: float) -> DataFrame:
    features_df = visits_df
    fallback = F.lit(overall_mean)
    for name, keys, minutes in NEIGHBOURHOODS:
        means_df = (
            visits_df.where("measured IS NOT NULL")
            .groupBy(*keys, "minute")
            .agg(F.expr("sum(measured) AS total"), F.expr("count(*) AS visits"))
            .selectExpr(
                "*",
                f"explode(array_remove(sequence({-minutes}, {minutes}), 0)) AS away",
            )
            .groupBy(*keys, F.expr("minute + away AS minute"))
            .agg(
                F.expr(
                    f"sum(total / (away * away)) / sum(visits / (away * away)) AS {name}"
                )
            )
        )
        features_df = features_df.join(means_df, [*keys, "minute"], "left").withColumn(
            name, F.coalesce(name, fallback)
        )
        fallback = F.col(name)
    return features_df


def evaluate_imputation(
    lake_df: DataFrame, holdout_interval_minutes: int = HOLD_OUT_EVERY_MINUTES
) -> DataFrame:
    """Hold out every n-th minute's air quality readings and return the predicted and observed values."""
    series = positions(
        lake_df.where("air_quality_raw BETWEEN 0 AND 1"), "air_quality_raw"
    )
    samples_df = checkpoint_to_parquet(drop_slice_overlap(series.rows)).withColumns(
        {
            "observed_raw": F.col("air_quality_raw"),
            "air_quality_raw": F.expr(
                f"IF(({_EPOCH_MINUTE_SQL}) % {holdout_interval_minutes:d} = 0, NULL, air_quality_raw)"
            ),
        }
    )
    return impute_air(samples_df).select(
        "rover_id", "event_time", "observed_raw", "predicted_raw"
    )


def air_quality_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the spatiotemporal air quality imputation model and evaluate it on held-out readings."""
    return evaluate_imputation(read_lake_table(spark, data_dir))
