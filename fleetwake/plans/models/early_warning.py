"""Predict whether a rover with acceptable air quality is about to encounter sustained pollution."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.air import INDEX_FLOOR, INDEX_SPAN
from fleetwake.functions.common import clamp
from fleetwake.functions.rules import AQI_LIMIT, is_polluted
from fleetwake.functions.times import TimestampLike, as_timestamp, seconds_to_micros
from fleetwake.operators.measures import total
from fleetwake.operators.timeline import drop_slice_overlap
from fleetwake.operators.trailing import for_windows, with_rolling_aggregates
from fleetwake.plans.readings import readings
from fleetwake.sources.tables import read_lake_table
from fleetwake.workspace import cached, checkpoint_to_parquet

HORIZON_SECONDS = 120
LOOKBACK_SECONDS = 60
TRAINING_CUTOFF = "2025-03-08T00:00:00Z"

# Model features, all available at the time of the reading. Distance to the AQI limit matters
# much more in the last few index points, hence the reciprocals.
FEATURES = {
    "level": "index",
    "closeness": f"1 / ({AQI_LIMIT} - index)",
    "recent_level": "recent_index",
    "recent_closeness": f"1 / greatest({AQI_LIMIT} - recent_index, 1)",
    "recent_polluted_share": "recent_share",
}


def build_labelled_examples(
    lake_df: DataFrame, horizon_seconds: float = HORIZON_SECONDS
) -> DataFrame:
    """Build features and labels for unpolluted readings that have a later reading within the horizon.

    ``label`` is true if more than half of those later readings are polluted. Features are
    discretized, so the number of distinct examples is bounded regardless of history length.
    """
    horizon_micros = seconds_to_micros(horizon_seconds) + 1
    lookback_micros = seconds_to_micros(LOOKBACK_SECONDS)
    aqi_df = lake_df.where("air_quality_index IS NOT NULL")
    readings_df, timeline = readings(
        aqi_df,
        "air_quality_index",
        lending=partial(for_windows, back=lookback_micros, ahead=horizon_micros),
    )
    reading_count = total(F.lit(1))
    polluted_count = total(is_polluted().cast("int"))
    lookahead_df = with_rolling_aggregates(
        readings_df.withColumn(
            "index",
            clamp(F.col("air_quality_index"), INDEX_FLOOR, INDEX_FLOOR + INDEX_SPAN),
        ),
        timeline,
        horizon_micros,
        ahead=True,
        readings_from_here=reading_count,
        polluted_ahead=polluted_count,
    )
    windowed_df = with_rolling_aggregates(
        lookahead_df,
        timeline,
        lookback_micros,
        recent_readings=reading_count,
        recent_polluted=polluted_count,
        recent_sum=total("index"),
    )
    return (
        drop_slice_overlap(windowed_df)
        .where(~is_polluted() & F.expr("readings_from_here > 1"))
        .withColumn(
            "recent_index", F.expr("rint(4 * recent_sum / recent_readings) / 4")
        )
        .withColumn(
            "recent_share", F.expr("rint(20 * recent_polluted / recent_readings) / 20")
        )
        .selectExpr(
            "rover_id",
            "event_time",
            "2 * polluted_ahead > readings_from_here - 1 AS label",
            *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
        )
    )


def predict_pollution(lake_df: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Fit a logistic regression on the examples before ``cutoff`` and predict a ``probability`` for the rest.

    Identical examples are aggregated into one weighted row, so training iterations do not rescan the full history.
    """
    examples_df = checkpoint_to_parquet(build_labelled_examples(lake_df))
    is_training = F.col("event_time") < as_timestamp(cutoff)
    assemble_features = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform
    scoring_df = examples_df.where(~is_training)
    with cached(
        examples_df.where(is_training)
        .groupBy(*FEATURES, F.expr("double(label) AS outcome"))
        .count()
    ) as training_df:
        num_positives, num_examples = training_df.selectExpr(
            "zeroifnull(sum(outcome * count))", "zeroifnull(sum(count))"
        ).first()
        if 0 < num_positives < num_examples:
            regression = LogisticRegression(
                labelCol="outcome",
                weightCol="count",
                regParam=1e-3,
                maxIter=25,
                tol=1e-4,
            )
            scoring_df = regression.fit(assemble_features(training_df)).transform(
                assemble_features(scoring_df)
            )
            probability = vector_to_array(F.col("probability"))[1]
        else:
            # With fewer than two classes to train on, fall back to Laplace's rule of succession.
            probability = F.lit((num_positives + 1) / (num_examples + 2))
    return scoring_df.select(
        "rover_id", "event_time", "label", probability.alias("probability")
    )


def pollution_early_warning_model(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a rover with acceptable air quality is about to encounter sustained pollution."""
    return predict_pollution(read_lake_table(spark, data_dir), cutoff)
