"""The recent alerts list and the dashboard views built on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.display import age_label, battery_text, time_label
from fleetwake.functions.times import TimestampLike, as_timestamp
from fleetwake.operators.ranking import top_n
from fleetwake.schemas import ALERT, ARRIVAL_ORDER, columns
from fleetwake.sources.messages import published_alerts
from fleetwake.sources.payloads import with_defaults
from fleetwake.sources.tables import STORE_DUMP_TIME, read_table_for_parsing

# Maximum number of alerts retained, and the default number returned per request.
LIST_LENGTH = 100
DEFAULT_TAKE = 20


def get_recent_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest alerts by arrival order, including duplicates, with ``list_index`` 0 for the newest."""
    entries = with_defaults(alerts.selectExpr(*columns(ALERT), *ARRIVAL_ORDER), ALERT)
    latest_alerts = top_n(
        entries, [F.desc(name) for name in ARRIVAL_ORDER], LIST_LENGTH, "rank"
    )
    return latest_alerts.selectExpr("rank - 1 AS list_index", *entries.columns)


def drop_expired_alerts(recent_alerts: DataFrame) -> DataFrame:
    """Apply a list-level TTL: the whole list is cleared if its newest entry's ``expires_at`` is reached by the next push."""
    newest_first = Window.orderBy("list_index")
    return (
        recent_alerts.orderBy("list_index")
        .limit(LIST_LENGTH)
        .withColumn(
            "expired", F.col("expires_at") <= F.lag("msg_time").over(newest_first)
        )
        .withColumn("expired", F.count_if("expired").over(newest_first) > 0)
        .where("NOT expired")
        .drop("expired")
    )


def clamp_take(take: int | None) -> int:
    """Clamp ``take`` to between 1 and ``LIST_LENGTH``, using ``DEFAULT_TAKE`` if it is None."""
    return min(max(DEFAULT_TAKE if take is None else take, 1), LIST_LENGTH)


def serve_alerts(
    recent_alerts: DataFrame, takes: Sequence[int | None] = (None,)
) -> DataFrame:
    """Serve one ``request`` per size in ``takes``: limit to the latest arrivals first, then rank by event time."""
    request_limits = {
        "default" if take is None else f"take_{take}": clamp_take(take)
        for take in takes
    }
    limits_map = F.map_from_arrays(
        F.lit(list(request_limits)), F.lit(list(request_limits.values()))
    )
    display_window = Window.partitionBy("request").orderBy(
        F.desc_nulls_last("event_time"), "list_index"
    )
    return (
        recent_alerts.select("*", F.explode(limits_map).alias("request", "size"))
        .where("list_index < size")
        .select(
            "request",
            F.row_number().over(display_window).alias("list_position"),
            *columns(ALERT),
        )
    )


def format_alerts(served_alerts: DataFrame, now: TimestampLike) -> DataFrame:
    """Format served alerts as rows for the dashboard panel."""
    return served_alerts.select(
        "list_position",
        "alert_type",
        F.expr("lower(coalesce(alert_type, '')) AS alert_class"),
        "rover_id",
        "air_quality_index",
        battery_text().alias("battery_text"),
        time_label("event_time").alias("time_label"),
        age_label("event_time", as_timestamp(now)).alias("age_label"),
    )


def latest_alerts_view(
    spark: SparkSession, data_dir: str, takes: Sequence[int | None] = (None, 0, 10, 500)
) -> DataFrame:
    """Return the latest alerts for each requested size, clamped to between 1 and ``LIST_LENGTH``."""
    return serve_alerts(
        get_recent_alerts(
            published_alerts(read_table_for_parsing(spark, data_dir, "alert_topic"))
        ),
        takes,
    )


def alert_list_rows(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = STORE_DUMP_TIME
) -> DataFrame:
    """Return the rows of the dashboard's latest alerts panel, with alert class, time of day and age."""
    return format_alerts(latest_alerts_view(spark, data_dir, [DEFAULT_TAKE]), as_of)
