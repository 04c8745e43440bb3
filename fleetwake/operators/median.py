"""Exact medians that, unlike the built-in ones, never hold a key's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    name: str,
    bucket_bits: int = 16,
) -> DataFrame:
    """Per key, the integer ``value`` at position ``ceil(n / 2)`` in ascending order.

    ``histogram`` has one row per key and value, and the value's count in ``weight``. Totals per
    bucket of ``2 ** bucket_bits`` values locate the median; only that bucket is then sorted.
    """
    bucketed = histogram.withColumn("_bucket", F.shiftright(value, bucket_bits))
    whole_key = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum(weight).alias("_rows"))
        .withColumns(
            {
                "_all": F.sum("_rows").over(whole_key),
                "_through": F.sum("_rows").over(whole_key.orderBy("_bucket")),
            }
        )
        .selectExpr(
            *keys, "_bucket", "_rows", "(_all + 1) div 2 - (_through - _rows) AS _rank"
        )
        .where("_rank BETWEEN 1 AND _rows")
    )
    return (
        bucketed.join(median_buckets, [*keys, "_bucket"])
        .withColumn(
            "_through",
            F.sum(weight).over(Window.partitionBy(*keys, "_bucket").orderBy(value)),
        )
        .where(f"_rank > _through - {weight} AND _rank <= _through")
        .selectExpr(*keys, f"{value} AS {name}")
    )
