"""Row numbering that avoids shuffling an entire key or table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.common import ColumnOrName
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.workspace import checkpoint_to_parquet


def top_n(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, output_column: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(output_column, F.row_number().over(Window.orderBy(*order)))
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order``. Null is treated as a regular key value.

    Range partitioning distributes rows evenly, even with ties. Rows are numbered within each partition,
    then offset by their key's row count in earlier partitions. The sorted rows are checkpointed
    because the range boundaries are sampled and must not change between the two steps.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
    )
    group_fields_sql = ", ".join([*keys, "spark_partition_id() AS _range"])
    numbered_df = checkpoint_to_parquet(
        sorted_df.selectExpr(
            *df.columns,
            f"struct({group_fields_sql}) AS _share",
            "monotonically_increasing_id() AS _serial",
        )
    )
    key_window = Window.partitionBy(*(f"_share.{key}" for key in keys)).orderBy(
        "_share._range"
    )
    offsets_df = (
        numbered_df.groupBy("_share")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_serial) AS _last"))
        .select(
            "_share", (F.sum("_rows").over(key_window) - F.col("_last")).alias("_shift")
        )
    )
    return numbered_df.join(broadcast_or_shuffle(offsets_df), "_share").selectExpr(
        *df.columns, f"_serial + _shift AS {output_column}"
    )
