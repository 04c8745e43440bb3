"""Check that lookup joins (one row per join key) never process a hot key in a single task."""

import pytest

from fleetwake.operators.lookups import broadcast_or_shuffle
from tests.comparing import get_physical_plan


@pytest.mark.parametrize(
    "most_bytes, strategy",
    [(2**20, "BroadcastHashJoin"), (1000, "SortMergeJoin(skew=true)")],
)
def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(
    spark, most_bytes, strategy
):
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    for setting in settings.items():
        session.conf.set(*setting)
    skewed_df = session.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 500) AS key"
    )
    joined_df = skewed_df.join(
        broadcast_or_shuffle(skewed_df.groupBy("key").count(), most_bytes),
        "key",
        "left",
    )
    assert len(joined_df.collect()) == 60_000
    assert strategy in get_physical_plan(joined_df)
