"""Key formats and expiry checks for entries in the key-value read model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.common import ColumnOrName
from fleetwake.functions.times import TimestampLike, as_timestamp

# Consumers of the store depend on these key formats.
ROVER_KEY_PREFIX = "fleet:rover:"
ROVER_KEY_SUFFIX = ":latest"
ALERT_KEY_PREFIX = "fleet:alert:"
ACTIVE_SET_KEY = "fleet:rovers:active"
RECENT_ALERTS_KEY = "fleet:alerts:latest"


def rover_key(rover_id: ColumnOrName = "rover_id") -> Column:
    """Build the store key for a rover's latest state."""
    return F.concat(F.lit(ROVER_KEY_PREFIX), rover_id, F.lit(ROVER_KEY_SUFFIX)).alias(
        "store_key"
    )


def alert_key(alert_id: ColumnOrName = "alert_id") -> Column:
    """Build the store key for an alert. Alerts without an id all share the prefix as their key."""
    return F.concat_ws("", F.lit(ALERT_KEY_PREFIX), alert_id).alias("store_key")


def is_live(as_of: TimestampLike) -> Column:
    """Check whether the row is unexpired at ``as_of``. Rows with a null ``expires_at`` never expire."""
    return F.isnull("expires_at") | (F.col("expires_at") > as_timestamp(as_of))
