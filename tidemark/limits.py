"""Size thresholds below which jobs use a fast path.

A job measures its data before choosing a plan. Above a threshold it uses a scalable plan that writes the same data.
Each threshold can be overridden through its Spark configuration key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A default size threshold and the Spark configuration key that overrides it."""

    setting: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured in-memory size of a table that is broadcast instead of shuffled.
BROADCAST_BYTES = Limit("spark.tidemark.maxBroadcastBytes", 128 * 1024 * 1024)

# Maximum on-disk size of a lookup table that is joined in full instead of being pre-filtered to a batch's join keys.
LOOKUP_BYTES = Limit("spark.tidemark.maxLookupBytes", 32 * 1024 * 1024)

# Maximum rows in a window partition, which is processed by a single task.
WINDOW_ROWS = Limit("spark.tidemark.maxWindowRows", 100_000)

# Maximum rows that one task may sort or hash, and their maximum on-disk size, which guards against long text values.
TASK_ROWS = Limit("spark.tidemark.maxTaskRows", 500_000)
TASK_BYTES = Limit("spark.tidemark.maxTaskBytes", 16 * 1024 * 1024)

# Maximum row pairs per join key that a many-to-many join may produce in one task.
JOIN_PAIRS = Limit("spark.tidemark.maxJoinPairs", 4_000_000)

# Maximum ids inlined as a list in an audit row; larger loads store null. The side table has all ids of every load.
INLINE_IDS = Limit("spark.tidemark.maxInlineIds", 100_000)
