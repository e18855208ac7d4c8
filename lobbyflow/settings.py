"""Performance settings, read from the session config so that deployments can set them with ``--conf``.

None of them affects results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Bounds on the expected rows per slice when an ordered scan splits hot keys.
MIN_SLICE_ROWS = Setting("spark.lobbyflow.minSliceRows", 20_000)
MAX_SLICE_ROWS = Setting("spark.lobbyflow.maxSliceRows", 4_000_000)

# Lookup tables up to this measured size are broadcast; larger ones use a salted join.
MAX_BROADCAST_BYTES = Setting("spark.lobbyflow.maxBroadcastBytes", 32 * 1024 * 1024)

# A keyed table part is compacted with all later parts once they total this many times its size.
MERGE_RATIO = Setting("spark.lobbyflow.mergeRatio", 8)

# Data superseded during a run is retained for this many more increments, as readers may still be using it.
RETAINED_INCREMENTS = Setting("spark.lobbyflow.retainedIncrements", 360)

# Players with at most this many co-players per login are paired directly; see `plans.co_play`.
CROWD_SIZE = Setting("spark.lobbyflow.crowdSize", 16)
