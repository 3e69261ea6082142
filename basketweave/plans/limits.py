"""Size thresholds that choose between equivalent plans. None of them changes a result.

Each is a session setting, for example ``--conf spark.basketweave.broadcastRows=2000000``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

CONF_PREFIX = "spark.basketweave."
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class ConfigLimit(NamedTuple):
    name: str
    default: int

    @property
    def key(self) -> str:
        return CONF_PREFIX + self.name

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# A lookup table known to have at most this many rows is broadcast; a larger one is shuffled.
BROADCAST_ROWS = ConfigLimit("broadcastRows", 500_000)

# A join key with more rows than this is salted into buckets of about this size.
HOT_KEY_ROWS = ConfigLimit("hotKeyRows", 1_000_000)

# A basket with more items than this is processed as rows instead of as one array.
WIDE_BASKET_ITEMS = ConfigLimit("wideBasketItems", 1_000)

# A branch of the itemset search is completed in a single task once it has at most this many entries.
MINING_TASK_ENTRIES = ConfigLimit("miningTaskEntries", 2_000_000)

# Maximum edges per task, at about 40 bytes of Python memory each for betweenness and 250 otherwise.
# Larger graphs are traversed with joins.
TASK_EDGES = ConfigLimit("taskEdges", 5_000_000)

# Bridge detection runs in a single task for a graph with at most this many edges.
BRIDGE_TASK_EDGES = ConfigLimit("bridgeTaskEdges", 100_000)

# Divisive clustering of a component is completed in a single task once it has at most this many remaining edges.
DIVISION_TASK_EDGES = ConfigLimit("divisionTaskEdges", 10_000)

# Divisive clustering with a state directory saves its large components after each interval of this many seconds.
DIVISION_SAVE_SECONDS = ConfigLimit("divisionSaveSeconds", 600)

# A vertex with a higher degree than this is a hub, and pairs of its neighbours are not enumerated.
HUB_DEGREE = ConfigLimit("hubDegree", 500)

# Target rows per partition when coalescing a narrow table with a known row count, about a megabyte.
PARTITION_ROWS = ConfigLimit("partitionRows", 25_000)
