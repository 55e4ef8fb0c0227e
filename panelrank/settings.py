"""Size thresholds that control query plans. They do not affect results, apart from floating-point rounding in sums.

Set them like any Spark option, for instance ``--conf spark.panelrank.sliceRows=2000000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntOption:
    """An integer session option with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split into slices processed by separate tasks.
SLICE_ROWS = IntOption("spark.panelrank.sliceRows", 200_000)

# Tables up to this size on disk fit in a single task, so hot key detection is skipped.
SMALL_TABLE_BYTES = IntOption("spark.panelrank.smallTableBytes", 4 << 20)

# Lookup tables up to this measured size on disk are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = IntOption("spark.panelrank.broadcastBytes", 16 << 20)

# Number of hash partitions in a new keyed table. Lookups read only the partitions for the requested keys.
KEYED_TABLE_PARTITIONS = IntOption("spark.panelrank.keyedTableParts", 16)
