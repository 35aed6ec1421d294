"""Dense, gap-free row numbering of a sorted DataFrame without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are range-partitioned by the sort keys (a distributed sort), checkpointed so both
passes below see identical partitions, counted per partition, and each row's global
position is its partition's running offset plus its position inside the partition.
The offsets table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_index(df: DataFrame, order_by: list[Column], name: str = "row_index",
                 checkpoint: bool = True) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order_by``.

    The order must be total (unique sort keys) for the numbering to be deterministic.
    """
    ordered = df.orderBy(*order_by)
    if checkpoint:
        ordered = ordered.checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged
              .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_pid", "_local", "_offset"))


def assign_dense_keys(new_rows: DataFrame, order_by: list[Column], key: str,
                      start_after: Column | int) -> DataFrame:
    """Number ``new_rows`` start_after+1, start_after+2, ... in the order ``order_by``."""
    indexed = global_index(new_rows, order_by, "_row")
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return indexed.withColumn(key, (base + F.col("_row") + 1).cast("long")).drop("_row")
