"""Keep only the first row of each key across a whole stream.

The sink itself remembers the keys: each micro-batch drops the rows whose key is stored already and
appends the earliest row of every other key. No state is held in executors, and a batch that is
repeated after a failure appends only what is still missing. Where keys belong to a day, the sink has
a folder for each, a batch reads only the days it has rows of, and a day's keys expire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotativa.sources.partitions import path_exists, read_partitions
from rotativa.streaming.io import run_batches


def append_unseen(rows: DataFrame, sink: str, keys: list[str], order: list[str], day: str | None = None,
                  expired: Column | None = None) -> None:
    """Append the first row, by ``order``, of every key that the table at ``sink`` doesn't hold.

    With ``day``, a column among the keys, only the days of rows that aren't ``expired`` are looked up.
    """
    spark = rows.sparkSession
    if day:
        days = [r[0] for r in rows.where(~expired).select(day).distinct().collect()]
        seen = read_partitions(spark, sink, "parquet", rows.schema, day, days)
        rows = rows.join(seen.select(*keys), keys, "left_anti").select(*rows.columns)
    elif path_exists(spark, sink):
        seen = spark.read.schema(rows.schema).parquet(sink).select(*keys)
        rows = rows.join(seen, keys, "left_anti").select(*rows.columns)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    first = rows.withColumn("_place", place).where("_place = 1").drop("_place")
    writer = first.hint("rebalance", F.col(day)).write.partitionBy(day) if day else first.write
    writer.mode("append").parquet(sink)


def run_to_first_rows(stream: DataFrame, sink: str, checkpoint: str, keys: list[str], order: list[str],
                      day: str | None = None, expired: Column | None = None) -> None:
    """Process everything available into a table with one row per key, then stop.

    Keys are never null. A key keeps the row of the batch that first had it.
    """
    run_batches(stream, lambda rows, _: append_unseen(rows, sink, keys, order, day, expired), checkpoint)
