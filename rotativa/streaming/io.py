"""Stream sources and sinks over file tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotativa.sources.partitions import unsorted_writes


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` in ``folder`` (``name.parquet`` file or folder)."""
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-character class keeps the path a glob, so a single stored file is accepted.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> None:
    """Process everything available into an append-only file sink, then stop.

    Rows go straight into the files of their partitions, as sorting them first would write them all to disk once more.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink).option("compression", "zstd")
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(stream.sparkSession, 100 if partition_by else 0):
        writer.start().awaitTermination()


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Hand everything available to ``write(rows, batch id)``, batch by batch, then stop."""
    (stream.writeStream.outputMode(output_mode).foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def run_to_versioned_table(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "update") -> None:
    """Write each micro-batch's changed rows, tagged with the batch id, to ``sink``.

    A batch replayed after a failure writes the same rows with the same id again;
    ``latest_versions`` collapses them, so readers see every key once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    run_batches(stream, write, checkpoint, output_mode)


def latest_versions(spark: SparkSession, sink: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest row of every key written by ``run_to_versioned_table``."""
    from rotativa.sources.partitions import path_exists

    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(sink)
    newest = df.groupBy(*keys).agg(F.max("_batch").alias("_batch"))
    return df.join(newest, keys + ["_batch"]).dropDuplicates(keys).select(*schema.fieldNames())

