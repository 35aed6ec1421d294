"""Silver rows as gzipped JSON Lines, one folder per day, read back with an explicit schema.

Every row holds its title's words four times over, so compression saves most of the space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotativa import schemas
from rotativa.sources.partitions import read_partitions, replace_partitions

DAY = "day"
_STORED = T.StructType(list(schemas.SILVER.fields) + [T.StructField(DAY, T.StringType())])
# a gzipped file is read by one task, so a large day gets several
_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8", "compression": "gzip", "maxRecordsPerFile": "250000"}


def write_silver_json(silver: DataFrame, root: str, days, by_day: bool = False) -> None:
    """Replace the folders of ``days``; ``by_day``: the rows come from files of one day each."""
    out = silver.select(*schemas.SILVER.fieldNames(), F.col("date").alias(DAY))
    replace_partitions(out, root, "json", DAY, days, _STORED, _OPTIONS, by_day)


def read_silver_json(spark: SparkSession, root: str, days=None) -> DataFrame:
    df = read_partitions(spark, root, "json", _STORED, DAY, days, {"mode": "FAILFAST"})
    return df.select(*schemas.SILVER.fieldNames())
