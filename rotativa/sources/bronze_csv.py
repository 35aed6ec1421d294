"""Bronze headline files: one CSV folder per day, ';'-separated, UTF-8 with a byte-order mark.

Quotes inside titles are doubled and both white-space trimming options are off, so
semicolons, quotes, newlines, tabs and edge spaces survive a round trip; records are
read with multi-line parsing. Empty and null titles stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotativa import schemas
from rotativa.sources.partitions import read_partitions, replace_partitions

BOM = "﻿"
DAY = "day"

WRITE_OPTIONS = {
    "header": "true", "sep": ";", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # titles may hold newlines, so a file is read by one task, compressed or not; a large day gets several
    "compression": "gzip", "maxRecordsPerFile": "250000",
}
READ_OPTIONS = {
    "header": "true", "sep": ";", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE",
    # Nulls are written as an unquoted empty field and '' as a quoted one; reading with a
    # null marker that never occurs in text keeps the two apart.
    "nullValue": "\u0000null\u0000",
}
_STORED = T.StructType([T.StructField(BOM + "date", T.StringType()),
                        T.StructField("title", T.StringType()),
                        T.StructField("newspaper", T.StringType()),
                        T.StructField(DAY, T.StringType())])


def write_bronze_csv(bronze: DataFrame, root: str, days) -> None:
    """Replace the CSV folders of ``days`` under ``root`` with ``bronze``'s rows.

    The first header name carries U+FEFF, so each file starts with a byte-order mark.
    """
    out = bronze.select(F.col("date").alias(BOM + "date"), "title", "newspaper",
                        F.col("date").alias(DAY))
    replace_partitions(out, root, "csv", DAY, days, _STORED, WRITE_OPTIONS)


def read_bronze_csv(spark: SparkSession, root: str, days=None) -> DataFrame:
    """All-string bronze rows of ``days`` (all days when None)."""
    df = read_partitions(spark, root, "csv", _STORED, DAY, days, READ_OPTIONS)
    return df.select(F.col(BOM + "date").alias("date"), "title", "newspaper")


__all__ = ["write_bronze_csv", "read_bronze_csv", "schemas"]
