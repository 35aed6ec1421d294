"""Replace whole day partitions of a file table.

Days that have rows are replaced with dynamic partition overwrite, which leaves every
other day alone. A stored day that is reloaded without any row is overwritten with an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP, _ROW_GROUP_BYTES = "parquet.block.size", 8 << 20


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@contextmanager
def unsorted_writes(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task keep up to ``files`` files open, so that it need not sort, and spill, its rows by partition.

    Text files take little memory while they are open. Parquet files hold the rows of a row group, so these are kept small.
    """
    wanted = {_OPEN_FILES: str(files), _ROW_GROUP: str(_ROW_GROUP_BYTES)} if files else {}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def replace_partitions(df: DataFrame, path: str, fmt: str, part_col: str, days,
                       schema: T.StructType, options: dict | None = None, by_day: bool = False) -> None:
    """Make the ``days`` partitions of the table at ``path`` hold exactly ``df``'s rows.

    ``df`` must only hold rows of ``days``. Other partitions are never touched. Rows are brought
    together by day first, so that a day has as many files as its size asks for, not one per task. With
    ``by_day`` they are so already, as rows from another such table are, and stay in their tasks.
    """
    spark = df.sparkSession
    options = options or {}
    stored = [d for d in sorted({str(d) for d in days}) if path_exists(spark, f"{path}/{part_col}={d}")]
    if stored:
        present = {str(r[0]) for r in df.where(F.col(part_col).isin(stored)).select(part_col).distinct().collect()}
        nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != part_col]))
        for day in stored:
            if day not in present:
                nothing.write.mode("overwrite").format(fmt).options(**options).save(f"{path}/{part_col}={day}")
    rows = df if by_day else df.hint("rebalance", F.col(part_col))
    with unsorted_writes(spark, 0 if fmt == "parquet" else 100):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part_col).format(fmt).options(**options).save(path))


def read_partitions(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                    part_col: str, days=None, options: dict | None = None) -> DataFrame:
    """Read the table at ``path`` (optionally only some days) with an explicit schema.

    A missing table or day reads as an empty DataFrame with the same columns.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt).option("basePath", path)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if days is None:
        df = reader.load(path)
    else:
        paths = [f"{path}/{part_col}={d}" for d in sorted({str(d) for d in days})]
        paths = [p for p in paths if path_exists(spark, p)]
        if not paths:
            return spark.createDataFrame([], schema)
        df = reader.load(paths)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
