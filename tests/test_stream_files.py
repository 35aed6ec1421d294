"""Streams into day partitions; all headlines are made up."""

import glob

import pyarrow.parquet as pq

from rotativa.sources import partitions
from rotativa.streaming import io

HEADLINE = "date string, title string, newspaper string"


def test_streamed_rows_are_not_sorted_by_partition(spark, tmp_dir, monkeypatch):
    rows = [(f"2024-03-0{1 + i % 3}", f"{i} " * 50, "uno") for i in range(9000)]
    spark.createDataFrame(rows, HEADLINE).coalesce(1).write.parquet(f"{tmp_dir}/headlines.parquet")
    monkeypatch.setattr(partitions, "_ROW_GROUP_BYTES", 1 << 16)
    io.run_to_files(io.read_table_stream(spark, tmp_dir, "headlines", HEADLINE), f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", ["date"])
    files = glob.glob(f"{tmp_dir}/out/date=*/*.parquet")
    # many files are open at once, so each holds back few rows
    assert len(files) == 3 and all(pq.ParquetFile(f).metadata.num_row_groups > 1 for f in files)
    assert spark.read.parquet(f"{tmp_dir}/out").count() == len(rows)
    assert spark.conf.get("parquet.block.size", None) is None
