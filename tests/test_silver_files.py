"""Silver rows as stored; the headlines are invented."""

import glob

from pyspark.sql import DataFrameWriter

from rotativa.operators import cleaning
from rotativa.sources.partitions import replace_partitions
from rotativa.sources.silver_json import read_silver_json, write_silver_json

ROWS = [("2024-03-01", "Lluvia lluvia fuerte", "uno")] * 3 + [("2024-03-01", "Lluvia", "uno"), ("2024-03-02", None, "dos")]


def headlines(spark):
    return spark.createDataFrame(ROWS, "date string, title string, newspaper string")


def test_silver_files_are_compressed_and_read_back(spark, tmp_dir):
    silver = cleaning.bronze_to_silver(headlines(spark), ["el"])
    write_silver_json(silver, f"{tmp_dir}/silver", ["2024-03-01", "2024-03-02"])
    files = glob.glob(f"{tmp_dir}/silver/day=*/part-*")
    assert files and all(name.endswith(".json.gz") for name in files)
    assert sorted(map(str, read_silver_json(spark, f"{tmp_dir}/silver").collect())) == sorted(map(str, silver.collect()))


def test_only_text_files_are_written_unsorted(spark, tmp_dir, monkeypatch):
    seen, key = [], "spark.sql.maxConcurrentOutputFileWriters"
    save = DataFrameWriter.save

    def noted(self, *args, **options):
        seen.append(spark.conf.get(key))
        return save(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    before = spark.conf.get(key)
    days = headlines(spark).withColumnRenamed("date", "day")
    for fmt in ("json", "parquet"):
        replace_partitions(days, f"{tmp_dir}/{fmt}", fmt, "day", ["2024-03-01", "2024-03-02"], days.schema)
    assert seen == ["100", before] and spark.conf.get(key) == before
