"""Bronze files of a large day; its headlines are made up."""

import glob

from rotativa.sources import bronze_csv

HEADLINE = "date string, title string, newspaper string"


def test_a_large_day_has_several_bronze_files(spark, tmp_dir, monkeypatch):
    monkeypatch.setitem(bronze_csv.WRITE_OPTIONS, "maxRecordsPerFile", str(int(bronze_csv.WRITE_OPTIONS["maxRecordsPerFile"]) // 25_000))
    rows = [("2024-03-01", f"Gol;\n\"{i}\" ", "uno") for i in range(35)]
    bronze_csv.write_bronze_csv(spark.createDataFrame(rows, HEADLINE).coalesce(1), tmp_dir, ["2024-03-01"])
    assert len(glob.glob(f"{tmp_dir}/day=2024-03-01/*.csv.gz")) == 4
    assert sorted(map(tuple, bronze_csv.read_bronze_csv(spark, tmp_dir).collect())) == sorted(rows)
