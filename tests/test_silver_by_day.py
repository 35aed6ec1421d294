"""Silver files of a load are written where the bronze files were read."""

import os

from rotativa.plans import daily
from rotativa.sources import silver_json


def test_cleaned_rows_stay_in_their_tasks(spark, tmp_dir, monkeypatch):
    plans = []

    def write(silver, *args, **options):
        plans.append(options.get("by_day", False))
        silver_json.write_silver_json(silver, *args, **options)

    monkeypatch.setattr(daily, "write_silver_json", write)
    days = ["2024-03-01", "2024-03-02"]
    bronze = spark.createDataFrame([(day, f"Gol {i}", "uno") for day in days for i in range(50)],
                                   "date string, title string, newspaper string").repartition(4)
    silver = daily.DailyLoader(spark, tmp_dir, []).bronze_to_silver(bronze, days)
    assert plans == [True] and silver.distinct().count() == silver.count() == 100
    for day in days:
        assert sum(name.endswith(".json.gz") for name in os.listdir(f"{tmp_dir}/silver/day={day}")) == 1
