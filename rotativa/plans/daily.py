"""The daily load: bronze CSV -> silver JSON -> staging -> dimensions -> facts.

``load_days`` runs the staging and star steps for any set of days in one pass, so a
single day and a 60-day backfill share one plan. The day and the run time are passed
once and used by every stage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa.operators import cleaning, counting, star
from rotativa.sources.bronze_csv import read_bronze_csv, write_bronze_csv
from rotativa.sources.scratch import stored
from rotativa.sources.silver_json import read_silver_json, write_silver_json
from rotativa.sources.warehouse import Warehouse

DEFAULT_DAY = "2024-04-10"


@dataclass
class LoadReport:
    days: list[str]
    facts: int
    new_newspapers: int
    new_topics: int
    null_newspaper_rows: int


def utc(ts: str | dt.datetime) -> dt.datetime:
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts


def default_run_time(day: str) -> dt.datetime:
    return utc(f"{day}T07:00:00")


def _run_time_column(run_time) -> Column:
    if run_time is None:
        return star.run_time_at("date")
    if isinstance(run_time, Column):
        return run_time
    return F.lit(utc(run_time)).cast("timestamp")


class DailyLoader:
    """One lake (bronze, silver) and one star schema under a work folder."""

    def __init__(self, spark: SparkSession, work_dir: str, stop_words: list[str], k: int = 200):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.stop_words = stop_words
        self.k = k
        self.bronze_root = f"{self.work_dir}/bronze"
        self.silver_root = f"{self.work_dir}/silver"
        self.warehouse = Warehouse(spark, f"{self.work_dir}/star")

    # ----- lake layers -------------------------------------------------------------
    def bronze_to_silver(self, bronze: DataFrame, days: list[str]) -> DataFrame:
        """Write the days' bronze CSV, read it back, clean it, write and re-read silver."""
        write_bronze_csv(bronze, self.bronze_root, days)
        stored = read_bronze_csv(self.spark, self.bronze_root, days)
        silver = cleaning.bronze_to_silver(stored, self.stop_words)
        write_silver_json(silver, self.silver_root, days, by_day=True)
        return read_silver_json(self.spark, self.silver_root, days)

    # ----- staging and star -------------------------------------------------------
    def stage(self, silver: DataFrame, run_time=None) -> int:
        """Write the three staging tables; returns the number of rows without a newspaper."""
        top = counting.top_topics_of_stored(silver, self.k)
        return self.stage_topics(top, silver, run_time)

    def stage_topics(self, top: DataFrame, rows: DataFrame, run_time=None) -> int:
        """The same from topics that are counted already; ``rows`` has the date and newspaper of everything counted."""
        rt = _run_time_column(run_time)
        staged = self.warehouse.overwrite_staging(
            "staging_fact_topics_count",
            top.select("date", "newspaper", "topic", "topic_count", rt.alias("creation_date")))
        self.warehouse.overwrite_staging("staging_dim_topics", staged.select("date", "topic", "creation_date").distinct())
        papers = stored(rows.groupBy("date", "newspaper").agg(F.count(F.lit(1)).alias("rows")), "newspaper-days")
        self.warehouse.overwrite_staging(
            "staging_dim_newspapers",
            papers.where("newspaper is not null").select("date", "newspaper", rt.alias("creation_date")))
        return papers.where("newspaper is null").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    def load_dimensions(self) -> tuple[int, int]:
        """Append unseen staged names with keys after the current largest key."""
        added = []
        for dim_name, staging, name, key, current in [
            ("dim_newspapers", "staging_dim_newspapers", "newspaper", "id_newspaper", self.warehouse.dim_newspapers),
            ("dim_topics", "staging_dim_topics", "topic", "id_topic", self.warehouse.dim_topics),
        ]:
            new = star.new_dimension_rows(self.warehouse.staging(staging), current(), name, key)
            # Materialise before appending: the new rows are computed from the table being extended.
            new = new.checkpoint(eager=True)
            n = new.count()
            if n:
                self.warehouse.append_dimension(dim_name, new)
            added.append(n)
        return added[0], added[1]

    def load_facts(self, days: list[str], append: bool = False) -> int:
        """Store the staged counts under their keys, in place of the days' facts or beside them."""
        staged = self.warehouse.staging("staging_fact_topics_count")
        facts = star.resolve_fact_keys(staged, self.warehouse.dim_newspapers(), self.warehouse.dim_topics())
        if append:
            self.warehouse.append_facts(facts)
        else:
            self.warehouse.replace_fact_days(facts, days)
        return facts.count()

    def finish(self, days: list[str], run_time=None) -> None:
        rows = self.spark.createDataFrame([(d,) for d in days], "date string")
        per_day = (self.warehouse.facts(days).groupBy(F.date_format("date", "yyyy-MM-dd").alias("date"))
                   .agg(F.count(F.lit(1)).alias("facts")))
        log = (rows.join(per_day, "date", "left")
               .select("date", _run_time_column(run_time).alias("run_time"),
                       F.coalesce("facts", F.lit(0)).cast("long").alias("facts")))
        self.warehouse.log_days(log)

    def load_days(self, silver: DataFrame, days: list[str], run_time=None) -> LoadReport:
        days = sorted(set(days))
        nulls = self.stage(silver, run_time)
        new_np, new_tp = self.load_dimensions()
        facts = self.load_facts(days)
        self.finish(days, run_time)
        return LoadReport(days, facts, new_np, new_tp, nulls)

    # ----- whole runs -------------------------------------------------------------
    def run_day(self, headlines: DataFrame, day: str, run_time=None) -> LoadReport:
        """One day from bronze headlines to the star with one run time for every stage."""
        run_time = run_time if run_time is not None else default_run_time(day)
        silver = self.bronze_to_silver(headlines.where(F.col("date") == day), [day])
        return self.load_days(silver, [day], run_time)

    def unfinished_days(self, days: list[str]) -> list[str]:
        done = {r.date for r in self.warehouse.completed_days().select("date").distinct().collect()}
        return [d for d in sorted(set(days)) if d not in done]

    def backfill(self, headlines: DataFrame, days: list[str] | None = None,
                 chunk_days: int = 10) -> list[LoadReport]:
        """Load every unfinished day in date order; finished days are skipped on restart.

        Days are loaded in chunks; each chunk is one pass and is logged when it ends. A chunk
        interrupted half-way is redone whole: staging and facts are replaced, and names
        already added to a dimension are not added again, so no key is assigned twice.
        """
        if days is None:
            days = [r.date for r in headlines.select("date").distinct().collect()]
        todo = self.unfinished_days(days)
        reports = []
        for i in range(0, len(todo), chunk_days):
            part = todo[i:i + chunk_days]
            silver = self.bronze_to_silver(headlines.where(F.col("date").isin(part)), part)
            reports.append(self.load_days(silver, part, None))
        return reports
