"""Loads feed payloads as they arrive: each once, and with it the day that it belongs to.

A run happens every day at 07:00 UTC and takes the payloads that came in since the last one. Most
belong to the day before, but some arrive days late. Their day is then loaded again from all of
its payloads, so that its counts are whole, and all other days stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotativa.operators import ingest
from rotativa.plans import common
from rotativa.plans.daily import DailyLoader, utc
from rotativa.session import new_work_dir
from rotativa.sources import feeds
from rotativa.sources.lake import Lake
from rotativa.sources.partitions import path_exists
from rotativa.sources.scratch import stored

RUN_HOUR = 7
_DAY = 24 * 3_600_000_000
_RUN = RUN_HOUR * 3_600_000_000


def run_after(ts: Column) -> Column:
    """The first run after a moment, in microseconds since 1970."""
    return (F.floor((F.unix_micros(ts) - _RUN) / _DAY) + 1) * _DAY + _RUN


class ArrivalLoader:
    """Brings a star up to date with a growing table of payloads.

    ``taken`` in the loader's folder records each payload's run. It is written last: a run that stops
    earlier leaves its payloads untaken, and the next one replaces whatever facts it had stored.
    """

    def __init__(self, loader: DailyLoader, aliases: DataFrame):
        self.loader, self.aliases = loader, aliases
        self.record = f"{loader.work_dir}/taken"

    def taken(self) -> DataFrame:
        """(payload_id, run): the payloads that a finished run took."""
        schema = "payload_id long, run long"
        spark = self.loader.spark
        return (spark.read.schema(schema).parquet(self.record) if path_exists(spark, self.record)
                else spark.createDataFrame([], schema))

    def catch_up(self, payloads: DataFrame, until: dt.datetime) -> list[str]:
        """Take all payloads that came in before ``until``; returns the days loaded.

        Runs that were missed are made up for in one pass. Each day's facts carry the time of the
        run that would have loaded it last. Payloads that can't be read go to ``rejects``.
        """
        arrived = payloads.where(F.col("ingested_at") < F.lit(utc(until)).cast("timestamp"))
        taken = self.taken()
        earlier = taken.agg(F.max("run")).first()[0]
        run = run_after(F.col("ingested_at"))
        if earlier is not None:  # rows that were stored late
            run = F.greatest(run, F.lit(earlier + _DAY))
        new = stored(arrived.select("payload_id", F.date_format("fetch_date", "yyyy-MM-dd").alias("date"), run.alias("run"))
                     .join(taken, "payload_id", "left_anti"), "new-payloads")
        runs = {r.date: r.run for r in new.groupBy("date").agg(F.max("run").alias("run")).collect()}
        if not runs:
            return []
        days = sorted(runs)
        parsed = stored(feeds.parse_payloads(arrived.where(F.col("fetch_date").isin([dt.date.fromisoformat(d) for d in days])))
                        .drop("payload"), "parsed-payloads")
        (feeds.feed_rejects(parsed).join(new.select("payload_id", "run"), "payload_id")
         .write.mode("overwrite").parquet(f"{self.loader.work_dir}/rejects/{max(runs.values())}"))
        bronze = ingest.canonical_source(feeds.feed_entries(parsed), self.aliases).select(
            F.date_format("fetch_date", "yyyy-MM-dd").alias("date"), "title", "newspaper")
        run_of_day = F.create_map(*(F.lit(x) for pair in runs.items() for x in pair))
        self.loader.load_days(self.loader.bronze_to_silver(bronze, days), days,
                              F.timestamp_micros(run_of_day[F.col("date")]))
        new.select("payload_id", "run").write.mode("append").parquet(self.record)
        return days


def load_new_feed_payloads(spark: SparkSession, root: str, runs_per_pass: int = 366) -> DataFrame:
    """The facts of every fetched day, with names, once all stored payloads are taken.

    The runs are made up for in passes of up to ``runs_per_pass``; any number gives the same facts.
    """
    lake = Lake(spark, root)
    daily = DailyLoader(spark, new_work_dir(spark, "arrivals"), common.stop_words_of(lake))
    daily.warehouse.seed(lake.known_newspapers(), lake.known_topics())
    arrivals = ArrivalLoader(daily, lake.feed_aliases())
    run = run_after(F.col("ingested_at"))
    first, last = lake.feed_payloads().agg(F.min(run), F.max(run)).first()
    days: set[str] = set()
    while first is not None and first <= last:
        until = min(first + (runs_per_pass - 1) * _DAY, last)
        days |= set(arrivals.catch_up(lake.feed_payloads(), dt.datetime.fromtimestamp(until / 1e6, dt.timezone.utc)))
        first = until + _DAY
    return daily.warehouse.star_with_names(sorted(days)).select("date", "newspaper", "topic", "topic_count", "creation_date")
