"""Star-schema operators: new dimension names, dense keys, fact resolution, load checks.

Day-by-day loading numbers each day's new names after the largest key so far, in byte
order. The same keys come out of one pass over many days by numbering every new name in
order of (first day it was staged, name), which is what lets a backfill run as one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotativa.operators.keys import assign_dense_keys


def run_time_at(date_col, time_of_day: str = "07:00:00") -> Column:
    """The instant ``date`` + ``time_of_day`` in UTC, whatever the session time zone."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.to_timestamp(F.concat(d.cast("string"), F.lit(f" {time_of_day} +00:00")),
                          "yyyy-MM-dd HH:mm:ss XXX")


def max_key(dim: DataFrame, key: str) -> Column:
    """Largest key of the dimension, 0 when empty, as a scalar subquery."""
    return dim.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()


def new_dimension_rows(staged: DataFrame, dim: DataFrame, name: str, key: str) -> DataFrame:
    """Keys for staged names the dimension lacks, numbered by (first staged day, name).

    ``staged`` holds (date, name, creation_date) rows, possibly many per name; the new row
    takes the creation_date of the first day that staged the name. Null names never match
    and are never staged.
    """
    firsts = (staged.where(F.col(name).isNotNull())
              .groupBy(name)
              .agg(F.min("date").alias("_first"),
                   F.min_by("creation_date", F.struct("date", "creation_date")).alias("creation_date")))
    existing = dim.select(name).where(F.col(name).isNotNull())
    new = firsts.join(existing, name, "left_anti")
    keyed = assign_dense_keys(new, [F.asc("_first"), F.asc(name)], key, max_key(dim, key))
    return keyed.select(key, name, "creation_date")


def resolve_fact_keys(staged_counts: DataFrame, newspapers: DataFrame, topics: DataFrame) -> DataFrame:
    """Swap names for dimension keys; rows whose names are unknown vanish (inner joins).

    A name that several dimension rows hold takes the smallest of their keys.
    """
    np_keys = newspapers.where("newspaper is not null").groupBy("newspaper").agg(F.min("id_newspaper").alias("id_newspaper"))
    tp_keys = topics.where("topic is not null").groupBy("topic").agg(F.min("id_topic").alias("id_topic"))
    joined = staged_counts.join(np_keys, "newspaper").join(tp_keys, "topic")
    return joined.select(F.to_date("date").alias("date"), "id_newspaper", "id_topic",
                         "topic_count", "creation_date")


def latest_loads(facts: DataFrame) -> DataFrame:
    """Only the rows of each date's latest load (largest creation_date).

    The loads are one row per day, so they are broadcast and the facts stay where they are.
    """
    latest = facts.groupBy("date").agg(F.max("creation_date").alias("_latest"))
    return (facts.join(F.broadcast(latest), "date")
            .where(F.col("creation_date") == F.col("_latest")).drop("_latest"))


def with_names(facts: DataFrame, newspapers: DataFrame, topics: DataFrame, how: str = "inner") -> DataFrame:
    np_names = newspapers.select("id_newspaper", "newspaper")
    tp_names = topics.select("id_topic", "topic")
    return facts.join(np_names, "id_newspaper", how).join(tp_names, "id_topic", how)


def star_report(facts: DataFrame, newspapers: DataFrame, topics: DataFrame) -> DataFrame:
    """Total count per (date, newspaper, topic) from each date's latest load, with names."""
    named = with_names(latest_loads(facts), newspapers, topics)
    return named.groupBy("date", "newspaper", "topic").agg(F.sum("topic_count").alias("topic_count"))


def load_differences(found: DataFrame, expected: DataFrame) -> DataFrame:
    """Where stored counts differ from expected ones, both (date, newspaper, topic, topic_count).

    A null date or name matches nothing.
    """
    key = ["date", "newspaper", "topic"]
    both = (found.select(*key, F.col("topic_count").alias("stored_count"))
            .join(expected.select(*key, F.col("topic_count").alias("expected_count")), key, "full_outer"))
    problem = (F.when(F.col("stored_count").isNull(), "missing").when(F.col("expected_count").isNull(), "extra")
               .when(F.col("stored_count") != F.col("expected_count"), "different"))
    return both.select(*key, problem.alias("problem"), "stored_count", "expected_count").where("problem is not null")


def fact_rerun_duplicates(facts: DataFrame) -> DataFrame:
    g = facts.groupBy("date", "id_newspaper", "id_topic").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("creation_date").alias("loads"),
        F.min("creation_date").alias("first_load"),
        F.max("creation_date").alias("last_load"),
        (F.countDistinct("topic_count") > 1).alias("counts_differ"),
    )
    return g.where(F.col("copies") > 1)


def integrity_checks(facts: DataFrame, newspapers: DataFrame, topics: DataFrame) -> DataFrame:
    """One row per check with its number of violations; zero counts included."""
    np_ids = newspapers.select("id_newspaper").distinct()
    tp_ids = topics.select("id_topic").distinct()
    orphan_np = facts.join(np_ids, "id_newspaper", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    orphan_tp = facts.join(tp_ids, "id_topic", "left_anti").agg(F.count(F.lit(1)).alias("v"))

    def name_checks(dim: DataFrame, key: str, name: str, gaps: str = "") -> DataFrame:
        """All checks of one dimension from a single pass over it."""
        checks = {f"{name}_null_name": F.count_if(F.col(name).isNull()),
                  f"{name}_repeated_name": F.count(name) - F.countDistinct(name)}
        if gaps:
            checks[gaps] = F.coalesce(F.max(key), F.lit(0)) - F.count(F.lit(1))
        found = dim.agg(*[violations.cast("long").alias(check) for check, violations in checks.items()])
        return found.unpivot([], list(checks), "check", "violations")

    fact_rep = (facts.groupBy("date", "id_newspaper", "id_topic").count()
                .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v")))
    parts = [
        orphan_np.select(F.lit("fact_orphan_newspaper").alias("check"), F.col("v").cast("long").alias("violations")),
        orphan_tp.select(F.lit("fact_orphan_topic").alias("check"), F.col("v").cast("long").alias("violations")),
        name_checks(newspapers, "id_newspaper", "newspaper", gaps="newspaper_key_gaps"),
        name_checks(topics, "id_topic", "topic"),
        fact_rep.select(F.lit("fact_repeated_key").alias("check"), F.col("v").cast("long").alias("violations")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
