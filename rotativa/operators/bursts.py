"""Finds the days on which a topic is in the news far more than usual, with a two-state burst model.

On each day a topic is either calm, and a headline holds it with its overall chance, or bursting, with
the odds doubled. Starting to burst has a price, so that a single busy headline is no burst. The
cheapest sequence of states is found in one pass over the topic's days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STATE = "struct<cost:double,days:int,edges:array<int>>"


def _cost(held: Column, headlines: Column, chance: Column) -> Column:
    """How unlikely it is that ``held`` of a day's headlines hold a topic with this chance."""
    return (F.when(held > 0, -held * F.ln(chance)).otherwise(0.0)
            + F.when(headlines > held, -(headlines - held) * F.ln(1 - chance)).otherwise(0.0))


def topic_bursts(mentions: DataFrame, days: list[tuple[str, int]]) -> DataFrame:
    """(topic, start_date, end_date, headlines, weight) for every run of bursting days.

    ``mentions`` has (topic, date, held): how many headlines of a date hold the topic. ``days`` lists
    every date in order with its number of headlines. ``weight`` says how much cheaper the run is than
    the same days without a burst. Of equally cheap sequences, one with fewest bursting days counts.
    """
    total = sum(n for _, n in days)
    dates, sizes = F.array(*(F.lit(d) for d, _ in days)), F.array(*(F.lit(n) for _, n in days))
    numbers = F.create_map(*(F.lit(x) for i, (d, _) in enumerate(days) for x in (d, i))) if days else F.create_map()
    # a headline makes a burst cheaper by ln(2) at most, so rare topics never earn the price of one
    topics = (mentions.groupBy("topic").agg(F.sum("held").alias("all"), F.map_from_entries(
        F.collect_list(F.struct(numbers[F.col("date")].alias("day"), "held"))).alias("held"))
        .where(F.col("all") * math.log(2) > math.log(max(len(days), 1))))
    calm = F.col("all") / F.lit(total)
    series = topics.select("topic", calm.alias("calm"), (2 * calm / (1 + calm)).alias("burst"), F.transform(
        sizes, lambda n, i: F.struct(i.alias("day"), n.alias("headlines"), F.coalesce(F.try_element_at("held", i), F.lit(0)).alias("held"))).alias("series"))
    costs = series.select("topic", F.transform("series", lambda s: F.struct(
        s["day"].alias("day"), s["held"].alias("held"), _cost(s["held"], s["headlines"], F.col("calm")).alias("calm"),
        _cost(s["held"], s["headlines"], F.col("burst")).alias("burst"))).alias("series"))

    def state(cost: Column, burst_days: Column, edges: Column) -> Column:
        return F.struct(cost.alias("cost"), burst_days.alias("days"), edges.alias("edges")).cast(_STATE)

    def next_states(seen: Column, s: Column) -> Column:
        calm, burst = seen["calm"], seen["burst"]
        edge = F.array(s["day"])  # bursts begin and end at every other edge
        stopped = state(burst["cost"] + s["calm"], burst["days"], F.concat(burst["edges"], edge))
        started = state(calm["cost"] + s["burst"] + math.log(len(days)), calm["days"] + 1, F.concat(calm["edges"], edge))
        return F.struct(
            F.least(state(calm["cost"] + s["calm"], calm["days"], calm["edges"]), stopped).alias("calm"),
            F.least(state(burst["cost"] + s["burst"], burst["days"] + 1, burst["edges"]), started).alias("burst"))

    none = F.array().cast("array<int>")
    start = F.struct(state(F.lit(0.0), F.lit(0), none).alias("calm"), state(F.lit(math.inf), F.lit(0), none).alias("burst"))
    best = costs.select("topic", "series", F.reduce("series", start, next_states, lambda s: F.least(s["calm"], s["burst"])["edges"]).alias("edges"))
    runs = best.where(F.size("edges") > 0).select("topic", "series", F.explode(F.filter(
        F.transform("edges", lambda edge, i: F.struct(
            i.alias("i"), edge.alias("first"), F.coalesce(F.try_element_at("edges", i + 2), F.lit(len(days))).alias("end"))),
        lambda run: run["i"] % 2 == 0)).alias("run"))
    held = runs.select("topic", "run", F.slice("series", F.col("run.first") + 1, F.col("run.end") - F.col("run.first")).alias("series"))
    return held.select(
        "topic", F.element_at(dates, F.col("run.first") + 1).alias("start_date"), F.element_at(dates, F.col("run.end")).alias("end_date"),
        F.reduce("series", F.lit(0).cast("long"), lambda n, s: n + s["held"]).alias("headlines"),
        F.reduce("series", F.lit(0.0), lambda w, s: w + s["calm"] - s["burst"]).alias("weight"))
