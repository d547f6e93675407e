"""Event time, watermarks and lateness of the feeds.

Each feed is taken alone, in arrival order ``(arrival_ts, seq)``. A row's watermark is
the greatest event time among the feed's accepted rows that arrived before it, minus
``max_delay``; a row at or before its watermark is late. A streaming job drops exactly
these rows, so the batch definition here is what every stream is checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.parsing import seconds_between, truncate_to_minute
from plumeline.operators.sequence import rank_by_value, running_max_before, with_position
from plumeline.params import DEFAULT, Params

EVENT_TIME_COLUMNS = ["feed", "seq", "ts", "arrival_ts", "watermark", "late"]


def with_event_time(readings: DataFrame, params: Params = DEFAULT,
                    carried_max: DataFrame | None = None) -> DataFrame:
    """Readings (with ``feed``, ``seq``, ``ts``, ``arrival_ts``) plus ``watermark`` and ``late``.

    ``carried_max`` optionally gives, per ``feed``, the greatest event time seen before
    these rows (as ``max_ts``); a stream passes its state here so that a micro-batch
    continues where the previous one ended.
    """
    with_max = running_max_before(readings, ["feed"], "ts", ["arrival_ts", "seq"], "arrival_ts",
                                  params.arrival_chunk_seconds, "_seen")
    if carried_max is not None:
        with_max = with_max.join(F.broadcast(carried_max.select("feed", "max_ts")), on="feed",
                                 how="left") \
            .withColumn("_seen", F.greatest("_seen", "max_ts")).drop("max_ts")
    watermark = F.col("_seen") - F.make_dt_interval(secs=F.lit(params.max_delay))
    out = with_max.withColumn("watermark", watermark).drop("_seen")
    late = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    return out.withColumn("late", late)


def late_readings(event_time: DataFrame) -> DataFrame:
    """The late rows with how far behind the watermark they were, in seconds."""
    return event_time.where(F.col("late")).select(
        "feed", "seq", "station_id", "group_id", "ts", "arrival_ts", "watermark",
        seconds_between(F.col("watermark"), F.col("ts")).alias("behind_seconds"))


def ordered_readings(on_time_methane: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Each on-time methane reading's 1-based position at its station in ``(ts, seq)`` order."""
    cols = ["station_id", "group_id", "ts", "seq", "concentration"]
    return with_position(on_time_methane.select(*cols), ["group_id", "station_id"],
                         params.chunk_seconds)


def delay_profile(event_time: DataFrame) -> DataFrame:
    """Per feed and UTC event minute: rows, late rows, median and greatest arrival delay.

    The median is the smallest delay ``d`` with at least half of the rows at or below
    it, i.e. the row at rank ``ceil(n / 2)`` in delay order (ties broken by seq).
    """
    d = event_time.select("feed", "seq", truncate_to_minute(F.col("ts")).alias("minute"),
                          seconds_between(F.col("arrival_ts"), F.col("ts")).alias("delay"),
                          "late")
    keys = ["feed", "minute"]
    totals = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("late"), 1)).alias("n_late"),
        F.max("delay").alias("max_delay"))
    # The median is found by rank; ranks come from 1 ms delay slices, so a busy minute
    # is numbered by many tasks instead of one.
    ranked = rank_by_value(d, keys, "delay", 0.001, name="_rank")
    median = ranked.join(totals.select(*keys, "n"), on=keys) \
        .where(F.col("_rank") == F.ceil(F.col("n") / 2)) \
        .select(*keys, F.col("delay").alias("p50_delay"))
    return totals.join(median, on=keys, how="left").select(
        "feed", "minute", "n", "n_late", "p50_delay", "max_delay")
