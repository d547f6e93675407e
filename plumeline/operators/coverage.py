"""When enough stations of a site were able to warn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.operators.sequence import ahead_within, previous_within
from plumeline.params import DEFAULT, Params

STATION = ["group_id", "station_id"]


def watch_changes(readings: DataFrame, fault_periods: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """``group_id, ts, change``: the stations that begin (1) or stop (-1) watching at a moment.

    A station watches between readings less than ``warning_within`` apart, except during its
    fault periods. Only the ends of unbroken runs of readings and of fault periods are put in
    order per station, so the work there grows with the interruptions and not with the
    readings. The first and last reading of a station always give a row, if need be with 0.
    """
    moments = readings.select(*STATION, "ts").distinct().withColumn("seq", F.lit(0))
    near = (params.warning_within, params.chunk_seconds)
    begins = previous_within(moments, STATION, [], *near).where("prev_ts IS NULL")
    stops = ahead_within(moments, STATION, 1, [], *near).where("ahead_ts IS NULL")
    ends = [(begins, "ts", 1, 0), (stops, "ts", -1, 0), (fault_periods, "start_ts", 0, 1), (fault_periods, "end_ts", 0, -1)]
    steps = None
    for rows, ts, reads, faulty in ends:
        part = rows.select(*STATION, F.col(ts).alias("ts"), F.lit(reads).alias("reads"), F.lit(faulty).alias("faulty"))
        steps = part if steps is None else steps.unionByName(part)
    so_far = Window.partitionBy(*STATION).orderBy("ts")
    watches = ((F.sum("reads").over(so_far) > 0) & (F.sum("faulty").over(so_far) == 0)).cast("int")
    states = steps.groupBy(*STATION, "ts").agg(F.sum("reads").alias("reads"), F.sum("faulty").alias("faulty")).select(
        *STATION, "ts", watches.alias("watches"))
    return states.select("group_id", "ts", (F.col("watches") - F.lag("watches", 1, 0).over(so_far)).alias("change"))


def blind_stretches(changes: DataFrame, least: int = 2) -> DataFrame:
    """Unbroken stretches in which fewer than ``least`` stations of a site watched."""
    site = Window.partitionBy("group_id").orderBy("ts")
    states = changes.groupBy("group_id", "ts").agg(F.sum("change").alias("change")).select(
        "group_id", "ts", (F.sum("change").over(site) < least).alias("blind"), F.lead("ts").over(site).isNull().alias("last"))
    turns = states.withColumn("before", F.lag("blind").over(site)).where(
        F.col("before").isNull() | (F.col("before") != F.col("blind")) | F.col("last"))
    stretches = turns.withColumn("blind_end", F.lead("ts").over(site)).where("blind AND blind_end IS NOT NULL")
    seconds = (F.unix_micros("blind_end") - F.unix_micros("ts")) / 1e6
    return stretches.select("group_id", F.col("ts").alias("blind_start"), "blind_end", seconds.alias("blind_seconds"))
