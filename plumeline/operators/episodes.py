"""Reports that group detections: alert episodes, fault periods, per-site summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.operators.sequence import last_value_before, previous_row, running_max_before
from plumeline.params import DEFAULT, Params


def _label_by_latest_start(rows: DataFrame, starts: DataFrame, keys: list[str],
                           params: Params) -> DataFrame:
    """Give each row the ts of the latest start row of its key at or before it."""
    events = starts.select(*keys, "ts", "seq", F.struct(F.col("ts").alias("start")).alias("_s"))
    labelled = last_value_before(events, rows, keys, "_s", params.chunk_seconds)
    return labelled.withColumn("period_start", F.col("_s.start")).drop("_s")


def _in_episodes(alerts: DataFrame, params: Params, *columns: str) -> DataFrame:
    """Alerts with ``period_start``, the start of their episode."""
    a = alerts.select("group_id", "station_id", "ts", "seq", "concentration", *columns)
    paired = previous_row(a, ["group_id"], [], params.chunk_seconds)
    gap_us = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))
    starts = paired.where(F.col("prev_ts").isNull() | (gap_us >= params.episode_gap * 1_000_000))
    return _label_by_latest_start(a, starts, ["group_id"], params)


def leak_episodes(alerts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per site, alerts split into episodes wherever ``episode_gap`` or more passes quietly."""
    labelled = _in_episodes(alerts, params)
    return labelled.groupBy("group_id", F.col("period_start").alias("episode_start")).agg(
        F.max("ts").alias("episode_end"), F.count(F.lit(1)).alias("n_alerts"),
        F.countDistinct("station_id").alias("n_stations"),
        F.max("concentration").alias("max_concentration"))


def fault_episodes(faults: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per station, fault intervals ``[ts, detected_ts]`` merged where they overlap or touch."""
    keys = ["group_id", "station_id"]
    f = faults.select(*keys, "ts", "seq", "detected_ts")
    with_reach = running_max_before(f, keys, "detected_ts", ["ts", "seq"], "ts",
                                    params.chunk_seconds, "_reach")
    starts = with_reach.where(F.col("_reach").isNull() | (F.col("ts") > F.col("_reach")))
    labelled = _label_by_latest_start(f, starts, keys, params)
    return labelled.groupBy("station_id", "group_id", F.col("period_start").alias("start_ts")).agg(
        F.max("detected_ts").alias("end_ts"), F.count(F.lit(1)).alias("n_faults"))


def leak_incidents(alerts: DataFrame, faults: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Leak episodes with their position and how many alerting stations were faulty meanwhile.

    The position is that of the greatest concentration, the earliest one among equals. A
    station was faulty if one of its fault periods overlaps or touches the episode. Its
    periods never overlap each other, so only the last one that began by the episode's end
    can: one lookup per station and episode, however many periods there are.
    """
    labelled = _in_episodes(alerts, params, "latitude", "longitude")
    # The greatest concentration with the least (ts, seq): both times counted backwards.
    peak = F.struct("concentration", -F.unix_micros("ts"), -F.col("seq"), "latitude", "longitude")
    per_station = labelled.groupBy("group_id", "station_id", F.col("period_start").alias("episode_start")).agg(
        F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.max(peak).alias("peak"))
    ends = per_station.groupBy("group_id", "episode_start").agg(F.max("last").alias("episode_end"))
    stations = per_station.join(ends, ["group_id", "episode_start"]).select(
        "*", F.col("episode_end").alias("ts"), F.unix_micros("episode_start").alias("seq"))
    periods = fault_episodes(faults, params).select(
        "group_id", "station_id", F.col("start_ts").alias("ts"), F.lit(0).cast("long").alias("seq"),
        F.struct("end_ts").alias("_fault"))
    checked = last_value_before(periods, stations, ["group_id", "station_id"], "_fault", params.chunk_seconds)
    return checked.groupBy("group_id", "episode_start", "episode_end").agg(
        F.sum("n").alias("n_alerts"), F.count(F.lit(1)).alias("n_stations"), F.max("peak").alias("_peak"),
        F.count_if(F.col("_fault.end_ts") >= F.col("episode_start")).alias("n_faulty_stations")).select(
        "group_id", "episode_start", "episode_end", "n_alerts", "n_stations",
        F.col("_peak.concentration").alias("max_concentration"), "_peak.latitude", "_peak.longitude", "n_faulty_stations")


def site_alert_summary(warnings: DataFrame, alerts: DataFrame,
                       uncorroborated: DataFrame) -> DataFrame:
    """Per site with warnings: counts of warnings, alerts and unconfirmed warnings, alert span."""
    w = warnings.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_warnings"))
    a = alerts.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.min("ts").alias("first_alert_ts"),
        F.max("ts").alias("last_alert_ts"), F.max("concentration").alias("max_alert_concentration"))
    u = uncorroborated.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_uncorroborated"))
    joined = w.join(a, on="group_id", how="left").join(u, on="group_id", how="left")
    return joined.select(
        "group_id", "n_warnings", F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
        F.coalesce("n_uncorroborated", F.lit(0)).cast("bigint").alias("n_uncorroborated"),
        "first_alert_ts", "last_alert_ts", "max_alert_concentration")


def top_alert_sites(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the most alerts (ties by group id), ranked from 1.

    Spark keeps only each task's best ``k`` before merging, so no site list is gathered.
    """
    per_site = alerts.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_alerts"),
                                              F.min("ts").alias("first_alert_ts"))
    top = per_site.orderBy(F.col("n_alerts").desc(), F.col("group_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_alerts").desc(), F.col("group_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "group_id", "n_alerts", "first_alert_ts")
