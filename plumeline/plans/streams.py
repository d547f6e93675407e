"""Streaming jobs over a folder of feed tables, run as finite replays.

Each function replays the folder's feeds through the live jobs in ``streaming`` with
an ``availableNow`` trigger, lets event time pass every bound, and returns the job's
output table. The replay of one folder is shared by the queries that read its
outputs, and it writes under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.operators import averages, calibration
from plumeline.operators import status as status_ops
from plumeline.plans.chain import Chain
from plumeline.session import apply_defaults, materialize, scratch_path
from plumeline.sources.sinks import SnapshotTable, fingerprint
from plumeline.streaming.loaders import AverageLoaderStream, StatusLoaderStream
from plumeline.streaming.polls import FreshStatusStream
from plumeline.streaming.processor import DetectionStream
from plumeline.streaming.sources import FeedStream

_RUNS: dict[tuple, object] = {}


def _replayed(spark: SparkSession, folder: str, kind: str, tables: tuple[str, ...], build):
    """The job that ``build`` makes and runs, kept for this session while its tables are unchanged."""
    files = tuple(fingerprint(spark, f"{folder.rstrip('/')}/{name}.parquet") for name in tables)
    key = (spark.sparkContext.applicationId, kind, files)
    if key not in _RUNS:
        _RUNS[key] = build(scratch_path(spark, kind))
        _RUNS[key].run()
    return _RUNS[key]


def detection(spark: SparkSession, folder: str, network: str = "") -> DetectionStream:
    """The detection job replayed over the feeds of ``network`` (see ``Chain``)."""
    apply_defaults(spark)
    c = Chain(spark, folder, network=network)
    names = tuple(f"{network}{kind}_feed" for kind in ("methane", "temperature"))
    return _replayed(spark, c.folder, "detection", (*names, "station_state"), lambda out: DetectionStream(
        spark, *(f"{c.folder}/{name}.parquet" for name in names), out, prior_status=c.table("station_state")))


def _source(spark: SparkSession, folder: str, kind: str) -> FeedStream:
    return _replayed(spark, folder, f"{kind}-source", (f"{kind}_feed",), lambda out: FeedStream(
        spark, f"{folder.rstrip('/')}/{kind}_feed.parquet", kind, out))


def methane_source(spark: SparkSession, folder: str) -> DataFrame:
    """Typed methane readings delivered by the streaming source."""
    return _source(spark, folder, "methane").readings()


def temperature_source(spark: SparkSession, folder: str) -> DataFrame:
    """Typed temperature readings delivered by the streaming source."""
    return _source(spark, folder, "temperature").readings()


def calibrate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live calibrated readings, each emitted once its temperature is final."""
    return detection(spark, folder).table("calibrated").select(*calibration.CALIBRATED_COLUMNS)


def rolling_average_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live sliding means, each window emitted once after it closes."""
    return detection(spark, folder).table("averages").select(*averages.AVERAGE_COLUMNS)


def leak_warnings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live leak warnings."""
    return detection(spark, folder).table("warnings").select(*calibration.CALIBRATED_COLUMNS)


def leak_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live leak alerts."""
    return detection(spark, folder).table("alerts").select(*calibration.CALIBRATED_COLUMNS)


def uncorroborated_warnings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live warnings that no collocated station confirmed within the bound."""
    return detection(spark, folder).table("uncorroborated").select(*calibration.CALIBRATED_COLUMNS)


def faulty_sensors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live faults against the station's own baseline."""
    return detection(spark, folder).table("faults").select(
        *calibration.CALIBRATED_COLUMNS, "baseline", "detected_ts")


def stream_processor_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole live detection job; returns its status events."""
    return stream_processor_events(spark, folder)


def station_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The status table kept current by the live job, starting from the prior table."""
    return detection(spark, folder).status()


def station_average_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The station average history, appended by each micro-batch of the live job."""
    return detection(spark, folder).history().select(
        "station_id", "group_id", "window_start", "window_end", "concentration", "n",
        "latitude", "longitude", "update_timestamp")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that the live job rejected, with the micro-batch that took each one in."""
    return detection(spark, folder).table("quarantine").withColumn("batch_id", F.col("batch_id").cast("long"))


def live_monitoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """The records that the live job published, as their lines read back.

    It runs on the feeds of the network with synchronised clocks, publishes alerts, faults and
    means, and keeps the status table and the average history current.
    """
    sent = detection(spark, folder, "synced_").table("published")
    fields, mean = F.split("line", ","), F.col("kind") == "mean"
    number = lambda status, average: F.get(fields, F.when(mean, average).otherwise(status)).cast("double")
    return sent.select(
        "kind", "seq", F.get(fields, F.lit(1)).cast("long").alias("group_id"), F.get(fields, F.lit(0)).cast("long").alias("station_id"),
        F.when(mean, F.col("event_ts")).otherwise(F.timestamp_millis(F.when(~mean, F.get(fields, F.lit(3))).cast("long"))).alias("event_ts"),
        number(2, 2).alias("concentration"), number(4, 3).alias("latitude"), number(5, 4).alias("longitude"))


def detection_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per status event, when its completing reading arrived and when the live job emitted it."""
    sent = detection(spark, folder, "synced_").table("published").where("topic = 'status'")
    waited = (F.unix_micros("emitted_ts") - F.unix_micros("arrival_ts")) / 1_000_000
    return sent.select("seq", (F.col("kind") == "fault").cast("int").alias("device_status"), "station_id", "group_id",
                       "detected_ts", "completing_seq", "arrival_ts", "emitted_ts", waited.alias("latency_seconds"))


def live_reconciliation_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What late readings changed: the live job's events beside those of the full feeds.

    Also writes the status table that the full feeds give as a new version under ``out``, so
    events that the live job raised wrongly leave no trace in it.
    """
    c = Chain(spark, folder, network="synced_")
    full = materialize(c.events)
    SnapshotTable(spark, out or scratch_path(spark, "corrected-status")).replace(
        status_ops.merge_status(c.table("station_state"), status_ops.station_status(full)))
    return status_ops.reconcile(stream_processor_events(spark, folder, "synced_"), full)


def stream_processor_events(spark: SparkSession, folder: str, network: str = "") -> DataFrame:
    """The live job's status events over the feeds of a network."""
    return detection(spark, folder, network).table("events").select(*status_ops.EVENT_COLUMNS)


def status_loader_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The status table loaded from the status feed as a stream."""
    c = Chain(spark, folder)
    return _replayed(spark, c.folder, "status-loader", ("status_feed", "station_state"), lambda out: StatusLoaderStream(
        spark, f"{c.folder}/status_feed.parquet", c.table("station_state"), out)).table()


def average_loader_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The average history loaded from the average feed as a stream."""
    return _replayed(spark, folder, "average-loader", ("average_feed",), lambda out: AverageLoaderStream(
        spark, f"{folder.rstrip('/')}/average_feed.parquet", out)).table()


def fresh_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """At every poll of the map, the stations whose status was written in the last ten seconds."""
    def build(out):
        job = FreshStatusStream(spark, f"{folder.rstrip('/')}/status_feed.parquet", out)
        job.tick(dt.datetime.now())  # the feed has ended, so its last polls are over
        return job
    return _replayed(spark, folder, "polls", ("status_feed",), build).table()


def live_recent_status(spark: SparkSession, folder: str) -> DataFrame:
    """What the map shows now: the stations of the latest poll that had any."""
    polls = fresh_status_stream(spark, folder)
    latest = polls.agg(F.max("poll_ts").alias("poll_ts"))
    return polls.join(latest, "poll_ts")
