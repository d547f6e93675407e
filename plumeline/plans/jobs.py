"""Batch jobs that land, load and replay tables.

Every job takes the input folder and an output folder, writes its tables there with
rerun-safe sinks, and returns its main table. The ``*_query`` forms used for
registration (called without ``out``) write under a fresh folder inside the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.parsing import utc_date
from plumeline.operators import averages, calibration, detectors, serving
from plumeline.operators import status as status_ops
from plumeline.plans.chain import Chain
from plumeline.session import materialize, passing_stages, scratch_path, stage
from plumeline.sources import feeds
from plumeline.sources.sinks import SnapshotTable, append_new, table_exists, write_json_document
from plumeline.streaming.loaders import HISTORY_COLUMNS, upsert_status
from plumeline.streaming.processor import published_records
from plumeline.streaming.publisher import FileTopics, KafkaTopics, TopicPublisher


# ---------------------------------------------------------------- station average history

def append_average_history(means: DataFrame, path: str) -> None:
    """Append rolling means to the history (partitioned by UTC date of window end).

    A window already in the history is not appended again, so a rerun adds nothing.
    """
    rows = means.select("station_id", "group_id", "latitude", "longitude", "concentration", "n",
                        "window_start", "window_end",
                        F.current_timestamp().alias("update_timestamp"),
                        utc_date(F.col("window_end")).alias("window_end_date"))
    append_new(rows, path, ["group_id", "station_id", "window_start", "window_end_date"],
               ["window_end_date"])


def station_average(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the rolling means of the feeds into the station average history."""
    out = out or scratch_path(spark, "station-average")
    c = Chain(spark, folder)
    append_average_history(averages.rolling_average(c.calibrated, c.params), out)
    return spark.read.parquet(out).drop("window_end_date")


# ---------------------------------------------------------------- loaders

def status_loader_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the status feed into the status table as a new snapshot version."""
    out = out or scratch_path(spark, "status-loader")
    c = Chain(spark, folder)
    table = SnapshotTable(spark, out)
    prior = table.current()
    if prior is None:
        prior = c.table("station_state")
    merged = upsert_status(prior, feeds.status_feed_records(c.table("status_feed")))
    version = table.replace(merged)
    return spark.read.parquet(f"{table.path}/version={version}").select(*status_ops.STATUS_COLUMNS)


def average_loader_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append each average-feed record (by seq, once) to the history by received date."""
    out = out or scratch_path(spark, "average-loader")
    c = Chain(spark, folder)
    rows = feeds.average_feed_records(c.table("average_feed")).select(
        *HISTORY_COLUMNS[:-1], F.current_timestamp().alias("update_timestamp"),
        utc_date(F.col("received_ts")).alias("received_date"))
    append_new(rows, out, ["seq", "received_date"], ["received_date"])
    return spark.read.parquet(out).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- landing

READING_TABLE_COLUMNS = ["feed", "seq", "station_id", "group_id", "ts", "value", "latitude",
                         "longitude", "neighbors", "arrival_ts"]
READING_SCHEMA = ("seq bigint, station_id bigint, group_id bigint, ts timestamp, value double, latitude double, "
                  "longitude double, neighbors string, arrival_ts timestamp, load int, feed string, event_date date")
QUARANTINE_SCHEMA = "seq bigint, line string, reason string, load int, feed string"


def feed_ingest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land both feeds as one typed readings table with a quarantine, incrementally.

    Each run writes the records past the stored offsets to a load of its own and commits the
    new offsets last. A load counts once its offsets are committed: a run that stopped earlier
    is repeated over the same load, so each record lands once. The offsets have one row per
    topic partition, so they are broadcast safely.
    """
    out = (out or scratch_path(spark, "feed-ingest")).rstrip("/")
    c = Chain(spark, folder)
    offsets = SnapshotTable(spark, f"{out}/offsets")
    load = max(offsets.versions(), default=0) + 1
    done = offsets.current()
    if done is None:
        done = spark.createDataFrame([], "feed string, topic_partition int, done bigint")
    reached = done
    for name, feed in (("methane", c.methane_feed), ("temperature", c.temperature_feed)):
        progress = done.where(F.col("feed") == name).select("topic_partition", "done")
        new = feed.join(F.broadcast(progress), on="topic_partition", how="left") \
            .where(F.col("done").isNull() | (F.col("topic_offset") > F.col("done"))).drop("done")
        decode = feeds.decode_methane_feed if name == "methane" else feeds.decode_temperature_feed
        value = "concentration" if name == "methane" else "temperature"
        with passing_stages(spark):  # decoded once, read by both writes
            decoded = stage(decode(new).select(
                "seq", "station_id", "group_id", "ts", F.col(value).alias("value"), "latitude", "longitude",
                "neighbors", "arrival_ts", feeds.rejected_line(), "reason"), f"landing_{name}")
            decoded.where(F.col("reason").isNull()).drop("line", "reason") \
                .withColumn("event_date", utc_date(F.col("ts"))) \
                .write.mode("overwrite").partitionBy("event_date").parquet(f"{out}/readings/load={load}/feed={name}")
            decoded.where(F.col("reason").isNotNull()).select("seq", "line", "reason") \
                .write.mode("overwrite").parquet(f"{out}/quarantine/load={load}/feed={name}")
        reached = reached.unionByName(feed.select(
            F.lit(name).alias("feed"), "topic_partition", F.col("topic_offset").alias("done")))
    offsets.replace(reached.groupBy("feed", "topic_partition").agg(F.max("done").alias("done")))
    return landed(spark, out, "readings").select(*READING_TABLE_COLUMNS)


def landed(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The committed rows of ``readings`` or ``quarantine`` as ``feed_ingest_job`` landed them."""
    last = max(SnapshotTable(spark, f"{out}/offsets").versions(), default=0)
    schema = READING_SCHEMA if table == "readings" else QUARANTINE_SCHEMA
    return spark.read.schema(schema).parquet(f"{out}/{table}").where(F.col("load") <= last).drop("load")


# ---------------------------------------------------------------- dashboard

def dashboard_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Refresh the map data: markers for every station and the JSON document."""
    out = (out or scratch_path(spark, "dashboard")).rstrip("/")
    status = Chain(spark, folder).table("station_state")
    write_json_document(serving.status_json(status), f"{out}/map_json")
    return serving.dashboard(status)


# ---------------------------------------------------------------- archive replay

def archive_readings(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Methane and temperature readings of the archive; ``(path, line_no)`` is their ``seq``."""
    seq = F.struct("path", "line_no").alias("seq")
    methane = archive.where(F.col("kind") == "methane").select(
        "station_id", "group_id", "ts", F.col("value").alias("concentration"), "latitude",
        "longitude", "neighbors", seq)
    temperature = archive.where(F.col("kind") == "temperature").select(
        "station_id", "group_id", "ts", F.col("value").alias("temperature"), "latitude",
        "longitude", seq)
    return methane, temperature


def archive_station_average(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the archive's rolling means per station to the station average history."""
    out = out or scratch_path(spark, "archive-average")
    c = Chain(spark, folder)
    archive = stage(feeds.decode_archive(c.table("sensor_files")).where(F.col("reason").isNull())
                    .select(*feeds.ARCHIVE_COLUMNS), "archive")
    calibrated = calibration.calibrate(*archive_readings(archive), c.params)
    append_average_history(averages.rolling_average(calibrated, c.params), out)
    return spark.read.parquet(out).drop("window_end_date")


def history_replay_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the whole detection in batch over the archive files.

    ``(path, line_no)`` orders and breaks ties wherever a feed record's ``seq`` would.
    Writes the typed archive readings, the quarantine, the station average history and
    the status table built from the events; returns the status events.
    """
    out = (out or scratch_path(spark, "history-replay")).rstrip("/")
    c = Chain(spark, folder)
    # Decode the files once; the readings and the quarantine both come from it.
    decoded = stage(feeds.decode_archive(c.table("sensor_files")), "archive")
    archive = decoded.where(F.col("reason").isNull()).select(*feeds.ARCHIVE_COLUMNS)
    archive.write.mode("overwrite").partitionBy("kind").parquet(f"{out}/readings")
    decoded.where(F.col("reason").isNotNull()) \
        .select("kind", "path", "line_no", "line", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    methane, temperature = archive_readings(archive)
    calibrated = stage(calibration.calibrate(methane, temperature, c.params), "calibrated")
    warnings = detectors.leak_warnings(calibrated, c.params)
    alerts = detectors.leak_alerts(warnings, c.params)
    faults = detectors.faulty_sensors(detectors.anomalous_readings(calibrated, c.params), c.params)
    events = materialize(status_ops.status_events(alerts, faults))
    append_average_history(averages.rolling_average(calibrated, c.params), f"{out}/station_average")
    status_ops.station_status(events).drop("seq").write.mode("overwrite").parquet(f"{out}/status")
    return events.select("station_id", "group_id", "concentration", "ts", "latitude", "longitude",
                         "warning_status", "alert_status", "device_status", "detected_ts",
                         F.col("seq.path").alias("path"), F.col("seq.line_no").alias("line_no"))


# ---------------------------------------------------------------- output feeds

def publish_feeds(spark: SparkSession, folder: str, out: str | None = None,
                  topics: FileTopics | KafkaTopics | None = None) -> DataFrame:
    """Publish alert and fault lines to the status topic and mean lines to the average topic.

    The records are first written to ``out`` and then sent to ``topics``, by default a Parquet
    table under ``out``. A run that was stopped goes on where it was: it sends the records that
    are still missing, and a finished one sends nothing again. Take a new ``out`` for new feeds.
    """
    out = (out or scratch_path(spark, "published")).rstrip("/")
    if not table_exists(spark, f"{out}/records"):
        c = Chain(spark, folder)
        readings = c.calibrated.withColumn("arrival_ts", F.lit(None).cast("timestamp"))
        anomalies = detectors.anomalous_readings(readings, c.params)
        alerts = detectors.leak_alerts(detectors.leak_warnings(readings, c.params), c.params)
        published_records(alerts, detectors.faulty_sensors(anomalies, c.params, ("seq", "arrival_ts")),
                          averages.rolling_average(readings, c.params)).select("topic", "line", "record") \
            .write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    TopicPublisher(spark, f"{out}/ledger", topics or FileTopics(spark, f"{out}/topics")).publish(records, 0)
    return records.select("topic", "line")
