"""The map's polls as a stream: which stations had a fresh status at each poll.

Polls fall on multiples of ``poll_every`` seconds. A status record shows at the polls less
than ``fresh_within`` seconds after it arrived, unless the station has sent a later one by
then. So each record goes to its two or three polls, and Spark's own streaming aggregation
keeps the latest one per poll and station until the watermark closes the poll.

A poll is only closed by later records. ``tick`` stands in for them when the feed is silent:
it tells the stream what time it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.params import DEFAULT, Params
from plumeline.session import apply_defaults
from plumeline.sources import feeds
from plumeline.streaming.feeds import read_feed_stream

POLL_COLUMNS = ["poll_ts", "station_id", "group_id", "concentration", "latitude", "longitude", "warning_status",
                "alert_status", "device_status", "update_timestamp"]
_SCHEMA = ("poll_ts timestamp, station_id long, group_id long, concentration double, latitude double, "
           "longitude double, warning_status int, alert_status int, device_status int, update_timestamp timestamp")


def shown_at(records: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Status records with each ``poll_ts`` at which they are still fresh."""
    step, fresh = params.poll_every * 1_000_000, params.fresh_within * 1_000_000
    arrived = F.unix_micros("arrival_ts")
    first = F.ceil(arrived / step).cast("long") * step
    last = F.ceil((arrived + fresh) / step).cast("long") * step - step
    return records.withColumn("poll_ts", F.explode(F.transform(
        F.sequence(first, last, F.lit(step)), F.timestamp_micros)))


class FreshStatusStream:
    """Lists, poll by poll, the stations whose status was written in the last seconds."""

    def __init__(self, spark: SparkSession, path: str, out_dir: str, params: Params = DEFAULT, fmt: str = "parquet",
                 options: dict | None = None, max_files_per_trigger: int | None = None):
        apply_defaults(spark)
        self.spark, self.path, self.out, self.params = spark, path, out_dir.rstrip("/"), params
        self.fmt, self.options, self.max_files = fmt, options, max_files_per_trigger

    def tick(self, at: dt.datetime | None = None) -> None:
        """Note the time: the polls before ``at`` (default: now) are over, whatever still arrives."""
        now = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
        self.spark.range(1).select(now.alias("arrival_ts")).coalesce(1).write.mode("append").parquet(f"{self.out}/ticks")

    def _polls(self) -> DataFrame:
        records = feeds.status_feed_records(
            read_feed_stream(self.spark, self.path, self.fmt, self.options, self.max_files))
        ticks = self.spark.readStream.schema("arrival_ts timestamp").parquet(f"{self.out}/ticks")
        # A record is shown up to ``fresh_within`` seconds after its arrival, so the watermark
        # stays behind the arrivals and later records still reach their polls.
        shown = shown_at(records.unionByName(ticks, allowMissingColumns=True), self.params).withWatermark(
            "poll_ts", f"{self.params.fresh_within} seconds")
        # Ticks go after the aggregation: a filter by station would take them out before the watermark.
        latest = F.max(F.struct("arrival_ts", "seq", *POLL_COLUMNS[2:-1])).alias("_r")
        return shown.groupBy("poll_ts", "station_id").agg(latest).where("_r.seq IS NOT NULL").select(
            "poll_ts", "station_id", *(f"_r.{c}" for c in POLL_COLUMNS[2:-1]), F.col("_r.arrival_ts").alias("update_timestamp"))

    def start(self, available_now: bool = False):
        self.spark.createDataFrame([], "arrival_ts timestamp").write.mode("append").parquet(f"{self.out}/ticks")
        writer = self._polls().writeStream.format("parquet").option("path", f"{self.out}/polls").option(
            "checkpointLocation", f"{self.out}/_checkpoint")
        trigger = {"availableNow": True} if available_now else {"processingTime": f"{self.params.poll_every} seconds"}
        return writer.trigger(**trigger).start()

    def run(self, timeout: int | None = None) -> None:
        """Read what there is; polls that later records could still change stay open."""
        query = self.start(available_now=True)
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()

    def table(self) -> DataFrame:
        """All polls listed so far."""
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.out}/polls")
