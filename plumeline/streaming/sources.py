"""Streaming sources that deliver typed readings from one feed.

Each micro-batch is decoded with the batch rules and written in one pass to
``records/batch_id=N``: accepted readings with their fields, rejected lines with their
text and reason. Progress is kept in the checkpoint folder, and a batch that runs again
after a restart overwrites its own folder, so no record is lost or delivered twice. No
row is dropped for lateness here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.session import apply_defaults
from plumeline.sources import feeds
from plumeline.sources.sinks import path_exists
from plumeline.streaming.feeds import read_feed_stream


class FeedStream:
    """Decode one feed (``kind`` is ``"methane"`` or ``"temperature"``) as a stream.

    ``starting="latest"`` counts only records that arrive after the first start; the
    start instant is saved beside the checkpoint so a restart keeps it.
    """

    def __init__(self, spark: SparkSession, path: str, kind: str, out_dir: str,
                 starting: str = "earliest", fmt: str = "parquet", options: dict | None = None,
                 max_files_per_trigger: int | None = None):
        apply_defaults(spark)
        self.spark, self.path, self.kind = spark, path, kind
        self.out = out_dir.rstrip("/")
        self.starting, self.fmt, self.options = starting, fmt, options
        self.max_files = max_files_per_trigger

    @property
    def _columns(self) -> list[str]:
        return feeds.METHANE_COLUMNS if self.kind == "methane" else feeds.TEMPERATURE_COLUMNS

    def _start_after(self):
        if self.starting != "latest":
            return None
        mark = f"{self.out}/_start"
        if not path_exists(self.spark, mark):
            now = dt.datetime.now()  # Spark takes a time without a zone for local time
            self.spark.createDataFrame([(now,)], "start timestamp").coalesce(1) \
                .write.mode("overwrite").parquet(mark)
        return self.spark.read.parquet(mark).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        apply_defaults(batch.sparkSession)
        decode = feeds.decode_methane_feed if self.kind == "methane" else feeds.decode_temperature_feed
        decode(batch).select(*self._columns, feeds.rejected_line(), "reason") \
            .write.mode("overwrite").parquet(f"{self.out}/records/batch_id={batch_id}")

    def start(self, available_now: bool = True):
        stream = read_feed_stream(self.spark, self.path, self.fmt, self.options, self.max_files,
                                  start_after=self._start_after())
        writer = stream.writeStream.foreachBatch(self.process) \
            .option("checkpointLocation", f"{self.out}/_checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime="5 seconds")
        return writer.start()

    def run(self, timeout: int | None = None) -> None:
        query = self.start()
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()

    def readings(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/records").where("reason IS NULL").select(*self._columns)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/records").where("reason IS NOT NULL").select(
            F.lit(self.kind).alias("feed"), "seq", "line", "reason")
