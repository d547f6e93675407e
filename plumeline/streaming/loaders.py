"""Streaming loaders of the job's output feeds into the status and history tables.

* The status loader upserts each micro-batch into the status table: per station the
  record with the greatest ``(arrival_ts, seq)`` wins, within and across batches, and
  replaces every column; stations without records keep their prior row. Each batch
  writes only its stations' winning records as a delta (rewritten if the batch runs
  again); deltas are folded into a new base every few batches.
* The average loader appends each batch's records to the history, partitioned by the
  date they were received; a retried batch overwrites its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.parsing import utc_date
from plumeline.operators import status as status_ops
from plumeline.session import apply_defaults
from plumeline.sources import feeds
from plumeline.sources.sinks import UpsertTable, path_exists
from plumeline.streaming.feeds import read_feed_stream


def upsert_status(prior: DataFrame, records: DataFrame) -> DataFrame:
    """Merge status-feed records into a status table by latest arrival per station.

    ``prior`` may carry the winning record's ``_arrival_ts`` and ``_seq`` from earlier
    loads; rows without them (the initial table) lose to any record.
    """
    cols = status_ops.STATUS_COLUMNS
    if "_arrival_ts" not in prior.columns:
        prior = prior.select(*cols, F.lit(None).cast("timestamp").alias("_arrival_ts"),
                             F.lit(None).cast("bigint").alias("_seq"))
    new = records.select(
        "station_id", "group_id", "latitude", "longitude", "concentration", "warning_status",
        "alert_status", "device_status", F.current_timestamp().alias("update_timestamp"),
        F.col("arrival_ts").alias("_arrival_ts"), F.col("seq").alias("_seq"))
    both = prior.select(*cols, "_arrival_ts", "_seq").unionByName(new)
    best = both.groupBy("station_id").agg(F.max(F.struct(
        F.col("_arrival_ts").isNotNull().alias("_rec"), "_arrival_ts", "_seq", *cols[1:])).alias("_b"))
    return best.select("station_id", *[F.col("_b")[c].alias(c) for c in cols[1:]],
                       F.col("_b._arrival_ts").alias("_arrival_ts"), F.col("_b._seq").alias("_seq"))


class StatusLoaderStream:
    def __init__(self, spark: SparkSession, path: str, prior: DataFrame, out_dir: str,
                 fmt: str = "parquet", options: dict | None = None,
                 max_files_per_trigger: int | None = None):
        apply_defaults(spark)
        self.spark, self.path, self.prior = spark, path, prior
        self.out = out_dir.rstrip("/")
        self.fmt, self.options, self.max_files = fmt, options, max_files_per_trigger
        initial = prior.select(*status_ops.STATUS_COLUMNS,
                               F.lit(None).cast("timestamp").alias("_arrival_ts"),
                               F.lit(None).cast("bigint").alias("_seq"))
        order = F.struct(F.col("_arrival_ts").isNotNull(), F.col("_arrival_ts"), F.col("_seq"))
        self.status = UpsertTable(spark, f"{self.out}/status", "station_id", order,
                                  [*status_ops.STATUS_COLUMNS, "_arrival_ts", "_seq"], initial)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        apply_defaults(batch.sparkSession)
        records = feeds.status_feed_records(batch)
        latest = records.groupBy("station_id").agg(F.max(F.struct(
            "arrival_ts", "seq", "group_id", "latitude", "longitude", "concentration",
            "warning_status", "alert_status", "device_status")).alias("_r"))
        changes = latest.select(
            "station_id", *[F.col("_r")[c].alias(c) for c in status_ops.STATUS_COLUMNS[1:-1]],
            F.current_timestamp().alias("update_timestamp"),
            F.col("_r.arrival_ts").alias("_arrival_ts"), F.col("_r.seq").alias("_seq"))
        self.status.upsert(changes, batch_id)

    def run(self, timeout: int | None = None) -> None:
        stream = read_feed_stream(self.spark, self.path, self.fmt, self.options, self.max_files)
        query = stream.writeStream.foreachBatch(self.process) \
            .option("checkpointLocation", f"{self.out}/_checkpoint").trigger(availableNow=True).start()
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()

    def table(self) -> DataFrame:
        return self.status.current().select(*status_ops.STATUS_COLUMNS)


HISTORY_COLUMNS = ["seq", "station_id", "group_id", "latitude", "longitude", "concentration",
                   "received_ts", "update_timestamp"]


class AverageLoaderStream:
    def __init__(self, spark: SparkSession, path: str, out_dir: str, fmt: str = "parquet",
                 options: dict | None = None, max_files_per_trigger: int | None = None):
        apply_defaults(spark)
        self.spark, self.path = spark, path
        self.out = out_dir.rstrip("/")
        self.fmt, self.options, self.max_files = fmt, options, max_files_per_trigger

    def process(self, batch: DataFrame, batch_id: int) -> None:
        apply_defaults(batch.sparkSession)
        rows = feeds.average_feed_records(batch).select(
            *HISTORY_COLUMNS[:-1], F.current_timestamp().alias("update_timestamp"))
        rows.withColumn("received_date", utc_date(F.col("received_ts"))) \
            .withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("received_date", "batch_id").parquet(f"{self.out}/history")

    def run(self, timeout: int | None = None) -> None:
        stream = read_feed_stream(self.spark, self.path, self.fmt, self.options, self.max_files)
        query = stream.writeStream.foreachBatch(self.process) \
            .option("checkpointLocation", f"{self.out}/_checkpoint").trigger(availableNow=True).start()
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()

    def table(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.out}/history"):
            return self.spark.createDataFrame(
                [], "seq long, station_id long, group_id long, latitude double, longitude double, "
                    "concentration double, received_ts timestamp, update_timestamp timestamp")
        return self.spark.read.parquet(f"{self.out}/history").select(*HISTORY_COLUMNS)
