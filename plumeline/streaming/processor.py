"""The live detection job on Structured Streaming.

Both feeds are read as one stream (``feed`` tells them apart). Each micro-batch is
handled by ``foreachBatch`` with the same DataFrame operators as the batch jobs:

1. **Decode and drop late rows.** A row is late when its event time is at or before
   its feed's watermark on arrival: the greatest event time that feed has delivered
   before it, minus ``max_delay``. Rejected lines and late rows are set aside.
2. **Advance event time.** The job's watermark ``W`` is the smaller of the two feeds'
   watermarks. Every kept row at or before ``W`` has arrived: a later one would be
   late. So everything whose inputs lie at or before ``W`` is final: calibrated
   readings, warnings and alerts up to ``W``, rolling means of windows ending by
   ``W``, uncorroborated warnings up to ``W - alert_within`` and faults starting by
   ``W - fault_within``.
3. **Detect over a bounded slice.** The detectors run over kept rows in
   ``(W_old - context, W]``, where ``context`` covers every look-back and look-ahead
   (160 s at the default parameters). Each output keeps only its newly final part, so
   every row is emitted exactly once. All outputs are written by one job.
4. **Pass the results on.** Alerts, faults and means become lines for the output
   topics, the means are appended to the average history and the events are merged
   into the status table.

From batch to batch the job carries the rows that later slices still need, and each
station's last temperature before them, in one small table per batch; older ones are
deleted, so a batch costs the same however long the job has run.

A batch's outputs have folders of their own. Its progress file comes last and names the
state for the next batch. A batch that was stopped half-way runs again on the same
records: what it has published keeps its emit times, and the rest is written again. So a
restart loses and repeats nothing. ``finish`` ends a finite replay by moving event time
past every bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions import records
from plumeline.functions.parsing import utc_date
from plumeline.operators import averages, calibration, detectors, eventtime
from plumeline.operators import status as status_ops
from plumeline.params import DEFAULT, Params
from plumeline.session import apply_defaults, over_all_cores, remove_written
from plumeline.sources import feeds
from plumeline.sources.sinks import UpsertTable, latest_note, table_exists, write_note
from plumeline.streaming.feeds import read_feed_stream
from plumeline.streaming.publisher import TopicPublisher

READINGS = ("station_id long, group_id long, ts timestamp, concentration double, temperature double, "
            "latitude double, longitude double, neighbors string, seq long, arrival_ts timestamp, feed string")
RESULTS = ("station_id long, group_id long, ts timestamp, concentration double, raw_concentration double, "
           "temperature double, latitude double, longitude double, neighbors string, seq long, "
           "arrival_ts timestamp, baseline double, detected_ts timestamp, completing_seq long, "
           "completing_arrival_ts timestamp, window_start timestamp, window_end timestamp, n long, "
           "batch_id int, output string")
INTAKE = ("feed string, seq long, line string, reason string, station_id long, group_id long, ts timestamp, "
          "arrival_ts timestamp, watermark timestamp, behind_seconds double, batch_id int, output string")
PUBLISHED = ("topic string, kind string, seq long, station_id long, group_id long, event_ts timestamp, "
             "detected_ts timestamp, completing_seq long, arrival_ts timestamp, line string, record string, "
             "emitted_ts timestamp, batch_id int")
HISTORY = ("station_id long, group_id long, latitude double, longitude double, concentration double, n long, "
           "window_start timestamp, window_end timestamp, update_timestamp timestamp, "
           "window_end_date date, batch_id int")
_CALIBRATED = [*calibration.CALIBRATED_COLUMNS, "arrival_ts"]
_COLUMNS = {
    "calibrated": _CALIBRATED, "warnings": _CALIBRATED, "alerts": _CALIBRATED, "uncorroborated": _CALIBRATED,
    "faults": [*_CALIBRATED, "baseline", "detected_ts", "completing_seq", "completing_arrival_ts"],
    "averages": averages.AVERAGE_COLUMNS,
    "quarantine": ["feed", "seq", "line", "reason", "batch_id"],
    "late": ["feed", "seq", "station_id", "group_id", "ts", "arrival_ts", "watermark", "behind_seconds"]}
FEEDS = ("methane", "temperature")


def _between(df: DataFrame, column: str, low: int | None, high: int | None) -> DataFrame:
    """Rows with ``low < column <= high``, in microseconds; ``None`` leaves a side open."""
    if low is not None:
        df = df.where(F.unix_micros(column) > low)
    return df if high is None else df.where(F.unix_micros(column) <= high)


def _tagged(parts: dict[str, DataFrame]) -> DataFrame:
    """All parts as one table, told apart by ``output``."""
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True),
                  [df.withColumn("output", F.lit(name)) for name, df in parts.items()])


class DetectionStream:
    """Leak alerts, faults and rolling means from the two live feeds.

    ``publisher`` sends the status and mean lines to a broker's topics; without one the
    ``published`` table is the only output feed.
    """

    def __init__(self, spark: SparkSession, methane_path: str, temperature_path: str,
                 out_dir: str, params: Params = DEFAULT, prior_status: DataFrame | None = None,
                 fmt: str = "parquet", methane_options: dict | None = None,
                 temperature_options: dict | None = None,
                 max_files_per_trigger: int | None = None, publisher: TopicPublisher | None = None):
        apply_defaults(spark)
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.params = params
        self.prior_status = prior_status
        self.sources = [(methane_path, methane_options), (temperature_path, temperature_options)]
        self.fmt = fmt
        self.max_files = max_files_per_trigger
        self.publisher = publisher
        self.context_us = (params.window + params.fault_within + params.alert_within
                           + params.warning_within) * 1_000_000
        self._carried: list[str] = []  # carried tables written by this run, oldest first
        self._passed: list[str] = []  # steps of the current batch written by this run

    # ------------------------------------------------------------------ running

    def stream(self) -> DataFrame:
        read = lambda source: read_feed_stream(self.spark, source[0], self.fmt, source[1], self.max_files)
        methane, temperature = (read(source).withColumn("feed", F.lit(feed)) for source, feed in zip(self.sources, FEEDS))
        return methane.unionByName(temperature)

    def start(self, available_now: bool = True, processing_time: str | None = None):
        writer = (self.stream().writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", f"{self.out}/_checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime=processing_time or "5 seconds")
        return writer.start()

    def run(self, timeout: int | None = None) -> None:
        """Read everything available, then end event time (a finite replay)."""
        query = self.start(available_now=True)
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()
        self.finish()

    # ------------------------------------------------------------------ one batch

    def process(self, batch: DataFrame, batch_id: int) -> None:
        apply_defaults(batch.sparkSession)
        state = latest_note(self.spark, f"{self.out}/_progress") or {"batch_id": -1, "seen": {}, "watermark": None}
        if state["batch_id"] >= batch_id and not state.get("finished"):
            return
        if state.get("finished"):
            raise RuntimeError("this detection job was finished; start a new output folder")

        # Decode once; rejected lines and readings both come from the decoded rows.
        batch = over_all_cores(batch)
        decoded = feeds.decode_methane_feed(batch.where("feed = 'methane'")).withColumn("feed", F.lit("methane")) \
            .unionByName(feeds.decode_temperature_feed(batch.where("feed = 'temperature'"))
                         .withColumn("feed", F.lit("temperature")), allowMissingColumns=True)
        decoded = self._passing(decoded.withColumn("line", feeds.rejected_line()).drop("record_id"), "_decoded", batch_id)
        accepted = decoded.where("reason IS NULL").drop("line", "reason")
        before = self.spark.createDataFrame(list(state["seen"].items()), "feed string, us long").select(
            "feed", F.timestamp_micros("us").alias("max_ts"))
        timed = self._passing(eventtime.with_event_time(accepted, self.params, carried_max=before), "_timed", batch_id)
        seen = dict(state["seen"])
        for feed, latest in timed.groupBy("feed").agg(F.max(F.unix_micros("ts"))).collect():
            seen[feed] = max(latest, seen.get(feed, latest))
        self._write(_tagged({"quarantine": decoded.where("reason IS NOT NULL").select("feed", "seq", "line", "reason"),
                             "late": eventtime.late_readings(timed)}), "intake", batch_id, "output")

        watermark = state["watermark"]
        if all(feed in seen for feed in FEEDS):
            reached = min(seen.values()) - self.params.max_delay * 1_000_000
            watermark = reached if watermark is None else max(watermark, reached)
        rows = timed.where(~F.col("late")).select(*self.spark.createDataFrame([], READINGS).columns)
        self._advance(rows, batch_id, state, {"batch_id": batch_id, "seen": seen, "watermark": watermark})

    def finish(self) -> None:
        """End a finite replay: emit everything still pending, as if event time ran out."""
        state = latest_note(self.spark, f"{self.out}/_progress") or {"batch_id": -1, "seen": {}, "watermark": None}
        if not state.get("finished"):
            self._advance(self.spark.createDataFrame([], READINGS), state["batch_id"] + 1, state,
                          {"batch_id": state["batch_id"] + 1, "seen": state["seen"], "watermark": None, "finished": True})

    def _advance(self, new: DataFrame, batch_id: int, state: dict, after: dict) -> None:
        """Emit what became final, pass it on and carry the rest; the progress file comes last."""
        old, now = state["watermark"], after["watermark"]
        rows = new
        if state["batch_id"] >= 0:
            rows = new.unionByName(self._read("_carried", READINGS, state["batch_id"]).select(*new.columns))
        if now != old or after.get("finished"):
            self._detect(rows, batch_id, old, now)
            self._pass_on(batch_id)
        if not after.get("finished"):
            self._carry(rows, batch_id, now)
        write_note(self.spark, f"{self.out}/_progress", batch_id, after)
        for path in self._carried[:-1] + self._passed:
            remove_written(self.spark, path)
        del self._carried[:-1], self._passed[:]

    def _carry(self, rows: DataFrame, batch_id: int, watermark: int | None) -> None:
        """Keep the rows that later slices read and each station's last temperature before them."""
        if watermark is not None:
            cut = watermark - self.context_us
            older = _between(rows.where("feed = 'temperature'"), "ts", None, cut)
            columns = [c for c in rows.columns if c not in ("group_id", "station_id", "ts", "seq")]
            last = older.groupBy("group_id", "station_id").agg(F.max(F.struct("ts", "seq", *columns)).alias("_last"))
            rows = _between(rows, "ts", cut, None).unionByName(last.select("group_id", "station_id", "_last.*"))
        self._write(rows, "_carried", batch_id)
        self._carried.append(f"{self.out}/_carried/batch_id={batch_id}")

    # ------------------------------------------------------------------ detection

    def _detect(self, rows: DataFrame, batch_id: int, old: int | None, now: int | None) -> None:
        """Write the outputs that became final between the watermarks ``old`` and ``now``.

        ``now=None`` means that event time has passed every bound.
        """
        p = self.params
        since = None if old is None else old - self.context_us
        methane = _between(rows.where("feed = 'methane'"), "ts", since, now).select(*feeds.METHANE_COLUMNS, "arrival_ts")
        temperature = _between(rows.where("feed = 'temperature'"), "ts", None, now).select(*feeds.TEMPERATURE_COLUMNS)
        calibrated = calibration.calibrate(methane, temperature, p, keep=("arrival_ts",))
        calibrated = self._passing(calibrated, "_calibrated", batch_id)
        warnings = self._passing(detectors.leak_warnings(calibrated, p), "_warnings", batch_id)
        faults = detectors.faulty_sensors(detectors.anomalous_readings(calibrated, p), p, ("seq", "arrival_ts"))
        final = lambda df, column="ts", wait=0: _between(
            df, column, *(None if w is None else w - wait * 1_000_000 for w in (old, now)))
        self._write(_tagged({
            "calibrated": final(calibrated),
            "warnings": final(warnings),
            "alerts": final(detectors.leak_alerts(warnings, p)),
            "uncorroborated": final(detectors.uncorroborated_warnings(warnings, p), wait=p.alert_within),
            "faults": final(faults, wait=p.fault_within),
            "averages": final(averages.rolling_average(calibrated, p), "window_end")}), "results", batch_id, "output")

    def _pass_on(self, batch_id: int) -> None:
        """Publish a batch's results, append its means to the history and update the status table."""
        alerts, faults, means = (self.table(name, batch_id) for name in ("alerts", "faults", "averages"))
        if not table_exists(self.spark, f"{self.out}/published/batch_id={batch_id}"):
            self._write(published_records(alerts, faults, means).withColumn("emitted_ts", F.current_timestamp()),
                        "published", batch_id)
        if self.publisher:
            self.publisher.publish(self.table("published", batch_id), batch_id)
        means.select("station_id", "group_id", "latitude", "longitude", "concentration", "n", "window_start",
                     "window_end", F.current_timestamp().alias("update_timestamp"),
                     utc_date(F.col("window_end")).alias("window_end_date"), F.lit(batch_id).alias("batch_id")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("window_end_date", "batch_id").parquet(f"{self.out}/station_average")
        self._status_table().upsert(status_ops.station_status(status_ops.status_events(alerts, faults)), batch_id)

    # ------------------------------------------------------------------ tables

    def _write(self, df: DataFrame, name: str, batch_id: int, *partitions: str) -> None:
        df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.out}/{name}/batch_id={batch_id}")

    def _passing(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """``df`` as written under ``name`` until the batch ends, for steps that several others read.

        Each of them scans only its columns, in splits of a bounded size however large the batch is.
        """
        self._write(df, name, batch_id)
        self._passed.append(f"{self.out}/{name}/batch_id={batch_id}")
        return self.spark.read.schema(df.schema).parquet(self._passed[-1])

    def _read(self, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
        path = f"{self.out}/{name}" if batch_id is None else f"{self.out}/{name}/batch_id={batch_id}"
        return self.spark.read.schema(schema).option("basePath", f"{self.out}/{name}").parquet(path)

    def _status_table(self) -> UpsertTable:
        initial = None
        if self.prior_status is not None:
            initial = self.prior_status.select(
                *status_ops.STATUS_COLUMNS, F.lit(None).cast("timestamp").alias("detected_ts"),
                F.lit(None).cast("bigint").alias("seq"))
        # Rows that came from an event compete by (detected_ts, device_status, seq); rows
        # of the initial table never had one and lose to any event.
        order = F.struct(F.col("detected_ts").isNotNull(), F.col("detected_ts"),
                         F.col("device_status"), F.col("seq"))
        return UpsertTable(self.spark, f"{self.out}/status", "station_id", order,
                           [*status_ops.STATUS_COLUMNS, "detected_ts", "seq"], initial)

    def table(self, name: str, batch_id: int | None = None) -> DataFrame:
        """All rows an output has emitted so far, or those of one batch.

        ``name`` is one of ``calibrated``, ``warnings``, ``alerts``, ``uncorroborated``,
        ``faults``, ``averages``, ``events``, ``published``, ``quarantine`` and ``late``.
        """
        if name == "events":
            return status_ops.status_events(self.table("alerts", batch_id), self.table("faults", batch_id))
        if name == "published":
            return self._read("published", PUBLISHED, batch_id).drop("batch_id")
        kind, schema = ("intake", INTAKE) if name in ("quarantine", "late") else ("results", RESULTS)
        return self._read(kind, schema, batch_id).where(F.col("output") == name).select(*_COLUMNS[name])

    def status(self) -> DataFrame:
        """The status table as it is now."""
        return self._status_table().current().select(*status_ops.STATUS_COLUMNS)

    def history(self) -> DataFrame:
        """The station average history as it is now."""
        return self._read("station_average", HISTORY).drop("window_end_date", "batch_id")


def published_records(alerts: DataFrame, faults: DataFrame, means: DataFrame) -> DataFrame:
    """Every alert, fault and mean as a record for its topic, with a name of its own in ``record``.

    ``completing_seq`` and ``arrival_ts`` tell which reading completed an event and when it came.
    """
    def event(df: DataFrame, kind: str, flags: tuple[int, int, int], detected: str, seq: str, arrival: str) -> DataFrame:
        return df.select(
            F.lit("status").alias("topic"), F.lit(kind).alias("kind"), "seq", "station_id", "group_id",
            F.col("ts").alias("event_ts"), F.col(detected).alias("detected_ts"), F.col(seq).alias("completing_seq"),
            F.col(arrival).alias("arrival_ts"), records.status_line(*flags).alias("line"))

    every = event(alerts, "alert", (0, 1, 0), "ts", "seq", "arrival_ts").unionByName(
        event(faults, "fault", (0, 0, 1), "detected_ts", "completing_seq", "completing_arrival_ts")).unionByName(
        means.select(F.lit("average").alias("topic"), F.lit("mean").alias("kind"), F.lit(0).cast("long").alias("seq"),
                     "station_id", "group_id", F.col("window_end").alias("event_ts"), records.average_line().alias("line")),
        allowMissingColumns=True)
    return every.withColumn("record", F.concat_ws(
        ":", "kind", "group_id", "station_id", F.unix_micros("event_ts"), "seq"))
