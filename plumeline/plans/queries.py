"""Table-valued queries over a folder of feed tables.

Every function takes a Spark session and the folder that holds the tables
(``<folder>/<name>.parquet``) and returns a DataFrame with the documented columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions import parsing as P
from plumeline.functions import records
from plumeline.operators import approx, averages, calibration, coverage, detectors, episodes, eventtime, graph
from plumeline.operators import quality, serving, tuning
from plumeline.operators import status as status_ops
from plumeline.plans.chain import Chain, ReadingsChain
from plumeline.session import checkpoint_dir, materialize, scratch_path, stage
from plumeline.sources import feeds
from plumeline.sources.sinks import SnapshotTable

# What the detectors themselves look at; reports that show no more need no other column.
DETECTION_COLUMNS = ["station_id", "group_id", "ts", "concentration", "seq"]


def ingest_methane(spark: SparkSession, folder: str) -> DataFrame:
    """Typed methane readings, one per accepted feed record."""
    return Chain(spark, folder).methane


def ingest_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Typed temperature readings, one per accepted feed record."""
    return Chain(spark, folder).temperature


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that fail decoding, with the first failing check."""
    c = Chain(spark, folder)
    def bad(decoded: DataFrame, name: str) -> DataFrame:
        return decoded.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("feed"), "seq", "line", "reason")
    return bad(c.decoded_methane, "methane").unionByName(bad(c.decoded_temperature, "temperature"))


def load_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the archive TSV files into a table of typed readings, with a quarantine beside it.

    One pass over the lines writes both: ``out`` holds the readings under ``table=readings`` and
    the lines that fail decoding, with their reason, under ``table=quarantine``. A rerun
    replaces them.
    """
    out = out or scratch_path(spark, "archive")
    lines = feeds.decode_archive(Chain(spark, folder).table("sensor_files"))
    bad = F.col("reason").isNotNull()
    columns = [*feeds.ARCHIVE_COLUMNS, "line", "reason"]
    tabled = lines.withColumn("line", F.when(bad, F.col("line"))).select(
        *columns, F.when(bad, "quarantine").otherwise("readings").alias("table"))
    tabled.write.mode("overwrite").partitionBy("table").parquet(out)
    return spark.read.schema(tabled.schema).parquet(out).where("table = 'readings'").select(*feeds.ARCHIVE_COLUMNS)


def ingest_status_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed alert and fault records of the status feed."""
    return feeds.status_feed_records(Chain(spark, folder).table("status_feed"))


def ingest_average_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rolling-mean records of the average feed."""
    return feeds.average_feed_records(Chain(spark, folder).table("average_feed"))


def latest_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Each methane reading with the station's latest temperature at or before it."""
    c = Chain(spark, folder)
    m = c.staged_methane.select("seq", "station_id", "group_id", "ts")
    return calibration.latest_temperature(m, c.staged_temperature, c.params)


def calibrate(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated methane readings."""
    return Chain(spark, folder).calibrated


def with_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated readings with the station's latest closed-window mean."""
    c = Chain(spark, folder)
    cal = c.calibrated.select("seq", "station_id", "group_id", "ts", "concentration")
    return averages.with_baseline(cal, c.params)


def with_peer_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated readings with the other stations' latest closed-window mean."""
    c = Chain(spark, folder)
    cal = c.calibrated.select("seq", "station_id", "group_id", "ts", "concentration")
    return averages.with_peer_baseline(cal, c.params)


def rolling_average(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 60 s means every 5 s per station."""
    c = Chain(spark, folder)
    return averages.rolling_average(c.calibrated, c.params).select(*averages.AVERAGE_COLUMNS)


def threshold_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated readings above the leak threshold."""
    c = Chain(spark, folder)
    return detectors.threshold_exceedances(c.calibrated, c.params)


def leak_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Leak warnings: two adjacent high readings of a station within 20 s."""
    return Chain(spark, folder).warnings


def leak_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Leak alerts confirmed by a second station of the site."""
    return Chain(spark, folder).alerts


def uncorroborated_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings that no collocated station confirms."""
    return Chain(spark, folder).uncorroborated


def confirmed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated readings minus the uncorroborated warnings."""
    c = Chain(spark, folder)
    warnings = stage(c.warnings, "warnings")  # few of the readings, and read twice
    return detectors.confirmed_readings(c.calibrated, detectors.uncorroborated_warnings(warnings, c.params))


def anomalous_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far above the station's own recent mean, or below zero."""
    return Chain(spark, folder).anomalies("own")


def anomalous_readings_peer(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far above the other stations' recent mean, or below zero."""
    return Chain(spark, folder).anomalies("peer")


def faulty_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Faults: ten anomalies of a station within 60 s, against its own baseline."""
    return Chain(spark, folder).faults("own")


def faulty_sensors_peer(spark: SparkSession, folder: str) -> DataFrame:
    """Faults against the other collocated stations' baseline."""
    return Chain(spark, folder).faults("peer")


def status_events(spark: SparkSession, folder: str) -> DataFrame:
    """Leak alerts and faults as one stream of status events."""
    return Chain(spark, folder).events.select(*status_ops.EVENT_COLUMNS)


def station_status(spark: SparkSession, folder: str) -> DataFrame:
    """The latest status event per station."""
    return status_ops.station_status(Chain(spark, folder).events)


def station_status_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the new status rows into the status table, which is replaced as a whole.

    The first run into ``out`` starts from the ``station_state`` table of the folder.
    """
    c = Chain(spark, folder)
    table = SnapshotTable(spark, out or f"{checkpoint_dir(spark).rstrip('/')}/station-status-{uuid.uuid4().hex[:12]}")
    prior = table.current()
    if prior is None:
        prior = c.table("station_state")
    table.replace(status_ops.merge_status(prior, status_ops.station_status(c.events)))
    return table.current()


# ---------------------------------------------------------------- records and serving

def alert_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each leak alert rendered as a status line (flags 0,1,0)."""
    return Chain(spark, folder).alerts.select("seq", records.status_line(0, 1, 0).alias("line"))


def fault_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each fault rendered as a status line (flags 0,0,1) with the first anomaly's values."""
    return Chain(spark, folder).faults("own").select("seq", records.status_line(0, 0, 1).alias("line"))


def average_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each rolling mean rendered as a five-field average line, with its window end."""
    return averages_table(spark, folder).select("station_id", "group_id", "window_end",
                                                records.average_line().alias("line"))


def averages_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rolling means of the feeds, with all their columns."""
    c = Chain(spark, folder)
    return averages.rolling_average(c.calibrated, c.params)


def status_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every station of the status table with its group, value, position and flags."""
    return serving.status_snapshot(Chain(spark, folder).table("station_state"))


def recent_status(spark: SparkSession, folder: str, as_of=None, fresh_within: int = 10) -> DataFrame:
    """Stations whose status row was written within ``fresh_within`` s before ``as_of``.

    ``as_of`` defaults to the latest write time in the table, i.e. the moment of the
    last status write.
    """
    status = Chain(spark, folder).table("station_state")
    if as_of is None:
        as_of = status.agg(F.max("update_timestamp")).first()[0]
    return serving.recent_status(status, F.lit(as_of).cast("timestamp"), fresh_within)


def station_timeseries(spark: SparkSession, folder: str, station: int | None = None) -> DataFrame:
    """One station's stored history of means in arrival order.

    ``station`` defaults to the station with the longest stored history.
    """
    history = ingest_average_feed(spark, folder)
    if station is None:
        top = history.groupBy("station_id").count() \
            .orderBy(F.col("count").desc(), F.col("station_id")).first()
        station = top["station_id"] if top else -1
    return serving.station_timeseries(history, station, Chain(spark, folder).params.chunk_seconds)


def status_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Stations of the status table marked as a leak or a faulty device."""
    return serving.status_markers(Chain(spark, folder).table("station_state"))


def status_json(spark: SparkSession, folder: str) -> DataFrame:
    """The status table as JSON objects for the map, without station ids."""
    return serving.status_json(Chain(spark, folder).table("station_state"))


# ---------------------------------------------------------------- event time

def _readings_with_feed(c: Chain) -> DataFrame:
    m = c.staged_methane.select(
        F.lit("methane").alias("feed"), "seq", "station_id", "group_id", "ts", "arrival_ts")
    t = c.staged_temperature.select(
        F.lit("temperature").alias("feed"), "seq", "station_id", "group_id", "ts", "arrival_ts")
    return m.unionByName(t)


def _event_time(c: Chain) -> DataFrame:
    return eventtime.with_event_time(_readings_with_feed(c), c.params)


def with_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted reading with its feed's watermark on arrival and its late flag."""
    return _event_time(Chain(spark, folder)).select(*eventtime.EVENT_TIME_COLUMNS)


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings a streaming job drops as late, with how far behind they were."""
    return eventtime.late_readings(_event_time(Chain(spark, folder)))


def ordered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's on-time methane readings numbered in event-time order."""
    c = Chain(spark, folder)
    late = eventtime.late_readings(_event_time(c)).where(F.col("feed") == "methane").select("seq")
    kept = c.staged_methane.join(late, on="seq", how="left_anti")
    return eventtime.ordered_readings(kept, c.params)


def ingest_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay and lateness per feed and event minute."""
    return eventtime.delay_profile(_event_time(Chain(spark, folder)))


# ---------------------------------------------------------------- data quality

def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct methane reading once, at its earliest arrival, with its copy count."""
    c = Chain(spark, folder)
    return quality.dedupe_readings(c.staged_methane)


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Methane readings sent again, with the earliest arrival's seq and the lag."""
    c = Chain(spark, folder)
    return quality.duplicate_readings(c.staged_methane)


def station_group_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose readings claim more than one site."""
    c = Chain(spark, folder)
    cols = ["station_id", "group_id", "ts"]
    return quality.station_group_conflicts(
        c.staged_methane.select(*cols).unionByName(c.staged_temperature.select(*cols)))


def station_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry of stations derived from their readings."""
    c = Chain(spark, folder)
    return quality.station_registry(c.staged_methane, c.staged_temperature)


def temperature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each station's readings had a temperature, and its greatest age."""
    c = Chain(spark, folder)
    cal = calibration.calibrate(c.staged_methane, c.staged_temperature, c.params, keep=("temperature_ts",))
    return quality.temperature_coverage(cal)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of over a minute between a station's methane readings."""
    c = Chain(spark, folder)
    return quality.reporting_gaps(c.staged_methane, c.params)


def station_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and station: records, rejected, late and repeated."""
    c = Chain(spark, folder)
    m = c.decoded_methane.select(F.lit("methane").alias("feed"), "seq", "reason", "first_station")
    t = c.decoded_temperature.select(F.lit("temperature").alias("feed"), "seq", "reason",
                                     "first_station")
    late = eventtime.late_readings(_event_time(c)).select("feed", "seq")
    repeats = quality.duplicate_readings(
        c.staged_methane).select(
        F.lit("methane").alias("feed"), "seq")
    return quality.station_data_quality(m.unionByName(t), late, repeats)


# ---------------------------------------------------------------- detection reports

def leak_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's alerts grouped into episodes separated by quiet gaps."""
    c = Chain(spark, folder)
    return episodes.leak_episodes(materialize(c.alerts), c.params)


def fault_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's overlapping fault detections merged into periods."""
    c = Chain(spark, folder)
    return episodes.fault_episodes(materialize(c.faults("own")), c.params)


def leak_incident_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each leak episode with its position and how many of the alerting sensors were faulty."""
    c = Chain(spark, folder)
    readings = stage(c.calibrated_for(*DETECTION_COLUMNS, "latitude", "longitude"), "incident_readings")
    alerts = detectors.leak_alerts(detectors.leak_warnings(readings, c.params), c.params)
    anomalies = detectors.anomalous_readings(readings.select(*DETECTION_COLUMNS), c.params)
    return episodes.leak_incidents(materialize(alerts), materialize(detectors.faulty_sensors(anomalies, c.params)), c.params)


def nearest_sensor_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Uncorroborated warnings with how many nearest sensors of other sites warned as well."""
    c = Chain(spark, folder)
    warnings = materialize(c.warnings)
    return detectors.nearest_confirmations(detectors.uncorroborated_warnings(warnings, c.params), warnings, c.params)


def site_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings, alerts and unconfirmed warnings per site."""
    c = Chain(spark, folder)
    w = materialize(c.warnings)
    return episodes.site_alert_summary(w, detectors.leak_alerts(w, c.params),
                                       detectors.uncorroborated_warnings(w, c.params))


def top_alert_sites(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The sites with the most leak alerts."""
    c = Chain(spark, folder)
    readings = c.calibrated_for(*DETECTION_COLUMNS)
    return episodes.top_alert_sites(detectors.leak_alerts(detectors.leak_warnings(readings, c.params), c.params), k)


def site_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and minute, the spread of calibrated concentration across its stations."""
    return averages.site_minute_stats(Chain(spark, folder).calibrated)


def station_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every status event with the interval during which it was the station's status."""
    c = Chain(spark, folder)
    return status_ops.status_history(materialize(c.events), c.params)


# ---------------------------------------------------------------- approximate and graph

def approx_reporting_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting stations per minute."""
    return approx.approx_reporting_stations(Chain(spark, folder).staged_methane)


def approx_site_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 95th percentile of calibrated concentration per site."""
    return approx.approx_site_quantiles(Chain(spark, folder).calibrated)


def approx_station_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The stations sending the largest shares of methane readings."""
    return approx.approx_station_activity(Chain(spark, folder).staged_methane)


def neighbor_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stations grouped into connected clusters through their neighbour lists."""
    checkpoint_dir(spark)
    vertices, edges = graph.neighbour_edges(Chain(spark, folder).staged_methane)
    return graph.connected_components(vertices, edges)


def processing_time_average(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding means per station over windows of arrival time rather than event time.

    This is how a processing-time window would have averaged the stream: each reading
    counts in the windows of the moment it arrived.
    """
    c = Chain(spark, folder)
    methane = c.staged_methane
    cal = calibration.calibrate(methane, c.staged_temperature, c.params, keep=("arrival_ts",))
    return averages.rolling_average(cal, c.params, ts="arrival_ts").select(*averages.AVERAGE_COLUMNS)


def kept_chain(spark: SparkSession, folder: str) -> ReadingsChain:
    """The detection chain over the readings a streaming job keeps (late rows dropped)."""
    c = Chain(spark, folder)
    late = eventtime.late_readings(_event_time(c)).select("feed", "seq")
    meth = c.staged_methane.join(late.where(F.col("feed") == "methane").select("seq"), "seq", "left_anti")
    temp = c.staged_temperature.join(late.where(F.col("feed") == "temperature").select("seq"), "seq",
                              "left_anti")
    return ReadingsChain(spark, meth.select(*feeds.METHANE_COLUMNS),
                         temp.select(*feeds.TEMPERATURE_COLUMNS), c.params)


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines that fail decoding, with their file, line number and reason."""
    return feeds.archive_rejects(Chain(spark, folder).table("sensor_files"))


def station_anomaly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: readings, own and peer anomalies, and faults."""
    c = Chain(spark, folder)
    own = c.anomalies("own")
    return quality.station_anomaly_rates(c.calibrated, own, c.anomalies("peer"),
                                         detectors.faulty_sensors(own, c.params))


def station_maintenance_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stations a crew should visit: those that fell silent and those found faulty."""
    c = Chain(spark, folder)
    archived = feeds.decode_archive(c.table("sensor_files")).where("reason IS NULL AND kind = 'methane'")
    return quality.stations_to_visit(c.table("station_state"), archived, c.staged_methane, c.faults())


def site_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """When fewer than two stations of a site could warn, so that a leak had no confirmation."""
    c = Chain(spark, folder)
    periods = materialize(episodes.fault_episodes(c.faults(), c.params))
    return coverage.blind_stretches(coverage.watch_changes(c.staged_methane, periods, c.params))


def detection_tuning_job(spark: SparkSession, folder: str, leak_thresholds=(3000, 4000, 5000, 7500, 10000),
                         fault_factors=(2, 3, 5, 10)) -> DataFrame:
    """How many warnings, alerts and faults other thresholds would have raised."""
    c = Chain(spark, folder)
    return tuning.detection_counts(c.calibrated, leak_thresholds, fault_factors, c.params)
