"""The live job as a service: each record published once, polls of the map, and restarts."""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feeds import feed, methane_line, temperature_line
from plumeline.plans import jobs, queries, streams
from plumeline.sources.sinks import append_new, latest_note, read_note, write_note
from plumeline.streaming.polls import FreshStatusStream
from plumeline.streaming.processor import DetectionStream
from plumeline.streaming.publisher import FileTopics, TopicPublisher


class FailingTopics(FileTopics):
    """Sends half of a batch's records and stops, as a broken connection would."""

    def send(self, records):
        super().send(records.where(F.crc32("record") % 2 == 0))
        raise ConnectionError("broker went away")


def _folder(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-")


def test_notes_are_whole_and_ordered(spark):
    folder = _folder("notes") + "/progress"
    assert latest_note(spark, folder) is None and read_note(spark, folder, 3) is None
    for number in (9, 10):
        write_note(spark, folder, number, {"n": number})
    write_note(spark, folder, 10, {"n": "again"})
    assert latest_note(spark, folder) == {"n": "again"} and read_note(spark, folder, 9) == {"n": 9}


def test_a_batch_stopped_while_sending_is_sent_once(spark):
    out = _folder("topics")
    rows = [("status", f"line {i % 3}", f"record {i}") for i in range(40)]
    records = spark.createDataFrame(rows, "topic string, line string, record string")
    with pytest.raises(ConnectionError):
        TopicPublisher(spark, f"{out}/ledger", FailingTopics(spark, f"{out}/sent")).publish(records, 7)
    topics = FileTopics(spark, f"{out}/sent")
    assert 0 < topics.records().count() < 40
    again = TopicPublisher(spark, f"{out}/ledger", topics)
    for _ in range(2):
        again.publish(records, 7)
    assert sorted(tuple(r)[:3] for r in topics.records().collect()) == sorted(rows)


def _leak(spark):
    """Made-up feeds of one site: two stations read high from second 30 on, then all is quiet."""
    lines, times = [], []
    for t in range(0, 200, 5):
        for station in (10, 11):
            lines.append(methane_line(station, t, 9000 if 30 <= t < 60 else 1900))
            times.append(1704067200 + t)
    temperature = [temperature_line(10, t, 20) for t in range(0, 200, 10)]
    return feed(spark, lines, times), feed(spark, temperature, [1704067200 + t for t in range(0, 200, 10)])


def test_service_stopped_between_writes_publishes_each_record_once(spark):
    out = _folder("service")
    batch = [df.withColumn("feed", F.lit(name)) for df, name in zip(_leak(spark), ("methane", "temperature"))]
    batches = [batch[0].unionByName(batch[1]).where(cut) for cut in ("arrival_ts < '2024-01-01 00:01:30'",
                                                                     "arrival_ts >= '2024-01-01 00:01:30'")]
    topics = FileTopics(spark, f"{out}/sent")

    def job(target):
        return DetectionStream(spark, "", "", f"{out}/job", publisher=TopicPublisher(spark, f"{out}/ledger", target))

    with pytest.raises(ConnectionError):
        job(FailingTopics(spark, f"{out}/sent")).process(batches[0], 0)
    first = {r.record: r.emitted_ts for r in job(topics).table("published").collect()}
    live = job(topics)
    live.process(batches[0], 0)
    live.process(batches[1], 1)
    live.process(batches[1], 1)
    live.finish()
    published = {r.record: r for r in live.table("published").collect()}
    assert {r: published[r].emitted_ts for r in first} == first and first
    sent = [r.record for r in topics.records().collect()]
    assert sorted(sent) == sorted(published) and len(sent) == len(set(sent)) == live.table("published").count()
    assert {r.kind for r in published.values()} == {"alert", "mean"}
    assert live.history().count() == live.table("averages").count() == sum(r.kind == "mean" for r in published.values())
    assert {r.station_id: r.alert_status for r in live.status().collect()} == {10: 1, 11: 1}
    # One carried table is left, however many batches there were.
    assert len([d for d in os.listdir(f"{out}/job/_carried") if d.startswith("batch_id=")]) <= 2


def test_publish_job_goes_on_after_a_stop(spark, data_root):
    folder, out = os.path.join(data_root, "sf0.001"), _folder("publish")
    with pytest.raises(ConnectionError):
        jobs.publish_feeds(spark, folder, out, FailingTopics(spark, f"{out}/topics"))
    expected = queries.alert_records(spark, folder).select("line").unionAll(
        queries.fault_records(spark, folder).select("line")).unionAll(queries.average_records(spark, folder).select("line"))
    for _ in range(2):
        assert jobs.publish_feeds(spark, folder, out).exceptAll(
            FileTopics(spark, f"{out}/topics").records().select("topic", "line")).count() == 0
    sent = FileTopics(spark, f"{out}/topics").records().select("line")
    assert sent.count() == expected.count() and sent.exceptAll(expected).count() == 0


def test_json_document_and_quarantine_after_a_rerun(spark, data_root):
    folder, out = os.path.join(data_root, "odd"), _folder("jobs")
    for _ in range(2):
        rows = jobs.dashboard_job(spark, folder, f"{out}/map").count()
        readings = queries.load_history(spark, folder, f"{out}/archive").count()
    parts = sorted(glob.glob(f"{out}/map/map_json/part-*"))
    document = json.loads("".join(open(part, encoding="utf-8").read() for part in parts))
    assert len(document) == rows > 0 and "station_id" not in document[0]
    stored = spark.read.parquet(f"{out}/archive")
    bad = stored.where("table = 'quarantine'").select("kind", "path", "line_no", "line", "reason")
    assert stored.where("table = 'readings'").count() == readings
    assert bad.count() > 0 and bad.exceptAll(queries.archive_rejects(spark, folder)).count() == 0


def test_appends_read_only_the_days_they_write(spark):
    path = _folder("history") + "/table"
    rows = [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))]
    frame = spark.createDataFrame(rows, "id long, day date")
    append_new(frame, path, ["id", "day"], ["day"])
    # A damaged file of another day does no harm, as it is not read.
    for name in glob.glob(f"{path}/day=2024-01-01/*.parquet"):
        open(name, "w").close()
    append_new(frame.where("id = 2").unionAll(spark.createDataFrame([(3, rows[1][1])], frame.schema)), path, ["id", "day"], ["day"])
    assert sorted(r.id for r in spark.read.parquet(f"{path}/day=2024-01-02").collect()) == [2, 3]


def test_polls_of_one_record_and_a_restart(spark):
    base = 1704067200  # a multiple of four
    folder, out = _folder("status"), _folder("polls")
    line = "10,5,{},1704067200000,34.0,-119.0,0,1,0"
    feed(spark, [line.format(7)], [base + 4]).coalesce(1).write.mode("append").parquet(folder)
    FreshStatusStream(spark, folder, out).run(300)
    later = feed(spark, [line.format(8), line.format(9), None], [base + 40, base + 42, base + 43]).coalesce(1)
    later.withColumn("record_id", F.col("record_id") + 5).write.mode("append").parquet(folder)
    again = FreshStatusStream(spark, folder, out)
    again.tick(dt.datetime.fromtimestamp(base + 100))
    again.run(300)
    again.run(300)
    found = sorted((int(r.us / 1e6) - base, r.concentration) for r in again.table().select(
        F.unix_micros("poll_ts").alias("us"), "concentration").collect())
    assert found == [(4, 7.0), (8, 7.0), (12, 7.0), (40, 8.0), (44, 9.0), (48, 9.0)]


def test_reconciliation_adds_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = _folder("corrected")
    found = streams.live_reconciliation_job(spark, folder, out).persist()
    live = streams.stream_processor_events(spark, folder, "synced_")
    assert found.where("outcome != 'missed'").count() == live.count() > 0
    full = found.where("outcome != 'withdrawn'").select("station_id").distinct()
    prior = spark.read.parquet(f"{folder}/station_state.parquet").select("station_id", "update_timestamp")
    corrected = spark.read.parquet(f"{out}/version=1").select("station_id", "update_timestamp")
    changed = corrected.exceptAll(prior).select("station_id")
    assert sorted(changed.collect()) == sorted(full.collect())


def test_latency_names_the_completing_reading(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = streams.detection_latency(spark, folder)
    readings = spark.read.parquet(f"{folder}/synced_methane_feed.parquet").select(
        F.col("record_id").alias("completing_seq"), F.col("arrival_ts").cast("timestamp").alias("arrived"))
    joined = rows.join(readings, "completing_seq")
    assert joined.count() == rows.count() > 0
    assert joined.where("arrived != arrival_ts OR latency_seconds <= 0 OR (device_status = 0 AND seq != completing_seq)").count() == 0
