"""Streams equal batch over the rows they keep, under many micro-batches and a restart."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from feeds import feed, methane_line, temperature_line
from plumeline.operators import averages
from plumeline.plans import jobs, queries
from plumeline.streaming.loaders import AverageLoaderStream, StatusLoaderStream
from plumeline.streaming.processor import DetectionStream
from plumeline.streaming.sources import FeedStream

PARTS = 6


def split_by_arrival(spark, table, out, parts=PARTS):
    """Write ``table`` as ``parts`` files in arrival order, oldest file first."""
    df = spark.read.parquet(table)
    lo, hi = df.select(F.min("arrival_ts"), F.max("arrival_ts")).first()
    step = (hi - lo) / parts
    tmp = tempfile.mkdtemp(prefix="run-split-")
    os.makedirs(out, exist_ok=True)
    for i in range(parts):
        cond = F.col("arrival_ts") >= lo + step * i
        if i < parts - 1:
            cond = cond & (F.col("arrival_ts") < lo + step * (i + 1))
        df.where(cond).coalesce(1).write.parquet(f"{tmp}/p{i}")
        src = glob.glob(f"{tmp}/p{i}/*.parquet")[0]
        dst = f"{tmp}/{i:03d}.parquet"
        shutil.copy(src, dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
    return sorted(glob.glob(f"{tmp}/[0-9]*.parquet"))


def publish_files(files, folder):
    for f in files:
        dst = os.path.join(folder, os.path.basename(f))
        shutil.copy2(f, dst)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def split_feeds(spark, small):
    root = tempfile.mkdtemp(prefix="run-feeds-")
    files = {}
    for kind in ("methane", "temperature", "status", "average"):
        files[kind] = split_by_arrival(spark, f"{small}/{kind}_feed.parquet", f"{root}/{kind}")
    return root, files


def same(got, want):
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def check_detection(spark, job, small):
    kept = queries.kept_chain(spark, small)
    same(job.table("calibrated"), kept.calibrated)
    same(job.table("warnings"), kept.warnings)
    same(job.table("alerts"), kept.alerts)
    same(job.table("uncorroborated"), kept.uncorroborated)
    same(job.table("faults"), kept.faults("own"))
    same(job.table("averages"), averages.rolling_average(kept.calibrated))
    assert job.table("alerts").count() > 0 and job.table("faults").count() > 0


def test_restarted_stream_equals_batch_over_kept_rows(spark, small, split_feeds):
    root, files = split_feeds
    live = tempfile.mkdtemp(prefix="run-live-")
    for kind in ("methane", "temperature"):
        os.makedirs(f"{live}/{kind}")
        publish_files(files[kind][:3], f"{live}/{kind}")
    out = tempfile.mkdtemp(prefix="run-out-")
    prior = spark.read.parquet(f"{small}/station_state.parquet")

    def job():
        return DetectionStream(spark, f"{live}/methane", f"{live}/temperature", out,
                               prior_status=prior, max_files_per_trigger=1)

    first = job().start()
    first.awaitTermination(600)
    for kind in ("methane", "temperature"):
        publish_files(files[kind][3:], f"{live}/{kind}")
    again = job()
    again.run(600)
    check_detection(spark, again, small)
    want = queries.kept_chain(spark, small)
    from plumeline.operators import status as status_ops
    merged = status_ops.merge_status(prior, status_ops.station_status(want.events))
    same(again.status().drop("update_timestamp"), merged.drop("update_timestamp"))


def test_rerun_of_a_batch_writes_the_same_rows(spark, small):
    out = tempfile.mkdtemp(prefix="run-out-")
    job = DetectionStream(spark, f"{small}/methane_feed.parquet",
                          f"{small}/temperature_feed.parquet", out)
    batch = spark.read.parquet(f"{small}/methane_feed.parquet").withColumn("feed", F.lit("methane")) \
        .unionByName(spark.read.parquet(f"{small}/temperature_feed.parquet")
                     .withColumn("feed", F.lit("temperature")))
    from plumeline.sources.feeds import _utc_timestamps
    batch = _utc_timestamps(batch)
    job.process(batch, 0)
    once = job.table("calibrated").collect()
    job.process(batch, 0)
    assert sorted(once) == sorted(job.table("calibrated").collect())


def test_feed_source_and_loaders(spark, small, split_feeds):
    root, files = split_feeds
    live = tempfile.mkdtemp(prefix="run-live-")
    for kind in ("methane", "status", "average"):
        os.makedirs(f"{live}/{kind}")
        publish_files(files[kind], f"{live}/{kind}")
    src = FeedStream(spark, f"{live}/methane", "methane", tempfile.mkdtemp(prefix="run-src-"),
                     max_files_per_trigger=2)
    src.run(600)
    same(src.readings(), queries.ingest_methane(spark, small))
    rejected = queries.rejected_records(spark, small).where(F.col("feed") == "methane")
    same(src.quarantine(), rejected)

    prior = spark.read.parquet(f"{small}/station_state.parquet")
    loader = StatusLoaderStream(spark, f"{live}/status", prior, tempfile.mkdtemp(prefix="run-st-"),
                                max_files_per_trigger=1)
    loader.run(600)
    same(loader.table().drop("update_timestamp"),
         jobs.status_loader_job(spark, small).drop("update_timestamp"))

    hist = AverageLoaderStream(spark, f"{live}/average", tempfile.mkdtemp(prefix="run-av-"),
                               max_files_per_trigger=1)
    hist.run(600)
    same(hist.table().drop("update_timestamp"),
         jobs.average_loader_job(spark, small).drop("update_timestamp"))


def test_batch_jobs_are_rerun_safe(spark, small):
    out = tempfile.mkdtemp(prefix="run-jobs-")
    first = jobs.feed_ingest_job(spark, small, f"{out}/ingest").count()
    assert jobs.feed_ingest_job(spark, small, f"{out}/ingest").count() == first
    hist = jobs.average_loader_job(spark, small, f"{out}/avg").count()
    assert jobs.average_loader_job(spark, small, f"{out}/avg").count() == hist
    means = jobs.station_average(spark, small, f"{out}/means").count()
    assert jobs.station_average(spark, small, f"{out}/means").count() == means
    a = jobs.status_loader_job(spark, small, f"{out}/status").drop("update_timestamp")
    b = jobs.status_loader_job(spark, small, f"{out}/status").drop("update_timestamp")
    same(a, b)


def test_source_can_start_at_the_latest_position(spark, small):
    # every record of the table arrived before the stream starts, so none counts
    src = FeedStream(spark, f"{small}/temperature_feed.parquet", "temperature",
                     tempfile.mkdtemp(prefix="run-src-"), starting="latest")
    src.run(600)
    assert src.readings().count() == 0
    again = FeedStream(spark, f"{small}/temperature_feed.parquet", "temperature",
                       tempfile.mkdtemp(prefix="run-src-"), starting="earliest")
    again.run(600)
    assert again.readings().count() == queries.ingest_temperature(spark, small).count()


def test_upsert_table_with_compaction(spark):
    from plumeline.sources.sinks import UpsertTable
    cols = ["k", "v", "o"]
    initial = spark.createDataFrame([(1, "a", None), (2, "b", None)], "k long, v string, o long")
    table = UpsertTable(spark, tempfile.mkdtemp(prefix="run-ups-"), "k",
                        F.struct(F.col("o").isNotNull(), F.col("o")), cols, initial,
                        compact_every=2)
    batches = [[(1, "x", 5)], [(3, "y", 1), (1, "z", 2)], [(2, "w", 7)], [(3, "u", 4)], [(1, "q", 9)]]
    for i, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, "k long, v string, o long"), i)
    table.upsert(spark.createDataFrame(batches[3], "k long, v string, o long"), 3)  # a rerun
    got = sorted((r.k, r.v) for r in table.current().collect())
    assert got == [(1, "q"), (2, "w"), (3, "u")]


def test_batches_are_not_held_in_memory(spark, tmp_path, monkeypatch):
    """What several steps of a batch read is written, so that no task takes in a whole block of it."""
    # made-up lines; the damaged one is deliberate
    feed(spark, [methane_line(1, 0, 1800), "damaged", methane_line(1, 1, 1801)]).write.parquet(f"{tmp_path}/methane")
    feed(spark, [temperature_line(1, 0, 20)]).write.parquet(f"{tmp_path}/temperature")

    def held(self, *args):
        raise AssertionError("a batch is held in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", held)
    job = DetectionStream(spark, f"{tmp_path}/methane", f"{tmp_path}/temperature", f"{tmp_path}/job")
    job.run(600)
    assert sorted(r.seq for r in job.table("calibrated").collect()) == [0, 2]
    assert [r.line for r in job.table("quarantine").collect()] == ["damaged"]
    assert not [name for name in ("_decoded", "_timed", "_calibrated", "_warnings") if os.listdir(f"{tmp_path}/job/{name}")]
