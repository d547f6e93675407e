"""The landing job over feeds that grow, and after a run that stopped halfway."""

import pytest
from pyspark.sql import DataFrameWriter

from feeds import feed, methane_line, temperature_line
from plumeline.plans import chain, jobs, queries
from plumeline.streaming.sources import FeedStream


def write_feeds(spark, folder, methane, temperature):
    feed(spark, methane).write.mode("overwrite").parquet(f"{folder}/methane_feed.parquet")
    feed(spark, temperature).write.mode("overwrite").parquet(f"{folder}/temperature_feed.parquet")


def test_each_record_lands_once(spark, tmp_path, monkeypatch):
    # made-up lines; the damaged ones are deliberate
    methane = [methane_line(1, 0, 1800), "damaged", methane_line(1, 1, 1801)]
    temperature = [temperature_line(1, 0, 20)]
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    write_feeds(spark, folder, methane, temperature)

    write = DataFrameWriter.parquet

    def stops(self, path, *args, **kwargs):
        if "/quarantine/" in path:
            raise OSError("stopped between the two writes")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stops)
        with pytest.raises(OSError):
            jobs.feed_ingest_job(spark, folder, out)

    seen = lambda table: sorted((r.feed, r.seq) for r in jobs.landed(spark, out, table).collect())
    for _ in range(2):
        assert jobs.feed_ingest_job(spark, folder, out).count() == 3
        assert seen("quarantine") == [("methane", 1)]

    grown = f"{tmp_path}/grown"
    write_feeds(spark, grown, [*methane, "damaged too", methane_line(2, 3, 1900)], temperature)
    jobs.feed_ingest_job(spark, grown, out)
    assert seen("readings") == [("methane", 0), ("methane", 2), ("methane", 4), ("temperature", 0)]
    assert seen("quarantine") == [("methane", 1), ("methane", 3)]


def test_status_merge_replaces_the_stored_table(spark, data_root, tmp_path):
    """A rerun changes nothing but the time of writing."""
    run = lambda: queries.station_status_merge(spark, f"{data_root}/sf0.001", str(tmp_path)) \
        .drop("update_timestamp").orderBy("station_id").collect()
    assert run() == run() != []


def test_feeds_are_delivered_without_holding_them_in_memory(spark, tmp_path, monkeypatch):
    # made-up lines; the damaged one is deliberate
    write_feeds(spark, tmp_path, [methane_line(1, 0, 1800), "damaged"], [temperature_line(1, 0, 20)])

    def held(self, *args):
        raise AssertionError("the feed is held in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", held)
    source = FeedStream(spark, f"{tmp_path}/methane_feed.parquet", "methane", f"{tmp_path}/source")
    source.run(600)
    assert [r.seq for r in source.readings().collect()] == [0]
    assert [tuple(r) for r in source.quarantine().collect()] == [("methane", 1, "damaged", "field_count")]


def test_landing_does_not_hold_the_feeds_in_memory(spark, tmp_path, monkeypatch):
    # made-up lines; the damaged one is deliberate
    write_feeds(spark, f"{tmp_path}/in", [methane_line(1, 0, 1800), "damaged"], [temperature_line(1, 0, 20)])

    def held(self, *args):
        raise AssertionError("the feed is held in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", held)
    assert jobs.feed_ingest_job(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 2
    assert [r.line for r in jobs.landed(spark, f"{tmp_path}/out", "quarantine").collect()] == ["damaged"]


def test_confirmed_readings_find_the_warnings_once(spark, tmp_path):
    """Both uses of the warnings read a written copy, so the result's own plan no longer looks for them."""
    write_feeds(spark, tmp_path, [methane_line(1, t, 6000) for t in (0, 5)] + [methane_line(2, 90, 1800)], [temperature_line(1, 0, 20)])
    found = queries.confirmed_readings(spark, str(tmp_path))
    assert "lag(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.seq for r in found.collect()) == [0, 2]


def test_site_ranking_writes_no_neighbours(spark, tmp_path):
    """The ranking needs neither neighbours nor positions, so no copy of the feed holds them; both are still checked."""
    # made-up lines; the one without a location is deliberate
    write_feeds(spark, tmp_path, [methane_line(*reading, 6000, group=1) for reading in ((2, 0), (2, 5), (3, 6), (3, 8))]
                + [methane_line(2, 9, 6000, group=1, loc="")], [temperature_line(9, 0, 20)])
    before = set(chain._STAGED)
    assert [(r.rank, r.group_id, r.n_alerts) for r in queries.top_alert_sites(spark, str(tmp_path)).collect()] == [(1, 1, 1)]
    written = [set(chain._STAGED[key].columns) for key in set(chain._STAGED) - before]
    assert written and not any(columns & {"neighbors", "latitude", "line"} for columns in written)
