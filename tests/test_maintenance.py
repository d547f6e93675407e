"""Reports for the upkeep of the network: coverage of sites, tried thresholds, archive history."""

import datetime as dt
import os

import pytest

from plumeline.operators import coverage, tuning
from plumeline.plans import jobs

START = dt.datetime(2024, 1, 1)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def blind(spark, readings, faults=()):
    rows = spark.createDataFrame([(g, s, at(t)) for g, s, t in readings], "group_id long, station_id long, ts timestamp")
    periods = spark.createDataFrame([(g, s, at(a), at(b)) for g, s, a, b in faults],
                                    "group_id long, station_id long, start_ts timestamp, end_ts timestamp")
    found = coverage.blind_stretches(coverage.watch_changes(rows, periods)).collect()
    return sorted((r.group_id, (r.blind_start - START).seconds, (r.blind_end - START).seconds, r.blind_seconds) for r in found)


def test_a_site_is_blind_while_fewer_than_two_stations_watch(spark):
    steady = [(1, 10, t) for t in range(0, 101, 10)]
    skipping = [(1, 11, t) for t in range(0, 101, 10) if t not in (50, 60)]
    assert blind(spark, steady + skipping) == [(1, 40, 70, 30.0)]
    # A reading on its own watches nothing, so the stretch around it is one.
    assert blind(spark, steady + [(1, 11, 0), (1, 11, 50), (1, 11, 50)]) == [(1, 0, 100, 100.0)]
    # 20 seconds are too long, and a site with one reading has no span.
    assert blind(spark, [(2, 20, 0), (2, 21, 0), (2, 20, 20), (2, 21, 20), (3, 30, 5)]) == [(2, 0, 20, 20.0)]


def test_a_faulty_station_does_not_watch(spark):
    both = [(1, s, t) for s in (10, 11) for t in range(0, 101, 10)]
    assert blind(spark, both) == []
    assert blind(spark, both, [(1, 10, 20, 40), (1, 11, 40, 60), (1, 10, 90, 100)]) == [(1, 20, 60, 40.0), (1, 90, 100, 10.0)]


@pytest.mark.parametrize("values", [(), (5000, 4000, 5000)])
def test_tried_thresholds(spark, values):
    rows = [(s, 1, at(t), t * 10 + s, c) for s, c in ((10, 4500.0), (11, 6000.0)) for t in range(3)]
    readings = spark.createDataFrame(rows, "station_id long, group_id long, ts timestamp, seq long, concentration double")
    found = [tuple(r) for r in tuning.detection_counts(readings, values, ()).orderBy("value").select(
        "value", "n_warnings", "n_uncorroborated", "n_alerts", "n_alert_sites", "n_faults").collect()]
    assert found == ([(4000.0, 4, 0, 3, 1, None), (5000.0, 2, 2, 0, 0, None)] if values else [])


def test_archive_history_takes_each_window_once(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "history")
    first = jobs.archive_station_average(spark, folder, out).count()
    assert first > 0 and jobs.archive_station_average(spark, folder, out).count() == first
