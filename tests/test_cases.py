"""Hand-worked cases for each boundary of the detection rules."""

from pyspark.sql import functions as F

from feeds import at, feed, methane_line, temperature_line
from plumeline.operators import averages, calibration, detectors, status
from plumeline.params import Params
from plumeline.sources import feeds as ingest

P = Params()


def readings(spark, methane_lines, temperature_lines=()):
    m = ingest.methane_readings(feed(spark, list(methane_lines)))
    t = ingest.temperature_readings(feed(spark, list(temperature_lines) or
                                         [temperature_line(999, 0, 0.0)]))
    return calibration.calibrate(m, t, P)


def times(df, station=None):
    if station is not None:
        df = df.where(F.col("station_id") == station)
    return sorted(r.ts for r in df.select("ts").collect())


def test_calibration_uses_latest_temperature_at_or_before(spark):
    cal = readings(spark, [methane_line(1, 0, 1000), methane_line(1, 2, 1000),
                           methane_line(1, 3, 1000), methane_line(0, 3, 1000)],
                   [temperature_line(1, 1, 20), temperature_line(1, 3, 25)])
    got = sorted((r.station_id, r.ts, r.concentration) for r in cal.collect())
    assert got == [(0, at(3), 1000.0), (1, at(0), 1000.0), (1, at(2), 1240.0), (1, at(3), 1250.0)]


def test_warnings_need_adjacent_highs_strictly_within(spark):
    values = [(0, 6000), (1, 6000), (2, 6000), (3, 5000), (4, 6000), (24, 6000), (43, 6000)]
    cal = readings(spark, [methane_line(8, t, v) for t, v in values])
    assert times(detectors.leak_warnings(cal, P)) == [at(1), at(2), at(43)]


def test_alerts_and_uncorroborated_warnings(spark):
    lines = [methane_line(0, t, 6000) for t in (0, 1, 2, 30, 31)]
    lines += [methane_line(1, t, 6000) for t in (3, 4)]
    lines += [methane_line(2, t, 6000) for t in (0, 1, 2)]
    cal = readings(spark, lines)
    warnings = detectors.leak_warnings(cal, P)
    alerts = detectors.leak_alerts(warnings, P)
    assert [(r.station_id, r.ts) for r in alerts.collect()] == [(1, at(4))]
    lonely = detectors.uncorroborated_warnings(warnings, P)
    assert sorted((r.station_id, r.ts) for r in lonely.collect()) == [
        (0, at(31)), (2, at(1)), (2, at(2))]
    kept = detectors.confirmed_readings(cal, lonely)
    assert kept.count() + lonely.count() == cal.count()


def test_alert_order_counts_station_changes(spark):
    # stations A, B, A at one site give two alerts; A, A, B give one
    aba = [methane_line(0, t, 6000) for t in (0, 1)] + [methane_line(1, t, 6000) for t in (2, 3)] \
        + [methane_line(0, t, 6000) for t in (4, 5)]
    warnings = detectors.leak_warnings(readings(spark, aba), P)
    assert detectors.leak_alerts(warnings, P).count() == 2


def test_rolling_average_windows(spark):
    cal = readings(spark, [methane_line(14, 0, 10), methane_line(14, 1, 20), methane_line(14, 7, 60)])
    rows = sorted((r.window_end, r.concentration, r.n) for r in averages.rolling_average(cal, P).collect())
    assert len(rows) == 13
    assert rows[0] == (at(5), 15.0, 2)
    assert all(r[1] == 30.0 for r in rows[1:12])
    assert [r[0] for r in rows[1:12]] == [at(t) for t in range(10, 61, 5)]
    assert rows[12] == (at(65), 60.0, 1)


def _fault_lines(with_start):
    lines = [methane_line(6, 0, 100)] if with_start else []
    lines += [methane_line(6, t, -1 if t % 2 else 100) for t in range(5, 26)]
    return lines


def test_faults_need_ten_anomalies_within_a_minute(spark):
    cal = readings(spark, _fault_lines(True))
    faults = detectors.faulty_sensors(detectors.anomalous_readings(cal, P), P)
    assert sorted((r.ts, r.detected_ts) for r in faults.collect()) == [(at(5), at(23)), (at(7), at(25))]


def test_no_fault_without_baseline(spark):
    cal = readings(spark, _fault_lines(False))
    assert detectors.faulty_sensors(detectors.anomalous_readings(cal, P), P).count() == 0


def test_peer_baseline_catches_a_sensor_that_reads_high(spark):
    lines = [methane_line(0, t, 100) for t in range(15)] + [methane_line(1, t, 1000) for t in range(15)]
    cal = readings(spark, lines)
    own = detectors.faulty_sensors(detectors.anomalous_readings(cal, P, "own"), P)
    peer = detectors.faulty_sensors(detectors.anomalous_readings(cal, P, "peer"), P)
    assert own.count() == 0
    assert [(r.station_id, r.ts, r.detected_ts) for r in peer.collect()] == [(1, at(5), at(14))]


def test_status_takes_latest_detection(spark):
    cal = readings(spark, [methane_line(4, 4, 6000)])
    alert = cal.select("station_id", "group_id", "concentration", "ts", "latitude", "longitude", "seq")
    fault = alert.withColumn("ts", F.lit(at(2))).withColumn("detected_ts", F.lit(at(9))) \
        .withColumn("seq", F.lit(99).cast("bigint"))
    events = status.status_events(alert, fault)
    rows = status.station_status(events).collect()
    assert [(r.warning_status, r.alert_status, r.device_status) for r in rows] == [(0, 0, 1)]


def test_rejected_lines_get_first_failing_reason(spark):
    good = methane_line(1, 0, 1800)
    # deliberately damaged lines, made up for this test
    lines = [
        "1\t0\t1704067200\t1800\n",                      # 4 fields
        None,                                             # tombstone
        good.replace("1\t0", "x\t0", 1),                  # bad station
        f"1\t0\tnoon\t1800\t34.0,-119.0\t\n",
        f"1\t0\t{1704067200 * 1000}\t1800\t34.0,-119.0\t\n",  # milliseconds
        "1\t0\t1704067200\tabc\t34.0,-119.0\t\n",
        "1\t0\t1704067200\tNaN\t34.0,-119.0\t\n",
        "1\t0\t1704067200\t-Infinity\t34.0,-119.0\t\n",
        "1\t0\t1704067200\t1,903.2\t34.0,-119.0\t\n",
        "1\t0\t1704067200\t1800\t34.07\t\n",
        "1\t0\t1704067200\t1800\t35.1;-119.2\t\n",
        "1\t0\t1704067200\t1800\t35.2,−119.4\t\n",     # Unicode minus
        "007\t0\t1704067200\t 1800\t34.0,-119.0\t2,3\tfw=1\r\n",  # tolerated
    ]
    decoded = ingest.decode_methane_feed(feed(spark, lines)).orderBy("seq").collect()
    assert [r.reason for r in decoded] == [
        "field_count", "field_count", "bad_id", "bad_time", "bad_time", "bad_value", "bad_value",
        "bad_value", "bad_value", "bad_location", "bad_location", "bad_location", None]
    ok = decoded[-1]
    assert (ok.station_id, ok.concentration, ok.neighbors) == (7, 1800.0, "2,3")


def test_repeated_high_reading_warns(spark):
    line = methane_line(3, 0, 6000)
    cal = readings(spark, [line, line])
    assert detectors.leak_warnings(cal, P).count() == 1


def test_status_feed_needs_nine_valid_fields(spark):
    # made-up status lines, some damaged on purpose
    lines = [
        "1,0,6000.5,1704067204000,34.0,-119.0,0,1,0",
        "1,0,6000.5,34.0,-119.0,0,1,0",                  # legacy 8 fields
        "1,0,6000.5,1704067204000,34.0,-119.0,0,2,0",    # flag out of range
        "", None,
        " 2 , 0 ,-1,1704067205000,34.0,-119.0,0,0,1\r\n",
    ]
    rows = ingest.status_feed_records(feed(spark, lines)).orderBy("seq").collect()
    assert [(r.station_id, r.device_status, r.ts) for r in rows] == [(1, 0, at(4)), (2, 1, at(5))]


def test_average_feed_needs_five_valid_fields(spark):
    # made-up average lines, some damaged on purpose
    lines = ["1,0,2300.5,34.0,-119.0", "1,0,NaN,34.0,-119.0", "1,0,2300.5,34.0,-119.0,0,0,0", None]
    rows = ingest.average_feed_records(feed(spark, lines)).collect()
    assert [(r.station_id, r.concentration) for r in rows] == [(1, 2300.5)]
