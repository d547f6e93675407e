"""Round trips, bounds and brute-force checks for queries without a reference statement."""

import json
import os

from pyspark.sql import functions as F

from plumeline.plans import queries as q
from plumeline.sources import feeds as ingest


def folder(data_root, name="odd"):
    path = os.path.join(data_root, name)
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.01")


def _as_feed(lines_df):
    return lines_df.select(F.col("seq").alias("record_id"), F.lit(0).alias("topic_partition"),
                           F.col("seq").alias("topic_offset"),
                           F.current_timestamp().alias("arrival_ts"), "line")


def test_status_lines_round_trip(spark, data_root):
    f = folder(data_root)
    for render, source, flags in [(q.alert_records, q.leak_alerts, (0, 1, 0)),
                                  (q.fault_records, q.faulty_sensors, (0, 0, 1))]:
        lines = render(spark, f)
        parsed = ingest.status_feed_records(_as_feed(lines))
        assert parsed.count() == lines.count() > 0
        want = source(spark, f).select("seq", "station_id", "group_id", "concentration", "ts",
                                       "latitude", "longitude")
        got = parsed.select("seq", "station_id", "group_id", "concentration", "ts", "latitude",
                            "longitude")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        assert {(r.warning_status, r.alert_status, r.device_status)
                for r in parsed.select("warning_status", "alert_status", "device_status")
                .distinct().collect()} == {flags}


def test_average_lines_round_trip(spark, data_root):
    f = folder(data_root)
    lines = q.average_records(spark, f).withColumn("seq", F.monotonically_increasing_id())
    parsed = ingest.average_feed_records(_as_feed(lines.select("seq", "line")))
    assert parsed.count() == lines.count()
    means = q.rolling_average(spark, f).select("station_id", "group_id", "concentration",
                                               "latitude", "longitude")
    got = parsed.select("station_id", "group_id", "concentration", "latitude", "longitude")
    assert got.exceptAll(means).count() == 0 and means.exceptAll(got).count() == 0


def test_status_json_objects_equal_the_table(spark, data_root):
    f = folder(data_root)
    objs = [json.loads(r.json) for r in q.status_json(spark, f).collect()]
    assert all(set(o) == {"group_id", "concentration", "latitude", "longitude", "warning_status",
                          "alert_status", "device_status"} for o in objs)
    table = q.status_snapshot(spark, f).drop("station_id").collect()
    key = lambda d: json.dumps(d, sort_keys=True)
    assert sorted(map(key, objs)) == sorted(key(r.asDict()) for r in table)


def test_approximate_summaries_within_bounds(spark, data_root):
    f = folder(data_root, "sf0.01")
    methane = q.ingest_methane(spark, f)
    exact = {r.minute: r.n for r in methane.groupBy(
        F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 60) * 60).alias("minute"))
        .agg(F.countDistinct("station_id").alias("n")).collect()}
    for r in q.approx_reporting_stations(spark, f).collect():
        assert abs(r.approx_stations - exact[r.minute]) <= 0.05 * exact[r.minute]
    total = methane.count()
    counts = {r.station_id: r["count"] for r in methane.groupBy("station_id").count().collect()}
    listed = {r.station_id: r.approx_count for r in q.approx_station_activity(spark, f).collect()}
    assert {s for s, n in counts.items() if n >= 0.01 * total} <= set(listed)
    assert all(counts[s] >= 0.005 * total and abs(c - counts[s]) <= 0.001 * total
               for s, c in listed.items())
    cal = q.calibrate(spark, f)
    values = {}
    for r in cal.select("group_id", "concentration").collect():
        values.setdefault(r.group_id, []).append(r.concentration)
    for r in q.approx_site_quantiles(spark, f).collect():
        vs = values[r.group_id]
        assert r.n == len(vs)
        for qq, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in vs
            assert sum(x < v for x in vs) <= (qq + 0.01) * len(vs)
            assert sum(x <= v for x in vs) >= (qq - 0.01) * len(vs)


def test_neighbor_clusters_match_union_find(spark, data_root):
    f = folder(data_root)
    rows = q.ingest_methane(spark, f).select("station_id", "neighbors").distinct().collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find(r.station_id)
        for e in (r.neighbors or "").split(","):
            e = e.strip(" ")
            if e.lstrip("-").isdigit() and len(e.lstrip("-")) < 19:
                a, b = find(r.station_id), find(int(e))
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.station_id: (r.component, r.component_size) for r in q.neighbor_clusters(spark, f).collect()}
    assert got == want


def test_published_feeds_are_the_rendered_records(spark, data_root):
    import tempfile
    from plumeline.plans import jobs
    f = folder(data_root)
    out = tempfile.mkdtemp(prefix="run-pub-")
    jobs.publish_feeds(spark, f, out)
    again = jobs.publish_feeds(spark, f, out)  # a rerun writes each record once
    status = again.where("topic = 'status'").select("line")
    want = q.alert_records(spark, f).select("line").unionByName(q.fault_records(spark, f).select("line"))
    assert status.exceptAll(want).count() == 0 and want.exceptAll(status).count() == 0
    means = again.where("topic = 'average'").select("line")
    want = q.average_records(spark, f).select("line")
    assert means.exceptAll(want).count() == 0 and want.exceptAll(means).count() == 0
