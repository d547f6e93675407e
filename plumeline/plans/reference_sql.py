"""Reference SQL for DuckDB: straightforward statements of what each query returns.

The tables are registered as views under their own names (``methane_feed``,
``temperature_feed``, ``sensor_files``, ``status_feed``, ``average_feed``,
``station_state``). These statements use plain per-key window functions and
correlated filters, the simplest way to state each result; tests compare the Spark
queries with them. Each constant is named for what it computes.
"""

from __future__ import annotations

# Accepted field forms (same rules as the Spark decoders).
_INT = r"'-?[0-9]+'"
_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, {_INT}) THEN TRY_CAST({x} AS BIGINT) END)"


def _num(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, {_NUM}) AND isfinite(TRY_CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST({x} AS DOUBLE) END)")


def _fld(i: int) -> str:
    return f"trim(p[{i}], ' ')"


def _sensor(source: str, kind: str, extra: str = "record_id AS seq, arrival_ts, line") -> str:
    """Decoded sensor lines of ``source`` with a ``reason`` column (null = accepted)."""
    needed = 6 if kind == "methane" else 5
    nb = _fld(6) if kind == "methane" else "CAST(NULL AS VARCHAR)"
    return f"""
    SELECT *,
      CASE WHEN line IS NULL OR nf < {needed} THEN 'field_count'
           WHEN station_id IS NULL OR group_id IS NULL THEN 'bad_id'
           WHEN secs IS NULL THEN 'bad_time'
           WHEN value IS NULL THEN 'bad_value'
           WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_location' END AS reason,
      make_timestamp(secs * 1000000) AS ts
    FROM (
      SELECT {extra}, len(p) AS nf,
        {_int(_fld(1))} AS station_id,
        {_int(_fld(2))} AS group_id,
        (CASE WHEN {_int(_fld(3))} BETWEEN -62135596800 AND 253402300799 THEN {_int(_fld(3))} END) AS secs,
        {_num(_fld(4))} AS value,
        (CASE WHEN len(string_split({_fld(5)}, ',')) = 2 THEN {_num(f"string_split({_fld(5)}, ',')[1]")} END) AS latitude,
        (CASE WHEN len(string_split({_fld(5)}, ',')) = 2 THEN {_num(f"string_split({_fld(5)}, ',')[2]")} END) AS longitude,
        {nb} AS neighbors
      FROM (SELECT *, string_split(regexp_replace(line, '[\\r\\n]+$', ''), chr(9)) AS p FROM {source})
    )"""


METHANE_DECODED_SQL = _sensor("methane_feed", "methane")
TEMPERATURE_DECODED_SQL = _sensor("temperature_feed", "temperature")

INGEST_METHANE_SQL = f"""
SELECT station_id, group_id, ts, value AS concentration, latitude, longitude, neighbors, seq
FROM ({METHANE_DECODED_SQL}) WHERE reason IS NULL"""

INGEST_TEMPERATURE_SQL = f"""
SELECT station_id, group_id, ts, value AS temperature, latitude, longitude, seq
FROM ({TEMPERATURE_DECODED_SQL}) WHERE reason IS NULL"""

REJECTED_RECORDS_SQL = f"""
SELECT 'methane' AS feed, seq, line, reason FROM ({METHANE_DECODED_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'temperature' AS feed, seq, line, reason FROM ({TEMPERATURE_DECODED_SQL}) WHERE reason IS NOT NULL"""

LOAD_HISTORY_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN starts_with(path, 'landing/methane/') THEN 'methane'
                 WHEN starts_with(path, 'landing/temperature/') THEN 'temperature' END AS kind
  FROM sensor_files
  WHERE line_no <> 0 AND regexp_replace(line, '[\\r\\n]+$', '') <> ''
), m AS ({_sensor("(SELECT * FROM f WHERE kind = 'methane')", "methane", "kind, path, line_no, line")}),
t AS ({_sensor("(SELECT * FROM f WHERE kind = 'temperature')", "temperature", "kind, path, line_no, line")})
SELECT kind, path, line_no, station_id, group_id, ts, value, latitude, longitude, neighbors
FROM (SELECT * FROM m UNION ALL SELECT * FROM t) WHERE reason IS NULL"""


def _comma(source: str, cols: str) -> str:
    return (f"SELECT {cols}, list_transform(string_split(regexp_replace(line, '[\\r\\n]+$', ''), ','), "
            f"lambda x: trim(x, ' ')) AS f FROM {source}")


def _flag(x: str) -> str:
    return f"(CASE WHEN {x} IN ('0', '1') THEN CAST({x} AS INTEGER) END)"


INGEST_STATUS_FEED_SQL = f"""
SELECT * FROM (
  SELECT record_id AS seq, arrival_ts,
    {_int('f[1]')} AS station_id, {_int('f[2]')} AS group_id, {_num('f[3]')} AS concentration,
    make_timestamp((CASE WHEN {_int('f[4]')} BETWEEN -62135596800000 AND 253402300799999 THEN {_int('f[4]')} END) * 1000) AS ts,
    {_num('f[5]')} AS latitude, {_num('f[6]')} AS longitude,
    {_flag('f[7]')} AS warning_status, {_flag('f[8]')} AS alert_status, {_flag('f[9]')} AS device_status
  FROM ({_comma('status_feed', 'record_id, arrival_ts')}) WHERE len(f) = 9
) WHERE station_id IS NOT NULL AND group_id IS NOT NULL AND concentration IS NOT NULL
  AND ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND warning_status IS NOT NULL AND alert_status IS NOT NULL AND device_status IS NOT NULL"""

INGEST_AVERAGE_FEED_SQL = f"""
SELECT * FROM (
  SELECT record_id AS seq, arrival_ts AS received_ts,
    {_int('f[1]')} AS station_id, {_int('f[2]')} AS group_id, {_num('f[3]')} AS concentration,
    {_num('f[4]')} AS latitude, {_num('f[5]')} AS longitude
  FROM ({_comma('average_feed', 'record_id, arrival_ts')}) WHERE len(f) = 5
) WHERE station_id IS NOT NULL AND group_id IS NOT NULL AND concentration IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL"""

# Each methane reading with the latest temperature of its station at or before it.
LATEST_TEMPERATURE_SQL = f"""
WITH m AS ({INGEST_METHANE_SQL}), t AS ({INGEST_TEMPERATURE_SQL}),
u AS (
  SELECT group_id, station_id, ts, seq, 1 AS kind, CAST(NULL AS DOUBLE) AS temperature,
         CAST(NULL AS TIMESTAMP) AS t_ts, CAST(NULL AS BIGINT) AS t_seq FROM m
  UNION ALL
  SELECT group_id, station_id, ts, seq, 0 AS kind, temperature, ts, seq FROM t
), r AS (
  SELECT *, max(CASE WHEN kind = 0 THEN struct_pack(a := ts, b := seq, v := temperature) END)
      OVER (PARTITION BY group_id, station_id ORDER BY ts, kind, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lt
  FROM u
)
SELECT seq, station_id, group_id, ts, lt.v AS temperature, lt.a AS temperature_ts,
       lt.b AS temperature_seq
FROM r WHERE kind = 1"""

CALIBRATE_SQL = f"""
WITH m AS ({INGEST_METHANE_SQL}), lt AS ({LATEST_TEMPERATURE_SQL})
SELECT m.station_id, m.group_id, m.ts,
  CASE WHEN lt.temperature IS NULL THEN m.concentration
       ELSE CAST(1.2 AS DOUBLE) * m.concentration + CAST(2 AS DOUBLE) * lt.temperature END AS concentration,
  m.concentration AS raw_concentration, lt.temperature, m.latitude, m.longitude, m.neighbors, m.seq
FROM m JOIN lt USING (seq)"""

_CAL_COLS = ("station_id, group_id, ts, concentration, raw_concentration, temperature, "
             "latitude, longitude, neighbors, seq")

THRESHOLD_EXCEEDANCES_SQL = f"SELECT * FROM ({CALIBRATE_SQL}) WHERE concentration > 5000"

LEAK_WARNINGS_SQL = f"""
SELECT {_CAL_COLS} FROM (
  SELECT *, lag(concentration) OVER w AS pc, lag(ts) OVER w AS pts
  FROM ({CALIBRATE_SQL})
  WINDOW w AS (PARTITION BY group_id, station_id ORDER BY ts, seq)
) WHERE concentration > 5000 AND pc > 5000 AND epoch_us(ts) - epoch_us(pts) < 20000000"""

LEAK_ALERTS_SQL = f"""
SELECT {_CAL_COLS} FROM (
  SELECT *, lag(station_id) OVER w AS pst, lag(ts) OVER w AS pts
  FROM ({LEAK_WARNINGS_SQL})
  WINDOW w AS (PARTITION BY group_id ORDER BY ts, seq)
) WHERE pst <> station_id AND epoch_us(ts) - epoch_us(pts) < 20000000"""

UNCORROBORATED_WARNINGS_SQL = f"""
WITH w AS ({LEAK_WARNINGS_SQL})
SELECT * FROM w a WHERE NOT EXISTS (
  SELECT 1 FROM w b WHERE b.group_id = a.group_id AND b.station_id <> a.station_id
    AND abs(epoch_us(b.ts) - epoch_us(a.ts)) < 20000000)"""

CONFIRMED_READINGS_SQL = f"""
SELECT * FROM ({CALIBRATE_SQL}) c
WHERE c.seq NOT IN (SELECT seq FROM ({UNCORROBORATED_WARNINGS_SQL}))"""


def _baseline(peer: bool) -> str:
    """Calibrated readings with the (own or peer) trailing mean over 12 buckets."""
    if not peer:
        return f"""
WITH c AS (SELECT *, floor(epoch_us(ts) / 5000000)::BIGINT AS b FROM ({CALIBRATE_SQL})),
tot AS (SELECT group_id, station_id, b, sum(concentration) AS s, count(*) AS n FROM c GROUP BY ALL),
win AS (SELECT *, sum(s) OVER w AS ws, sum(n) OVER w AS wn FROM tot
        WINDOW w AS (PARTITION BY group_id, station_id ORDER BY b RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT c.*, win.ws / win.wn AS baseline FROM c JOIN win USING (group_id, station_id, b)"""
    return f"""
WITH c AS (SELECT *, floor(epoch_us(ts) / 5000000)::BIGINT AS b FROM ({CALIBRATE_SQL})),
tot AS (SELECT group_id, station_id, b, sum(concentration) AS s, count(*) AS n FROM c GROUP BY ALL),
own AS (SELECT *, sum(s) OVER w AS ws, sum(n) OVER w AS wn FROM tot
        WINDOW w AS (PARTITION BY group_id, station_id ORDER BY b RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)),
gt AS (SELECT group_id, b, sum(concentration) AS s, count(*) AS n FROM c GROUP BY ALL),
site AS (SELECT *, sum(s) OVER w AS ws, sum(n) OVER w AS wn FROM gt
        WINDOW w AS (PARTITION BY group_id ORDER BY b RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT c.*, CASE WHEN site.wn - coalesce(own.wn, 0) > 0
                 THEN (site.ws - coalesce(own.ws, 0)) / (site.wn - coalesce(own.wn, 0)) END AS baseline
FROM c JOIN own USING (group_id, station_id, b) JOIN site USING (group_id, b)"""


WITH_BASELINE_SQL = f"SELECT seq, station_id, group_id, ts, concentration, baseline FROM ({_baseline(False)})"
WITH_PEER_BASELINE_SQL = f"SELECT seq, station_id, group_id, ts, concentration, baseline FROM ({_baseline(True)})"

ANOMALOUS_READINGS_SQL = f"""
SELECT {_CAL_COLS}, baseline FROM ({_baseline(False)})
WHERE baseline IS NOT NULL AND (concentration > 5 * baseline OR concentration < 0)"""

ANOMALOUS_READINGS_PEER_SQL = f"""
SELECT {_CAL_COLS}, baseline FROM ({_baseline(True)})
WHERE baseline IS NOT NULL AND (concentration > 5 * baseline OR concentration < 0)"""


def _faults(anomalies: str) -> str:
    return f"""
SELECT {_CAL_COLS}, baseline, dts AS detected_ts FROM (
  SELECT *, lead(ts, 9) OVER (PARTITION BY group_id, station_id ORDER BY ts, seq) AS dts
  FROM ({anomalies})
) WHERE dts IS NOT NULL AND epoch_us(dts) - epoch_us(ts) < 60000000"""


FAULTY_SENSORS_SQL = _faults(ANOMALOUS_READINGS_SQL)
FAULTY_SENSORS_PEER_SQL = _faults(ANOMALOUS_READINGS_PEER_SQL)

_EVENT_COLS = ("station_id, group_id, concentration, ts, latitude, longitude, warning_status, "
               "alert_status, device_status, detected_ts, seq")

STATUS_EVENTS_SQL = f"""
SELECT station_id, group_id, concentration, ts, latitude, longitude, 0 AS warning_status,
       1 AS alert_status, 0 AS device_status, ts AS detected_ts, seq FROM ({LEAK_ALERTS_SQL})
UNION ALL
SELECT station_id, group_id, concentration, ts, latitude, longitude, 0, 0, 1, detected_ts, seq
FROM ({FAULTY_SENSORS_SQL})"""

STATION_STATUS_SQL = f"""
SELECT station_id, group_id, latitude, longitude, concentration, warning_status, alert_status,
       device_status, current_timestamp::TIMESTAMP AS update_timestamp, detected_ts, seq
FROM ({STATUS_EVENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY detected_ts DESC, device_status DESC, seq DESC) = 1"""

_STATUS_COLS = ("station_id, group_id, latitude, longitude, concentration, warning_status, "
                "alert_status, device_status, update_timestamp")

STATION_STATUS_MERGE_SQL = f"""
WITH n AS ({STATION_STATUS_SQL})
SELECT {_STATUS_COLS} FROM n
UNION ALL
SELECT {_STATUS_COLS} FROM station_state s WHERE s.station_id NOT IN (SELECT station_id FROM n)"""

ROLLING_AVERAGE_SQL = f"""
WITH c AS (SELECT *, floor(epoch_us(ts) / 5000000)::BIGINT AS b FROM ({CALIBRATE_SQL})),
x AS (SELECT c.*, k FROM c, unnest(range(b - 11, b + 1)) AS r(k))
SELECT station_id, group_id, make_timestamp(k * 5 * 1000000) AS window_start,
       make_timestamp((k * 5 + 60) * 1000000) AS window_end,
       avg(concentration) AS concentration, count(*) AS n,
       max(struct_pack(a := ts, b := seq, lat := latitude, lon := longitude)).lat AS latitude,
       max(struct_pack(a := ts, b := seq, lat := latitude, lon := longitude)).lon AS longitude
FROM x GROUP BY group_id, station_id, k"""

STATUS_SNAPSHOT_SQL = """
SELECT station_id, group_id, concentration, latitude, longitude, warning_status, alert_status,
       device_status FROM station_state"""

RECENT_STATUS_SQL = """
SELECT station_id, group_id, concentration, latitude, longitude, warning_status, alert_status,
       device_status, update_timestamp FROM station_state
WHERE update_timestamp > (SELECT max(update_timestamp) FROM station_state) - INTERVAL 10 SECOND"""

STATUS_MARKERS_SQL = """
SELECT station_id, group_id, latitude, longitude, concentration,
       CASE WHEN device_status = 1 THEN 'faulty' ELSE 'leak' END AS marker
FROM station_state WHERE device_status = 1 OR alert_status = 1"""

STATION_TIMESERIES_SQL = f"""
WITH h AS ({INGEST_AVERAGE_FEED_SQL}),
top AS (SELECT station_id FROM h GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1)
SELECT row_number() OVER (ORDER BY received_ts, seq) AS pos, seq, received_ts, group_id,
       concentration, latitude, longitude
FROM h WHERE station_id = (SELECT station_id FROM top)"""

_FEED_READINGS = f"""
SELECT 'methane' AS feed, seq, station_id, group_id, ts, arrival_ts FROM ({METHANE_DECODED_SQL}) WHERE reason IS NULL
UNION ALL
SELECT 'temperature' AS feed, seq, station_id, group_id, ts, arrival_ts FROM ({TEMPERATURE_DECODED_SQL}) WHERE reason IS NULL"""

# Per-row watermark: greatest event time of the feed's earlier arrivals minus 10 s.
_EVENT_TIME = f"""
SELECT *, coalesce(ts <= watermark, false) AS late FROM (
  SELECT *, max(ts) OVER (PARTITION BY feed ORDER BY arrival_ts, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM ({_FEED_READINGS}))"""

WITH_EVENT_TIME_SQL = f"SELECT feed, seq, ts, arrival_ts, watermark, late FROM ({_EVENT_TIME})"

LATE_READINGS_SQL = f"""
SELECT feed, seq, station_id, group_id, ts, arrival_ts, watermark,
       (epoch_us(watermark) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM ({_EVENT_TIME}) WHERE late"""

ORDERED_READINGS_SQL = f"""
SELECT station_id, group_id, ts, seq, concentration,
       row_number() OVER (PARTITION BY group_id, station_id ORDER BY ts, seq) AS pos
FROM ({INGEST_METHANE_SQL})
WHERE seq NOT IN (SELECT seq FROM ({_EVENT_TIME}) WHERE late AND feed = 'methane')"""

INGEST_DELAY_PROFILE_SQL = f"""
WITH d AS (
  SELECT feed, date_trunc('minute', ts) AS minute, (epoch_us(arrival_ts) - epoch_us(ts)) / 1e6 AS delay, late
  FROM ({_EVENT_TIME})),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, minute ORDER BY delay) AS rk,
             count(*) OVER (PARTITION BY feed, minute) AS cnt FROM d)
SELECT feed, minute, count(*) AS n, count(*) FILTER (WHERE late) AS n_late,
       max(CASE WHEN rk = ceil(cnt / 2) THEN delay END) AS p50_delay, max(delay) AS max_delay
FROM r GROUP BY feed, minute"""

_METHANE_ARRIVALS = f"""
SELECT station_id, group_id, ts, value AS concentration, latitude, longitude, neighbors, seq, arrival_ts
FROM ({METHANE_DECODED_SQL}) WHERE reason IS NULL"""

DEDUPE_READINGS_SQL = f"""
SELECT station_id, group_id, ts, concentration, latitude, longitude, neighbors, seq,
       count(*) OVER (PARTITION BY station_id, group_id, ts, concentration, latitude, longitude, neighbors) AS copies
FROM ({_METHANE_ARRIVALS})
QUALIFY row_number() OVER (PARTITION BY station_id, group_id, ts, concentration, latitude, longitude, neighbors
                           ORDER BY arrival_ts, seq) = 1"""

DUPLICATE_READINGS_SQL = f"""
SELECT seq, first_seq, station_id, group_id, ts, concentration,
       (epoch_us(arrival_ts) - epoch_us(first_arrival)) / 1e6 AS lag_seconds
FROM (
  SELECT *, first_value(seq) OVER w AS first_seq, first_value(arrival_ts) OVER w AS first_arrival,
         row_number() OVER w AS rk
  FROM ({_METHANE_ARRIVALS})
  WINDOW w AS (PARTITION BY station_id, group_id, ts, concentration, latitude, longitude, neighbors
               ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) WHERE rk > 1"""

STATION_GROUP_CONFLICTS_SQL = f"""
WITH r AS (SELECT station_id, group_id, ts FROM ({INGEST_METHANE_SQL})
           UNION ALL SELECT station_id, group_id, ts FROM ({INGEST_TEMPERATURE_SQL})),
p AS (SELECT station_id, group_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY ALL)
SELECT * FROM p WHERE station_id IN (SELECT station_id FROM p GROUP BY station_id HAVING count(*) >= 2)"""

STATION_REGISTRY_SQL = f"""
WITH r AS (SELECT station_id, group_id, ts, seq, latitude, longitude, 1 AS m FROM ({INGEST_METHANE_SQL})
           UNION ALL SELECT station_id, group_id, ts, seq, latitude, longitude, 0 FROM ({INGEST_TEMPERATURE_SQL}))
SELECT station_id,
       arg_max(group_id, (ts, seq, m)) AS group_id, arg_max(latitude, (ts, seq, m)) AS latitude,
       arg_max(longitude, (ts, seq, m)) AS longitude, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(m) AS n_methane, sum(1 - m) AS n_temperature, sum(1 - m) > 0 AS has_temperature
FROM r GROUP BY station_id"""

TEMPERATURE_COVERAGE_SQL = f"""
WITH c AS (SELECT l.*, m.concentration FROM ({LATEST_TEMPERATURE_SQL}) l JOIN ({INGEST_METHANE_SQL}) m USING (seq))
SELECT station_id, group_id, count(*) AS n, count(*) FILTER (WHERE temperature IS NULL) AS n_uncalibrated,
       count(*) FILTER (WHERE temperature IS NULL) / count(*) AS share_uncalibrated,
       max(CASE WHEN temperature IS NOT NULL THEN (epoch_us(ts) - epoch_us(temperature_ts)) / 1e6 END) AS max_age_seconds
FROM c GROUP BY station_id, group_id"""

REPORTING_GAPS_SQL = f"""
SELECT station_id, group_id, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM (SELECT *, lag(ts) OVER (PARTITION BY group_id, station_id ORDER BY ts) AS prev
      FROM (SELECT DISTINCT group_id, station_id, ts FROM ({INGEST_METHANE_SQL})))
WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 60000000"""

STATION_DATA_QUALITY_SQL = f"""
WITH d AS (
  SELECT 'methane' AS feed, seq, reason, station_id AS _s, p FROM (
    SELECT *, {_int(_fld(1))} AS station_id FROM (SELECT record_id AS seq, line,
      string_split(regexp_replace(line, '[\\r\\n]+$', ''), chr(9)) AS p FROM methane_feed))
    JOIN (SELECT seq, reason FROM ({METHANE_DECODED_SQL})) USING (seq)
  UNION ALL
  SELECT 'temperature' AS feed, seq, reason, station_id, p FROM (
    SELECT *, {_int(_fld(1))} AS station_id FROM (SELECT record_id AS seq, line,
      string_split(regexp_replace(line, '[\\r\\n]+$', ''), chr(9)) AS p FROM temperature_feed))
    JOIN (SELECT seq, reason FROM ({TEMPERATURE_DECODED_SQL})) USING (seq)),
late AS (SELECT feed, seq FROM ({_EVENT_TIME}) WHERE late),
rep AS (SELECT 'methane' AS feed, seq FROM ({DUPLICATE_READINGS_SQL}))
SELECT feed, _s AS station_id, count(*) AS n_records, count(reason) AS n_rejected,
       count(*) FILTER (WHERE (feed, seq) IN (SELECT (feed, seq) FROM late)) AS n_late,
       count(*) FILTER (WHERE (feed, seq) IN (SELECT (feed, seq) FROM rep)) AS n_repeats
FROM d GROUP BY feed, _s"""

LEAK_EPISODES_SQL = f"""
WITH a AS (SELECT *, lag(ts) OVER (PARTITION BY group_id ORDER BY ts, seq) AS prev FROM ({LEAK_ALERTS_SQL})),
e AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) >= 60000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY group_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS ep FROM a)
SELECT group_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS n_alerts,
       count(DISTINCT station_id) AS n_stations, max(concentration) AS max_concentration
FROM e GROUP BY group_id, ep"""

FAULT_EPISODES_SQL = f"""
WITH f AS (SELECT *, max(detected_ts) OVER (PARTITION BY group_id, station_id ORDER BY ts, seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
           FROM ({FAULTY_SENSORS_SQL})),
p AS (SELECT *, sum(CASE WHEN reach IS NULL OR ts > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY group_id, station_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS period FROM f)
SELECT station_id, group_id, min(ts) AS start_ts, max(detected_ts) AS end_ts, count(*) AS n_faults
FROM p GROUP BY station_id, group_id, period"""

SITE_ALERT_SUMMARY_SQL = f"""
WITH w AS ({LEAK_WARNINGS_SQL}), a AS ({LEAK_ALERTS_SQL}), u AS ({UNCORROBORATED_WARNINGS_SQL})
SELECT g.group_id, g.n_warnings, coalesce(x.n_alerts, 0) AS n_alerts,
       coalesce(y.n_unc, 0) AS n_uncorroborated, x.first_alert_ts, x.last_alert_ts, x.max_alert_concentration
FROM (SELECT group_id, count(*) AS n_warnings FROM w GROUP BY group_id) g
LEFT JOIN (SELECT group_id, count(*) AS n_alerts, min(ts) AS first_alert_ts, max(ts) AS last_alert_ts,
                  max(concentration) AS max_alert_concentration FROM a GROUP BY group_id) x USING (group_id)
LEFT JOIN (SELECT group_id, count(*) AS n_unc FROM u GROUP BY group_id) y USING (group_id)"""

TOP_ALERT_SITES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_alerts DESC, group_id) AS INTEGER) AS rank, group_id, n_alerts, first_alert_ts
FROM (SELECT group_id, count(*) AS n_alerts, min(ts) AS first_alert_ts FROM ({LEAK_ALERTS_SQL}) GROUP BY group_id)
ORDER BY n_alerts DESC, group_id LIMIT 10"""

SITE_MINUTE_STATS_SQL = f"""
SELECT group_id, date_trunc('minute', ts) AS minute, count(*) AS n, count(DISTINCT station_id) AS n_stations,
       avg(concentration) AS mean_concentration, min(concentration) AS min_concentration,
       max(concentration) AS max_concentration
FROM ({CALIBRATE_SQL}) GROUP BY group_id, date_trunc('minute', ts)"""

STATION_STATUS_HISTORY_SQL = f"""
SELECT station_id, group_id, seq, alert_status, device_status, concentration, detected_ts AS valid_from,
       lead(detected_ts) OVER (PARTITION BY station_id ORDER BY detected_ts, device_status, seq) AS valid_to
FROM ({STATUS_EVENTS_SQL})"""

# ---------------------------------------------------------------- streams and jobs
# A stream's final result is the batch result over the rows it keeps: every accepted
# reading except the late ones.

_LATE_SEQS = f"SELECT feed, seq FROM ({_EVENT_TIME}) WHERE late"
KEPT_METHANE_SQL = f"""
SELECT * FROM ({INGEST_METHANE_SQL})
WHERE seq NOT IN (SELECT seq FROM ({_LATE_SEQS}) WHERE feed = 'methane')"""
KEPT_TEMPERATURE_SQL = f"""
SELECT * FROM ({INGEST_TEMPERATURE_SQL})
WHERE seq NOT IN (SELECT seq FROM ({_LATE_SEQS}) WHERE feed = 'temperature')"""


def _on_kept(sql: str) -> str:
    """The same statement over the kept readings instead of all accepted readings."""
    return sql.replace(INGEST_METHANE_SQL, KEPT_METHANE_SQL).replace(
        INGEST_TEMPERATURE_SQL, KEPT_TEMPERATURE_SQL)


METHANE_SOURCE_SQL = INGEST_METHANE_SQL
TEMPERATURE_SOURCE_SQL = INGEST_TEMPERATURE_SQL
CALIBRATE_STREAM_SQL = _on_kept(CALIBRATE_SQL)
ROLLING_AVERAGE_STREAM_SQL = _on_kept(ROLLING_AVERAGE_SQL)
LEAK_WARNINGS_STREAM_SQL = _on_kept(LEAK_WARNINGS_SQL)
LEAK_ALERTS_STREAM_SQL = _on_kept(LEAK_ALERTS_SQL)
UNCORROBORATED_WARNINGS_STREAM_SQL = _on_kept(UNCORROBORATED_WARNINGS_SQL)
FAULTY_SENSORS_STREAM_SQL = _on_kept(FAULTY_SENSORS_SQL)
STREAM_PROCESSOR_JOB_SQL = _on_kept(STATUS_EVENTS_SQL)
STATION_STATUS_STREAM_SQL = _on_kept(STATION_STATUS_MERGE_SQL)
STATION_AVERAGE_STREAM_SQL = ROLLING_AVERAGE_STREAM_SQL
STATION_AVERAGE_SQL = ROLLING_AVERAGE_SQL

STATUS_LOADER_JOB_SQL = f"""
WITH w AS (SELECT * FROM ({INGEST_STATUS_FEED_SQL})
           QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY arrival_ts DESC, seq DESC) = 1)
SELECT station_id, group_id, latitude, longitude, concentration, warning_status, alert_status,
       device_status, CAST(NULL AS TIMESTAMP) AS update_timestamp FROM w
UNION ALL
SELECT station_id, group_id, latitude, longitude, concentration, warning_status, alert_status,
       device_status, update_timestamp FROM station_state
WHERE station_id NOT IN (SELECT station_id FROM w)"""
STATUS_LOADER_STREAM_SQL = STATUS_LOADER_JOB_SQL

AVERAGE_LOADER_JOB_SQL = f"""
SELECT seq, station_id, group_id, latitude, longitude, concentration, received_ts
FROM ({INGEST_AVERAGE_FEED_SQL})"""
AVERAGE_LOADER_STREAM_SQL = AVERAGE_LOADER_JOB_SQL

FEED_INGEST_JOB_SQL = f"""
SELECT 'methane' AS feed, seq, station_id, group_id, ts, value, latitude, longitude, neighbors, arrival_ts
FROM ({METHANE_DECODED_SQL}) WHERE reason IS NULL
UNION ALL
SELECT 'temperature', seq, station_id, group_id, ts, value, latitude, longitude, CAST(NULL AS VARCHAR), arrival_ts
FROM ({TEMPERATURE_DECODED_SQL}) WHERE reason IS NULL"""

DASHBOARD_JOB_SQL = """
SELECT station_id, group_id, latitude, longitude, concentration, warning_status, alert_status,
       device_status,
       CASE WHEN device_status = 1 THEN 'faulty' WHEN alert_status = 1 THEN 'leak' END AS marker
FROM station_state"""

ARCHIVE_REJECTS_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN starts_with(path, 'landing/methane/') THEN 'methane'
                 WHEN starts_with(path, 'landing/temperature/') THEN 'temperature' END AS kind
  FROM sensor_files
  WHERE line_no <> 0 AND regexp_replace(line, '[\\r\\n]+$', '') <> ''
), m AS ({_sensor("(SELECT * FROM f WHERE kind = 'methane')", "methane", "kind, path, line_no, line")}),
t AS ({_sensor("(SELECT * FROM f WHERE kind = 'temperature')", "temperature", "kind, path, line_no, line")})
SELECT kind, path, line_no, line, reason
FROM (SELECT * FROM m UNION ALL SELECT * FROM t) WHERE reason IS NOT NULL"""

# The archive replay: archive readings numbered in (path, line_no) order stand in for
# the feed records, so that the number orders and breaks ties as (path, line_no) does.
_ARCHIVE_RANKED = f"SELECT *, row_number() OVER (ORDER BY path, line_no) AS seq FROM ({LOAD_HISTORY_SQL})"
_ARCHIVE_METHANE = f"""
SELECT station_id, group_id, ts, value AS concentration, latitude, longitude, neighbors, seq
FROM ({_ARCHIVE_RANKED}) WHERE kind = 'methane'"""
_ARCHIVE_TEMPERATURE = f"""
SELECT station_id, group_id, ts, value AS temperature, latitude, longitude, seq
FROM ({_ARCHIVE_RANKED}) WHERE kind = 'temperature'"""

HISTORY_REPLAY_JOB_SQL = f"""
SELECT e.station_id, e.group_id, e.concentration, e.ts, e.latitude, e.longitude, e.warning_status,
       e.alert_status, e.device_status, e.detected_ts, r.path, r.line_no
FROM ({STATUS_EVENTS_SQL.replace(INGEST_METHANE_SQL, _ARCHIVE_METHANE).replace(INGEST_TEMPERATURE_SQL, _ARCHIVE_TEMPERATURE)}) e
JOIN ({_ARCHIVE_RANKED}) r ON e.seq = r.seq"""

STATION_ANOMALY_RATES_SQL = f"""
WITH c AS (SELECT station_id, group_id, count(*) AS n FROM ({CALIBRATE_SQL}) GROUP BY ALL),
o AS (SELECT station_id, group_id, count(*) AS k FROM ({ANOMALOUS_READINGS_SQL}) GROUP BY ALL),
p AS (SELECT station_id, group_id, count(*) AS k FROM ({ANOMALOUS_READINGS_PEER_SQL}) GROUP BY ALL),
f AS (SELECT station_id, group_id, count(*) AS k FROM ({FAULTY_SENSORS_SQL}) GROUP BY ALL)
SELECT c.station_id, c.group_id, c.n, coalesce(o.k, 0) AS n_anomalous,
       coalesce(p.k, 0) AS n_anomalous_peer, coalesce(f.k, 0) AS n_faults,
       coalesce(p.k, 0) / c.n AS share_anomalous_peer
FROM c LEFT JOIN o USING (station_id, group_id) LEFT JOIN p USING (station_id, group_id)
LEFT JOIN f USING (station_id, group_id)"""


ARCHIVE_STATION_AVERAGE_SQL = ROLLING_AVERAGE_SQL.replace(INGEST_METHANE_SQL, _ARCHIVE_METHANE).replace(
    INGEST_TEMPERATURE_SQL, _ARCHIVE_TEMPERATURE)

STATION_MAINTENANCE_JOB_SQL = f"""
WITH m AS ({INGEST_METHANE_SQL}), h AS (SELECT * FROM ({LOAD_HISTORY_SQL}) WHERE kind = 'methane'), f AS ({FAULTY_SENSORS_SQL}),
k AS (SELECT station_id FROM station_state UNION SELECT station_id FROM h UNION SELECT station_id FROM m)
SELECT * FROM (
  SELECT station_id, station_id NOT IN (SELECT station_id FROM m) AS silent,
         (SELECT count(*) FROM f WHERE f.station_id = k.station_id) AS n_faults,
         (SELECT max(ts) FROM (SELECT station_id, ts FROM m UNION ALL SELECT station_id, ts FROM h) r
          WHERE r.station_id = k.station_id) AS last_ts
  FROM k) WHERE silent OR n_faults > 0"""

# Between two moments at which a site reads, the same stations watch all the time.
SITE_COVERAGE_JOB_SQL = f"""
WITH r AS (SELECT DISTINCT group_id, station_id, ts FROM ({INGEST_METHANE_SQL})), f AS ({FAULT_EPISODES_SQL}),
w AS (SELECT *, lag(ts) OVER (PARTITION BY group_id, station_id ORDER BY ts) AS prev FROM r),
s AS (SELECT group_id, ts AS a, lead(ts) OVER (PARTITION BY group_id ORDER BY ts) AS b
      FROM (SELECT DISTINCT group_id, ts FROM r)),
k AS (SELECT s.group_id, a, count(DISTINCT station_id) AS n
      FROM s JOIN w ON w.group_id = s.group_id AND prev <= a AND w.ts >= b AND epoch_us(w.ts) - epoch_us(prev) < 20000000
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.group_id = w.group_id AND f.station_id = w.station_id
                                          AND f.start_ts <= s.a AND f.end_ts >= s.b)
      GROUP BY ALL),
d AS (SELECT s.*, lag(b) OVER (PARTITION BY s.group_id ORDER BY s.a) AS reached
      FROM s LEFT JOIN k ON k.group_id = s.group_id AND k.a = s.a WHERE b IS NOT NULL AND coalesce(n, 0) < 2),
i AS (SELECT *, sum(CASE WHEN reached = a THEN 0 ELSE 1 END) OVER (PARTITION BY group_id ORDER BY a) AS stretch FROM d)
SELECT group_id, min(a) AS blind_start, max(b) AS blind_end, (epoch_us(max(b)) - epoch_us(min(a))) / 1e6 AS blind_seconds
FROM i GROUP BY group_id, stretch"""


def _tried_threshold(value: int) -> str:
    warnings, lone, alerts = (sql.replace("> 5000", f"> {value}") for sql in (
        LEAK_WARNINGS_SQL, UNCORROBORATED_WARNINGS_SQL, LEAK_ALERTS_SQL))
    return f"""
SELECT 'leak_threshold' AS parameter, CAST({value} AS DOUBLE) AS value, (SELECT count(*) FROM ({warnings})) AS n_warnings,
       (SELECT count(*) FROM ({lone})) AS n_uncorroborated, (SELECT count(*) FROM ({alerts})) AS n_alerts,
       (SELECT count(DISTINCT group_id) FROM ({alerts})) AS n_alert_sites,
       CAST(NULL AS BIGINT) AS n_faults, CAST(NULL AS BIGINT) AS n_faulty_stations"""


def _tried_factor(value: int) -> str:
    faults = FAULTY_SENSORS_SQL.replace("5 * baseline", f"{value} * baseline")
    return f"""
SELECT 'fault_factor', {value}, NULL, NULL, NULL, NULL, count(*), count(DISTINCT station_id) FROM ({faults})"""


DETECTION_TUNING_JOB_SQL = " UNION ALL ".join(
    [_tried_threshold(v) for v in (3000, 4000, 5000, 7500, 10000)] + [_tried_factor(v) for v in (2, 3, 5, 10)])

NEAREST_SENSOR_CONFIRMATION_SQL = f"""
WITH u AS ({UNCORROBORATED_WARNINGS_SQL}), w AS (SELECT DISTINCT station_id, ts FROM ({LEAK_WARNINGS_SQL})),
n AS (SELECT DISTINCT u.seq, u.ts, CAST(trim(e.x, ' ') AS BIGINT) AS sensor
      FROM u, unnest(string_split(coalesce(u.neighbors, ''), ',')) AS e(x)
      WHERE regexp_full_match(trim(e.x, ' '), {_INT}) AND CAST(trim(e.x, ' ') AS BIGINT) <> u.station_id),
c AS (SELECT seq, count(*) AS n_nearest, count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM w WHERE w.station_id = n.sensor AND abs(epoch_us(w.ts) - epoch_us(n.ts)) < 20000000)) AS n_confirming
      FROM n GROUP BY seq)
SELECT seq, u.station_id, u.group_id, u.ts, u.concentration, coalesce(n_nearest, 0) AS n_nearest,
       coalesce(n_confirming, 0) AS n_confirming
FROM u LEFT JOIN c USING (seq)"""

LEAK_INCIDENT_JOB_SQL = f"""
WITH e AS ({LEAK_EPISODES_SQL}), a AS ({LEAK_ALERTS_SQL}), f AS ({FAULT_EPISODES_SQL}),
m AS (SELECT e.*, a.station_id, a.latitude, a.longitude,
             row_number() OVER (PARTITION BY e.group_id, episode_start ORDER BY a.concentration DESC, a.ts, a.seq) AS place
      FROM e JOIN a ON a.group_id = e.group_id AND a.ts BETWEEN episode_start AND episode_end)
SELECT group_id, episode_start, episode_end, n_alerts, n_stations, max_concentration,
       max(latitude) FILTER (WHERE place = 1) AS latitude, max(longitude) FILTER (WHERE place = 1) AS longitude,
       count(DISTINCT station_id) FILTER (WHERE EXISTS (
         SELECT 1 FROM f WHERE f.group_id = m.group_id AND f.station_id = m.station_id
                           AND f.start_ts <= m.episode_end AND f.end_ts >= m.episode_start)) AS n_faulty_stations
FROM m GROUP BY ALL"""

FRESH_STATUS_STREAM_SQL = f"""
WITH r AS ({INGEST_STATUS_FEED_SQL}),
s AS (SELECT *, CAST(ceil(epoch_us(arrival_ts) / 4000000.0) AS BIGINT) * 4000000 + k.step * 4000000 AS poll
      FROM r, (VALUES (0), (1), (2)) AS k(step))
SELECT make_timestamp(poll) AS poll_ts, station_id, group_id, concentration, latitude, longitude, warning_status,
       alert_status, device_status, arrival_ts AS update_timestamp
FROM s WHERE epoch_us(arrival_ts) > poll - 10000000
QUALIFY row_number() OVER (PARTITION BY poll, station_id ORDER BY arrival_ts DESC, seq DESC) = 1"""


def _on_synced(sql: str) -> str:
    return sql.replace("temperature_feed", "synced_temperature_feed").replace("methane_feed", "synced_methane_feed")


LIVE_MONITORING_JOB_SQL = _on_synced(f"""
SELECT CASE WHEN device_status = 1 THEN 'fault' ELSE 'alert' END AS kind, seq, group_id, station_id, ts AS event_ts,
       concentration, latitude, longitude FROM ({STREAM_PROCESSOR_JOB_SQL})
UNION ALL SELECT 'mean', 0, group_id, station_id, window_end, concentration, latitude, longitude
FROM ({ROLLING_AVERAGE_STREAM_SQL})""")

LIVE_RECONCILIATION_JOB_SQL = _on_synced(f"""
WITH l AS ({STREAM_PROCESSOR_JOB_SQL}), f AS ({STATUS_EVENTS_SQL})
SELECT seq, device_status, coalesce(f.station_id, l.station_id) AS station_id,
       coalesce(f.group_id, l.group_id) AS group_id, coalesce(f.ts, l.ts) AS ts,
       CASE WHEN l.ts IS NULL THEN 'missed' WHEN f.ts IS NULL THEN 'withdrawn'
            WHEN l.concentration <> f.concentration OR l.detected_ts <> f.detected_ts THEN 'changed' ELSE 'same' END AS outcome,
       l.concentration AS live_concentration, l.detected_ts AS live_detected_ts,
       f.concentration AS full_concentration, f.detected_ts AS full_detected_ts
FROM l FULL JOIN f USING (seq, device_status)""")
