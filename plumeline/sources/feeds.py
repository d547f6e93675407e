"""Decoding of the broker feeds and the archive files into typed tables.

A feed is a table of broker records: ``record_id`` (partition and offset packed into
one number), ``topic_partition``, ``topic_offset``, ``arrival_ts`` and the text
``line``. Each decoder is one projection, so a scan reads only the columns it needs and
the whole decode runs in generated code. Lines that fail get the reason of the first
failing check; good and bad lines together are every record exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from plumeline.functions import parsing as P

METHANE_COLUMNS = ["station_id", "group_id", "ts", "concentration", "latitude", "longitude",
                   "neighbors", "seq"]
TEMPERATURE_COLUMNS = ["station_id", "group_id", "ts", "temperature", "latitude", "longitude",
                       "seq"]
FEED_COLUMNS = ["record_id", "topic_partition", "topic_offset", "arrival_ts", "line"]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; the scan's own splits decide how many tasks decode it."""
    return _utc_timestamps(spark.read.parquet(path))


def _utc_timestamps(df: DataFrame) -> DataFrame:
    """Read zone-less timestamps as UTC instants (the session computes in UTC)."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c)
                       for c in df.columns])


def _reason(line: Column, n_fields: Column, needed: int, station: Column, group: Column,
            secs: Column, value: Column, lat: Column, lon: Column) -> Column:
    return (F.when(line.isNull() | (n_fields < needed), F.lit("field_count"))
            .when(station.isNull() | group.isNull(), F.lit("bad_id"))
            .when(secs.isNull(), F.lit("bad_time"))
            .when(value.isNull(), F.lit("bad_value"))
            .when(lat.isNull() | lon.isNull(), F.lit("bad_location")))


def decode_sensor_lines(df: DataFrame, kind: str, line_col: str = "line") -> DataFrame:
    """Add the decoded fields of tab-separated sensor lines and a ``reason`` column.

    ``kind`` is ``"methane"`` (6 fields, the value is a concentration and field 6
    lists nearby stations) or ``"temperature"`` (5 fields). ``reason`` is null for an
    accepted line. All input columns are kept.
    """
    needed = 6 if kind == "methane" else 5
    line = F.col(line_col)
    value_name = "concentration" if kind == "methane" else "temperature"
    # Each step names what the next one uses several times, so that a line is split once and
    # no text is parsed again.
    p, place = F.col("_parts"), F.col("_place")
    texts = df.withColumn("_parts", P.split_fields(line, "\t")).select(
        *df.columns, F.size(p).alias("_size"), *(P.field(p, i).alias(f"_text{i}") for i in range(4)),
        P.location_parts(P.field(p, 4)).alias("_place"),
        (P.field(p, 5) if kind == "methane" else F.lit(None).cast("string")).alias("_near"))
    parsed = {
        "_n_fields": F.col("_size"),
        "station_id": P.parse_integer(F.col("_text0")),
        "group_id": P.parse_integer(F.col("_text1")),
        "_secs": P.parse_epoch_seconds(F.col("_text2")),
        value_name: P.parse_number(F.col("_text3")),
        "latitude": P.parse_latitude(place),
        "longitude": P.parse_longitude(place),
        "neighbors": F.col("_near"),
    }
    typed = texts.select(*df.columns, *(field.alias(f"_typed_{name}") for name, field in parsed.items()))
    decoded = _decode_once(df.columns, typed, F.struct(*(F.col(f"_typed_{name}").alias(name) for name in parsed)))
    reason = _reason(line, F.col("_n_fields"), needed, F.col("station_id"), F.col("group_id"),
                     F.col("_secs"), F.col(value_name), F.col("latitude"), F.col("longitude"))
    return decoded.select(
        *[F.col(c) for c in df.columns], "station_id", "group_id",
        F.timestamp_seconds(F.col("_secs")).alias("ts"), value_name, "latitude", "longitude",
        "neighbors", reason.alias("reason"))


def _decode_once(keep: list[str], staged: DataFrame, parsed: Column) -> DataFrame:
    """Expand the struct of decoded fields into columns, evaluating it once per row.

    The fields come out of a one-element ``inline``, which a filter on them cannot be
    pushed below. Without it, a filter on the decoded fields would be pushed into the
    scan with every field's expression (and the line split) inlined and evaluated
    again for each reference.
    """
    return staged.select(*[F.col(c) for c in keep], F.inline(F.array(parsed)))


def decode_methane_feed(feed: DataFrame) -> DataFrame:
    """Methane feed records with decoded fields, ``seq`` and ``reason``."""
    return decode_sensor_lines(feed.select("record_id", "arrival_ts", "line"), "methane") \
        .withColumn("seq", F.col("record_id"))


def decode_temperature_feed(feed: DataFrame) -> DataFrame:
    """Temperature feed records with decoded fields, ``seq`` and ``reason``."""
    return decode_sensor_lines(feed.select("record_id", "arrival_ts", "line"), "temperature") \
        .withColumn("seq", F.col("record_id"))


def rejected_line() -> Column:
    """The ``line`` of a decoded record if it was rejected; an accepted one's fields say it all."""
    return F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")


def methane_readings(feed: DataFrame) -> DataFrame:
    """Typed methane readings: one row per accepted record, repeats kept."""
    return decode_methane_feed(feed).where(F.col("reason").isNull()).select(*METHANE_COLUMNS)


def temperature_readings(feed: DataFrame) -> DataFrame:
    """Typed temperature readings: one row per accepted record, repeats kept."""
    return decode_temperature_feed(feed).where(F.col("reason").isNull()).select(*TEMPERATURE_COLUMNS)


def decode_archive(files: DataFrame) -> DataFrame:
    """Archive lines of both kinds with decoded fields and ``reason``.

    Header lines (line 0) and lines that are empty once the trailing CR is gone are
    not records and are left out. The kind comes from the landing folder.
    """
    kind = (F.when(F.col("path").startswith("landing/methane/"), F.lit("methane"))
            .when(F.col("path").startswith("landing/temperature/"), F.lit("temperature")))
    lines = (files.select("path", "line_no", "line", kind.alias("kind"))
             .where((F.col("line_no") != 0) & (P.strip_line_end(F.col("line")) != "")
                    & F.col("kind").isNotNull()))
    meth = decode_sensor_lines(lines.where(F.col("kind") == "methane"), "methane") \
        .withColumnRenamed("concentration", "value")
    temp = decode_sensor_lines(lines.where(F.col("kind") == "temperature"), "temperature") \
        .withColumnRenamed("temperature", "value")
    return meth.unionByName(temp)


ARCHIVE_COLUMNS = ["kind", "path", "line_no", "station_id", "group_id", "ts", "value",
                   "latitude", "longitude", "neighbors"]


def load_history(files: DataFrame) -> DataFrame:
    """Typed archive readings of both kinds, keyed by (path, line_no)."""
    return decode_archive(files).where(F.col("reason").isNull()).select(*ARCHIVE_COLUMNS)


def archive_rejects(files: DataFrame) -> DataFrame:
    """Quarantined archive lines with their path, line number and reason."""
    return decode_archive(files).where(F.col("reason").isNotNull()) \
        .select("kind", "path", "line_no", "line", "reason")


def _comma_fields(line: Column) -> Column:
    return F.transform(P.split_fields(line, ","), lambda x: F.trim(x))


STATUS_FEED_COLUMNS = ["seq", "arrival_ts", "station_id", "group_id", "concentration", "ts",
                       "latitude", "longitude", "warning_status", "alert_status",
                       "device_status"]


def status_feed_records(feed: DataFrame) -> DataFrame:
    """Status lines with exactly nine valid comma-separated fields, typed.

    The fields are station, group, concentration, event time in epoch milliseconds,
    latitude, longitude and the warning, alert and device flags. Every other line,
    including the older eight-field form, is dropped.
    """
    staged = feed.select("record_id", "arrival_ts", _comma_fields(F.col("line")).alias("_f"))
    f = F.col("_f")
    millis = P.parse_epoch_millis(F.get(f, 3))
    parsed = F.struct(
        F.size(f).alias("_n"),
        P.parse_integer(F.get(f, 0)).alias("station_id"),
        P.parse_integer(F.get(f, 1)).alias("group_id"),
        P.parse_number(F.get(f, 2)).alias("concentration"),
        F.timestamp_millis(millis).alias("ts"),
        P.parse_number(F.get(f, 4)).alias("latitude"),
        P.parse_number(F.get(f, 5)).alias("longitude"),
        P.parse_flag(F.get(f, 6)).alias("warning_status"),
        P.parse_flag(F.get(f, 7)).alias("alert_status"),
        P.parse_flag(F.get(f, 8)).alias("device_status"),
    )
    typed = _decode_once(["record_id", "arrival_ts"], staged, parsed) \
        .withColumnRenamed("record_id", "seq")
    ok = F.col("_n") == 9
    for c in STATUS_FEED_COLUMNS[2:]:
        ok = ok & F.col(c).isNotNull()
    return typed.where(ok).select(*STATUS_FEED_COLUMNS)


AVERAGE_FEED_COLUMNS = ["seq", "received_ts", "station_id", "group_id", "concentration",
                        "latitude", "longitude"]


def average_feed_records(feed: DataFrame) -> DataFrame:
    """Rolling-mean lines with exactly five valid fields, typed.

    The line holds station, group, mean, latitude and longitude; it carries no time,
    so the record's arrival time is the time it was received.
    """
    staged = feed.select("record_id", "arrival_ts", _comma_fields(F.col("line")).alias("_f"))
    f = F.col("_f")
    parsed = F.struct(
        F.size(f).alias("_n"),
        P.parse_integer(F.get(f, 0)).alias("station_id"),
        P.parse_integer(F.get(f, 1)).alias("group_id"),
        P.parse_number(F.get(f, 2)).alias("concentration"),
        P.parse_number(F.get(f, 3)).alias("latitude"),
        P.parse_number(F.get(f, 4)).alias("longitude"),
    )
    typed = _decode_once(["record_id", "arrival_ts"], staged, parsed) \
        .withColumnRenamed("record_id", "seq").withColumnRenamed("arrival_ts", "received_ts")
    ok = F.col("_n") == 5
    for c in AVERAGE_FEED_COLUMNS[2:]:
        ok = ok & F.col(c).isNotNull()
    return typed.where(ok).select(*AVERAGE_FEED_COLUMNS)
