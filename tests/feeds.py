"""Builders of small feed tables for hand-worked cases.

Every record here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

BASE = 1704067200  # 2024-01-01 00:00:00 UTC
FEED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("topic_offset", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("line", T.StringType(), True),
])


def feed(spark, lines, arrival=None):
    """A feed table of ``lines`` in arrival order, one second apart unless given."""
    rows = []
    for i, line in enumerate(lines):
        at = arrival[i] if arrival else BASE + i
        rows.append((i, 0, i, dt.datetime.fromtimestamp(at, dt.timezone.utc).replace(tzinfo=None), line))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def methane_line(station, t, value, group=None, loc="34.0,-119.0", near=""):
    group = station // 2 if group is None else group
    return f"{station}\t{group}\t{BASE + t}\t{value}\t{loc}\t{near}\n"


def temperature_line(station, t, value, group=None, loc="34.0,-119.0"):
    group = station // 2 if group is None else group
    return f"{station}\t{group}\t{BASE + t}\t{value}\t{loc}\n"


def at(t):
    return dt.datetime.fromtimestamp(BASE + t, dt.timezone.utc).replace(tzinfo=None)
