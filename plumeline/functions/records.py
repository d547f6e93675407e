"""Rendering of output records as the comma-separated lines the feeds carry.

Integers are written in plain decimal and doubles with Spark's string cast, the
shortest text that parses back to the same double, so decoding a line gives back
exactly the values that went in. Fields are joined with ``concat``, which makes a
line null if a field is null instead of silently shifting the fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_fields(*fields: Column) -> Column:
    parts: list[Column] = []
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(f.cast("string"))
    return F.concat(*parts)


def status_line(warning: int, alert: int, device: int) -> Column:
    """``station,group,concentration,epoch_ms,lat,lon,warning,alert,device``."""
    return join_fields(F.col("station_id"), F.col("group_id"), F.col("concentration"),
                       F.unix_millis(F.col("ts")), F.col("latitude"), F.col("longitude"),
                       F.lit(warning), F.lit(alert), F.lit(device))


def average_line() -> Column:
    """``station,group,mean,lat,lon``."""
    return join_fields(F.col("station_id"), F.col("group_id"), F.col("concentration"),
                       F.col("latitude"), F.col("longitude"))
