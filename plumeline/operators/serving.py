"""Queries the map dashboard asks of the status and history tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.operators.sequence import with_position

SNAPSHOT_COLUMNS = ["station_id", "group_id", "concentration", "latitude", "longitude",
                    "warning_status", "alert_status", "device_status"]
JSON_KEYS = ["group_id", "concentration", "latitude", "longitude", "warning_status",
             "alert_status", "device_status"]


def status_snapshot(status: DataFrame) -> DataFrame:
    """Group, concentration, position and flags of every station, as stored."""
    return status.select(*SNAPSHOT_COLUMNS)


def recent_status(status: DataFrame, as_of: Column, fresh_within: int = 10) -> DataFrame:
    """Stations whose row was written strictly after ``as_of - fresh_within`` seconds."""
    since = as_of - F.make_dt_interval(secs=F.lit(fresh_within))
    return status.where(F.col("update_timestamp") > since).select(*SNAPSHOT_COLUMNS,
                                                                  "update_timestamp")


def marker() -> Column:
    """'faulty' for a device fault, else 'leak' for an alert, else null (null flags unset)."""
    return (F.when(F.col("device_status") == 1, F.lit("faulty"))
            .when(F.col("alert_status") == 1, F.lit("leak")))


def status_markers(status: DataFrame) -> DataFrame:
    """Stations with a leak or fault marker; the rest are omitted."""
    flagged = (F.col("device_status") == 1) | (F.col("alert_status") == 1)
    return status.where(flagged).select("station_id", "group_id", "latitude", "longitude",
                                        "concentration", marker().alias("marker"))


def status_json(status: DataFrame) -> DataFrame:
    """Each station's row as a JSON object without its id; nulls kept as JSON null."""
    obj = F.to_json(F.struct(*[F.col(c) for c in JSON_KEYS]), {"ignoreNullFields": "false"})
    return status.select(obj.alias("json"))


def dashboard(status: DataFrame) -> DataFrame:
    """Every station of the status table with its marker."""
    return status.select("station_id", "group_id", "latitude", "longitude", "concentration",
                         "warning_status", "alert_status", "device_status",
                         marker().alias("marker"))


def station_timeseries(history: DataFrame, station: int, chunk_seconds: int = 60) -> DataFrame:
    """One station's stored means in ``(received_ts, seq)`` order with 1-based ``pos``."""
    one = history.where(F.col("station_id") == F.lit(station)) \
        .select(F.lit(station).alias("_k"), "seq", "received_ts", "group_id", "concentration",
                "latitude", "longitude")
    numbered = with_position(one, ["_k"], chunk_seconds, ts="received_ts", seq="seq")
    return numbered.select("pos", "seq", "received_ts", "group_id", "concentration", "latitude",
                           "longitude")
