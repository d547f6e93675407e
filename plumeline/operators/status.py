"""Status events and the station status table.

Alerts and faults become status events with the three 0/1 flags. The status table
keeps, per station, the event with the greatest ``(detected_ts, device_status, seq)``;
that event replaces every column, so a later fault clears the alert flag and the
reverse. The latest event is found with a max-by aggregate, which Spark combines on
the map side, so a station with very many events still costs one small row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["station_id", "group_id", "concentration", "ts", "latitude", "longitude",
                 "warning_status", "alert_status", "device_status", "detected_ts", "seq"]
STATUS_COLUMNS = ["station_id", "group_id", "latitude", "longitude", "concentration",
                  "warning_status", "alert_status", "device_status", "update_timestamp"]


def _flags(warning: int, alert: int, device: int):
    return [F.lit(warning).alias("warning_status"), F.lit(alert).alias("alert_status"),
            F.lit(device).alias("device_status")]


def status_events(alerts: DataFrame, faults: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Union of alerts (flags 0,1,0; detected at their ts) and faults (flags 0,0,1)."""
    base = ["station_id", "group_id", "concentration", "ts", "latitude", "longitude"]
    a = alerts.select(*base, *_flags(0, 1, 0), F.col("ts").alias("detected_ts"), *order)
    f = faults.select(*base, *_flags(0, 0, 1), "detected_ts", *order)
    return a.unionByName(f)


def latest_per_station(events: DataFrame, order: list[str], cols: list[str],
                       key: str = "station_id") -> DataFrame:
    """The row with the greatest ``order`` tuple per ``key``, with ``cols``."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in cols if c not in order])
    best = events.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) if c not in order
                              else F.col("_best")[f"_o{order.index(c)}"].alias(c) for c in cols])


def station_status(events: DataFrame, tiebreak: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The current status row per station with an event, stamped with the write time."""
    order = ["detected_ts", "device_status", *tiebreak]
    cols = ["group_id", "latitude", "longitude", "concentration", "warning_status",
            "alert_status", "device_status", "detected_ts", *tiebreak]
    latest = latest_per_station(events, order, cols)
    return latest.select("station_id", "group_id", "latitude", "longitude", "concentration",
                         "warning_status", "alert_status", "device_status",
                         F.current_timestamp().alias("update_timestamp"), "detected_ts",
                         *tiebreak)


def merge_status(prior: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the status table ``prior`` by station.

    A station in ``updates`` takes all its columns; the others keep their prior row,
    write time included. The result has the status table's columns.
    """
    new = updates.select(*STATUS_COLUMNS)
    kept = prior.select(*STATUS_COLUMNS).join(new.select("station_id"), on="station_id",
                                              how="left_anti")
    return kept.unionByName(new)


def status_history(events: DataFrame, params=None) -> DataFrame:
    """Every status event with its validity interval ``[valid_from, valid_to)``.

    Per station, events are ordered by ``(detected_ts, device_status, seq)``; an event
    is valid until the next one is detected, and the last one stays valid. The next
    event is found by position, so a station with very many events is not gathered
    into one task.
    """
    from plumeline.operators.sequence import row_ahead
    from plumeline.params import DEFAULT
    params = params or DEFAULT
    staged = events.select("station_id", "group_id", "seq", "alert_status", "device_status",
                           "concentration", "detected_ts",
                           F.struct("device_status", "seq").alias("_tb"))
    nxt = row_ahead(staged, ["station_id"], 1, ["detected_ts"], params.chunk_seconds,
                    ts="detected_ts", seq="_tb")
    return nxt.select("station_id", "group_id", "seq", "alert_status", "device_status",
                      "concentration", F.col("detected_ts").alias("valid_from"),
                      F.col("ahead_detected_ts").alias("valid_to"))


def reconcile(live: DataFrame, full: DataFrame) -> DataFrame:
    """Events of a live job beside those of the full readings, one row per ``(seq, device_status)``.

    ``outcome`` is ``missed`` if only the full readings give the event, ``withdrawn`` if only
    the live job did, ``changed`` if its concentration or detection time differs, else ``same``.
    """
    key = ["seq", "device_status"]
    side = lambda df, name: df.select(*key, F.struct("station_id", "group_id", "ts", "concentration", "detected_ts").alias(name))
    both = side(live, "live").join(side(full, "full"), key, "full")
    same = (F.col("live.concentration").eqNullSafe(F.col("full.concentration"))
            & F.col("live.detected_ts").eqNullSafe(F.col("full.detected_ts")))
    outcome = F.when(F.col("live").isNull(), "missed").when(F.col("full").isNull(), "withdrawn").when(
        same, "same").otherwise("changed")
    event = F.coalesce("full", "live")
    return both.select(*key, *(event[c].alias(c) for c in ("station_id", "group_id", "ts")), outcome.alias("outcome"), *(
        F.col(f"{name}.{c}").alias(f"{name}_{c}") for name in ("live", "full") for c in ("concentration", "detected_ts")))
