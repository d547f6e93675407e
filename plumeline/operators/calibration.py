"""Calibration of methane readings against the station's latest temperature.

Each methane reading takes the temperature reading of the same station (group and
station id) with the greatest ``(ts, seq)`` at or before it; at equal ``ts`` the
temperature counts as earlier. Temperatures never expire. The calibrated value is
``gain * methane + temp_coeff * temperature``, or the raw value when no temperature is
known (then the gain is not applied either).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.operators.sequence import last_value_before
from plumeline.params import DEFAULT, Params

STATION = ["group_id", "station_id"]
CALIBRATED_COLUMNS = ["station_id", "group_id", "ts", "concentration", "raw_concentration",
                      "temperature", "latitude", "longitude", "neighbors", "seq"]


def latest_temperature(methane: DataFrame, temperature: DataFrame,
                       params: Params = DEFAULT) -> DataFrame:
    """Methane readings with ``temperature``, ``temperature_ts`` and ``temperature_seq``.

    All columns of ``methane`` are kept; one output row per methane row.
    """
    events = temperature.select(
        *STATION, "ts", "seq",
        F.struct(F.col("temperature").alias("temperature"), F.col("ts").alias("temperature_ts"),
                 F.col("seq").alias("temperature_seq")).alias("_temp"))
    joined = last_value_before(events, methane, STATION, "_temp", params.chunk_seconds)
    return joined.select(*[F.col(c) for c in methane.columns],
                         F.col("_temp.temperature").alias("temperature"),
                         F.col("_temp.temperature_ts").alias("temperature_ts"),
                         F.col("_temp.temperature_seq").alias("temperature_seq"))


def calibrate(methane: DataFrame, temperature: DataFrame, params: Params = DEFAULT,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Calibrated readings: one row per methane reading.

    Position and neighbours are passed on if ``methane`` has them.
    ``keep`` names extra columns of ``methane`` or of the temperature lookup
    (``temperature_ts``, ``temperature_seq``) to carry along.
    """
    with_temp = latest_temperature(methane, temperature, params)
    raw = F.col("concentration")
    temp = F.col("temperature")
    calibrated = F.when(temp.isNull(), raw).otherwise(
        F.lit(params.gain) * raw + F.lit(params.temp_coeff) * temp)
    passed = [c for c in ("latitude", "longitude", "neighbors") if c in methane.columns]
    return with_temp.select(
        "station_id", "group_id", "ts", calibrated.alias("concentration"),
        raw.alias("raw_concentration"), "temperature", *passed, "seq", *keep)
