"""Leak and fault detectors over calibrated readings.

"Within N" is strict throughout: the later row's ``ts`` minus the earlier one's must be
under N seconds. A station is ``(group_id, station_id)``, a site is ``group_id``, and
both order their rows by ``(ts, seq)``.

* A warning is a high reading whose immediate predecessor at the station is also high
  and less than ``warning_within`` earlier; the row is the second reading.
* An alert is a warning whose immediate predecessor among the site's warnings comes from
  another station and is less than ``alert_within`` earlier.
* A warning is uncorroborated when no warning of another station of its site lies less
  than ``alert_within`` before or after it.
* A reading is anomalous when it has a baseline and is above ``fault_factor`` times it
  or below ``fault_floor``; a station is faulty from an anomaly when the anomaly
  ``fault_count - 1`` places later comes less than ``fault_within`` after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.parsing import INTEGER_PATTERN
from plumeline.operators.averages import with_baseline, with_peer_baseline
from plumeline.operators.sequence import SLICE, ahead_within, near_slices, previous_within
from plumeline.params import DEFAULT, Params

STATION = ["group_id", "station_id"]


def _micros(c: str):
    return F.unix_micros(F.col(c))


def threshold_exceedances(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Readings strictly above the leak threshold."""
    return readings.where(F.col("concentration") > F.lit(params.leak_threshold))


def leak_warnings(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Second readings of adjacent high pairs at one station, less than 20 s apart.

    The predecessor is taken over all readings before the threshold filter, so one
    reading at or below the threshold breaks a run. Of such a reading only its place in the
    order matters, so only high ones carry their columns along.
    """
    high = F.col("concentration") > F.lit(params.leak_threshold)
    placed = readings.select(*STATION, "ts", "seq", F.when(high, F.struct(*readings.columns)).alias("_high"))
    paired = previous_within(placed.withColumn("_is_high", F.col("_high").isNotNull()), STATION, ["_is_high"],
                             params.warning_within, params.chunk_seconds)
    return paired.where("_is_high AND prev__is_high").select("_high.*")


def leak_alerts(warnings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Warnings whose preceding warning at the site is from another station, within 20 s."""
    paired = previous_within(warnings, ["group_id"], ["station_id"], params.alert_within,
                             params.chunk_seconds)
    hits = paired.where(F.col("prev_station_id") != F.col("station_id"))
    return hits.select(*warnings.columns)


def uncorroborated_warnings(warnings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Warnings with no warning from another station of the site less than 20 s away.

    Warnings are first counted per station and instant. Each count also goes to the
    neighbouring time slices within the bound, so the two-sided range sums of the site
    and of the station are windows per (site, slice); a warning is uncorroborated when
    the two are equal. A busy site spreads over its slices.
    """
    bound = params.alert_within * 1_000_000 - 1
    counts = (warnings.withColumn("_us", _micros("ts"))
              .groupBy(*STATION, "_us", "ts").agg(F.count(F.lit(1)).alias("_n")))
    spread = counts.select("*", F.posexplode(near_slices(F.col("ts"), params.chunk_seconds,
                                                         params.alert_within))
                           .alias("_copy", SLICE))
    site_w = Window.partitionBy("group_id", SLICE).orderBy("_us").rangeBetween(-bound, bound)
    own_w = Window.partitionBy(*STATION, SLICE).orderBy("_us").rangeBetween(-bound, bound)
    lonely = (spread.withColumn("_site", F.sum("_n").over(site_w))
              .withColumn("_own", F.sum("_n").over(own_w))
              .where((F.col("_copy") == 0) & (F.col("_site") == F.col("_own")))
              .select(*STATION, "_us"))
    return (warnings.withColumn("_us", _micros("ts"))
            .join(lonely, on=STATION + ["_us"], how="left_semi")
            .select(*warnings.columns))


def nearest_confirmations(uncorroborated: DataFrame, warnings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """How many of the nearest sensors of other sites warned close to each uncorroborated warning.

    A warning's ``neighbors`` list names its nearest sensors; a sensor confirms it with a
    warning less than ``alert_within`` before or after. Warnings are summed up per sensor and
    slot of that width: one in the same slot always confirms, the last of the slot before and
    the first of the slot after may. A lookup by sensor and slot therefore replaces the search
    in time. Equal lists at one station and moment are looked up once.
    """
    width = params.alert_within * 1_000_000
    slot = F.floor(F.col("us") / width)
    heard = warnings.select("station_id", _micros("ts").alias("us")).groupBy("station_id", slot.alias("slot")).agg(
        F.min("us").alias("first"), F.max("us").alias("last"))
    near = heard.select("station_id", "first", "last", F.explode(F.array(
        *(F.struct((F.col("slot") + step).alias("slot"), F.lit(step).alias("step")) for step in (-1, 0, 1)))).alias("at"))
    near = near.groupBy(F.col("station_id").alias("sensor"), F.col("at.slot").alias("slot")).agg(
        F.max(F.col("at.step") == 0).alias("same"),
        F.max(F.when(F.col("at.step") == 1, F.col("last"))).alias("before"),
        F.min(F.when(F.col("at.step") == -1, F.col("first"))).alias("after"))

    place = ["station_id", "neighbors", "us"]
    lone = uncorroborated.select("*", _micros("ts").alias("us")).withColumn("neighbors", F.coalesce("neighbors", F.lit("")))
    entries = F.transform(F.split("neighbors", ","), lambda e: F.when(F.trim(e).rlike(INTEGER_PATTERN), F.trim(e).try_cast("bigint")))
    sensors = F.array_distinct(F.filter(entries, lambda e: e.isNotNull() & (e != F.col("station_id"))))
    lists = lone.groupBy(place).agg(F.min("seq").alias("ask")).withColumn("sensors", sensors)
    found = lists.select("ask", "us", slot.alias("slot"), F.explode("sensors").alias("sensor")).join(
        near, ["sensor", "slot"]).where(F.col("same") | (F.col("us") - F.col("before") < width)
                                        | (F.col("after") - F.col("us") < width))
    counts = found.groupBy("ask").agg(F.count(F.lit(1)).alias("n_confirming"))
    counted = lists.join(counts, "ask", "left").select(
        *place, F.size("sensors").cast("long").alias("n_nearest"), F.coalesce("n_confirming", F.lit(0)).alias("n_confirming"))
    return lone.join(counted, place).select(
        "seq", "station_id", "group_id", "ts", "concentration", "n_nearest", "n_confirming")


def confirmed_readings(readings: DataFrame, uncorroborated: DataFrame) -> DataFrame:
    """Readings minus the uncorroborated warnings (matched by ``seq``)."""
    return readings.join(uncorroborated.select("seq"), on="seq", how="left_anti") \
        .select(*readings.columns)


def anomalous_readings(readings: DataFrame, params: Params = DEFAULT, mode: str = "own") -> DataFrame:
    """Readings with a baseline that are above ``fault_factor`` times it or below the floor.

    ``mode="own"`` uses the station's own recent mean, ``mode="peer"`` the mean of the
    other stations of the site. Without a baseline nothing is anomalous.
    """
    based = with_baseline(readings, params) if mode == "own" else with_peer_baseline(readings, params)
    b = F.col("baseline")
    c = F.col("concentration")
    return based.where(b.isNotNull() & ((c > F.lit(params.fault_factor) * b)
                                        | (c < F.lit(params.fault_floor))))


def faulty_sensors(anomalies: DataFrame, params: Params = DEFAULT, completing: tuple[str, ...] = ()) -> DataFrame:
    """Anomalies that start a run of ``fault_count`` anomalies within ``fault_within``.

    Normal readings between anomalies are skipped; every anomaly may start a run, so
    runs overlap. The row is the first anomaly, with ``detected_ts`` the last one's ts.
    ``completing`` names columns of the last anomaly to add, as ``completing_<name>``.
    """
    ahead = ahead_within(anomalies, STATION, params.fault_count - 1, list(completing), params.fault_within,
                         params.chunk_seconds)
    hits = ahead.where(F.col("ahead_ts").isNotNull())
    return hits.select(*anomalies.columns, F.col("ahead_ts").alias("detected_ts"),
                       *(F.col(f"ahead_{c}").alias(f"completing_{c}") for c in completing))
