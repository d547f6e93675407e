"""What other thresholds would have detected.

All tried values share one pass over the readings: a reading is copied for each value at
which it counts, and the detectors then treat every pair of value and site as a site of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.operators import detectors
from plumeline.operators.averages import with_baseline
from plumeline.operators.sequence import previous_within
from plumeline.params import DEFAULT, Params
from plumeline.session import stage


def _copied(rows: DataFrame, values: Sequence[float], counts: Callable[[Column], Column]) -> DataFrame:
    """A copy of each row per value at which it counts; the value becomes part of the site."""
    tried = F.array(*(F.lit(float(v)) for v in set(values))).cast("array<double>")
    copies = rows.select("station_id", "group_id", "ts", "seq", F.explode(F.filter(tried, counts)).alias("value"))
    return copies.withColumn("group_id", F.struct("value", "group_id")).drop("value")


def _counted(rows: DataFrame, part: str, total: str, distinct: str | None = None) -> DataFrame:
    """Per value the number of rows and, on request, of distinct values of ``part``."""
    per_part = rows.groupBy(F.col("group_id.value").alias("value"), F.col(part).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    extra = [F.count("part").alias(distinct)] if distinct else []
    return per_part.groupBy("value").agg(F.sum("n").alias(total), *extra)


def _table(parameter: str, values: Sequence[float], counts: Sequence[DataFrame], spark) -> DataFrame:
    table = spark.createDataFrame([(parameter, float(v)) for v in sorted(set(values))], "parameter string, value double")
    for found in counts:
        table = table.join(found, "value", "left")
    return table.fillna(0)


def detection_counts(readings: DataFrame, leak_thresholds: Sequence[float], fault_factors: Sequence[float],
                     params: Params = DEFAULT) -> DataFrame:
    """Warnings, alerts and faults among calibrated readings for each tried value.

    One row per distinct value; the counts that a parameter does not change are null.
    """
    spark = readings.sparkSession
    pairs = previous_within(readings, detectors.STATION, ["concentration"], params.warning_within, params.chunk_seconds)
    lower = F.least("concentration", "prev_concentration")
    warnings = stage(_copied(pairs.where("prev_concentration IS NOT NULL"), leak_thresholds, lambda v: lower > v), "tried-warnings")
    leaks = _table("leak_threshold", leak_thresholds, [
        _counted(warnings, "group_id.group_id", "n_warnings"),
        _counted(detectors.uncorroborated_warnings(warnings, params), "group_id.group_id", "n_uncorroborated"),
        _counted(detectors.leak_alerts(warnings, params), "group_id.group_id", "n_alerts", "n_alert_sites")], spark)

    reading, baseline = F.col("concentration"), F.col("baseline")
    anomalies = _copied(with_baseline(readings, params).where("baseline IS NOT NULL"), fault_factors,
                        lambda v: (reading > v * baseline) | (reading < params.fault_floor))
    faults = _table("fault_factor", fault_factors, [
        _counted(detectors.faulty_sensors(anomalies, params), "station_id", "n_faults", "n_faulty_stations")], spark)
    return leaks.unionByName(faults, allowMissingColumns=True)
