"""Approximate summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.parsing import truncate_to_minute


def approx_reporting_stations(methane: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC minute, a HyperLogLog++ estimate of the distinct reporting stations.

    With ``rsd = 0.01`` the standard error is 1%, for small counts too.
    """
    return methane.groupBy(truncate_to_minute(F.col("ts")).alias("minute")).agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("approx_stations"))


def approx_site_quantiles(calibrated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site: exact reading count and approximate median and 95th percentile.

    ``percentile_approx`` returns observed values with a rank error of at most
    ``n / accuracy``, far inside a 1% rank bound at the default accuracy.
    """
    q = F.percentile_approx("concentration", [0.5, 0.95], accuracy)
    agg = calibrated.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("group_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_station_activity(methane: DataFrame, keep_share: float = 0.0075) -> DataFrame:
    """Stations sending at least ``keep_share`` of all readings, with their reading counts.

    The counts are exact per-station totals combined on the map side, which meets any
    error bound; the cut at 0.75% lists every station with at least 1% of readings and
    none with less than 0.5%.
    """
    counts = methane.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    total = methane.count()
    return counts.where(F.col("_n") >= F.lit(keep_share * total)).select(
        "station_id", F.col("_n").cast("double").alias("approx_count"))
