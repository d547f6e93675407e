"""Sliding means and per-bucket baselines of calibrated concentration.

Both work from totals per station and ``slide``-second bucket, computed with partial
aggregation, so a hot station costs one small row per bucket rather than one row per
reading in the window stage. A reading's baseline is the mean over the ``window /
slide`` buckets before its own, i.e. the latest closed window, so a reading never counts
towards its own baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.params import DEFAULT, Params

STATION = ["group_id", "station_id"]
AVERAGE_COLUMNS = ["station_id", "group_id", "window_start", "window_end", "concentration", "n",
                   "latitude", "longitude"]


def bucket_of(ts_col: str, slide: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(slide * 1_000_000)).cast("bigint")


def bucket_totals(readings: DataFrame, keys: list[str], params: Params = DEFAULT,
                  ts: str = "ts") -> DataFrame:
    """Sum and count of concentration per key and bucket ``b = floor(epoch / slide)``."""
    return (readings.withColumn("b", bucket_of(ts, params.slide))
            .groupBy(*keys, "b")
            .agg(F.sum("concentration").alias("sum_c"), F.count(F.lit(1)).alias("n")))


def _trailing_mean(totals: DataFrame, keys: list[str], params: Params, prefix: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("b").rangeBetween(-params.buckets_per_window, -1)
    return totals.select(*keys, "b", F.sum("sum_c").over(w).alias(prefix + "sum"),
                         F.sum("n").over(w).alias(prefix + "n"))


def with_baseline(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Readings with ``baseline``: the station's mean over the 12 buckets before its own."""
    own = _trailing_mean(bucket_totals(readings, STATION, params), STATION, params, "own_")
    joined = readings.withColumn("b", bucket_of("ts", params.slide)).join(
        own, on=STATION + ["b"], how="left")
    baseline = F.col("own_sum") / F.col("own_n")
    return joined.select(*[F.col(c) for c in readings.columns], baseline.alias("baseline"))


def with_peer_baseline(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Readings with ``baseline``: the mean of the site's other stations over the same buckets.

    The totals of the other stations are added up, never the site's total less the
    station's own: a huge reading of the station would swallow its neighbours' digits. With
    the stations of a site in order, they are the running sum up to the station and the one
    from the other end, so the work at a large site grows with its stations.
    Null when the other stations have no readings in those buckets, and so always null at
    a one-station site.
    """
    # A bucket counts towards the ones after it; its own row (step 0) marks where to look.
    counted = bucket_totals(readings, STATION, params).select(
        *STATION, F.col("b").alias("_from"), "sum_c", "n",
        F.explode(F.sequence("b", F.col("b") + params.buckets_per_window)).alias("b"))
    earlier = F.col("b") > F.col("_from")
    recent = counted.groupBy(*STATION, "b").agg(
        F.sum(F.when(earlier, F.col("sum_c"))).alias("_c"), F.sum(F.when(earlier, F.col("n"))).alias("_k"),
        F.max(~earlier).alias("_read"))
    site = Window.partitionBy("group_id", "b").orderBy("station_id")
    sides = (site.rowsBetween(Window.unboundedPreceding, -1), site.rowsBetween(1, Window.unboundedFollowing))
    others = lambda column: sum(F.coalesce(F.sum(column).over(side), F.lit(0)) for side in sides)
    own = recent.withColumns({"_sum": others("_c"), "_n": others("_k")}).where("_read").select(*STATION, "b", "_sum", "_n")
    joined = readings.withColumn("b", bucket_of("ts", params.slide)).join(
        own, on=STATION + ["b"], how="left")
    baseline = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    return joined.select(*[F.col(c) for c in readings.columns], baseline.alias("baseline"))


def rolling_average(readings: DataFrame, params: Params = DEFAULT, ts: str = "ts",
                    order: str = "seq") -> DataFrame:
    """Mean concentration per station over sliding windows of ``window`` every ``slide`` s.

    Windows are ``[start, start + window)`` with ``start`` a multiple of ``slide`` since
    the epoch; each reading lies in ``window / slide`` of them and empty windows give no
    row. Position comes from the reading with the greatest ``(ts, seq)`` in the window.
    Readings are first totalled per bucket. Each bucket then gives a row for every window
    that begins with it or in the gap before it, so there is one row per result, and the
    totals of a window are added up over the rows of its span.
    """
    span = -(-params.window // params.slide)
    per_bucket = (readings.withColumn("b", bucket_of(ts, params.slide))
                  .groupBy(*STATION, "b")
                  .agg(F.sum("concentration").alias("sum_c"), F.count(F.lit(1)).alias("n"),
                       F.max(F.struct(F.col(ts).alias("t"), F.col(order).alias("s"),
                                      F.col("latitude").alias("lat"),
                                      F.col("longitude").alias("lon"))).alias("last")))
    before = F.lag("b").over(Window.partitionBy(*STATION).orderBy("b"))
    starts = per_bucket.withColumn("first", F.greatest(before + 1, F.col("b") - span + 1)) \
        .select("*", F.explode(F.sequence("first", "b")).alias("start"))
    within = Window.partitionBy(*STATION).orderBy("start").rangeBetween(0, span - 1)
    own = lambda column: F.when(F.col("start") == F.col("b"), F.col(column))  # a bucket counts once
    start = F.col("start") * params.slide
    return starts.select(
        "station_id", "group_id", F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + params.window).alias("window_end"),
        F.sum(own("sum_c")).over(within).alias("sum_c"), F.sum(own("n")).over(within).alias("n"),
        F.last(own("last"), ignorenulls=True).over(within).alias("last")).select(
        "station_id", "group_id", "window_start", "window_end", (F.col("sum_c") / F.col("n")).alias("concentration"),
        "n", F.col("last.lat").alias("latitude"), F.col("last.lon").alias("longitude"))


def site_minute_stats(readings: DataFrame) -> DataFrame:
    """Per site and UTC minute: readings, stations, mean, min and max concentration."""
    from plumeline.functions.parsing import truncate_to_minute
    return (readings.withColumn("minute", truncate_to_minute(F.col("ts")))
            .groupBy("group_id", "minute")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.countDistinct("station_id").alias("n_stations"),
                 F.avg("concentration").alias("mean_concentration"),
                 F.min("concentration").alias("min_concentration"),
                 F.max("concentration").alias("max_concentration")))
