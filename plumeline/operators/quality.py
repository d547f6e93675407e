"""Data-quality reports over the typed readings: repeats, conflicts, coverage and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.parsing import seconds_between
from plumeline.operators.sequence import previous_row
from plumeline.params import DEFAULT, Params

# Fields that identify one reading; a record repeating all of them is a re-send.
READING_IDENTITY = ["station_id", "group_id", "ts", "concentration", "latitude", "longitude",
                    "neighbors"]


def _identity_match(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in READING_IDENTITY]


def dedupe_readings(methane: DataFrame) -> DataFrame:
    """One row per distinct reading: its earliest arrival, with the number of copies.

    A max/min-by aggregate with map-side combining, so a reading sent very many times
    costs one row per task before the shuffle.
    """
    first = F.min(F.struct("arrival_ts", "seq"))
    grouped = methane.groupBy(*READING_IDENTITY).agg(first.alias("_first"),
                                                     F.count(F.lit(1)).alias("copies"))
    return grouped.select(*READING_IDENTITY, F.col("_first.seq").alias("seq"), "copies")


def duplicate_readings(methane: DataFrame) -> DataFrame:
    """Every later arrival of a reading, with the seq and lag of its earliest arrival.

    The earliest arrival per reading is an aggregate; it is joined back on the
    reading's fields. A reading with very many copies is a skewed join key, which
    adaptive execution splits across tasks.
    """
    first = (methane.groupBy(*READING_IDENTITY)
             .agg(F.min(F.struct("arrival_ts", "seq")).alias("_first")))
    m = methane.alias("m")
    f = first.alias("f")
    joined = m.join(f, on=_identity_match(m, f), how="inner")
    later = joined.where(F.col("m.seq") != F.col("f._first.seq"))
    return later.select(
        F.col("m.seq").alias("seq"), F.col("f._first.seq").alias("first_seq"),
        F.col("m.station_id").alias("station_id"), F.col("m.group_id").alias("group_id"),
        F.col("m.ts").alias("ts"), F.col("m.concentration").alias("concentration"),
        seconds_between(F.col("m.arrival_ts"), F.col("f._first.arrival_ts")).alias("lag_seconds"))


def station_group_conflicts(readings: DataFrame) -> DataFrame:
    """Stations seen with two or more groups: one row per (station, group) pair."""
    pairs = readings.groupBy("station_id", "group_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    w = Window.partitionBy("station_id")
    return pairs.withColumn("_groups", F.count(F.lit(1)).over(w)).where(F.col("_groups") >= 2) \
        .drop("_groups")


def station_registry(methane: DataFrame, temperature: DataFrame) -> DataFrame:
    """Per station: site and position of its latest reading, span and counts per feed."""
    cols = ["station_id", "group_id", "ts", "seq", "latitude", "longitude"]
    both = methane.select(*cols, F.lit(1).alias("_m")).unionByName(
        temperature.select(*cols, F.lit(0).alias("_m")))
    latest = F.max(F.struct("ts", "seq", "_m", "group_id", "latitude", "longitude"))
    agg = both.groupBy("station_id").agg(
        latest.alias("_l"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum("_m").alias("n_methane"), F.sum(1 - F.col("_m")).alias("n_temperature"))
    return agg.select(
        "station_id", F.col("_l.group_id").alias("group_id"),
        F.col("_l.latitude").alias("latitude"), F.col("_l.longitude").alias("longitude"),
        "first_ts", "last_ts", F.col("n_methane").cast("bigint").alias("n_methane"),
        F.col("n_temperature").cast("bigint").alias("n_temperature"),
        (F.col("n_temperature") > 0).alias("has_temperature"))


def temperature_coverage(calibrated: DataFrame) -> DataFrame:
    """Per station: readings, uncalibrated readings and their share, oldest temperature used.

    ``calibrated`` must carry ``temperature_ts``.
    """
    age = seconds_between(F.col("ts"), F.col("temperature_ts"))
    agg = calibrated.groupBy("station_id", "group_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("temperature").isNull(), 1)).alias("n_uncalibrated"),
        F.max(F.when(F.col("temperature").isNotNull(), age)).alias("max_age_seconds"))
    return agg.select("station_id", "group_id", "n", "n_uncalibrated",
                      (F.col("n_uncalibrated") / F.col("n")).alias("share_uncalibrated"),
                      "max_age_seconds")


def reporting_gaps(methane: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Silences longer than ``max_gap`` between consecutive distinct reading times."""
    instants = methane.select("group_id", "station_id", "ts").distinct() \
        .withColumn("seq", F.lit(0))
    paired = previous_row(instants, ["group_id", "station_id"], [], params.chunk_seconds)
    gap = seconds_between(F.col("ts"), F.col("prev_ts"))
    return paired.where(F.col("prev_ts").isNotNull() & (gap > params.max_gap)).select(
        "station_id", "group_id", F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"), gap.alias("gap_seconds"))


def station_data_quality(decoded: DataFrame, late: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per feed and station: records, rejected, late and repeated records.

    ``decoded`` has ``feed``, ``seq``, ``reason`` and ``first_station`` (the first field
    read as an integer, null when it is not one); ``late`` and ``repeats`` list the
    ``(feed, seq)`` of late and of repeated records.
    """
    flags = (decoded
             .join(late.select("feed", "seq", F.lit(1).alias("_late")), on=["feed", "seq"],
                   how="left")
             .join(repeats.select("feed", "seq", F.lit(1).alias("_rep")).distinct(),
                   on=["feed", "seq"], how="left"))
    return flags.groupBy("feed", F.col("first_station").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        F.count("_late").alias("n_late"),
        F.count("_rep").alias("n_repeats"))


def station_anomaly_rates(calibrated: DataFrame, own: DataFrame, peer: DataFrame,
                          faults: DataFrame) -> DataFrame:
    """Per station: readings, anomalies against its own and its peers' baseline, faults.

    A maintenance view: a sensor with many peer anomalies but few own anomalies reads
    consistently off from its site, which its own baseline hides.
    """
    keys = ["station_id", "group_id"]
    n = calibrated.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    counts = [(own, "n_anomalous"), (peer, "n_anomalous_peer"), (faults, "n_faults")]
    out = n
    for df, name in counts:
        out = out.join(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), on=keys, how="left")
    return out.select(*keys, "n", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
                                    for _, name in counts],
                      (F.coalesce("n_anomalous_peer", F.lit(0)) / F.col("n")).alias("share_anomalous_peer"))


def stations_to_visit(registered: DataFrame, archived: DataFrame, readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Known stations that send no readings any more, or were found faulty.

    A station is known from the status table, the archive or the feed. ``last_ts`` is its last
    reading in archive or feed.
    """
    seen = registered.select("station_id", F.lit(None).cast("timestamp").alias("ts"), F.lit(True).alias("silent")) \
        .unionByName(archived.select("station_id", "ts", F.lit(True).alias("silent"))) \
        .unionByName(readings.select("station_id", "ts", F.lit(False).alias("silent")))
    known = seen.groupBy("station_id").agg(F.bool_and("silent").alias("silent"), F.max("ts").alias("last_ts"))
    found = faults.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_faults"))
    return known.join(found, "station_id", "left").where("silent OR n_faults > 0").select(
        "station_id", "silent", F.coalesce("n_faults", F.lit(0)).alias("n_faults"), "last_ts")
