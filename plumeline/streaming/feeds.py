"""Streaming readers of the broker feeds.

A feed is read either from the broker (``fmt="kafka"``: the record value is the text
line, partition and offset give ``record_id``) or from Parquet files holding broker
records in arrival order (one file or a folder of files). Both give the same columns
as the batch feed tables, so the batch decoders apply to each micro-batch unchanged.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.sources.feeds import _utc_timestamps
from plumeline.sources.sinks import is_directory

OFFSET_BITS = 40


def read_feed_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                     options: dict | None = None, max_files_per_trigger: int | None = None,
                     start_after=None) -> DataFrame:
    """A streaming DataFrame of broker records (``record_id`` ... ``line``).

    ``start_after`` (a timestamp) keeps only records that arrive after it, which is how
    a query starts at the latest position; with ``None`` it starts at the earliest.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest" if start_after is None else "latest")
        raw = spark.readStream.format("kafka").options(**options).load()
        df = raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << OFFSET_BITS) + F.col("offset"))
            .alias("record_id"),
            F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("line"))
    else:
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if is_directory(spark, path):
            df = reader.parquet(path)
        else:
            folder, name = posixpath.split(path.rstrip("/"))
            df = reader.option("pathGlobFilter", name).parquet(folder)
        df = _utc_timestamps(df)
    if start_after is not None:
        df = df.where(F.col("arrival_ts") > F.lit(start_after).cast("timestamp"))
    return df
