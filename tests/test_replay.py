"""The archive replay on archive files that contain leaks and faults.

The archive tables of the test data cover a quiet day, so the test writes the live
feeds' lines out as archive files (one file per gateway partition, with a header) and
replays those.
"""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, duck
from plumeline.plans import jobs
from plumeline.plans import reference_sql as r


def archive_from_feeds(spark, folder, out):
    parts = []
    for kind in ("methane", "temperature"):
        feed = spark.read.parquet(f"{folder}/{kind}_feed.parquet").where(F.col("line").isNotNull())
        path = F.format_string(f"landing/{kind}/2025-06-02/gw-%03d.tsv", F.col("topic_partition"))
        w = Window.partitionBy("topic_partition").orderBy("arrival_ts", "record_id")
        body = feed.select(path.alias("path"), F.row_number().over(w).cast("bigint").alias("line_no"),
                           F.regexp_replace("line", "\n$", "").alias("line"))
        header = body.select("path").distinct().select(
            "path", F.lit(0).cast("bigint").alias("line_no"), F.lit("station\tsite\tepoch").alias("line"))
        parts += [body, header]
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    files.coalesce(1).write.parquet(f"{out}/sensor_files.parquet")


def test_replay_matches_sql_statement_on_busy_archive(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-archive-")
    archive_from_feeds(spark, os.path.join(data_root, "sf0.001"), out)
    events = jobs.history_replay_job(spark, out, f"{out}/replay")
    n = assert_same(events, duck(out), r.HISTORY_REPLAY_JOB_SQL)
    assert n > 0
    assert spark.read.parquet(f"{out}/replay/status").count() > 0
    assert spark.read.parquet(f"{out}/replay/station_average").count() > 0
