"""Behaviour that depends on how the session and the tables came to be."""

import os
import subprocess
import sys

from plumeline.operators.averages import with_peer_baseline
from plumeline.plans import queries, streams


def test_queries_run_in_a_session_built_elsewhere(data_root):
    code = (
        "import sys\n"
        "from pyspark.sql import SparkSession\n"
        "from plumeline.plans import queries\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert queries.ingest_methane(spark, sys.argv[1]).count() > 0\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code, f"{data_root}/sf0.001"], check=True, timeout=120,
                   env=os.environ | {"PYTHONPATH": root})


def test_peer_baseline_survives_a_huge_reading(spark):
    """The readings are made up for the test."""
    readings = spark.createDataFrame(
        [(1, 11, 0, 1e30), (1, 12, 1, 100.0), (1, 11, 7, 5.0)],
        "group_id long, station_id long, at long, concentration double"
    ).selectExpr("group_id", "station_id", "timestamp_seconds(at) ts", "concentration")
    rows = {(r.station_id, r.concentration): r.baseline for r in with_peer_baseline(readings).collect()}
    assert rows[(11, 5.0)] == 100.0


def test_streams_read_tables_of_many_files(spark, data_root, tmp_path):
    for name in ("methane_feed", "temperature_feed"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert streams.methane_source(spark, str(tmp_path)).count() == queries.ingest_methane(spark, str(tmp_path)).count() > 0
