"""Properties of the detection chain on the smallest tables."""

import os

from pyspark.sql import functions as F

from plumeline.operators import calibration, detectors
from plumeline.params import Params
from plumeline.sources import feeds


def chain(spark, folder, partitions, chunk):
    p = Params(chunk_seconds=chunk)
    m = feeds.methane_readings(spark.read.parquet(f"{folder}/methane_feed.parquet")
                               .repartition(partitions, "line"))
    t = feeds.temperature_readings(spark.read.parquet(f"{folder}/temperature_feed.parquet")
                                   .repartition(partitions))
    cal = calibration.calibrate(m, t, p)
    warnings = detectors.leak_warnings(cal, p)
    return m, cal, warnings, detectors.leak_alerts(warnings, p), \
        detectors.faulty_sensors(detectors.anomalous_readings(cal, p), p)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_input_order_partitions_and_slices_change_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = chain(spark, folder, 3, 60)
    b = chain(spark, folder, 11, 7)
    for x, y in zip(a[1:], b[1:]):
        assert rows(x) == rows(y)


def test_calibration_keeps_rows_and_alerts_are_warnings(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    methane, cal, warnings, alerts, faults = chain(spark, folder, 4, 60)
    assert cal.count() == methane.count()
    assert alerts.join(warnings, "seq", "left_anti").count() == 0
    assert warnings.where(F.col("concentration") <= 5000).count() == 0
    assert faults.where(F.col("detected_ts") < F.col("ts")).count() == 0
