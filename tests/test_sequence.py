"""The time-sliced ordered operators equal plain per-key windows.

Random readings with many ties in time, one hot key and gaps of several slices are
checked against the straightforward ``Window.partitionBy(key)`` versions, for slices
smaller and larger than the bounds.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plumeline.operators import sequence as S

BASE = dt.datetime(2024, 1, 1)


def sample(spark, seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 5)  # key 0 is hot
        t = rnd.choice([rnd.randint(0, 30), rnd.randint(0, 600)])
        rows.append((key, BASE + dt.timedelta(seconds=t), rnd.randint(0, 10 ** 6) * 1000 + i,
                     float(rnd.randint(-5, 50))))
    return spark.createDataFrame(rows, "k long, ts timestamp, seq long, v double")


def by_key():
    return Window.partitionBy("k").orderBy("ts", "seq")


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("seed,chunk", [(1, 7), (2, 60), (3, 3)])
def test_previous_within(spark, seed, chunk):
    df = sample(spark, seed)
    W = by_key()
    got = S.previous_within(df, ["k"], ["v"], 20, chunk)
    near = (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(W))) < 20_000_000
    want = df.select("*", *[F.when(near, F.lag(c).over(W)).alias("prev_" + c) for c in ["ts", "seq", "v"]])
    cols = ["k", "seq", "prev_ts", "prev_seq", "prev_v"]
    assert collect(got, cols) == collect(want, cols)


@pytest.mark.parametrize("seed,chunk", [(4, 7), (5, 60), (6, 200)])
def test_ahead_within(spark, seed, chunk):
    df = sample(spark, seed)
    W = by_key()
    got = S.ahead_within(df, ["k"], 9, ["v"], 60, chunk)
    lead = F.lead("ts", 9).over(W)
    near = (F.unix_micros(lead) - F.unix_micros("ts")) < 60_000_000
    want = df.select("*", F.when(near, lead).alias("ahead_ts"),
                     F.when(near, F.lead("v", 9).over(W)).alias("ahead_v"))
    cols = ["k", "seq", "ahead_ts", "ahead_v"]
    assert collect(got, cols) == collect(want, cols)


@pytest.mark.parametrize("seed,chunk", [(7, 5), (8, 60)])
def test_position_previous_and_ahead(spark, seed, chunk):
    df = sample(spark, seed)
    W = by_key()
    cols = ["k", "seq", "pos"]
    assert collect(S.with_position(df, ["k"], chunk), cols) == \
        collect(df.withColumn("pos", F.row_number().over(W)), cols)
    prev = S.previous_row(df, ["k"], ["v"], chunk)
    want = df.select("*", F.lag("seq").over(W).alias("prev_seq"), F.lag("v").over(W).alias("prev_v"))
    assert collect(prev, ["seq", "prev_seq", "prev_v"]) == collect(want, ["seq", "prev_seq", "prev_v"])
    ahead = S.row_ahead(df, ["k"], 3, ["v"], chunk)
    want = df.withColumn("ahead_v", F.lead("v", 3).over(W))
    assert collect(ahead, ["seq", "ahead_v"]) == collect(want, ["seq", "ahead_v"])


@pytest.mark.parametrize("seed,chunk", [(9, 5), (10, 60)])
def test_last_value_before_and_running_max(spark, seed, chunk):
    df = sample(spark, seed)
    W = by_key()
    events = df.where(F.col("v") > 30).select("k", "ts", "seq", F.struct("v", "seq").alias("e"))
    probes = df.where(F.col("v") <= 30).select("k", "ts", "seq", "v")
    got = S.last_value_before(events, probes, ["k"], "e", chunk)
    union = events.select("k", "ts", "seq", F.lit(0).alias("kind"), "e", F.lit(None).cast("double").alias("v")) \
        .unionByName(probes.select("k", "ts", "seq", F.lit(1).alias("kind"),
                                   F.lit(None).cast(events.schema["e"].dataType).alias("e"), "v"))
    run = Window.partitionBy("k").orderBy("ts", "kind", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = union.withColumn("e", F.last("e", ignorenulls=True).over(run)).where("kind = 1")
    assert collect(got, ["seq", "e"]) == collect(want, ["seq", "e"])
    got = S.running_max_before(df, ["k"], "v", ["ts", "seq"], "ts", chunk, "m")
    want = df.withColumn("m", F.max("v").over(W.rowsBetween(Window.unboundedPreceding, -1)))
    assert collect(got, ["seq", "m"]) == collect(want, ["seq", "m"])


@pytest.mark.parametrize("seed,chunk", [(11, 3), (12, 7), (13, 60)])
def test_uncorroborated_matches_pairwise_check(spark, seed, chunk):
    from plumeline.operators.detectors import uncorroborated_warnings
    from plumeline.params import Params
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        group = 0 if rnd.random() < 0.5 else rnd.randint(1, 4)  # group 0 is hot
        rows.append((group * 10 + rnd.randint(0, 2), group,
                     BASE + dt.timedelta(seconds=rnd.randint(0, 400)), i))
    df = spark.createDataFrame(rows, "station_id long, group_id long, ts timestamp, seq long")
    got = {r.seq for r in uncorroborated_warnings(df, Params(chunk_seconds=chunk)).collect()}
    want = {s for st, g, t, s in rows
            if not any(g2 == g and st2 != st and abs((t2 - t).total_seconds()) < 20
                       for st2, g2, t2, _ in rows)}
    assert got == want
