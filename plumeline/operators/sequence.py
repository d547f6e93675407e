"""Ordered operations per key that stay parallel when one key is hot.

Detectors look at a station's or a site's readings in ``(ts, seq)`` order. A plain
``Window.partitionBy(key).orderBy(ts, seq)`` sends every row of a key to one task, so a
station that sends a third of all readings would make one task do a third of the work.

Here a key's timeline is cut into slices of ``chunk_seconds`` of event time. The
window runs per ``(key, slice)``, so a hot key spreads over as many tasks as it has
slices. What crosses a slice boundary (the previous row, the running position, the
last value so far) is carried by a small per-slice summary table, one row per key and
slice, whose own window is cheap. The summary's rows are joined back on
``(key, slice)``, which is the partitioning the big side already has, so only the small
side moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def slice_of(ts: Column, chunk_seconds: float) -> Column:
    """Index of the time slice of ``chunk_seconds`` holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(int(chunk_seconds * 1_000_000))).cast("bigint")


def previous_row(df: DataFrame, keys: Sequence[str], cols: Sequence[str], chunk_seconds: int,
                 prefix: str = "prev_", ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Add the immediately preceding row's ``ts``, ``seq`` and ``cols`` per key.

    Rows are ordered by ``(ts, seq)`` within each key; the first row of a key gets
    nulls. Equivalent to ``lag`` over ``Window.partitionBy(keys).orderBy(ts, seq)``.
    """
    keys = list(keys)
    carried = [ts, seq] + [c for c in cols if c not in (ts, seq)]
    sliced = df.withColumn(SLICE, slice_of(F.col(ts), chunk_seconds))
    w = Window.partitionBy(*keys, SLICE).orderBy(ts, seq)
    with_lag = sliced.select(
        "*", *[F.lag(c).over(w).alias(prefix + c) for c in carried],
        F.row_number().over(w).alias("_rn"))
    # The slice summary (its last row) is an aggregate over the carried columns only.
    last_in_slice = sliced.groupBy(*keys, SLICE).agg(
        F.max(F.struct(*[F.col(c) for c in carried])).alias("_last"))
    before = last_in_slice.select(
        *keys, SLICE,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(SLICE)).alias("_before"))
    joined = with_lag.join(before, on=keys + [SLICE], how="left")
    first = F.col("_rn") == 1
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col("_before")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in carried])
    return out


def with_position(df: DataFrame, keys: Sequence[str], chunk_seconds: int, name: str = "pos",
                  ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Add the 1-based position of each row within its key in ``(ts, seq)`` order.

    Equivalent to ``row_number`` over ``Window.partitionBy(keys).orderBy(ts, seq)``:
    the position inside the slice plus the number of the key's rows in earlier slices.
    """
    keys = list(keys)
    sliced = df.withColumn(SLICE, slice_of(F.col(ts), chunk_seconds))
    w = Window.partitionBy(*keys, SLICE).orderBy(ts, seq)
    numbered = sliced.withColumn("_rn", F.row_number().over(w))
    counts = sliced.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, SLICE,
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (numbered.join(offsets, on=keys + [SLICE], how="inner")
            .select(*[F.col(c) for c in df.columns],
                    (F.col("_off") + F.col("_rn")).cast("bigint").alias(name)))


def row_ahead(df: DataFrame, keys: Sequence[str], steps: int, cols: Sequence[str],
              chunk_seconds: int, prefix: str = "ahead_", ts: str = "ts",
              seq: str = "seq") -> DataFrame:
    """Add the columns of the row ``steps`` places later within the key (or nulls).

    Equivalent to ``lead(c, steps)``; the later row is found by an equi-join on
    ``(key, position)``, which is unique per row, so no key is gathered in one task.
    """
    keys = list(keys)
    numbered = with_position(df, keys, chunk_seconds, name="_pos", ts=ts, seq=seq)
    ahead = numbered.select(*keys, (F.col("_pos") - steps).alias("_pos"),
                            *[F.col(c).alias(prefix + c) for c in cols])
    return numbered.join(ahead, on=keys + ["_pos"], how="left").drop("_pos")


def last_value_before(events: DataFrame, probes: DataFrame, keys: Sequence[str],
                      value: str, chunk_seconds: int, ts: str = "ts", seq: str = "seq") -> DataFrame:
    """As-of lookup: for each probe row, the latest event of its key at or before it.

    ``events`` has ``keys``, ``ts``, ``seq`` and a struct column ``value``; ``probes``
    has ``keys``, ``ts``, ``seq`` and any other columns. At equal ``ts`` an event counts
    as earlier than a probe; among events the latest is the greatest ``(ts, seq)``.
    Events never expire. Returns the probe rows with ``value`` added (null when no
    event precedes). This is a left as-of join computed as a running ``last`` over the
    union of both sides, sliced by time, with the value carried across slices by a
    per-slice summary.
    """
    keys = list(keys)
    probe_cols = probes.columns
    value_type = events.schema[value].dataType
    ev = events.select(*keys, ts, seq, F.lit(0).alias("_kind"), F.col(value))
    pr = probes.select("*", F.lit(1).alias("_kind"), F.lit(None).cast(value_type).alias(value))
    both = ev.unionByName(pr, allowMissingColumns=True) \
        .withColumn(SLICE, slice_of(F.col(ts), chunk_seconds))
    running = Window.partitionBy(*keys, SLICE).orderBy(ts, "_kind", seq) \
        .rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_in_slice", F.last(F.col(value), ignorenulls=True).over(running))
    # Each slice's latest event, and a row for every slice that has probes, which takes the
    # latest event of the slices before it. Only the events are put in order for this.
    time_slice = slice_of(F.col(ts), chunk_seconds).alias(SLICE)
    event_slices = events.select(*keys, time_slice, ts, seq, value).groupBy(*keys, SLICE).agg(
        F.max_by(value, F.struct(ts, seq)).alias("_last_v"))
    probe_slices = probes.select(*keys, time_slice).distinct().withColumn("_asks", F.lit(True))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rangeBetween(Window.unboundedPreceding, -1)
    carry = event_slices.unionByName(probe_slices, allowMissingColumns=True).select(
        *keys, SLICE, "_asks", F.last(F.col("_last_v"), ignorenulls=True).over(earlier).alias("_carry")) \
        .where("_asks").drop("_asks")
    probed = both.where(F.col("_kind") == 1).join(carry, on=keys + [SLICE], how="left")
    return probed.select(*[F.col(c) for c in probe_cols],
                         F.coalesce(F.col("_in_slice"), F.col("_carry")).alias(value))


def _halo_slices(ts: Column, chunk_seconds: int, reach: int, forward: bool) -> Column:
    """Slices a row belongs to: its own first, then the neighbours within ``reach`` seconds.

    With ``forward`` the row also goes to later slices whose start is less than
    ``reach`` seconds after it (it may be the predecessor of their first rows);
    otherwise to earlier slices whose end is at most ``reach`` seconds before it (it
    may follow their last rows).
    """
    us, reach_us = F.unix_micros(ts), reach * 1_000_000
    furthest = us + (reach_us - 1) if forward else us - reach_us
    return F.sequence(slice_of(ts, chunk_seconds), slice_of(F.timestamp_micros(furthest), chunk_seconds))


def previous_within(df: DataFrame, keys: Sequence[str], cols: Sequence[str], within: int,
                    chunk_seconds: int, prefix: str = "prev_", ts: str = "ts",
                    seq: str = "seq") -> DataFrame:
    """Add the immediately preceding row's ``ts``, ``seq`` and ``cols`` when it is close.

    Rows are ordered by ``(ts, seq)`` within each key. The predecessor's columns are
    filled when it lies less than ``within`` seconds before the row and are null
    otherwise (also for a key's first row), so ``prev_ts`` is null exactly when there
    is no predecessor within the bound. Every row goes to its own time slice and, when
    it lies in the last ``within`` seconds of it, also to the next, so that each
    slice's window sees the rows just before its start. One shuffle, no join.
    """
    keys = list(keys)
    carried = [ts, seq] + [c for c in cols if c not in (ts, seq)]
    spread = df.select("*", F.posexplode(_halo_slices(F.col(ts), chunk_seconds, within, True))
                       .alias("_copy", SLICE))
    w = Window.partitionBy(*keys, SLICE).orderBy(ts, seq)
    lagged = spread.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carried])
    near = (F.unix_micros(F.col(ts)) - F.unix_micros(F.col(prefix + ts))) < within * 1_000_000
    return lagged.where(F.col("_copy") == 0).select(
        *[F.col(c) for c in df.columns],
        *[F.when(near, F.col(prefix + c)).alias(prefix + c) for c in carried])


def ahead_within(df: DataFrame, keys: Sequence[str], steps: int, cols: Sequence[str],
                 within: int, chunk_seconds: int, prefix: str = "ahead_", ts: str = "ts",
                 seq: str = "seq") -> DataFrame:
    """Add the columns of the row ``steps`` places later when it is less than ``within`` s away.

    Like ``lead(c, steps)`` over ``(ts, seq)`` per key, but the columns are null when
    that row is ``within`` seconds or more later. Every row goes to its own slice and to
    the earlier slices ending less than ``within`` seconds before it, so each slice's
    window sees the rows that can follow its own within the bound.
    """
    keys = list(keys)
    spread = df.select("*", F.posexplode(_halo_slices(F.col(ts), chunk_seconds, within, False))
                       .alias("_copy", SLICE))
    w = Window.partitionBy(*keys, SLICE).orderBy(ts, seq)
    led = spread.select("*", *[F.lead(c, steps).over(w).alias(prefix + c) for c in [ts] + list(cols)])
    near = (F.unix_micros(F.col(prefix + ts)) - F.unix_micros(F.col(ts))) < within * 1_000_000
    out_cols = [ts] + [c for c in cols if c != ts]
    return led.where(F.col("_copy") == 0).select(
        *[F.col(c) for c in df.columns],
        *[F.when(near, F.col(prefix + c)).alias(prefix + c) for c in out_cols])


def running_max_before(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                       slice_by: str, chunk_seconds: int, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the key's earlier rows in ``order``.

    Null for a key's first row. Rows are sliced by the timestamp ``slice_by`` (which
    must be the first ``order`` column); within a slice a running window gives the
    maximum so far, and the maximum of all earlier slices comes from a per-slice
    summary whose window is one row per slice.
    """
    keys = list(keys)
    sliced = df.withColumn(SLICE, slice_of(F.col(slice_by), chunk_seconds))
    w = Window.partitionBy(*keys, SLICE).orderBy(*order)
    staged = sliced.select(
        "*",
        F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_in_before"),
    )
    summary = sliced.groupBy(*keys, SLICE).agg(F.max(value).alias("_slice_max"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, SLICE, F.max("_slice_max").over(earlier).alias("_carry"))
    joined = staged.join(carry, on=keys + [SLICE], how="left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.greatest(F.col("_in_before"), F.col("_carry")).alias(name))


def rank_by_value(df: DataFrame, keys: Sequence[str], value: str, width: float,
                  name: str = "rank", tiebreak: str = "seq") -> DataFrame:
    """Add the 1-based rank of each row within its key in ``(value, tiebreak)`` order.

    The value range is cut into slices of ``width``; rows are numbered inside their
    slice and offset by the number of the key's rows in lower slices, which comes from
    a per-slice count. A key with very many rows spreads over its value slices.
    """
    keys = list(keys)
    vslice = F.floor(F.col(value) / F.lit(width)).cast("bigint")
    sliced = df.withColumn(SLICE, vslice)
    w = Window.partitionBy(*keys, SLICE).orderBy(value, tiebreak)
    numbered = sliced.withColumn("_rn", F.row_number().over(w))
    counts = sliced.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, SLICE, "_n",
                            F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_off"))
    return (numbered.join(offsets.drop("_n"), on=keys + [SLICE], how="inner")
            .select(*[F.col(c) for c in df.columns],
                    (F.col("_off") + F.col("_rn")).cast("bigint").alias(name)))


def near_slices(ts: Column, chunk_seconds: int, reach: int) -> Column:
    """The row's own slice first, then every slice within ``reach`` seconds either way."""
    fwd = _halo_slices(ts, chunk_seconds, reach, True)
    back = _halo_slices(ts, chunk_seconds, reach, False)
    return F.concat(fwd, F.slice(back, 2, F.greatest(F.size(back) - 1, F.lit(0))))
