"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A vector is turned by a pseudo-rotation, three rounds of random signs and a Hadamard transform,
and falls into the bucket of the signed axis it then lies closest to. Every table has its own
rotations. Near vectors tend to share a bucket, and where they do not, the other one is mostly
in a bucket whose axis is almost as close: a query therefore probes its ``probes`` closest axes
in each table.

The tables move a vector as one byte per component. Each bucket returns the few best candidates
by these codes; the best of all buckets are then scored exactly on the original vectors. Large
buckets are compared in parts, so no task holds more than ``part_rows`` vectors and
``part_queries`` queries, however alike the vectors are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.session import stage


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of every row; the width is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(count, width)
        half *= 2
    return rows / np.sqrt(width)


def axis_scores(units: np.ndarray, table: int, step: int) -> np.ndarray:
    """How closely each unit vector points along each signed axis after one rotation.

    Column ``2 i`` is the axis ``i``, column ``2 i + 1`` its opposite.
    """
    width = 1 << max(0, units.shape[1] - 1).bit_length()
    turned = np.pad(units, ((0, 0), (0, width - units.shape[1])))
    signs = np.random.default_rng([table, step]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        turned = hadamard(turned * flips)
    return np.stack([turned, -turned], 2).reshape(len(units), -1)


def closest_buckets(units: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` closest buckets of each vector, best first.

    With several ``hashes`` a bucket is one axis of each; its closeness is the sum of theirs.
    """
    buckets, scores = np.zeros((len(units), 1), np.int64), np.zeros((len(units), 1))
    for step in range(hashes):
        own = axis_scores(units, table, step)
        axes = np.argsort(-own, axis=1, kind="stable")[:, :probes]
        joint = scores[:, :, None] + np.take_along_axis(own, axes, 1)[:, None, :]
        names = buckets[:, :, None] * own.shape[1] + axes[:, None, :]
        joint, names = joint.reshape(len(units), -1), names.reshape(len(units), -1)
        best = np.argsort(-joint, axis=1, kind="stable")[:, :probes]
        scores, buckets = np.take_along_axis(joint, best, 1), np.take_along_axis(names, best, 1)
    return buckets


def _pack(units: np.ndarray) -> list[bytes]:
    """One byte per component, after the scale as a 32-bit float."""
    scales = (np.abs(units).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    return [scale.tobytes() + code.tobytes() for scale, code in zip(scales, codes)]


def _unpack(codes: pa.ChunkedArray) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].copy().view(np.int8).astype(np.float32) * raw[:, :4].copy().view(np.float32)


def _hash_batches(batches: Iterable[pa.RecordBatch], tables: int, hashes: int, probes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            values = np.asarray(part.column("values").flatten(), np.float64).reshape(part.num_rows, -1)
            values = values / np.abs(values).max(axis=1, keepdims=True)
            units = values / np.linalg.norm(values, axis=1, keepdims=True)
            near = np.stack([closest_buckets(units, t, hashes, probes) for t in range(tables)], 1)
            asks = part.column("asks").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(_pack(units), pa.binary()),
                 pa.array(list(near[:, :, 0]), pa.list_(pa.int64())),
                 pa.array([list(b) if a else None for a, b in zip(asks, near)], pa.list_(pa.list_(pa.int64())))],
                [*part.schema.names, "code", "buckets", "probes"])


def _best_of_bucket(vectors: pa.Table, queries: pa.Table, keep: int) -> pa.Table:
    """The ``keep`` candidates of each query with the best codes; ties go to the smaller id."""
    asks, rows, scores = [], [], []
    if vectors.num_rows and queries.num_rows:
        vectors = vectors.sort_by("vec_id")
        numbers = vectors["row"].to_numpy()
        near = _unpack(queries["code"]) @ _unpack(vectors["code"]).T
        own = queries["row"].to_numpy()
        near[own[:, None] == numbers] = -np.inf
        kth = np.partition(near, -keep, axis=1)[:, -keep] if len(numbers) > keep else np.full(len(own), -2.0)
        for ask, line, least in zip(own, near, kth):
            found = np.flatnonzero(line >= max(least, -2))
            found = found[np.argsort(-line[found], kind="stable")[:keep]]
            asks.append(np.full(len(found), ask))
            rows.append(numbers[found])
            scores.append(line[found])
    flat = lambda parts, kind: pa.array(np.concatenate([np.empty(0, kind), *parts]).astype(kind))
    return pa.table({"ask": flat(asks, np.int64), "row": flat(rows, np.int64), "near": flat(scores, np.float32)})


def _search(index: DataFrame, probes: DataFrame, keep: int, part_rows: int, part_queries: int) -> DataFrame:
    """Let every probe meet the vectors of its bucket: ``ask, row, near``."""
    bucket = ["size", "table", "bucket"]
    sizes = index.groupBy(bucket).agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts")).join(
        probes.groupBy(bucket).agg(F.ceil(F.count(F.lit(1)) / part_queries).alias("query_parts")), bucket)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("row"), count)
    keys = [*bucket, "part", "query_part"]
    # Both sides stem from one table; new names tell Spark their columns apart.
    fresh = lambda table, *columns: table.select(*(F.col(c).alias(c) for c in (*keys, *columns)))
    vectors = index.join(sizes, bucket).withColumn("part", own("parts")).withColumn("query_part", every("query_parts"))
    queries = probes.join(sizes, bucket).withColumn("query_part", own("query_parts")).withColumn("part", every("parts"))
    return fresh(vectors, "row", "vec_id", "code").groupBy(keys).cogroup(
        fresh(queries, "row", "code").groupBy(keys)).applyInArrow(
        partial(_best_of_bucket, keep=keep), "ask long, row long, near float")


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 5, tables: int = 4, probes: int = 32,
                       hashes: int = 1, shortlist: int = 20, part_rows: int = 20_000,
                       part_queries: int = 1_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other rows found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored. ``score`` is the
    cosine of the original vectors in double precision, ties go to the smaller ``vec_id``. A
    query whose buckets hold fewer than ``k`` others is compared with every row, so it gets
    ``k`` neighbours whenever there are as many. Rows without an id, and vectors that are null,
    empty, zero or hold a null or non-finite component, take no part; vectors of different
    lengths never meet. A repeated row is a row of its own: it can be found by its twins.

    One more of ``hashes`` divides the buckets by twice the number of dimensions; it pays off
    when buckets hold millions of vectors, with ``probes`` raised to keep the recall.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    sound = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
                          & F.exists("embedding", lambda x: x != 0)).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.col("embedding").alias("values"))
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([*sound.schema.fields, T.StructField("code", T.BinaryType()),
                           T.StructField("buckets", longs), T.StructField("probes", T.ArrayType(longs))])
    rows = stage(sound.mapInArrow(partial(_hash_batches, tables=tables, hashes=hashes, probes=probes), schema),
                 "hashed-vectors")

    index = rows.select("row", "vec_id", "size", "code", F.posexplode("buckets").alias("table", "bucket"))
    asked = rows.where("asks").select("row", "size", "code", F.posexplode("probes").alias("table", "near"))
    search = partial(_search, keep=k + 3, part_rows=part_rows, part_queries=part_queries)
    found = stage(search(index, asked.withColumn("bucket", F.explode("near")).drop("near")), "candidates")

    # Queries with too few candidates meet every bucket of the first table.
    enough = found.groupBy("ask").agg(F.count_distinct("row").alias("n")).where(F.col("n") >= k)
    lacking = rows.where("asks").join(enough, F.col("row") == F.col("ask"), "left_anti").select("row", "size", "code")
    first = index.where("table = 0")
    everywhere = lacking.join(first.select("size", "table", "bucket").distinct(), "size")
    found = found.unionByName(search(first, everywhere)).groupBy("ask", "row").agg(F.max("near").alias("near"))

    by_code = Window.partitionBy("ask").orderBy(F.desc("near"), "row")
    best = found.withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= max(shortlist, k))
    values = F.transform("values", lambda x: x.cast("double"))
    queries = rows.where("asks").select(F.col("row").alias("ask"), F.col("vec_id").alias("query_id"), values.alias("a"))
    pairs = best.join(rows.select("row", "vec_id", values.alias("b")), "row").join(queries, "ask")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    cosine = dot("a", "b") / (F.sqrt(dot("a", "a")) * F.sqrt(dot("b", "b")))
    scored = pairs.select("ask", "query_id", "vec_id", cosine.alias("score"))
    nearest = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
