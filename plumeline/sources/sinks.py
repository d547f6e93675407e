"""Table sinks with rerun-safe semantics on plain Parquet.

* ``append_new`` appends only rows whose key is not yet in the table. It compares them
  with the stored rows of the partitions that the new rows fall in. Re-running a job, or retrying it after a failure, adds nothing
  twice; a failed write is rolled back by Spark's commit protocol.
* ``SnapshotTable`` keeps a table that is replaced as a whole, such as the station
  status table. Each write goes to a new ``version=N`` folder; a version counts only
  once Spark has committed it (its ``_SUCCESS`` marker exists), so readers see either
  the old or the new table, never a partial one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def append_new(df: DataFrame, path: str, key: Sequence[str],
               partition_by: Sequence[str] = ()) -> int | None:
    """Append the rows of ``df`` whose ``key`` is not in the table at ``path`` yet.

    ``key`` holds the ``partition_by`` columns. Their values in ``df`` (days, so few) become a
    filter on the partitions of the table, so an append reads no more than it writes to.
    """
    spark = df.sparkSession
    new = df
    if table_exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path).select(*key)
        for column in partition_by:
            touched = [row[0] for row in df.select(column).distinct().collect()]
            existing = existing.where(F.col(column).isin(touched))
        new = df.join(existing, on=list(key), how="left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return None


def write_note(spark: SparkSession, folder: str, number: int, note: dict) -> None:
    """Commit a small numbered JSON file; it appears whole or not at all."""
    fs, target = _fs(spark, f"{folder.rstrip('/')}/{number}.json")
    _, draft = _fs(spark, f"{folder.rstrip('/')}/.{number}-{uuid.uuid4().hex}")
    stream = fs.create(draft, True)
    stream.write(bytearray(json.dumps(note).encode()))
    stream.close()
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(draft, target):
        raise OSError(f"could not commit {target}")


def read_note(spark: SparkSession, folder: str, number: int) -> dict | None:
    """The note with this number, if it was committed."""
    fs, path = _fs(spark, f"{folder.rstrip('/')}/{number}.json")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return json.loads(text)


def latest_note(spark: SparkSession, folder: str) -> dict | None:
    """The committed note with the greatest number."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    numbers = [int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()]
    return read_note(spark, folder, max(numbers)) if numbers else None


class SnapshotTable:
    """A table replaced atomically by writing whole new versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("version=") and name[8:].isdigit():
                if fs.exists(status.getPath().suffix("/_SUCCESS")):
                    out.append(int(name[8:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/version={versions[-1]}")

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        versions = self.versions()
        nxt = (versions[-1] + 1) if versions else 1
        df.write.mode("overwrite").parquet(f"{self.path}/version={nxt}")
        return nxt


def write_json_document(objects: DataFrame, path: str) -> None:
    """Write a ``json`` column of objects as one JSON array, replacing the last one.

    The part files, read in the order of their names, are the document: the first line opens
    the array, the last closes it, and every object but the first follows a comma. Spark sorts
    and writes the parts in parallel.
    """
    marked = objects.select("json", F.monotonically_increasing_id().alias("row")).checkpoint(eager=True)
    first = marked.agg(F.min("row").alias("first"))
    comma = F.when(F.col("row") > F.col("first"), ",").otherwise("")
    lines = marked.join(F.broadcast(first), F.col("row") >= F.col("first")).select(
        F.lit(1).alias("part"), "row", F.concat(comma, "json").alias("value"))
    ends = objects.sparkSession.createDataFrame([(0, 0, "["), (2, 0, "]")], "part int, row long, value string")
    lines.unionByName(ends).orderBy("part", "row").select("value").write.mode("overwrite").text(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the committed ``batch_id=N`` folders under ``path``, in order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and name[9:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[9:]))
    return sorted(out)


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Sizes and modification times of the files under ``path``; changes when they do."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ()
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        status = it.next()
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


class UpsertTable:
    """A keyed table upserted by micro-batches on plain Parquet.

    Each batch writes only its changed rows to ``deltas/batch_id=N`` (rewritten if the
    batch runs again). The current table is the initial table plus all deltas, reduced
    to the winning row per key: the one with the greatest ``order`` struct, so replaying
    deltas in any order gives the same table. Every ``compact_every`` batches the current
    table is written as a new base (``base/version=N``), and later reads start there, so
    a read costs the base plus a bounded number of small deltas rather than one full
    rewrite of the table per batch.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Column,
                 columns: Sequence[str], initial: DataFrame | None = None,
                 compact_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key, self.order, self.columns = key, order, list(columns)
        self.initial = initial
        self.compact_every = compact_every
        self.bases = SnapshotTable(spark, f"{self.path}/base")

    def _rows(self, upto: int | None, base_below: int | None = None) -> DataFrame | None:
        versions = [v for v in self.bases.versions() if (upto is None or v <= upto)
                    and (base_below is None or v < base_below)]
        base = (self.spark.read.parquet(f"{self.bases.path}/version={versions[-1]}")
                if versions else self.initial)
        since = versions[-1] if versions else -1
        deltas = [b for b in list_batches(self.spark, f"{self.path}/deltas")
                  if b > since and (upto is None or b <= upto)]
        parts = [] if base is None else [base.select(*self.columns)]
        if deltas:
            d = self.spark.read.parquet(f"{self.path}/deltas").where(
                F.col("batch_id").isin(deltas)).select(*self.columns)
            parts.append(d)
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows

    def current(self, upto: int | None = None, base_below: int | None = None) -> DataFrame | None:
        rows = self._rows(upto, base_below)
        if rows is None:
            return None
        others = [c for c in self.columns if c != self.key]
        best = rows.groupBy(self.key).agg(
            F.max(F.struct(self.order.alias("_order"), *[F.col(c) for c in others])).alias("_b"))
        return best.select(self.key, *[F.col("_b")[c].alias(c) for c in others])

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        changes.select(*self.columns).write.mode("overwrite") \
            .parquet(f"{self.path}/deltas/batch_id={batch_id}")
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.current(upto=batch_id, base_below=batch_id).write.mode("overwrite") \
                .parquet(f"{self.bases.path}/version={batch_id}")
