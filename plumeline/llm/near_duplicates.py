"""Near-duplicate documents: a similarity join on word shingles along chosen paths.

Two documents are linked when the Jaccard similarity of their five-word shingles is at least
0.8. Documents with the same shingles form one set, joined once whatever its number of copies.

Each run of the join splits the sets recursively. A set picks one of its shingles by a hash
seeded with the path taken so far and goes on along that shingle; two sets pick the same one
with a probability equal to their similarity. After ``depth`` splits the sets that are still
together form small buckets, whose pairs are compared exactly. Independent runs are repeated
until a pair at the threshold meets with probability ``recall``.

Large buckets are compared in blocks, so no task holds more than two blocks of sets. A pair
that meets in several runs counts in the first. Tasks return link counts and one edge per set,
not pairs, so a group of n near copies gives about n rows.
"""

from __future__ import annotations

import math
import re
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.llm.texts import Memo, built, text_slices
from plumeline.operators.graph import least_members
from plumeline.session import checkpoint_dir, stage

_WORD = re.compile(r"\w+")
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _word_codes() -> Memo:
    return Memo(lambda words: map(xxhash.xxh3_64_intdigest, words), room=32_000_000)


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` lower-case words.

    A text with fewer words has one shingle of them all, one without words has none.
    """
    split = [_WORD.findall(text.lower()) for text in texts]
    known = built(_word_codes).learn(chain.from_iterable(split))
    sets = []
    for words in split:
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(width, len(codes))
        runs = np.zeros(max(0, len(codes) - size + 1) if size else 0, np.uint64)
        for i in range(size):
            runs = runs * _STEP + codes[i:len(codes) - size + 1 + i]
        sets.append(np.unique(_mixed(runs)))
    return sets


def chosen_paths(shingles: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """Where one set ends in each run: a number that names the shingles picked on the way."""
    paths = _mixed(np.arange(1, runs + 1, dtype=np.uint64) * _STEP)
    for _ in range(depth):
        order = _mixed((shingles[None, :] ^ paths[:, None]) * _STEP)
        paths = _mixed(paths * _STEP + shingles[order.argmin(axis=1)])
    return paths


def _sketch_batches(batches, width: int, runs: int, depth: int):
    for batch in text_slices(batches):
        sets = shingle_sets(pc.fill_null(batch.column("text"), "").to_pylist(), width)
        digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        paths = [chosen_paths(s, runs, depth).view(np.int64) if len(s) else None for s in sets]
        # Half of each hash tells the shingles of two documents apart.
        short = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(digests, pa.binary()), pa.array(paths, pa.list_(pa.int64())),
             pa.array(short, pa.binary())], ["key", "digest", "paths", "shingles"])


def overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of shared members of every left with every right set, some columns at a time."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    owner, member = owner[shared[member]], number[member[shared[member]]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    result = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), columns):
        low, high = np.searchsorted(member, (start, start + columns))
        there = np.zeros((len(sets), columns), np.float32)
        there[owner[low:high], member[low:high] - start] = 1
        result += there[:len(left)] @ there[len(left):].T
    return result


def _link_block(table: pa.Table, threshold: float) -> pa.Table:
    """Links among the sets of one block, or between those of two blocks of a bucket."""
    nodes, copies = (table[c].to_numpy() for c in ("node", "copies"))
    run, block = table["run"][0].as_py(), table["block"].to_numpy()
    paths = np.array(table["paths"].to_pylist(), np.int64).reshape(len(nodes), -1)
    sets = [np.frombuffer(s.as_buffer(), np.uint32) for s in table["shingles"]]
    sizes = np.array([len(s) for s in sets])
    first = block == block.min()
    a = np.flatnonzero(first)
    b = a if first.all() else np.flatnonzero(~first)
    shared = overlaps([sets[i] for i in a], [sets[i] for i in b])
    similar = shared * (1 + threshold) >= threshold * (sizes[a][:, None] + sizes[b]) - 1e-6
    similar &= nodes[a][:, None] != nodes[b]
    new = similar.copy()
    for earlier in range(run):
        new &= paths[a, earlier][:, None] != paths[b, earlier]
    links = np.zeros(len(nodes), np.int64)
    links[a] += new @ copies[b]
    if b is not a:
        links[b] += new.T @ copies[a]
    # The least node that each set reaches within the task.
    root, before = nodes.copy(), None
    far = np.iinfo(np.int64).max
    while before is None or (root != before).any():
        before = root.copy()
        root[a] = np.minimum(root[a], np.where(similar, root[b], far).min(axis=1, initial=far))
        root[b] = np.minimum(root[b], np.where(similar.T, root[a], far).min(axis=1, initial=far))
    linked = (links > 0) | (root < nodes)
    return pa.table({"node": nodes[linked], "links": links[linked], "root": root[linked]})


def near_duplicates(documents: DataFrame, key: str = "doc_id", width: int = 5, threshold: float = 0.8,
                    recall: float = 0.9999, depth: int = 3, block_sets: int = 500) -> DataFrame:
    """One row per document: ``key, class_id, n_links``.

    Linked documents, directly or through others, share a ``class_id``, the smallest key among
    them. ``n_links`` counts the other documents at or above the threshold, copies included.
    Words are runs of letters and digits in lower case. Rows whose text is null or has no word
    are linked to nothing: their class is their own key. Repeated rows are copies of each other;
    a row without a key is compared like any other.
    """
    checkpoint_dir(documents.sparkSession)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** depth))
    schema = T.StructType([
        T.StructField("key", documents.schema[key].dataType), T.StructField("digest", T.BinaryType()),
        T.StructField("paths", T.ArrayType(T.LongType())), T.StructField("shingles", T.BinaryType())])
    sketches = stage(
        documents.select(F.col(key).alias("key"), "text").mapInArrow(
            partial(_sketch_batches, width=width, runs=runs, depth=depth), schema)
        .withColumn("row", F.monotonically_increasing_id()), "shingle-sets")

    # One node per distinct set; its row number names it.
    sets = stage(sketches.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("key").alias("first_key"),
        *(F.min(F.get("paths", F.lit(r))).alias(f"p{r}") for r in range(runs))), "distinct-sets")
    ends = sets.select("node", "copies", F.array(*(f"p{r}" for r in range(runs))).alias("paths"))
    # Only a set's number goes along its paths; what it holds is fetched where it meets another.
    spread = ends.select("node", F.posexplode("paths").alias("run", "path"))
    met = spread.groupBy("run", "path").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("blocks"),
                                            F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    meetings = stage(spread.join(met, ["run", "path"]).join(ends, "node"), "meetings")
    # A bucket whose sets all met in one earlier run has nothing new to compare.
    known = F.lit(False)
    for r in range(runs):
        ending = F.get("paths", F.lit(r))
        known |= (F.lit(r) < F.col("run")) & (F.min(ending) == F.max(ending))
    buckets = meetings.groupBy("run", "path").agg(known.alias("known")).where("not known").select("run", "path")
    members = meetings.join(buckets, ["run", "path"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    shingles = sketches.select(F.col("row").alias("node"), "shingles")
    pairs = members.join(shingles, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(block: pa.Table) -> pa.Table:
        return _link_block(block, threshold)

    links = stage(pairs.groupBy("run", "path", "low", "high").applyInArrow(
        compare, "node long, links long, root long"), "links")

    roots = least_members(links.where("root < node").select(F.col("node").alias("hi"), F.col("root").alias("lo")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = sets.select("digest", "node", "copies", "first_key").join(counts, "node", "left").join(
        roots.withColumnRenamed("v", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = grouped.groupBy("root").agg(F.min("first_key").alias("class_id"))
    joined = grouped.join(classes, "root").select(
        "digest", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sketches.select("key", "digest").join(joined, "digest", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
