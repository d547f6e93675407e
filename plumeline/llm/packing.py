"""Packing of tokenized documents into training sequences of one window length.

A document longer than the window first fills whole windows; what remains of it is shorter
than a window. The remains are packed by a plan made from nothing but their length histogram,
which has at most one bin per token of the window whatever the size of the corpus:

1. Shallow combinations that fill a window exactly are enumerated: some copies of one length,
   alone or with one piece of another length.
2. Non-negative least squares finds how often to repeat each combination so that together
   they use up the histogram.
3. The repeat counts are rounded down to what the histogram holds, and the combinations then
   take greedily what they can of the rest.
4. Lengths still left over are laid end to end and cut at window edges. The final, partly
   filled window is cut into powers of two, which need no padding.

Tasks then place every document by the rank of its remainder among those of equal length.
The ranks come from counts per task, so no length is ever gathered in one place.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.llm.texts import WHITE_SPACE, Memo, built, join_distinct, text_slices
from plumeline.session import stage

_WORDS = re.compile(f"[^{WHITE_SPACE}]+")


def _byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


#: Room in a worker for the ids of words it has met.
MEMO_BYTES = 112_000_000


class WordEncoder:
    """Token ids of texts, by a tokenizer that drops white space and joins nothing over it.

    Most of a tokenizer's time goes into normalizing and cutting each word, so for the usual
    steps (NFC, lower case, a split pattern, byte letters) that is done here, and the
    tokenizer's model merges each distinct part once. Other words take the whole tokenizer.
    """

    def __init__(self, tokenizer: str, memo_bytes: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        config = json.loads(tokenizer)
        steps = [[step["type"] for step in (config[key] or {}).get(inner, ())]
                 for key, inner in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.split = None
        if steps == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]:
            self.split = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # Added tokens are matched before all else; a sigma's lower case depends on its place.
        apart = [re.escape(token["content"]) for token in config["added_tokens"]]
        self.special = re.compile("|".join([*apart, "\u03a3"])).search
        self.letters = {ord(chr(b)): letter for b, letter in _byte_letters().items()}
        self.parts = Memo(self._merge_parts, room=min(memo_bytes, 32_000_000))
        self.words = Memo(self._encode_words, room=memo_bytes)

    def _parts(self, word: str) -> list[str]:
        word = (word if word.isascii() else unicodedata.normalize("NFC", word)).lower()
        return [word] if word.isalpha() else self.split(word)

    def _merge_parts(self, parts: list[str]):
        merge = self.tokenizer.model.tokenize
        for part in parts:
            written = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            yield np.array([token.id for token in merge(written)], np.int32).tobytes()

    def _encode_words(self, words: list[str]):
        plain = {}
        if self.split:
            plain = {word: self._parts(word) for word in words if word.isprintable() and not self.special(word)}
        known = self.parts.learn(chain.from_iterable(plain.values()))
        for word in words:
            if word in plain:
                yield b"".join(map(known.__getitem__, plain[word]))
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                yield np.array(ids, np.int32).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of every text, followed by ``end_id``."""
        if pc.any(pc.match_substring_regex(texts, "[\\x1c-\\x1f]")).as_py():  # to Arrow these are white space
            split = pa.array(map(_WORDS.findall, texts.to_pylist()), pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        return join_distinct(split, lambda words: map(self.words.learn(words).__getitem__, words), end_id)


def _encode_batches(batches, tokenizer: str, end_id: int, memo_bytes: int = MEMO_BYTES):
    encoder = built(WordEncoder, tokenizer, memo_bytes)
    for batch in text_slices(batches, most_bytes=2 << 20):
        ids = encoder.encode(pc.fill_null(batch.column("text"), ""), end_id)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])


def encode_documents(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, followed by ``end_id``.

    ``tokenizer_path`` names a tokenizer in JSON whose pre-tokens hold no white space; the
    driver reads it and sends it to the tasks. A null text counts as empty.
    """
    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    run = partial(_encode_batches, tokenizer=Path(tokenizer_path).read_text(encoding="utf-8"),
                  end_id=end_id)
    return documents.select("doc_id", "text").mapInArrow(run, schema)


@dataclass
class PackingPlan:
    """Where the ranks of each length go. Runs are ordered by (length, first rank).

    A run of ``per`` > 0 puts ``per`` pieces in each of its sequences, from ``offset`` on. A
    run with ``per`` 0 lies in the end-to-end stream, from position ``offset`` on, and the
    stream's windows and final powers of two begin at ``edges``.
    """

    keys: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    per: np.ndarray
    window: int
    edges: np.ndarray
    stream_from: int
    sequences: int

    def pieces(self, length: int, rank: int):
        """``(start, size, sequence, offset)`` of each piece of one remainder."""
        run = int(np.searchsorted(self.keys, _key(length, rank), side="right")) - 1
        nth = _key(length, rank) - int(self.keys[run])
        if per := int(self.per[run]):
            yield 0, length, int(self.sequence[run]) + nth // per, int(self.offset[run]) + nth % per * length
            return
        at, done = int(self.offset[run]) + nth * length, 0
        while done < length:
            full = int(self.edges[0]) // self.window
            number = min(at // self.window, full)
            begin, stop = number * self.window, (number + 1) * self.window
            if number == full:
                tail = int(np.searchsorted(self.edges, at, side="right"))
                begin, stop = int(self.edges[tail - 1]), int(self.edges[tail])
                number += tail - 1
            size = min(length - done, stop - at)
            yield done, size, self.stream_from + number, at - begin
            at, done = at + size, done + size


def _key(length: int, rank: int) -> int:
    return (length << 48) + rank


def solve_repeats(counts: np.ndarray, copies: np.ndarray, main: np.ndarray, extra: np.ndarray,
                  rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to repeat each combination.

    Combination ``i`` uses ``copies[i]`` pieces of length ``main[i]`` and one of length
    ``extra[i]`` (0: none). The multiplicative updates of Lee and Seung keep the solution
    non-negative and lower the squared distance to the histogram ``counts`` in each round.
    """
    has_extra = extra > 0
    gathered = lambda values: copies * values[main] + has_extra * values[extra]
    used = lambda x: (np.bincount(main, copies * x, len(counts))
                      + np.bincount(extra, has_extra * x, len(counts)))
    wanted, repeats = gathered(counts), np.minimum(counts[main] / copies, np.where(has_extra, counts[extra], np.inf))
    for _ in range(rounds):
        repeats *= wanted / np.maximum(gathered(used(repeats)), 1e-12)
    return repeats


def plan_packing(histogram: dict[int, int], window: int) -> PackingPlan:
    """The plan for ``histogram`` (count by length, lengths from 1 to ``window`` - 1)."""
    left = np.zeros(window + 1)
    for length, count in histogram.items():
        left[length] = count
    # Every number of copies of every length present, with the one length that completes it.
    lengths = np.flatnonzero(left)
    most = np.minimum(window // np.maximum(lengths, 1), left[lengths]).astype(np.int64)
    main = np.repeat(lengths, most)
    copies = np.arange(len(main)) - np.repeat(np.cumsum(most) - most, most) + 1
    extra = window - copies * main
    keep = ((extra == 0) | (left[extra] > 0)) & ((copies > 1) | (extra <= main) | (extra == 0))
    main, copies, extra = main[keep], copies[keep], extra[keep]
    repeats = np.floor(solve_repeats(left, copies, main, extra) + 1e-6) if len(main) else np.empty(0)

    runs, taken, sequences = [], np.zeros(window + 1, np.int64), 0
    order = np.lexsort((-main, -repeats))
    for limits in (repeats, np.full(len(main), np.inf)):
        for i in order:
            a, k, b = int(main[i]), int(copies[i]), int(extra[i])
            need = k + (a == b)
            times = min(limits[i], left[a] // need, left[b] if b and a != b else np.inf)
            if times < 1:
                continue
            times = int(times)
            runs.append((_key(a, int(taken[a])), sequences, 0, need))
            taken[a] += times * need
            left[a] -= times * need
            if b and a != b:
                runs.append((_key(b, int(taken[b])), sequences, a * k, 1))
                taken[b] += times
                left[b] -= times
            sequences += times
    stream = 0
    for length in np.flatnonzero(left)[::-1].tolist():
        runs.append((_key(length, int(taken[length])), 0, stream, 0))
        stream += length * int(left[length])
    tail = stream % window
    edges = np.cumsum([stream - tail, *(1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1)])
    runs.sort()
    keys, sequence, offset, per = np.array(runs, np.int64).reshape(-1, 4).T
    return PackingPlan(keys, sequence, offset, per, window, edges, sequences,
                       sequences + stream // window + len(edges) - 1)


def _ranked_batches(batches: Iterable[pa.RecordBatch], window: int):
    """Add to each row its task and its places among the task's rows."""
    task = TaskContext.get().partitionId()
    seen, windows = np.zeros(window, np.int64), 0
    for batch in batches:
        sizes = pc.list_value_length(batch.column("ids")).to_numpy(zero_copy_only=False)
        rest, nth, before = sizes % window, [], []
        for size, short in zip(sizes.tolist(), rest.tolist()):
            nth.append(int(seen[short]))
            before.append(windows)
            seen[short] += 1
            windows += size // window
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(sizes, pa.int64()), pa.array(rest, pa.int32()),
             pa.array([task] * len(nth), pa.int32()), pa.array(nth, pa.int64()), pa.array(before, pa.int64())],
            [*batch.schema.names, "doc_tokens", "_rest", "_task", "_nth", "_windows"])


def _place_batches(batches: Iterable[pa.RecordBatch], plan: PackingPlan, with_tokens: bool):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kinds = [None, *[pa.int64()] * 6]
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            lists = part.column("ids")
            bounds = lists.offsets.to_numpy()
            values = lists.values.to_numpy()
            rows, source, spans = [], [], []
            columns = [part.column(c).to_pylist() for c in ("doc_tokens", "_rest", "_rank", "_task", "_windows")]
            for i, (size, rest, rank, task, windows) in enumerate(zip(*columns)):
                # Whole windows are numbered above the planned sequences, by task.
                first = plan.sequences + (task << 40) + windows
                pieces = [(w * plan.window, plan.window, first + w, 0) for w in range(size // plan.window)]
                if rest:
                    pieces += [(size - rest + start, length, sequence, offset)
                               for start, length, sequence, offset in plan.pieces(rest, rank)]
                for start, length, sequence, offset in pieces:
                    begin = int(bounds[i]) + start
                    ids = values[begin:begin + length]
                    rows.append((start, length, zlib.crc32(ids.astype("<u4").tobytes()), size, sequence, offset))
                    source.append(i)
                    spans.append(ids)
            out = [part.column("doc_id").take(pa.array(source, pa.int64())),
                   *(pa.array(c, k) for c, k in zip(zip(*rows), kinds[1:]))]
            if with_tokens:
                offsets = np.cumsum([0, *map(len, spans)]).astype(np.int32)
                out.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(spans))))
            yield pa.RecordBatch.from_arrays(out, names + ["tokens"] * with_tokens)


def pack(encoded: DataFrame, window: int = 4096, with_tokens: bool = True) -> DataFrame:
    """One row per piece of a document: which tokens of it lie where in which sequence.

    ``encoded`` has ``doc_id`` and ``ids``, every list non-empty. Returns ``doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset`` and, unless switched off, the piece's
    ``tokens``. The pieces of a sequence cover it from 0 without a gap; a sequence is a whole
    window or a power of two shorter than one. Each row is a document of its own, so repeated
    rows and null ids are packed like any others; an empty table gives no pieces.
    """
    ranked = encoded.select("doc_id", "ids").mapInArrow(
        partial(_ranked_batches, window=window), _ranked_schema(encoded.schema["doc_id"]))
    return _place(ranked, window, with_tokens)


def _encode_and_rank(batches, tokenizer: str, end_id: int, window: int, memo_bytes: int):
    return _ranked_batches(_encode_batches(batches, tokenizer, end_id, memo_bytes), window)


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096,
                   with_tokens: bool = True, memo_bytes: int = MEMO_BYTES) -> DataFrame:
    """``pack`` of what ``encode_documents`` returns.

    Texts are encoded and ranked by the same Python worker, so a core holds the tokenizer and
    its memo once. With fewer ``memo_bytes`` a worker needs less memory and more time.
    """
    run = partial(_encode_and_rank, tokenizer=Path(tokenizer_path).read_text(encoding="utf-8"),
                  end_id=end_id, window=window, memo_bytes=memo_bytes)
    ranked = documents.select("doc_id", "text").mapInArrow(run, _ranked_schema(documents.schema["doc_id"]))
    return _place(ranked, window, with_tokens)


def _ranked_schema(doc_id: T.StructField) -> T.StructType:
    return T.StructType([T.StructField("doc_id", doc_id.dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
                         T.StructField("doc_tokens", T.LongType()), T.StructField("_rest", T.IntegerType()),
                         T.StructField("_task", T.IntegerType()), T.StructField("_nth", T.LongType()),
                         T.StructField("_windows", T.LongType())])


def _place(ranked: DataFrame, window: int, with_tokens: bool) -> DataFrame:
    # The staged rows keep their ranks even if a task runs again later.
    ranked = stage(ranked, "ranked-tokens")
    counts = ranked.where("_rest > 0").groupBy("_rest", "_task").agg(F.count(F.lit(1)).alias("_count"))
    counts = stage(counts, "length-counts")
    histogram = {r["_rest"]: r["n"] for r in counts.groupBy("_rest").agg(F.sum("_count").alias("n")).collect()}
    plan = plan_packing(histogram, window)
    earlier = Window.partitionBy("_rest").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_rest", "_task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_first"))
    placed = ranked.join(first, ["_rest", "_task"], "left").withColumn(
        "_rank", F.coalesce("_first", F.lit(0)) + F.col("_nth"))
    fields = [T.StructField(n, T.LongType())
              for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    tokens = [T.StructField("tokens", T.ArrayType(T.IntegerType()))] if with_tokens else []
    return placed.select("doc_id", "ids", "doc_tokens", "_rest", "_rank", "_task", "_windows").mapInArrow(
        partial(_place_batches, plan=plan, with_tokens=with_tokens),
        T.StructType([ranked.schema["doc_id"], *fields, *tokens]))
