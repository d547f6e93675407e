"""Byte-level BPE encoding and decoding from a file of ranked byte strings.

Encoding works in two tiers. A minimal perfect hash over the vocabulary resolves a
pre-token that is a vocabulary entry with one probe. Any other pre-token is merged from its
bytes: neighbours are linked in a list, and a heap hands out the lowest-ranked pair until no
pair of neighbours is in the vocabulary.

A text is first cut before every run of white space. No pre-token crosses such a cut, so
each distinct stretch is encoded once per task.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plumeline.llm.texts import WHITE_SPACE, Memo, built, join_distinct, text_slices

#: How GPT-2 style vocabularies cut texts into pre-tokens.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_STRETCH = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_CUT = f"([^{WHITE_SPACE}])([{WHITE_SPACE}])"


class PerfectHash:
    """A minimal perfect hash: each of ``n`` keys has its own slot among ``n``.

    Keys fall into buckets by one part of their hash. From the largest bucket on, a bucket
    takes the first displacement that sends all its keys to free slots; buckets of one key
    take the slots left over, stored as negative numbers.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.shifts = [0] * max(1, self.size // 3)
        self.keys: list[bytes | None] = [None] * self.size
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            code = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(code % len(self.shifts), []).append((code, key))
        ordered = sorted(buckets.items(), key=lambda item: -len(item[1]))
        for bucket, members in ordered:
            if len(members) == 1:
                break
            shift = 1
            while True:
                slots = {self._slot(code, shift) for code, _ in members}
                if len(slots) == len(members) and all(self.keys[s] is None for s in slots):
                    break
                shift += 1
            self.shifts[bucket] = shift
            for code, key in members:
                self.keys[self._slot(code, shift)] = key
        free = (slot for slot, key in enumerate(self.keys) if key is None)
        for bucket, members in ordered:
            if len(members) == 1:
                slot = next(free)
                self.shifts[bucket], self.keys[slot] = -slot - 1, members[0][1]

    def _slot(self, code: int, shift: int) -> int:
        return hash((code, shift)) % self.size

    def find(self, key: bytes) -> int:
        """The slot of ``key``, or -1 if it is not among the keys."""
        code = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[code % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else self._slot(code, shift)
        return slot if self.keys[slot] == key else -1


class ByteBpe:
    """Encoder and decoder for one vocabulary; built once per Python worker."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in ranks_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.slots = PerfectHash(list(self.ranks))
        self.slot_ids = [self.ranks[key] for key in self.slots.keys]
        by_id = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())
        self.split = regex.compile(pattern).findall
        self.pieces = Memo(lambda pieces: map(self._encode_piece, pieces), room=48_000_000)
        self.memo = Memo(self._encode_stretches, room=96_000_000)

    def _encode_stretches(self, stretches: list[str]):
        split = [self.split(stretch) for stretch in stretches]
        known = self.pieces.learn(chain.from_iterable(split))
        for pieces in split:
            yield known[pieces[0]] if len(pieces) == 1 else b"".join(map(known.__getitem__, pieces))

    def _encode_piece(self, piece: str) -> bytes:
        """The ids, as 32-bit numbers, of one pre-token: found whole, or merged."""
        text = piece.encode("utf-8", "surrogatepass")
        slot = self.slots.find(text)
        return array("i", [self.slot_ids[slot]] if slot >= 0 else self._merge(text)).tobytes()

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked pair, leftmost first, until none is left.

        A heap entry is one number made of rank, start and stop, in this order.
        """
        rank_of, size = self.ranks.get, len(piece)
        bits = size.bit_length()
        mask = (1 << bits) - 1
        end = list(range(1, size + 2))  # a part runs from its index to its end
        before = list(range(-1, size))
        heap = [(rank << bits | i) << bits | i + 2 for i in range(size - 1)
                if (rank := rank_of(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            start, stop = entry >> bits & mask, entry & mask
            middle = end[start]
            # Entries of parts that have since grown or been swallowed are stale.
            if end[middle] != stop:
                continue
            end[start], end[middle] = stop, size  # no entry stops where index ``size`` ends
            if stop < size:
                before[stop] = start
                if (rank := rank_of(piece[start:end[stop]])) is not None:
                    heappush(heap, (rank << bits | start) << bits | end[stop])
            if (left := before[start]) >= 0 and (rank := rank_of(piece[left:stop])) is not None:
                heappush(heap, (rank << bits | left) << bits | stop)
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at:end[at]]])
            at = end[at]
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text."""
        if pc.any(pc.match_substring(texts, "\0")).as_py():
            split = pa.array(map(_STRETCH.findall, texts.to_pylist()), pa.list_(pa.string()))
        else:  # the same cuts, marked by a character that no text holds
            split = pc.split_pattern(pc.replace_substring_regex(texts, _CUT, "\\1\0\\2"), "\0")
        return join_distinct(split, lambda parts: map(self.memo.learn(parts).__getitem__, parts))

    def decode(self, ids: np.ndarray) -> bytes:
        found = self.tokens.take(pa.array(ids))
        if found.null_count:
            raise ValueError("an id is not in the vocabulary")
        # The taken strings lie end to end in the array's data buffer.
        return found.buffers()[2].to_pybytes() if len(ids) else b""


def _encode_batches(batches, ranks: bytes, pattern: str):
    codec = built(ByteBpe, ranks, pattern)
    for batch in text_slices(batches):
        ids = codec.encode(pc.fill_null(batch.column("text"), ""))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])


def _decode_batches(batches, ranks: bytes, pattern: str):
    codec = built(ByteBpe, ranks, pattern)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = [None if ids.values is None else codec.decode(ids.values.to_numpy())
                     for ids in part.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])


def encode(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, in order.

    ``ranks_path`` names a file of base64 byte strings with their ranks, read by the driver
    and sent to the tasks. Special strings in a text are ordinary text. A null or empty text
    has no ids. Repeated rows give repeated results; other columns are ignored.
    """
    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    run = partial(_encode_batches, ranks=Path(ranks_path).read_bytes(), pattern=pattern)
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that the ids stand for. Null ids stay null."""
    encoded = encoded.select("doc_id", "ids")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    run = partial(_decode_batches, ranks=Path(ranks_path).read_bytes(), pattern=pattern)
    return encoded.mapInArrow(run, schema)


def _round_trip_batches(batches, ranks: bytes, pattern: str):
    return _decode_batches(_encode_batches(batches, ranks, pattern), ranks, pattern)


def round_trip(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids, decoded``, as ``decode`` of ``encode`` gives them, from one pass.

    Both steps share a Python worker, so a core holds the vocabulary and its memo once.
    """
    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])
    run = partial(_round_trip_batches, ranks=Path(ranks_path).read_bytes(), pattern=pattern)
    return documents.select("doc_id", "text").mapInArrow(run, schema)
