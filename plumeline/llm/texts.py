"""Helpers for operators that read whole texts inside Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The characters Unicode calls white space, as a character class body. Python's own
#: ``\s`` also takes the separators 1C to 1F, which tokenizers treat as text.
WHITE_SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (
    0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def return_memory() -> None:
    """Give freed memory back to the machine, which a worker shares with others and the JVM.

    Both Arrow and the C library keep it for later; between tasks that may be a long time.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``most_bytes`` of text each.

    A longer text stands in a slice of its own, so memory follows the longest text and
    not the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        share = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)
    return_memory()


_BUILT: dict[tuple, object] = {}


def built(kind: Callable, *arguments):
    """``kind(*arguments)``, kept for the next task of the same Python worker.

    A worker serves many operators one after another. It keeps what the last one built and
    lets go of that before it builds anew, so the two never take memory together.
    """
    key = (kind, *arguments)
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = kind(*arguments)
    return _BUILT[key]


class Memo:
    """Results by word, computed once for the words a slice adds.

    ``compute`` takes a list of distinct words and returns their results. The memo is
    emptied when it holds about ``room`` bytes, so a long task stays within its memory.
    """

    def __init__(self, compute: Callable[[list], Iterable], room: int = 128_000_000):
        self.compute, self.room = compute, room
        self.known: dict = {}
        self.used = 0

    def learn(self, words: Iterable) -> dict:
        """A mapping that holds the result of every one of ``words``."""
        words = set(words)
        if self.used > self.room:
            self.known, self.used = {}, 0
        new = list(words.difference(self.known))
        self.known.update(zip(new, self.compute(new)))
        self.used += sum(map(len, new)) + 160 * len(new)
        return self.known


def join_distinct(split: pa.ListArray, encode: Callable[[list[str]], Iterable[bytes]],
                  end_id: int | None = None) -> pa.ListArray:
    """The ids of every row of ``split``, a list of strings whose ids stand end to end.

    Arrow numbers the distinct strings, and only those reach ``encode``, which returns the
    32-bit ids of each as bytes. ``end_id``, if given, closes every row.
    """
    words = split.flatten().dictionary_encode()
    encoded = list(encode(words.dictionary.to_pylist()))
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    by_word = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
        pa.array(np.frombuffer(b"".join(encoded), np.int32)))
    ids = by_word.take(words.indices).flatten().to_numpy()
    through = np.concatenate([[0], np.cumsum(sizes[words.indices.to_numpy()])])
    ends = through[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
    if end_id is not None:
        ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
