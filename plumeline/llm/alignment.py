"""Tokens of two tokenizers aligned by the bytes they stand for.

Every text is encoded twice, by a byte-level BPE vocabulary (A) and by a sentencepiece BPE
model (B). Both sides cover the same bytes. All tokens are sorted by start and their ends run
through a running maximum: where a token starts at that maximum, nothing reaches over, and the
text falls into groups there. The last A and the last B token of a group end together and are
linked; no others do.

How often two ids are linked in the whole corpus tells how well they match. Tokens that end
together share their last bytes, so the shorter one's bytes end the longer one's. The
vocabularies alone therefore fix which pairs can occur, a few for each entry. Links are stored
as numbers in that list of pairs, and one count per pair is all that is gathered and sent to
the tasks, however large the corpus is.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plumeline.llm.byte_bpe import SPLIT_PATTERN
from plumeline.llm.texts import WHITE_SPACE, built, text_slices

# No token of either side crosses from text to a blank, so texts are cut there and each distinct
# part is aligned once per slice.
_CUT = f"([^{WHITE_SPACE}]) "
_PART = re.compile(f"(?s:.+?)(?:(?<=[^{WHITE_SPACE}])(?= )|\\Z)")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def possible_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """``id in a * len(b) + id in b`` for every pair of which one entry ends with the other, sorted."""
    pairs = set()
    for left, right, key in ((a, b, lambda x, y: x * len(b) + y), (b, a, lambda x, y: y * len(b) + x)):
        ids = defaultdict(list)
        for i, token in enumerate(right):
            ids[token].append(i)
        for i, token in enumerate(left):
            for start in range(len(token)):
                pairs.update(key(i, other) for other in ids.get(token[start:], ()))
    return np.array(sorted(pairs), np.int64)


def _joined(strings: pa.Array) -> bytes:
    """All strings of an array just taken or filtered, whose data buffer holds them end to end."""
    return strings.buffers()[2].to_pybytes()[:pc.sum(pc.binary_length(strings)).as_py()] if len(strings) else b""


def _lists(ends: np.ndarray, values) -> pa.ListArray:
    """The lists of ``values`` that stop before ``ends``."""
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values)


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of every group on either side, from the ends of tokens that cover the same bytes."""
    ends = np.concatenate([ends_a, ends_b])
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.append(starts[order][1:] >= reached[:-1], True)
    closed = reached[breaks]
    return np.searchsorted(ends_a, closed), np.searchsorted(ends_b, closed)


class Aligner:
    """Both tokenizers and the list of their possible pairs; built once per Python worker."""

    def __init__(self, tokenizer: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        described = json.loads(tokenizer)["model"]
        byte_of, ids = _byte_characters(), described["vocab"]
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in described["merges"]]
        numbers = list(map(ids.__getitem__, merged))
        if numbers != sorted(numbers):
            raise ValueError("the vocabulary is not numbered in the order of its merges")
        # Numbered so, the ids are ranks, and the faster encoder gives the same ids.
        ranks = {bytes(map(byte_of.__getitem__, token)): ids[token] for token in (*byte_of, *merged)}
        self.a = Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        spelt = {i: token for token, i in ranks.items()}
        entries = [spelt.get(i, b"") for i in range(max(spelt) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the model has pieces that continue over a blank")
        pieces = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                  for i, piece in enumerate(pieces)]
        self.pairs, self.width = possible_pairs(entries, pieces), len(pieces)
        self.bytes_a, self.bytes_b = pa.array(entries, pa.large_binary()), pa.array(pieces, pa.large_binary())
        self.sizes_a, self.sizes_b = (pc.binary_length(t).to_numpy() for t in (self.bytes_a, self.bytes_b))
        marked = lambda side, mark: [f"{i}{mark}" for i in range(len(side))]
        self.marked = pa.array([*marked(entries, ","), *marked(entries, "|"), *marked(pieces, ","),
                                *marked(pieces, ";"), *marked(pieces, "")])
        self.blank = self.b.piece_to_id("▁")

    def _ids(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each part on both sides. The model puts a blank first, so it gets the part without."""
        a = list(map(self.a.encode_ordinary, parts))
        b = self.b.encode([part[1:] for part in parts], num_threads=1)
        return a, [ids or [self.blank] for ids in b]

    def _spells(self, tokens: pa.Array, ids: np.ndarray, ends: np.ndarray, parts: pa.Array) -> np.ndarray:
        """Whether the ids of each part, which stop before ``ends``, stand for exactly its bytes."""
        spelt = tokens.take(pa.array(ids))
        through = np.concatenate([[0], np.cumsum(pc.binary_length(spelt).to_numpy())])
        bounds = through[np.concatenate([[0], ends])]
        sizes = pc.binary_length(parts).to_numpy()
        found, wanted = _joined(spelt), _joined(parts)
        if found == wanted and (np.diff(bounds) == sizes).all():
            return np.ones(len(parts), bool)
        stops = np.cumsum(sizes)
        return np.array([found[a:b] == wanted[c:d] for a, b, c, d in zip(bounds, bounds[1:], stops - sizes, stops)])

    def _align_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.ListArray]:
        """``good``, the counts of A tokens, B tokens and groups, ``groups`` and ``links`` of parts of texts."""
        sides = self._ids(parts.to_pylist())
        counts = [np.fromiter(map(len, side), np.int64, len(parts)) for side in sides]
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(sides, counts))
        ends_a, ends_b = map(np.cumsum, counts)
        good = self._spells(self.bytes_a, ids_a, ends_a, parts) & self._spells(self.bytes_b, ids_b, ends_b, parts)
        if not good.all():  # texts that hold such a part have no tokens; a blank takes its place
            kept = self._align_parts(pc.if_else(pa.array(good), parts, " "))
            return good, *kept[1:]
        # The parts stand end to end, so a part's end is the end of a group.
        last_a, last_b = coalesce(np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b]))
        through = np.searchsorted(last_a, ends_a - 1, "right")
        links = np.searchsorted(self.pairs, ids_a[last_a] * self.width + ids_b[last_b]).astype(np.int32)

        # Each group lists its A tokens, then its B tokens; marks part tokens, sides and groups.
        before_b = np.concatenate([[0], last_b[:-1] + 1])
        group_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
        group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
        words = np.empty(len(ids_a) + len(ids_b), np.int64)
        marks_a, marks_b = ids_a.copy(), ids_b + 2 * len(self.sizes_a)
        marks_a[last_a] += len(self.sizes_a)
        marks_b[last_b] += self.width
        marks_b[ends_b - 1] += self.width
        words[np.arange(len(ids_a)) + before_b[group_a]] = marks_a
        words[np.arange(len(ids_b)) + last_a[group_b] + 1] = marks_b
        listed = _lists(ends_a + ends_b, self.marked.take(pa.array(words)))
        return good, np.stack([*counts, np.diff(through, prepend=0)]), pc.binary_join(listed, ""), _lists(through, links)

    def align(self, texts: pa.Array) -> tuple[pa.Array, ...]:
        """``n_a, n_b, n_groups, groups, links`` of every text."""
        spaced = pc.binary_join_element_wise("", texts, " ")
        if pc.any(pc.match_substring(spaced, "\0")).as_py():
            split = pa.array(map(_PART.findall, spaced.to_pylist()), pa.list_(pa.string()))
        else:  # the same cuts, marked by a character that no text holds
            split = pc.split_pattern(pc.replace_substring_regex(spaced, _CUT, "\\1\0 "), "\0")
        words = split.flatten().dictionary_encode()
        good, counts, groups, links = self._align_parts(words.dictionary)
        parts, sizes = words.indices.to_numpy(), pc.list_value_length(split).to_numpy()
        ends = np.cumsum(sizes)
        whole = np.add.reduceat(~good[parts], ends - sizes) == 0 if len(texts) else np.empty(0, bool)
        whole &= pc.binary_length(texts).to_numpy() > 0
        parts, sizes = parts[np.repeat(whole, sizes)], np.where(whole, sizes, 0)
        through = np.concatenate([[0], np.cumsum(sizes)])
        sums = np.diff(np.concatenate([np.zeros((3, 1), np.int64), np.cumsum(counts[:, parts], axis=1)], 1)[:, through])
        chosen = pa.array(parts)
        return (*map(pa.array, sums), pc.binary_join(_lists(through[1:], groups.take(chosen)), ";"),
                _lists(np.cumsum(sums[2]), links.take(chosen).flatten()))


def _align_batches(batches: Iterable[pa.RecordBatch], tokenizer: str, model: bytes) -> Iterator[pa.RecordBatch]:
    aligner = built(Aligner, tokenizer, model)
    for batch in text_slices(batches, most_bytes=2 << 20):
        n_a, n_b, n_groups, groups, links = aligner.align(pc.fill_null(batch.column("text"), ""))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), n_a, n_b, n_groups, groups, links],
            ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def align_tokens(documents: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` for every document.

    ``tokenizer_path`` names a byte-level BPE tokenizer, which gets each text after a blank;
    ``model_path`` names a sentencepiece BPE model, which puts that blank itself. The driver
    reads both. Special strings in a text are ordinary text. ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``. ``links`` numbers the linked pair of each group.

    A text that is null or empty, or that either side does not spell out byte by byte, has no
    tokens: zeros, an empty string and no links. Repeated rows give repeated results, a null
    ``doc_id`` stays null, other columns are ignored, an empty table gives an empty one.
    """
    schema = T.StructType([
        T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("n_a", T.LongType()),
        T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()),
        T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.IntegerType()))])
    run = partial(_align_batches, tokenizer=Path(tokenizer_path).read_text(encoding="utf-8"),
                  model=Path(model_path).read_bytes())
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(batch.column("links").flatten().to_numpy(), minlength=len(totals))
        found[:len(totals)] += totals
        totals = found
    pairs = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals[pairs])], ["pair", "count"])


def _rate_links(batches: Iterable[pa.RecordBatch], counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = batch.column("links")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
        numbers = links.flatten().to_numpy()
        sums = [np.concatenate([[0], np.cumsum(values[numbers])])[bounds] for values in (best, counts)]
        rest = [(name, column) for name, column in zip(batch.schema.names, batch.columns) if name != "links"]
        columns = [*rest, ("n_links", pa.array(np.diff(bounds))), *zip(("n_best", "count_sum"), map(pa.array, map(np.diff, sums)))]
        yield pa.RecordBatch.from_arrays([c for _, c in columns], [n for n, _ in columns])


def rate_links(aligned: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of ``links``.

    A pair's count is the number of links between its two ids in all of ``aligned``.
    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties included;
    ``count_sum`` adds up the counts. ``aligned`` is read twice, so write it out first.
    """
    aligner = Aligner(Path(tokenizer_path).read_text(encoding="utf-8"), Path(model_path).read_bytes())
    totals = aligned.select("links").mapInArrow(_count_links, "pair long, count long").groupBy("pair").sum("count")
    found = totals.toArrow()
    counts = np.zeros(len(aligner.pairs), np.int64)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    b = aligner.pairs % aligner.width
    most = np.zeros(aligner.width, np.int64)
    np.maximum.at(most, b, counts)
    best = (counts == most[b]).astype(np.int64)
    added = [T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum")]
    schema = T.StructType([*(f for f in aligned.schema.fields if f.name != "links"), *added])
    return aligned.mapInArrow(partial(_rate_links, counts=counts, best=best), schema)
