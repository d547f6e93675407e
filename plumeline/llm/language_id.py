"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a sample of its text. A text
is parsed greedily against each automaton: a phrase runs as long as it occurs somewhere in the
sample, then the next phrase begins. Text in the sample's language repeats long stretches of
it and so needs few phrases. A phrase costs the bits that point into the sample (cross-parsing
entropy), and the language with the fewest bits wins.

The automata are dense tables of transitions, so numpy advances thousands of stretches of text
by one character at once. Every text is parsed whole; stretches are only the unit of work.
"""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.llm.texts import built, text_slices

UNDETERMINED = "und"
_PAD, _BLANK, _OTHER = 0, 1, 2  # codes below those of the alphabet's letters


def suffix_automaton(codes: list[int], symbols: int) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton of all substrings of ``codes``.

    State 0 is the start. No transition leads back to it, so 0 also means "no transition".
    """
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    table = np.zeros((len(moves), symbols), np.int32)
    for state, following in enumerate(moves):
        table[state, list(following)] = list(following.values())
    return table


class CrossParser:
    """Parses texts against the samples of all languages; built once per Python worker."""

    def __init__(self, samples: str, stretch: int = 128):
        texts: dict[str, str] = json.loads(samples)
        self.languages, self.stretch = sorted(texts), stretch
        letters = sorted({c for text in texts.values() for c in text.lower() if c.isalpha()})
        self.code_of = np.array([_OTHER if chr(c).isalpha() else _BLANK for c in range(0x110000)],
                                np.int16)
        self.code_of[[ord(c) for c in letters]] = np.arange(len(letters)) + 3
        known = {name: self.codes(texts[name]) for name in self.languages}
        self.tables = [suffix_automaton(known[name].tolist(), len(letters) + 3) for name in self.languages]
        self.bits = np.log2([max(2, len(known[name])) for name in self.languages])

    def codes(self, text: str) -> np.ndarray:
        """Letters of the lower-case text; each run of anything else is one blank."""
        codes = self.code_of[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        blank = codes == _BLANK
        return codes[~(blank & np.concatenate([[True], blank[:-1]]))] if len(codes) else codes

    def phrases(self, rows: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each row of codes under each language."""
        lanes = [-(-len(row) // self.stretch) for row in rows]
        first = np.cumsum([0, *lanes])
        flat = np.zeros(first[-1] * self.stretch, np.int16)
        for row, lane in zip(rows, first):
            flat[lane * self.stretch:lane * self.stretch + len(row)] = row
        steps = np.ascontiguousarray(flat.reshape(-1, self.stretch).T)
        owner = np.repeat(np.arange(len(rows)), lanes)
        counts = np.zeros((len(self.tables), len(rows)))
        for table, out in zip(self.tables, counts):
            state, ended = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            flat_table, width, start = table.ravel(), table.shape[1], table[0]
            for codes in steps:
                following = flat_table[state * width + codes]
                stuck = following == 0
                ended += stuck & (codes != _PAD)
                state = np.where(stuck, start[codes], following)
            out += np.bincount(owner, ended, len(rows))
        return counts.T

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        rows = [self.codes(text or "") for text in texts]
        bits = self.phrases(rows) * self.bits
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        lettered = np.array([bool((row > _BLANK).any()) for row in rows], bool)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return names, np.where(lettered, score, 0.0).tolist()


def learn_languages(labelled: DataFrame, documents: int = 150, characters: int = 400) -> str:
    """Samples of every language, as JSON, from rows with ``text`` and a non-null ``lang``.

    The sample is bounded: per language ``documents`` texts, picked by a hash of the text, and
    at most ``characters`` from the middle of each. Copies of a text count once. Texts without a letter teach nothing.
    """
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("lang", "text")
    middle = F.greatest(F.lit(1), ((F.length("text") - characters) / 2).cast("int"))
    middles = rows.select("lang", F.xxhash64("text").alias("_order"), F.substring("text", middle, F.lit(characters)).alias("text"))
    pick = middles.distinct().withColumn(
        "_nth", F.row_number().over(Window.partitionBy("lang").orderBy("_order")))
    picked = pick.where(F.col("_nth") <= documents).select("lang", "text")
    samples: dict[str, list[str]] = {}
    for row in picked.collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return json.dumps({name: "\n".join(sorted(texts)) for name, texts in sorted(samples.items())})


def _predict_batches(batches, samples: str):
    parser = built(CrossParser, samples)
    for batch in text_slices(batches):
        names, scores = parser.predict(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                         [*batch.schema.names, "lang_pred", "score"])


def identify_language(documents: DataFrame, samples: str) -> DataFrame:
    """The documents, all columns kept, with ``lang_pred`` and ``score`` (0 to 1) added.

    A null text, or one without a letter, is ``und`` with score 0. Nothing but ``text`` is
    read. If no language was learned, every row is ``und``. Existing columns named
    ``lang_pred`` or ``score`` are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    if not json.loads(samples):
        return documents.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(partial(_predict_batches, samples=samples), schema)
