"""Token counts of whole texts under a sentencepiece BPE model.

Most words of a text are vocabulary entries that encode as exactly one token. Which ones
do is proved once when the model is loaded: every vocabulary string that starts a word is
encoded alone. While counting, such a word counts one without being merged; the model
merges only the other words, each distinct one once per task.

Texts can be cut before every run of blanks because no piece of such a vocabulary
continues over a blank (checked on loading), so no merge crosses a cut.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plumeline.llm.texts import Memo, built, text_slices

BLANK = "▁"
_SEGMENT = re.compile(" +[^ ]*")


class PieceCounter:
    """Counts the tokens of texts; built once per Python worker."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in pieces):
            raise ValueError("the vocabulary has pieces that continue over a blank")
        starts = [p[1:] for p in pieces if p.startswith(BLANK) and p.strip(BLANK)]
        encoded = self.processor.encode(starts, num_threads=1)
        self.whole = {word for word, ids in zip(starts, encoded) if len(ids) == 1}
        self.memo = Memo(self._merge)

    def _merge(self, words: list[str]) -> list[int]:
        """Tokens of each word after a blank. The model puts that blank first itself."""
        counts = dict.fromkeys(self.whole.intersection(words), 1)
        counts[""] = 1  # a single blank at the end of a text
        rest = [w for w in words if w not in counts]
        counts.update(zip(rest, map(len, self.processor.encode(rest, num_threads=1))))
        return [counts[w] for w in words]

    def count(self, texts: list[str]) -> list[int]:
        split = [self._words(text) for text in texts]
        known = self.memo.learn(chain.from_iterable(split))
        return [sum(map(known.__getitem__, words)) for words in split]

    @staticmethod
    def _words(text: str) -> list[str]:
        if not text:
            return []
        text = text.replace(BLANK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [segment[1:] for segment in _SEGMENT.findall(" " + text)]
        return text.split(" ")


def _count_batches(batches, model: bytes, limit: int):
    counter = built(PieceCounter, model)
    for batch in text_slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        counts = pa.array(counter.count(texts.to_pylist()), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), counts,
             pc.greater(counts, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])


def token_counts(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``model_path`` names a sentencepiece BPE model, read by the driver and sent to the
    tasks. Counts are those of the model's own encoder for the whole text, without begin
    or end tokens. A null text counts as empty: no bytes, no tokens. Repeated rows give
    repeated results, a null ``doc_id`` stays null, other columns are ignored.
    """
    schema = T.StructType([
        T.StructField("doc_id", documents.schema["doc_id"].dataType),
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType())])
    count = partial(_count_batches, model=Path(model_path).read_bytes(), limit=limit)
    return documents.select("doc_id", "text").mapInArrow(count, schema)
