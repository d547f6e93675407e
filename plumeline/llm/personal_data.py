"""Personal data in whole texts: patterns, and a tagger that finds what they miss.

Patterns find well-formed e-mail and IP addresses, card and phone numbers. Their spans label a
sample of passages, from which a character tagger is trained: a bidirectional LSTM scores the
labels of each character and a conditional random field (CRF) weighs their order. During
training the separators of the labelled spans are varied, so the tagger also recognises
numbers written in ways the patterns do not allow. It only adds spans, and none that overlap
those of the patterns.

Every kind of span holds a digit or an ``@``. The tagger therefore reads only windows near such
characters. Windows overlap; of each, only the middle decides, and runs of a label are joined
over the windows of the whole text.
"""

from __future__ import annotations

import json
import re
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.llm.texts import text_slices
from plumeline.session import stage

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("by", T.StringType())]))
# An address can only start where its run of characters starts or where the search goes on.
_EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NEAR = re.compile("[0-9@]")

WINDOW, CORE = 64, 32
_CLASSES = ["", "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            " ", "@", ".", "+", "-", "(", ")", "_%", "\n\r", ":;", ",", "/", "#*$&|<>"]
_CODES = np.full(129, len(_CLASSES), np.int8)
for _code, _characters in enumerate(_CLASSES):
    _CODES[[ord(c) for c in _characters]] = _code
_CODES[128] = 2  # anything beyond ASCII is taken for a letter


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def card_shapes(text: str) -> list[tuple[int, int, bool]]:
    """``(start, end, right)`` of numbers as long as a card's, and whether the check digit is right."""
    found = ((m.span(), re.sub("[^0-9]", "", m[0])) for m in _CARD.finditer(text))
    return [(*span, luhn(digits)) for span, digits in found if 12 <= len(digits) <= 19]


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then by the order of ``KINDS``."""
    spans = []
    if "@" in text:
        spans += [("email", *m.span()) for m in _EMAIL.finditer(text)]
    if _NEAR.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        spans += [("card", start, end) for start, end, right in card_shapes(text) if right]
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text)
                      if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def character_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CODES[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """A bidirectional LSTM with a CRF over label 0 (none) and one label per kind."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def blank(cls, hidden: int, rng: np.random.Generator) -> SpanTagger:
        labels = len(KINDS) + 1
        shapes = {"x_fore": (len(_CLASSES) + 1, 4 * hidden), "h_fore": (hidden, 4 * hidden),
                  "x_back": (len(_CLASSES) + 1, 4 * hidden), "h_back": (hidden, 4 * hidden),
                  "out": (2 * hidden, labels), "bias": (labels,), "order": (labels, labels)}
        return cls({name: rng.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()})

    def _read(self, codes: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states ``[time, window, hidden]`` of one direction."""
        into, back = self.w[f"x_{way}"], self.w[f"h_{way}"]
        size = len(back)
        h = c = np.zeros((codes.shape[1], size), np.float32)
        states = np.empty((*codes.shape, size), np.float32)
        for t, row in enumerate(codes):
            gates = into[row] + h @ back
            i, f, o = np.split(_sigmoid(gates[:, :3 * size]), 3, axis=1)
            g = np.tanh(gates[:, 3 * size:])
            new = f * c + i * g
            squashed = np.tanh(new)
            if keep is not None:
                keep.append((i, f, o, g, c, squashed, h))
            c, h = new, o * squashed
            states[t] = h
        return states

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Label scores ``[time, window, label]`` for character codes ``[time, window]``."""
        both = np.concatenate([self._read(codes, "fore"), self._read(codes[::-1], "back")[::-1]], axis=2)
        return both @ self.w["out"] + self.w["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best label sequence of every window (Viterbi)."""
        scores, order = self.scores(codes), self.w["order"]
        best, back = scores[0], []
        for row in scores[1:]:
            through = best[:, :, None] + order
            back.append(through.argmax(axis=1))
            best = through.max(axis=1) + row
        labels = [best.argmax(axis=1)]
        for came in reversed(back):
            labels.append(came[np.arange(len(came)), labels[-1]])
        return np.array(labels[::-1])

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log likelihood of the labels."""
        w, kept = self.w, {"fore": [], "back": []}
        both = np.concatenate([self._read(codes, "fore", kept["fore"]),
                               self._read(codes[::-1], "back", kept["back"])[::-1]], axis=2)
        scores, order = both @ w["out"] + w["bias"], w["order"]
        # Forward and backward sums over all label sequences give each label's probability.
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for row in scores[1:]:
            ahead.append(_logsumexp(ahead[-1][:, :, None] + order, 1) + row)
        for row in scores[:0:-1]:
            behind.append(_logsumexp(order + (row + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _logsumexp(ahead[-1], 1)[:, None]
        windows = np.arange(codes.shape[1])
        wrong = np.exp(np.array(ahead) + np.array(behind) - total)
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        for t in range(1, len(codes)):
            pair = ahead[t - 1][:, :, None] + order + (scores[t] + behind[t])[:, None, :] - total[:, :, None]
            grads["order"] += np.exp(pair).sum(axis=0)
            np.subtract.at(grads["order"], (labels[t - 1], labels[t]), 1)
        for t, row in enumerate(labels):
            wrong[t, windows, row] -= 1
        grads["out"] = np.tensordot(both, wrong, ([0, 1], [0, 1]))
        grads["bias"] = wrong.sum(axis=(0, 1))
        fore, back = np.split(wrong @ w["out"].T, 2, axis=2)
        characters = np.eye(len(_CLASSES) + 1, dtype=np.float32)
        for way, error, rows in (("fore", fore, codes), ("back", back[::-1], codes[::-1])):
            dh = dc = np.zeros_like(error[0])
            for t in range(len(rows) - 1, -1, -1):
                i, f, o, g, c, squashed, h = kept[way][t]
                dh = dh + error[t]
                dc = dc + dh * o * (1 - squashed ** 2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o),
                                        dc * i * (1 - g ** 2)], axis=1)
                grads[f"x_{way}"] += characters[rows[t]].T @ gates
                grads[f"h_{way}"] += h.T @ gates
                dh, dc = gates @ w[f"h_{way}"].T, dc * f
        return {name: value / codes.shape[1] for name, value in grads.items()}


def _varied(kind: str, span: str, rng: np.random.Generator) -> str:
    """The span as somebody might write it outside the patterns."""
    if kind == "email":
        return span.replace("@", str(rng.choice([" @ ", "@ ", " @"])))
    if kind == "ip":
        return span.replace(".", str(rng.choice([" . ", ". "])))
    if kind == "phone":
        span = re.sub(r"^\+[0-9]+[ .-]*", "", span) if rng.random() < 0.6 else span
        return re.sub("[ .-]", str(rng.choice([" ", ".", "-", "/"])), span)
    digits = re.sub("[^0-9]", "", span)
    return str(rng.choice([" ", "-", ".", "  "])).join(digits[i:i + 4] for i in range(0, len(digits), 4))


def train_tagger(passages: list[tuple[str, list]], hidden: int = 16, steps: int = 350,
                 batch: int = 64) -> SpanTagger | None:
    """A tagger learned from ``(text, spans)``; none if no passage has a span.

    Adam on random windows. The same passages always give the same tagger.
    """
    passages = sorted(passages)
    marked = [p for p in passages if p[1]]
    if not marked:
        return None
    plain = [p for p in passages if not p[1]] or marked
    rng = np.random.default_rng(7)
    tagger = SpanTagger.blank(hidden, rng)
    mean, spread = ({n: np.zeros_like(v) for n, v in tagger.w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        codes, labels = np.zeros((2, WINDOW, batch), np.int64)
        for column in range(batch):
            group = marked if column % 4 else plain
            text, spans = group[rng.integers(len(group))]
            parts, at = [], 0
            vary = rng.random() < 0.5
            for kind, start, end in spans:
                if start < at:
                    continue
                parts += [(text[at:start], 0),
                          (_varied(kind, text[start:end], rng) if vary else text[start:end], KINDS.index(kind) + 1)]
                at = end
            parts.append((text[at:], 0))
            own = character_codes("".join(p for p, _ in parts))
            truth = np.repeat([label for _, label in parts], [len(p) for p, _ in parts])
            first = int(rng.integers(max(1, len(own) - WINDOW + 1)))
            own, truth = own[first:first + WINDOW], truth[first:first + WINDOW]
            codes[:len(own), column], labels[:len(own), column] = own, truth
        rate = 0.02 * (1 - 0.9 * step / steps)
        for name, gradient in tagger.gradients(codes, labels).items():
            gradient = np.clip(gradient, -1, 1)
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            spread[name] = 0.99 * spread[name] + 0.01 * gradient ** 2
            tagger.w[name] = tagger.w[name] - (rate * mean[name] / (1 - 0.9 ** step) / (
                np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return tagger


def _plausible(kind: str, span: str) -> bool:
    """What any way of writing the kind must hold."""
    number = re.sub("[^0-9]", "", span)
    return {"email": "@" in span and "." in span.rpartition("@")[2], "ip": len(re.findall("[0-9]+", span)) == 4,
            "card": 12 <= len(number) <= 19, "phone": 9 <= len(number) <= 15}[kind]


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[tuple[str, int, int]]]:
    """The tagger's spans in every whole text."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    owners, cores, windows = [], [], []
    for number, text in enumerate(texts):
        near = {m.start() // CORE for m in _NEAR.finditer(text)}
        wanted = sorted({core + d for core in near for d in (-1, 0, 1) if 0 <= core + d <= (len(text) - 1) // CORE})
        if wanted:
            edge = np.zeros((WINDOW - CORE) // 2, np.int8)
            codes = np.concatenate([edge, character_codes(text), edge, np.zeros(CORE, np.int8)])
            windows += [codes[core * CORE:core * CORE + WINDOW] for core in wanted]
            owners += [number] * len(wanted)
            cores += wanted
    middle = slice((WINDOW - CORE) // 2, (WINDOW + CORE) // 2)
    labels = [tagger.decode(np.array(windows[at:at + 4096]).T)[middle].T for at in range(0, len(windows), 4096)]
    last = (-1, 0, -1)  # text, label and end of the run before
    for owner, core, row in zip(owners, cores, np.concatenate(labels) if labels else ()):
        bounds = [0, *(np.flatnonzero(np.diff(row)) + 1).tolist(), CORE]
        for start, end in zip(bounds, bounds[1:]):
            if label := int(row[start]):
                start, end = core * CORE + start, core * CORE + end
                if last == (owner, label, start):
                    start = found[owner].pop()[1]
                found[owner].append((KINDS[label - 1], start, end))
                last = (owner, label, end)
    return found


def all_spans(texts: list[str], tagger: SpanTagger | None) -> list[list[tuple[str, int, int, str]]]:
    """Pattern spans and those that the tagger adds, by start and kind."""
    base = [pattern_spans(text) for text in texts]
    added = tagged_spans(texts, tagger) if tagger else [[]] * len(texts)
    result = []
    for text, known, new in zip(texts, base, added):
        spans = [(*span, "pattern") for span in known]
        for kind, start, end in new:
            trimmed = text[start:min(end, len(text))]
            start += len(trimmed) - len(trimmed.lstrip(" .,;:-/\n\r)"))
            end = start + len(trimmed.strip(" .,;:-/\n\r)")) if trimmed else start
            if _plausible(kind, text[start:end]) and all(end <= s or start >= e for _, s, e in known):
                spans.append((kind, start, end, "tagger"))
        result.append(sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))
    return result


def _passage_batches(batches, reach: int):
    """Passages around each first character that a span could hold, with the spans inside.

    A number as long as a card's with a wrong check digit may be a mistyped one, so a passage
    that holds one teaches nothing. ``kind`` is that of the first span, if there is any.
    """
    for batch in text_slices(batches):
        rows, kinds = [], []
        for text in batch.column("text").to_pylist():
            at, spans = -1, None
            for near in _NEAR.finditer(text or ""):
                if near.start() < at:
                    continue
                if spans is None:
                    spans = pattern_spans(text)
                    unsure = [(s, e) for s, e, right in card_shapes(text) if not right]
                start, at = max(0, near.start() - reach), near.start() + reach
                inside = [(k, s - start, e - start) for k, s, e in spans if start <= s and e <= at]
                if all(e <= start or s >= at or (start <= s and e <= at) for _, s, e in spans) and all(
                        e <= start or s >= at for s, e in unsure):
                    rows.append(json.dumps([text[start:at], inside]))
                    kinds.append(inside[0][0] if inside else "none")
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string()), pa.array(kinds, pa.string())], ["passage", "kind"])


def learn_tagger(documents: DataFrame, passages: int = 3000) -> dict | None:
    """Weights of a tagger trained on at most ``passages`` passages of the documents.

    Every kind of span and the passages without one get an equal share of distinct passages.
    They are picked by a hash of the passage, so the sample does not depend on the order of
    rows. Null if the documents hold no pattern span.
    """
    found = stage(documents.select("text").mapInArrow(
        partial(_passage_batches, reach=64), "passage string, kind string"), "passages")
    distinct = found.groupBy("passage", "kind").agg(F.abs(F.xxhash64("passage") % 1_000_000).alias("place"))
    share = passages // (len(KINDS) + 1)
    # Only about twice the share of each kind gets as far as the sort.
    wanted = F.lit(False)
    for kind, count in distinct.groupBy("kind").count().collect():
        wanted |= (F.col("kind") == kind) & (F.col("place") <= 1_000_000 * (2 * share + 50) / count)
    first = Window.partitionBy("kind").orderBy("place", "passage")
    sample = distinct.where(wanted).withColumn("row", F.row_number().over(first)).where(
        F.col("row") <= share).orderBy("place", "passage").collect()
    parsed = [(text, [tuple(s) for s in spans]) for text, spans in (json.loads(r["passage"]) for r in sample)]
    tagger = train_tagger(parsed)
    return tagger and tagger.w


def _span_batches(batches, weights: dict | None, redact: bool):
    tagger = SpanTagger(weights) if weights else None
    for batch in text_slices(batches):
        texts = batch.column("text").to_pylist()
        spans = all_spans([text or "" for text in texts], tagger)
        if redact:
            place = batch.schema.get_field_index("text")
            clean = pa.array([redacted(t, s) for t, s in zip(texts, spans)], batch.schema.field(place).type)
            yield batch.set_column(place, "text", clean)
            continue
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by", pa.string())]))
        rows = [[dict(zip(("kind", "start", "end", "by"), span)) for span in own] for own in spans]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])


def redacted(text: str | None, spans: list[tuple]) -> str | None:
    """The text with each span, or group of overlapping spans, replaced by its kind."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(documents: DataFrame, weights: dict | None) -> DataFrame:
    """``doc_id, spans``: for every row the ``kind, start, end`` of its spans and who found them.

    Positions count code points, ends are exclusive. ``by`` is ``pattern`` or ``tagger``. A null
    or empty text has no spans. Repeated rows give repeated results.
    """
    schema = T.StructType([documents.schema["doc_id"], T.StructField("spans", SPANS)])
    return documents.select("doc_id", "text").mapInArrow(partial(_span_batches, weights=weights, redact=False), schema)


def redact_personal_data(documents: DataFrame, weights: dict | None) -> DataFrame:
    """The documents, all rows and columns kept, with a tag in place of each span of ``text``."""
    return documents.mapInArrow(partial(_span_batches, weights=weights, redact=True), documents.schema)
