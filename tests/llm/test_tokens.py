import base64
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from plumeline.llm import byte_bpe, packing, token_counts


def test_counts_equal_the_library(odd_documents, odd_texts, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.token_counts(odd_documents, path, limit=100).collect()
    wanted = [(len((t or "").encode()), len(processor.encode(t or ""))) for t in odd_texts]
    assert [(r.n_bytes, r.n_tokens) for r in rows] == wanted
    assert [r.over_limit for r in rows] == [n > 100 for _, n in wanted]


def test_byte_bpe_equals_the_library_and_comes_back(odd_documents, odd_texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(path).read_bytes().splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(odd_documents, path), path).collect()
    assert [r.ids for r in rows] == [library.encode_ordinary(t or "") for t in odd_texts]
    assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in odd_texts]
    assert byte_bpe.round_trip(odd_documents, path).collect() == rows


def test_perfect_hash_has_one_slot_per_key():
    keys = [str(i).encode() for i in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(map(table.find, keys)) == list(range(3000))
    assert table.find(b"another") == -1


def test_packed_pieces_cover_documents_and_sequences(odd_documents, odd_texts, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    pieces = packing.pack(packing.encode_documents(odd_documents, path, end_id=2), 64).toPandas()
    together = packing.pack_documents(odd_documents, path, end_id=2, window=64).toPandas()
    assert together.drop(columns="tokens").equals(pieces.drop(columns="tokens"))
    wanted = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in odd_texts]
    assert pieces.length.sum() == sum(map(len, wanted))
    assert sorted(np.concatenate(pieces.tokens.tolist())) == sorted(np.concatenate(wanted))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]]
        total = own.length.sum()
        assert total == 64 or total & (total - 1) == 0
    long = pieces[pieces.doc_id == 11].sort_values("start")
    assert np.concatenate(long.tokens.tolist()).tolist() == wanted[11]


@pytest.mark.parametrize("histogram", [{}, {5: 1}, {63: 3}, {40: 500, 3: 7}, {n: n for n in range(1, 64)}])
def test_plan_places_every_token_once(histogram):
    plan = packing.plan_packing(histogram, 64)
    places = [(sequence, offset + i) for length, count in histogram.items() for rank in range(count)
              for _, size, sequence, offset in plan.pieces(length, rank) for i in range(size)]
    assert len(places) == len(set(places)) == sum(n * c for n, c in histogram.items())


def test_empty_table(spark, tokenizers):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.encode_documents(none, f"{tokenizers}/word_bpe_49k.json", 2)).count() == 0
    assert token_counts.token_counts(none, f"{tokenizers}/piece_bpe_32k.model").count() == 0
