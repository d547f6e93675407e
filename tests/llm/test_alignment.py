"""Token alignment against a plain walk through both token lists."""
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumeline.llm import alignment


@pytest.fixture(scope="module")
def files(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"


def _walk(aligner, tokenizer, text):
    """``(n_a, n_b, groups, links)`` by comparing the ends of both token lists."""
    wanted = (" " + (text or "")).encode()
    sides = [(tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, aligner.bytes_a),
             (aligner.b.encode(text or ""), aligner.bytes_b)]
    tokens = [[table[i].as_py() for i in ids] for ids, table in sides]
    if not text or any(b"".join(side) != wanted for side in tokens):
        return 0, 0, "", []
    ends = [dict(zip(accumulate(map(len, side)), ids)) for side, (ids, _) in zip(tokens, sides)]
    groups, links, start = [], [], 0
    for cut in sorted(ends[0].keys() & ends[1].keys()):
        groups.append("|".join(",".join(str(i) for end, i in side.items() if start < end <= cut) for side in ends))
        links.append((ends[0][cut], ends[1][cut]))
        start = cut
    return len(sides[0][0]), len(sides[1][0]), ";".join(groups), links


def test_alignment_equals_a_plain_walk(spark, files, odd_texts, data_root):
    texts = [t and t[:300] for t in odd_texts] + ["a\0 b  c", "  x　y", "ﬁ ½ ​", "</s><0x41>"]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60).collect()]
    aligner = alignment.Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    walked = [_walk(aligner, tokenizer, text) for text in texts]
    counts = Counter(link for *_, links in walked for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("x"))
    aligned = alignment.align_tokens(documents.repartition(3), *files).persist()
    rows = sorted(alignment.rate_links(aligned, *files).collect(), key=lambda r: r.doc_id)
    for row, (n_a, n_b, groups, links) in zip(rows, walked, strict=True):
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups)
        assert row.n_groups == row.n_links == len(links)
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)


def test_no_documents_and_texts_without_tokens(spark, files):
    documents = spark.createDataFrame([(None, None), (1, ""), (1, "▁")], "doc_id long, text string")
    for rows, expected in ((documents, 3), (documents.limit(0), 0)):
        found = alignment.rate_links(alignment.align_tokens(rows, *files).persist(), *files).collect()
        assert len(found) == expected
        assert all(r.n_a == r.n_b == r.n_links == r.n_best == r.count_sum == 0 and r.groups == "" for r in found)
