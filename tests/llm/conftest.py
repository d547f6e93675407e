import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Made up for the tests: null, empty, blank, very long, repeated and unusual texts."""
    return [None, "", " ", "  a  b ", "\n\n x\ty", "it's we'LL 12 345!! ok…", "é é", "\x1c\x1d y", "▁a▁",
            "<s> <|endoftext|>", "日本語 テキスト 😀", "word " * 5000, "x" * 20000, "the same text", "the same text"]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with a repeated and a null id and columns whose names operators use too."""
    rows = [(None if i == 3 else min(i, 13), text, "en" if i % 2 else None, f"n{i}") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
