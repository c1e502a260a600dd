import os

import pytest


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Made-up rows with the odd cases: null and empty texts, a null id, repeated rows, a long text, an extra column."""
    rows = [
        (0, "one two  three", "a", "x"), (1, "one two three", "b", "x"), (2, None, "a", "x"), (3, "", None, "x"),
        (4, "don't stop\n\nnow é ñ 12 <|endoftext|>", "b", "x"), (5, "word " * 3000, "c", "x"),
        (6, "repeated row", "a", "x"), (6, "repeated row", "a", "x"), (None, "no id", "a", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")
