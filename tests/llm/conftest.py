"""Rows that the tests of the corpus operators share."""

from __future__ import annotations

import os

import pytest

#: Made up for the tests: NULL, empty, white space alone, signs, long, repeated and many-lingual texts.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "one two three four",
    "Don't stop!! It's 3.5, said  he.\n\nNext line \n end. ",
    "naïve café — 東京   x y\x1cz",
    "<|endoftext|> is text here",
    "same line\nsame line\nother line",
    "a b c d e " * 2000,
    "x" * 5000,
]


@pytest.fixture
def odd_docs(spark):
    """Documents with odd texts, a repeated row, and extra columns whose names operators use themselves."""
    rows = [(k, t, "host", 1, "x") for k, t in enumerate(ODD_TEXTS)] + [(4, ODD_TEXTS[4], "host", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, overlap string")


@pytest.fixture
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
