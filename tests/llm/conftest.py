"""Small made-up document tables for the corpus operators."""

from __future__ import annotations

import os

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row long, name string, shard int, length long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: nulls, blanks, a very long text, repeated rows and columns with clashing names."""
    rng = np.random.default_rng(5)
    words = ["".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(words, n))
    shared = line(60)
    texts = [line(int(rng.integers(1, 120))) for _ in range(60)] + [shared + " " + line(20) for _ in range(8)]
    texts += [None, "", " \t\n ", "ab" * 400, "x" * 2500, "Ünïcode é 漢字 😀 " * 30, line(9000), texts[3], texts[3].replace(" ", "\n\t"), texts[4]]
    rows = [(k, t, "en", "s", len(t or ""), 1, "n", 2, 3) for k, t in enumerate(texts)]
    rows += [rows[7], (None, texts[5], None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
