from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))  # for Spark's Python workers

#: Made up for the tests: copies, near copies, blanks, odd characters and a very long text.
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards quietly box five dozen liquor jugs near old zinc mines".split()
BASE = " ".join(WORDS * 8)
TEXTS = [
    None, "", " \t\n", "one", "Two words", BASE, BASE.upper(), BASE.replace(" ", "\n"), BASE + " end", BASE.replace("fox", "cat", 1),
    "naïve Café ΣΑΣ <|endoftext|> x y", "naïve Café ΣΑΣ <|endoftext|> x y", " ".join(f"w{i % 977}" for i in range(230_000)), "a b c d e f g h i j k",
]


@pytest.fixture(scope="session")
def documents(spark):
    rows = [(i * 3 % 41, text, f"s{i % 2}", i, "x") for i, text in enumerate(TEXTS)]
    rows += [rows[5], (None, BASE, None, None, None)]  # a repeated row, and one without an id
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long, score string").repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("1 = 0")
