"""A small corpus with planted texts through all stages; every text is made up."""

from __future__ import annotations

import random

import corpus_pipeline
from ledgerline.llm.texts import tokenizer_path
from tokenizers import Tokenizer

INSULTS = ["grumblewort", "snotgoblin", "dunderpate"]


def _text(rng, words=120):
    return [("".join(rng.choices(["ba", "ti", "ron", "el", "sku", "mo", "vi", "ka"], k=rng.randint(1, 5)))) for _ in range(words)]


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path):
    rng = random.Random(11)
    documents, labels, toxic = {}, {}, set()
    for i in range(400):
        words = _text(rng)
        if i % 4 == 0:
            words[::12] = rng.choices(INSULTS, k=10)
            toxic.add(i)
        documents[i], labels[i] = " ".join(words), int(i % 4 == 0)
    passage = " ".join(_text(rng, 30))
    copied, spaced = 1, {1001: documents[1], 1002: documents[1].replace(" ", "\n")}
    leaked = {1003: " ".join(_text(rng, 60)) + " " + passage, 1004: passage}
    documents |= spaced | leaked | {1005: "", 1006: "two words"}

    tables = {"documents": ([(i, t, "en", "made up", len(t)) for i, t in documents.items()], "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": (list(labels.items()), "doc_id long, toxic int"), "benchmark": ([("b-1", passage)], "item_id string, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        if name != "packing":
            assert docs.columns == columns, name
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    safe, distinct, apart, clean, packed = left
    dropped = documents.keys() - safe
    assert len(dropped & toxic) >= 0.95 * len(toxic) and len(dropped - toxic) <= 4
    assert len(safe - distinct) == 2 and safe - distinct < {copied, *spaced}
    assert distinct == apart
    assert apart - clean == leaked.keys()
    assert packed == clean
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = sum(len(tokenizer.encode(documents[i], add_special_tokens=False).ids) + 1 for i in clean)
    assert sum(r.length for r in docs.select("length").collect()) == expected
