"""Weights, scores and ranks against runs of words that are spelled out and hashed one by one."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from ledgerline.llm import importance_resampling as resampling

#: Made up: blanks, marks, letters that only a full case mapping changes, long words.
TEXTS = [None, "", " -- ", "One two, two; three ÄPFEL äpfel İx " * 9, "x" * 70_000 + " y " + "z" * 300, "a b c d e f g h i j k l m n o p q r s t u"]


def _grams(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return len(words), Counter(crc32(" ".join(words[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1))


def _hashes(texts):
    found = [Counter() for _ in texts]
    for rows, crcs, _ in resampling.features([x and x.encode() for x in texts]):
        for row, crc in zip(rows.tolist(), crcs.tolist(), strict=True):
            found[row][crc] += 1
    return found


def test_hashes_of_all_runs(monkeypatch):
    assert _hashes(TEXTS) == [_grams(x)[1] for x in TEXTS]
    monkeypatch.setattr(resampling, "TOGETHER", 5)
    monkeypatch.setattr(resampling, "word_blocks", lambda text, overlap: resampling_blocks(text, overlap))
    assert _hashes(TEXTS) == [_grams(x)[1] for x in TEXTS]


def resampling_blocks(text, overlap):
    from ledgerline.llm.texts import word_blocks
    return word_blocks(text, overlap, size=4)


def test_shift_cancels_what_came_before():
    body = random.Random(1).randbytes(70_000)
    for start in (0, 1, 69_000, 69_999, 70_000):
        before, whole = np.array([crc32(body[:start])], np.uint32), crc32(body)
        assert whole ^ int(resampling.shifted(before, np.array([len(body) - start]))[0]) == crc32(body[start:])


def test_scores_and_ranks(spark):
    choose = random.Random(5)
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    texts = TEXTS + [" ".join(choose.choice(words) for _ in range(choose.randrange(15, 60))) for _ in range(150)]
    target = [" ".join(words[:3] * 5), None, "beta gamma"]
    documents = spark.createDataFrame([(i * 7, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, score int").repartition(5)
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in resampling.resample(documents, goal, percent=20).collect()}

    corpus, wanted = Counter(), Counter()
    for many, counts in ((texts, corpus), (target, wanted)):
        for x in many:
            for crc, n in _grams(x)[1].items():
                counts[crc % 10_000] += n
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    scores = {}
    for i, x in enumerate(texts):
        n_words, grams = _grams(x)
        weight = sum(n * math.floor(1000 * math.log((wanted[c % 10_000] + 1) * (s_all + 10_000) / ((corpus[c % 10_000] + 1) * (t_all + 10_000))))
                     for c, n in grams.items())
        h = int(hashlib.sha256(f"42:{i * 7}".encode()).hexdigest()[:8], 16)
        scores[i * 7] = n_words, sum(grams.values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    usable = sorted((k for k, v in scores.items() if v[0] >= 20), key=lambda k: (-scores[k][3], k))
    ranks = {k: i + 1 for i, k in enumerate(usable[:len(usable) * 20 // 100])}
    assert got == {k: (*v[1:], ranks.get(k)) for k, v in scores.items()}


def test_nothing_and_repeated_rows(spark, nothing, documents):
    goal = spark.createDataFrame([("the quick fox",)], "text string")
    assert resampling.resample(nothing, goal).isEmpty()
    rows = resampling.resample(documents, goal, percent=100, least_words=1).collect()
    assert len(rows) == documents.count()
    ranks = sorted(r.rank for r in rows if r.rank is not None)
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) == sum(r.n_words > 0 for r in rows)
