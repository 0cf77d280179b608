"""Chat round trips, held-out toxicity, and the language model's probabilities."""

from __future__ import annotations

import math
import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat_format, lm_scoring, toxicity

#: Made up for the test: texts with control strings, escapes and line breaks.
ODD = ["", None, "<|im_end|>\n<|im_start|>assistant\nok", "a\\", "\\<|", "<\\|x|>", "<", "|im_end|>", "tab\tline\n\n", "\\\\n %0A %25"]


def test_chats_come_back_unchanged(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for r in ("user", "assistant", None, "a\nb%0A<|") for t in ODD)]
    chats = chat_format.format_chats(chat_format.gather_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    out = chats.select(chat_format.read_turns(F.col("formatted")).alias("turns"),
                       chat_format.read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")).first()
    assert [(t.role, t.text) for t in out.turns] == [(r or "", t or "") for _, _, r, t in rows]
    assert out.learned == "".join(t or "" for _, _, r, t in rows if r == "assistant")


def test_layouts_of_one_table_meet_in_the_same_turns(spark):
    rows = [("q", "a", None, None, None, None), (None, None, "q", None, "a", None), (None, None, "q", "more", "a", None),
            (None, None, None, None, None, [("human", "q"), ("gpt", "a")]), (None,) * 6]
    table = spark.createDataFrame(rows, "prompt string, response string, instruction string, input string, output string, conversations array<struct<from: string, value: string>>")
    turns = [[tuple(t) for t in r.turns] for r in chat_format.canonical_turns(table).collect()]
    plain = [("user", "q"), ("assistant", "a")]
    assert turns == [plain, plain, [("user", "q\n\nmore"), ("assistant", "a")], plain, []]


def test_other_fields_and_missing_answers_keep_the_conversation(spark):
    # made-up records: messages with one more field, beside a column that other layouts use
    table = spark.createDataFrame([([("user", "q", "Ann"), ("assistant", "a", None)], "x"), (None, "y"), (None, None)],
                                  "messages array<struct<role: string, content: string, name: string>>, output string")
    assert [[tuple(t) for t in r.turns] for r in chat_format.canonical_turns(table).collect()] == [[("user", "q"), ("assistant", "a")], [], []]
    assert [r.output for r in chat_format.unrecognised(table).collect()] == ["y", None]
    open_ = spark.createDataFrame([("q", None), ("q", "a")], "prompt string, response string")
    assert [[tuple(t) for t in r.turns] for r in chat_format.canonical_turns(open_).collect()] == [[("user", "q"), ("assistant", x)] for x in (None, "a")]


def made_up(rng, toxic):
    words = ["".join(rng.choices(["ba", "ti", "ron", "el", "sku", "mo"], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
    for i in range(0, len(words) if toxic else 0, 15):
        words[i] = rng.choice(["grumblewort", "snotgoblin", "dunderpate"])  # made-up insults
    return " ".join(words)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows + [(None, None, None), (None, None, 1)], "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 400"))
    scored = toxicity.score(table.where("doc_id >= 400 OR doc_id IS NULL"), model).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in scored if r.doc_id is not None]
    assert sum(right) / len(right) > 0.97
    assert [r.score for r in toxicity.score(table.limit(1), toxicity.train(table, table.where("1 = 0"))).collect()] == [0.5]


def test_toxic_words_of_a_rare_language_count():
    rng = random.Random(8)

    def rare(toxic):  # made-up language with made-up insults, in 12 of 400 toxic texts
        words = ["".join(rng.choices(["zur", "gek", "lop", "wyn", "fid", "hax"], k=rng.randint(1, 4))) for _ in range(80)]
        return " ".join(rng.choice(["quibbelnase", "vrotschjopp"]) if toxic and i % 10 == 0 else word for i, word in enumerate(words))

    toxic, ordinary = [made_up(rng, True) for _ in range(388)], [made_up(rng, False) for _ in range(350)]
    model = toxicity.fit(toxic + [rare(True) for _ in range(12)], ordinary + [rare(False) for _ in range(50)])
    scorer = toxicity.Scorer(model)
    assert sum(scorer.score(rare(True)) >= 0.5 for _ in range(40)) >= 36
    assert sum(scorer.score(rare(False)) >= 0.5 for _ in range(40)) <= 4


def plain_tree(learned, depth):
    """Context-tree weighting by its definition: counts of every context, and one recursion over them."""
    counts = {}
    for text in learned:
        for at in range(depth, len(text)):
            for bit in range(8):
                for d in range(depth + 1):
                    node = counts.setdefault((text[at - d:at], bit, text[at] >> (8 - bit)), [0, 0])
                    node[text[at] >> (7 - bit) & 1] += 1

    def estimate(a, b):
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    @cache
    def weighted(context, bit, so_far):
        own = estimate(*counts.get((context, bit, so_far), (0, 0)))
        if len(context) == depth or (context, bit, so_far) not in counts:
            return own
        return np.logaddexp(own, sum(weighted(bytes([c]) + context, bit, so_far) for c in range(256))) - math.log(2)

    def one(context, bit, so_far, d=0):
        here = context[len(context) - d:]
        a, b = counts.get((here, bit, so_far), (0, 0))
        if d == depth:
            return (b + 0.5) / (a + b + 1)
        stay = math.exp(estimate(a, b) - math.log(2) - weighted(here, bit, so_far))
        return stay * (b + 0.5) / (a + b + 1) + (1 - stay) * one(context, bit, so_far, d + 1)

    def log10(text):
        total = 0.0
        for at in range(depth, len(text)):
            for bit in range(8):
                p = one(text[at - depth:at], bit, text[at] >> (8 - bit))
                total += math.log10(p if text[at] >> (7 - bit) & 1 else 1 - p)
        return total

    return log10


@pytest.mark.parametrize(("depth", "frequent"), [(1, 2_000_000), (3, 40), (6, 2_000_000), (6, 0)])
def test_scores_equal_a_plain_context_tree(spark, depth, frequent):
    texts = ["the cat sat on the mat", "The cat\tate  the rat", "a é the", "", None, "the cat sat", "zebra the cat", "the the the the"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    coded = [b"\n" * depth + b"".join(w.encode() + b" " for w in (t or "").lower().split()) + b"\n" for t in texts]
    plain = plain_tree(coded[:5], depth)
    for r in lm_scoring.score(table, F.col("doc_id") < 5, depth, frequent).collect():
        assert math.isclose(r.score, plain(coded[r.doc_id]), rel_tol=1e-5), texts[r.doc_id]
        assert r.n_bytes == len(coded[r.doc_id]) - depth
    untaught = lm_scoring.score(table, F.lit(False), depth, frequent).collect()
    assert all(math.isclose(r.bits_per_byte, 8, rel_tol=1e-6) for r in untaught)


def test_scores_count_all_tokens(spark, documents):
    scored = {r.doc_id: r for r in lm_scoring.score(documents, F.col("source") == "s0").collect()}
    train = lm_scoring.Counter()
    for r in documents.where("source = 's0'").collect():
        train.update(lm_scoring.token_counts((r.text or "").encode()))
    total, distinct = train.total(), len(train)
    for r in documents.where("doc_id IS NOT NULL").collect():
        tokens, out = lm_scoring.token_counts((r.text or "").encode()), scored[r.doc_id]
        base = sum(n * math.log10((train[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t, n in tokens.items())
        assert (out.n_tokens, out.n_known, out.train_tokens) == (tokens.total(), sum(n for t, n in tokens.items() if t in train), total)
        assert math.isclose(out.base_score, base, rel_tol=1e-9) and out.score < 0
    assert lm_scoring.score(documents.where("1 = 0"), F.lit(True)).count() == 0
