"""Benchmark passages, packing, token totals, licences and pages against plain versions."""

from __future__ import annotations

import random
import re
from bisect import bisect_right

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import decontamination, html_text, license_scan, packing, token_counts
from ledgerline.llm.texts import PackedTokenizer, tokenizer_path

BASE = " ".join("the quick brown fox jumps over a lazy dog while seven wizards quietly box five dozen liquor jugs near old zinc mines".split() * 8)


def slow_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_passages_match_brute_force(spark, documents, nothing):
    items = [(1, " ".join(BASE.split()[3:17])), (2, "One"), (3, None), (10, "e-f. G h, i j k l"), (1, "w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15"), (12, "b c d e f g h i j k")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (1_000_000, 12):
        for r in decontamination.find_passages(documents, benchmark, block_words=block_words).collect():
            words, hit, found = slow_words(r.text), set(), set()
            for name, text in items:
                wanted = slow_words(text)
                size = min(10, len(wanted))
                windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
                for i in range(len(words) - size + 1):
                    if tuple(words[i:i + size]) in windows:
                        hit |= set(range(i, i + size))
                        found.add(str(name))
            assert (r.passages.n_words, r.passages.n_hit, r.passages["items"]) == (len(words), len(hit), sorted(found)), r.text
    assert decontamination.remove_contaminated(nothing, benchmark).columns == documents.columns
    assert decontamination.find_passages(documents, benchmark.where("1 = 0")).where("passages.n_hit > 0").count() == 0


def test_longest_matches_have_places(spark):
    words = [f"w{i}" for i in range(40)]
    benchmark = spark.createDataFrame([(7, " ".join(words[5:30]))], "item_id long, text string")
    text = spark.createDataFrame([(" ".join(["x", *words[:28], "y"]),)], "text string")
    match, = decontamination.find_passages(text, benchmark).first().passages.matches
    assert (match.item_id, match.item_start, match.start, match.length) == ("7", 0, 6, 23)


def test_packing_round_trip(documents, nothing):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    held = {}
    pieces = packing.pack(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer_path()).collect()
    for r in sorted(pieces, key=lambda r: r.start):
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length <= 2048 and r.length.bit_count() == 1 and r.start == len(held.setdefault(r.doc_id, []))
        held[r.doc_id] += ids
    assert len({r.sequence_id for r in pieces}) == len(pieces)
    expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in documents.collect() if r.doc_id is not None}
    assert held == expected
    assert packing.pack(nothing, tokenizer_path()).count() == 0


def test_every_latin_character_has_the_tokenizers_ids():
    packed, tokenizer = PackedTokenizer(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    for letter in map(chr, range(0x130)):
        for text in (letter, f"km{letter}", f"{letter}km", f"metres{letter}.", f"K{letter}m, {letter}{letter}"):
            assert np.frombuffer(packed.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_context_limits_match_plain_sums(documents, nothing):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    lengths = sorted(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in documents.collect())
    rows = token_counts.context_limits(token_counts.count_lengths(documents, tokenizer_path())).collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths) and r.total_tokens == sum(lengths)
        assert r.longer == len(lengths) - bisect_right(lengths, r.length)
    assert token_counts.context_limits(token_counts.count_lengths(nothing, tokenizer_path())).count() == 0


def test_every_template_is_found_anywhere_in_a_text(spark, documents):
    filler = BASE.split()
    texts = [(name, " ".join([*filler[:shift], text, *filler])) for name, text in license_scan.TEMPLATES.items() for shift in (0, 3, 11, 50)]
    found = license_scan.find_licenses(spark.createDataFrame(texts, "name string, text string")).collect()
    assert all(r.name in [x.license for x in r.licenses] for r in found)
    assert license_scan.find_licenses(documents).where("size(licenses) > 0").count() == 0


def test_the_best_contained_licence_is_named():
    scanner, filler = license_scan.Scanner(license_scan.TEMPLATES), BASE
    for name, text in license_scan.TEMPLATES.items():
        assert [x["license"] for x in next(scanner.scan([f"{filler} {text} {filler}".encode()]))] == [name]
    both = f"{license_scan.TEMPLATES['GPL-2.0-or-later']} {filler} {license_scan.TEMPLATES['GPL-3.0-or-later']}"
    assert [x["license"] for x in next(scanner.scan([both.encode()]))] == ["GPL-2.0-or-later", "GPL-3.0-or-later"]


def test_short_mentions_and_tags_are_found():
    texts = {
        "This project is licensed under the MIT License.": ["MIT-mention"],
        "Released under the MIT License": ["MIT"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0-tag"],
        "# SPDX-License-Identifier: MIT": ["MIT-tag"],
        "It is distributed under the BSD 3-clause license": ["BSD-3-Clause-mention"],
        "The MIT campus sells a fishing license": [],
    }
    for text, names in texts.items():
        for whole in (text, f"{BASE} {text} {BASE}"):
            assert [x["license"] for x in next(license_scan.Scanner(license_scan.TEMPLATES).scan([whole.encode()]))] == names, whole


def test_pages_show_what_a_reader_sees(spark):
    page = """<!DOCTYPE html><title>No</title><style>p{}</style><body><h1>Fish &amp;  chips</h1><p>One<br>two<p>Three <b>four</b>five
      <div hidden>no</div><div style="display: none">no</div><ol start=3><li>a<li>b</ol><script>var t = "</p>";</script>
      <table><tr><th>Name<th>Price<tr><td>Salted cod<td>7</table><pre>  x
    y</pre>tail"""
    assert html_text.extract(page) == (
        "Fish & chips\n\nOne\ntwo\n\nThree fourfive\n\n3. a\n4. b\n\nName        Price\nSalted cod  7\n\n  x\n    y\n\ntail")
    odd = [None, "", "plain", "</p></div>x", "<table><td>1</table>", "<li>" * 5000 + "deep", "<p" * 3, "<!-- " + "x" * 99]
    out = html_text.add_text(spark.createDataFrame([(x,) for x in odd], "html string")).collect()
    assert [r.text for r in out][:5] == ["", "", "plain", "x", "1"] and len(out) == len(odd)


def test_open_heads_end_where_the_text_begins():
    assert html_text.extract("<head><title>T</title><p>Hello") == "Hello"
    assert html_text.extract("<html><head><meta charset=utf-8> <style>p{}</style>\nHello <b>you</b>") == "Hello you"
    assert html_text.extract("<head><script>x</script><noscript><img></noscript><title>T</title></head><body>Hello") == "Hello"


def test_misplaced_table_content_stands_before_the_table():
    for page in ("<table><form><tr><td>a<td>b</tr></form></table>", "<table><tr><form><td>a</td><td>b</td></form></tr></table>"):
        assert html_text.extract(page) == "a  b"
    assert html_text.extract("x<table><tr>one<td>a</td><div>two</div><td>b</td></tr><tbody>three<tr><td>c</table>y") == "xone\ntwo\nthree\n\na  b\nc\n\ny"
    assert html_text.extract("<div><table><colgroup><col><tr><td>a</div><td>b</table>c</div>") == "a  b\n\nc"


def test_no_visible_string_is_lost():
    rng = random.Random(3)
    tags = "table table tr tr td td th tbody thead tfoot caption colgroup col form div p b a ul li dl dd h1 pre br head body".split()
    for _ in range(3000):
        words = [f"w{i}." for i in range(12)]
        page = "".join(f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>" * rng.randint(0, 1) + rng.choice([word, ""]) for word in words for _ in range(2))
        text = html_text.extract(page)
        assert all(text.count(word) == page.count(word) for word in words), page


def test_odd_declarations_and_deep_tables_never_fail():
    assert html_text.extract("a<![x[y]]>b<![if IE]>c<![endif]>d <!x>e<![CDATA[f]]>") == "abcd e"
    assert html_text.extract("<table><tr><td>" * 5000 + "deep") == "deep"


def test_hidden_is_what_a_browser_hides():
    page = """<style>/* .a{display:none} */ .b, p#c {display: none} .d{display:none} .d{display:block} @media print {.a{display:none}} div .e{display:none}</style>
    <i class="a">1</i> <i class="x b">2</i> <p id="c">3</p><i id="c">4</i> <i class="d">5</i> <i class="e">6</i>
    <i aria-hidden="true">7</i> <svg><title>8</title><text>9</text></svg>"""
    assert html_text.extract(page).split() == ["1", "4", "5", "6", "7", "9"]


def test_a_wide_heading_leaves_columns_narrow():
    page = "<table><tr><th colspan=2>A long heading of both</th></tr><tr><td>a</td><td>b</td></tr><tr><td>cc</td><td>d</td></tr></table>"
    assert html_text.extract(page) == "A long heading of both\na   b\ncc  d"
