"""Exact and near duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, simhash_dedup


def slow_fingerprint(text, shingle=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] if len(words) > shingle else [b" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, prints, distance=2):
    parent = list(range(len(ids)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(ids)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= distance:
            parent[top(i)] = top(j)
    least = defaultdict(list)
    for i, name in enumerate(ids):
        least[top(i)].append(name)
    return [min((x for x in least[top(i)] if x is not None), default=None) for i in range(len(ids))]


def test_near_duplicate_groups_match_brute_force(documents):
    rows = documents.collect()
    prints = [slow_fingerprint(r.text) for r in rows]
    expected = sorted(zip([str(r.doc_id) for r in rows], prints, slow_components([r.doc_id for r in rows], prints), strict=True))
    found = simhash_dedup.group_near_duplicates(documents).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in found) == expected


def test_links_are_complete_in_a_crowded_family(spark):
    rng = random.Random(3)
    seed, prints = rng.getrandbits(64), set()
    while len(prints) < 700:  # far more than may share one part value
        prints.add(seed ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 6))))
    prints |= {rng.getrandbits(64) for _ in range(300)}
    table = spark.createDataFrame([(x - 2**64 if x >> 63 else x,) for x in prints], "fingerprint long")
    for distance in (0, 1, 2, 3):
        found = {(r.a % 2**64, r.b % 2**64) for r in simhash_dedup.links(table, distance).collect()}
        expected = {frozenset(p) for p in combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= distance}
        assert {frozenset(p) for p in found} == expected and len(found) == len(expected)


def test_exact_duplicates_match_brute_force(documents):
    groups = defaultdict(list)
    for r in documents.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    found = exact_dedup.mark_duplicates(documents, bucket_keys=2).collect()
    assert len(found) == documents.count()
    by_digest = defaultdict(list)
    for r in found:
        by_digest[bytes(r.digest)].append(r)
    for body, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id))
        same = by_digest.pop(hashlib.sha256(body.encode()).digest())
        assert {(r.keep_id, r.group_size) for r in same} == {(best.doc_id, len(rows))}
        assert [r.doc_id for r in same if r.kept] == [best.doc_id]
    assert not by_digest


def test_directory_splits_only_overfull_buckets():
    counts = {0: 9, 1: 9, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}
    assert exact_dedup.directory(counts, 3, 10) == [0, 1, 2, 2, 4, 4, 4, 4]
    assert exact_dedup.directory({}, 2, 1) == [0, 0, 0, 0]


def test_removal_keeps_one_of_each_group_and_all_columns(documents, nothing):
    for remove in (exact_dedup.remove_duplicates, simhash_dedup.remove_near_duplicates):
        left = remove(documents)
        assert left.columns == documents.columns
        assert remove(nothing).count() == 0
    assert exact_dedup.remove_duplicates(documents).count() == len({re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in documents.collect()})


def test_a_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    chain = [tuple(sorted(x)) for x in zip(order, order[1:])]
    nodes = spark.createDataFrame([(x, None if x == 7 else x + 1000) for x in range(302)], "node long, id long")
    found = {r.node: r.id for r in simhash_dedup.components(nodes, spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(300), 1000) | {300: 1300, 301: 1301}


def test_removal_from_shuffled_rows_keeps_one_of_every_group(spark):
    pairs = spark.range(20_000).select((F.col("id") % 10_000).alias("pair"), F.col("id").alias("doc_id"))
    text = F.concat_ws(" ", *[F.md5(F.concat(F.lit(f"{i} "), F.col("pair").cast("string"))) for i in range(4)])
    shuffled = pairs.repartition(7).groupBy("doc_id", "pair").count().withColumn("text", text)
    for remove in (exact_dedup.remove_duplicates, simhash_dedup.remove_near_duplicates):
        kept = remove(shuffled).groupBy("pair").count()
        assert [tuple(r) for r in kept.groupBy("count").count().collect()] == [(1, 10_000)]


def test_different_texts_of_one_key_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_key", lambda digest: digest[0] - 128 << 56)  # 256 keys for 600 texts
    rows = [(i, f"text {i % 600}" + " " * (i % 7)) for i in range(1500)]
    marked = exact_dedup.mark_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[text.replace(" ", "")].append((-len(text), i))
    expected = {i: (min(own)[1], len(own)) for own in groups.values() for _, i in own}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in marked} == expected
