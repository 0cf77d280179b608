"""Links and groups of vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def _plain(rows, cosine):
    """Links and smallest reachable id of each vector."""
    def usable(vector, label):
        return label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector)
    units = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for i, v, y, _ in rows if usable(v, y)}
    labels = {i: y for i, _, y, _ in rows}
    near = {i: {j for j in units if j != i and labels[i] == labels[j] and len(units[i]) == len(units[j])
                and units[i] @ units[j] >= cosine} if i in units else set() for i, *_ in rows}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            more = near[todo.pop()] - seen
            seen |= more
            todo += more
        out[i] = len(near[i]), min(seen)
    return out


@pytest.mark.parametrize("chunk", [embedding_dedup.CHUNK, 7])
def test_links_match_all_pairs(spark, chunk):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 24))
    vectors = [centres[random.integers(40)] + random.normal(size=24) * random.choice([0.02, 0.1, 0.2]) for _ in range(400)]
    rows = [(i * 3, v.tolist(), int(i % 2), "x") for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[4].tolist(), 0, "x") for i in range(30)]
    odd = [None, [], [0.0] * 24, [None, 1.0], [float("nan")] * 24, [float("inf"), 1.0], [1.0, 0.0], [2.0, 0.0], [1.0], [3e38, 0.0, 1.0]]
    rows += [(3000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(4000, vectors[4].tolist(), None, "x")]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.link_vectors(
        spark.createDataFrame(rows, SCHEMA).repartition(3), chunk=chunk).collect()}
    expected = _plain(rows, 0.93)
    assert got.keys() == expected.keys()
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in expected.values())
    assert all(got[i][0] <= n for i, (n, _) in expected.items())
    assert np.mean([got[i] == x for i, x in expected.items()]) >= 0.97


@pytest.mark.parametrize("dimensions", [1, 2, 8, 64])
def test_codes_find_pairs_at_the_limit(dimensions):
    codes = embedding_dedup.filter_codes(dimensions, 512, 0.93)
    random = np.random.default_rng(9)
    one = embedding_dedup._units(random.normal(size=(500, dimensions)))
    other = embedding_dedup._units(one + random.normal(size=one.shape) * 0.35 / dimensions**0.5)
    close = (one * other).sum(1) >= 0.93
    shared = [not set(a).isdisjoint(b) for a, b in zip(codes.decode(one).tolist(), codes.decode(other).tolist(), strict=True)]
    assert np.mean(np.array(shared)[close]) >= 0.98


def test_repeated_rows_and_nothing(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (1, [1.0, 2.0], 0, ""), (None, [1.0, 2.0], 0, "")], SCHEMA)
    assert [tuple(r)[1:] for r in embedding_dedup.link_vectors(rows).collect()] == [(2, 1)] * 3
    assert embedding_dedup.link_vectors(rows.where("1 = 0")).isEmpty()
