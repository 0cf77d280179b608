"""Near-duplicate detection with SimHash fingerprints.

A text's fingerprint has 64 bits; bit b is 1 if it is set in more than half of
the hashes of the text's word shingles. Texts whose fingerprints differ in few
bits are linked, and linked texts form groups.

Links are found with the generalised pigeonhole principle. The bits are dealt
into parts, correlated bits together. Part i gets a threshold t_i of -1 (not
probed) or more, and the thresholds add up to (distance - parts + 1). Two
fingerprints within the distance then agree on at least one part up to its
threshold, so probing each part finds every link; a comparison of all 64 bits
drops the rest. The number of parts and their thresholds come from a dynamic
programme over candidate counts that are estimated from all fingerprints.

A part value that very many fingerprints share is probed together with a
second part of the remaining bits, so that a large family of near copies
doesn't compare all its members with each other.

Defined results: NULL, empty and blank texts have fingerprint zero and are
linked like any other. Repeated rows stay and share a group. A NULL id takes
part; a group without any id has a NULL component. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerline.llm.texts import fresh, lower_ascii, word_blocks
from ledgerline.sources.sinks import write_table

BITS = 64
HASH_SEED = 42
#: Fingerprints that may share one part value before a second part joins the key.
CROWDED = 256


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text as a signed 64-bit number."""
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    for words in word_blocks(lower_ascii(text), shingle - 1):
        if len(words) < shingle and total:
            continue
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED)
                  for i in range(max(1, len(words) - shingle + 1))]
        packed = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(packed, axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int, text: str = "text") -> Column:
    """Column of SimHash fingerprints of whole texts."""

    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return simhash(documents[text])


@dataclass(frozen=True)
class Part:
    """Bits that are probed together, and up to how many of them may differ (-1: not probed)."""

    mask: int
    threshold: int


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and how many of them have each pair of bits set (the diagonal: each bit)."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        yield pd.DataFrame({"pair": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n)})

    rows = (distinct.select("fingerprint").mapInPandas(counted, "pair int, n double")
            .groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").collect())
    values = np.array([r.n for r in rows]) if rows else np.zeros(BITS * BITS + 1)
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[Part]:
    """Choose parts and thresholds with the least estimated work.

    The work of a part at a threshold is its probes plus the candidate pairs
    expected to agree on it; bits of a part count as independent.
    """
    share = np.diag(both) / max(n, 1)
    agree = np.clip(share**2 + (1 - share)**2, 0.5, 1 - 1e-9)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    best: tuple[float, list[Part]] | None = None
    for count in range(1, distance + 2):
        groups = _group_bits(correlation, count)
        work = []
        for bits in groups:
            same = float(np.prod(agree[bits]))
            odds = (1 - agree[bits]) / agree[bits]
            pairs, probes, step, costs = same, 1.0, 1.0, {-1: 0.0}
            for threshold in range(distance + 1):
                if threshold:
                    step *= (len(bits) - threshold + 1) / threshold
                    probes += step
                    pairs += same * float(odds.sum()) ** threshold / threshold
                costs[threshold] = n * (1 + probes) + n * float(n) * min(pairs, 1.0) / 2
            work.append(costs)
        reach = {0: (0.0, ())}  # sum of (threshold + 1) so far -> least work and its thresholds
        for costs in work:
            following: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (cost, chosen) in reach.items():
                for threshold, more in costs.items():
                    key, option = used + threshold + 1, (cost + more, (*chosen, threshold))
                    if key <= distance + 1 and (key not in following or option < following[key]):
                        following[key] = option
            reach = following
        cost, thresholds = reach[distance + 1]
        if best is None or cost < best[0]:
            best = cost, [Part(sum(1 << int(b) for b in bits), t) for bits, t in zip(groups, thresholds, strict=True)]
    return best[1]


def _group_bits(correlation: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into equal groups, each grown by the bit most correlated with it."""
    left, groups = set(range(BITS)), []
    for i in range(count):
        size = len(left) // (count - i)
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            nearest = max(sorted(left), key=lambda b: correlation[b, group].sum())
            group.append(nearest)
            left.remove(nearest)
        groups.append(group)
    return groups


def _flips(mask: int, threshold: int) -> list[int]:
    """Every way to flip at most ``threshold`` bits of a mask."""
    bits, out = [1 << b for b in range(BITS) if mask >> b & 1], {0}
    for _ in range(threshold):
        out |= {x | b for x in out for b in bits}
    return sorted(out)


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in at most ``distance`` bits."""
    parts = [p for p in plan_parts(*bit_statistics(distinct), distance) if p.threshold >= 0]
    found = None
    for part in parts:
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(part.mask)))
        stored = distinct.select("fingerprint", key.alias("key"))
        crowded = stored.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded"))
        stored = write_table(stored.join(crowded, "key", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False))),
                             name="fingerprint-parts")
        flips = [_signed(x) for x in _flips(part.mask, part.threshold)]
        probed = F.explode(F.transform(F.array(*map(F.lit, flips)), lambda x: F.col("key").bitwiseXOR(x)))
        plain = stored.where(~F.col("crowded")).select(F.col("fingerprint").alias("b"), "key")
        probes = stored.select(F.col("fingerprint").alias("a"), probed.alias("key")) if part.threshold else stored.select(
            F.col("fingerprint").alias("a"), "key", "crowded").where(~F.col("crowded")).drop("crowded")
        near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
        one_sided = F.col("a") != F.col("b") if part.threshold else F.col("a") < F.col("b")
        pairs = [probes.join(plain, "key").where(one_sided & near)]
        pairs.append(_crowded_links(stored, part, flips, distance))
        for pair in pairs:
            pair = pair.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            found = pair if found is None else found.union(pair)
    return found.distinct()


def _crowded_links(stored: DataFrame, part: Part, flips: list[int], distance: int) -> DataFrame:
    """Links that agree on a crowded part value: the other bits agree on one of (distance + 1) further parts."""
    others = [b for b in range(BITS) if not part.mask >> b & 1] or list(range(BITS))
    second = [_signed(sum(1 << b for b in others[i::distance + 1])) for i in range(distance + 1)]
    keyed = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("v"))
                                for i, m in enumerate(second)]))
    held = (stored.where("crowded").select("fingerprint", "key", keyed.alias("more"))
            .select(F.col("fingerprint").alias("b"), "key", "more.i", "more.v"))
    source = stored if part.threshold else stored.where("crowded")
    probes = source.select("fingerprint", "key", keyed.alias("more")).select(
        F.col("fingerprint").alias("a"), "more.i", "more.v",
        F.explode(F.transform(F.array(*map(F.lit, flips)), lambda x: F.col("key").bitwiseXOR(x))).alias("key"))
    return (probes.join(held, ["key", "i", "v"])
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .select("key", "a", "b"))


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest ``id`` reachable from each node; nodes (node, id), edges (a, b) with a < b.

    Each step moves every node's links to the smallest node that it knows,
    first those to larger nodes, then those to smaller ones. The links end as
    stars around the smallest node of each component, after a number of steps
    that grows with the logarithm of a chain's length. Each state is written to
    the shared folder, so that a lost executor costs one step at most.
    """
    links, before = write_table(edges, name="links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        ways = links.union(links.select("b", "a"))
        least = ways.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        upward = (ways.where(F.col("b") > F.col("a")).join(least, "a")
                  .select(F.col("least").alias("a"), "b").distinct())
        least = upward.groupBy("b").agg(F.min("a").alias("least"))
        links = write_table(upward.join(least, "b").select("least", F.explode(F.array("a", "b")).alias("b"))
                            .where(F.col("least") < F.col("b")).select(F.col("least").alias("a"), "b").distinct(), name="links")
    rooted = nodes.join(links.select("a", F.col("b").alias("node")), "node", "left").withColumn("root", F.coalesce("a", "node"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("smallest"))
    return rooted.join(smallest, "root").select("node", F.col("smallest").alias("id"))


def group_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2,
                          id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, fingerprint and component, the smallest id its links reach."""
    prints = write_table(documents.select(F.col(id).alias("doc_id"), fingerprints(documents, shingle, text).alias("fingerprint")),
                         name="fingerprints")
    distinct = write_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), name="distinct-fingerprints")
    groups = write_table(components(distinct.withColumnRenamed("fingerprint", "node"), links(distinct, distance))
                         .select(F.col("node").alias("fingerprint"), F.col("id").alias("component_id")), name="components")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2, text: str = "text") -> DataFrame:
    """The documents without all but the first row of each group, with all their columns.

    They are numbered and written first, as rows may come in another order when they are computed again.
    """
    row = fresh(documents, "row")
    numbered = write_table(documents.withColumn(row, F.monotonically_increasing_id()), name="numbered-documents")
    groups = group_near_duplicates(numbered.select(row, text), shingle, distance, id=row, text=text)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(row))
    return numbered.join(dropped, row, "left_anti").select(*documents.columns)
