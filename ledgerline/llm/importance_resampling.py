"""Resampling a corpus towards a target distribution by importance weights.

Features of a text are its runs of one to three words, hashed into buckets by
CRC-32. How much more often the target has a bucket than the corpus is the
bucket's gain; a document weighs the sum of its features' gains. Adding a
Gumbel-distributed number to each weight and keeping the highest scores draws
documents without replacement, in proportion to their importance.

Each text is scanned once per pass: its words are joined by one space and the
running CRC is stored at every word's ends. The CRC of any run of words follows
from two of these: shifting the first by the run's length is linear over GF(2),
and a XOR cancels it, so no run is ever spelled out or hashed by itself.

Scores are ranked in parallel: documents are dealt into ranges of scores, and a
document's rank is its place in its range behind all rows of the ranges before.

Defined results: NULL and empty texts have no features and weigh 0. A NULL id is
hashed as an empty one. Equal scores are drawn in the order of ids (NULL first),
repeated rows are drawn one by one. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.texts import word_blocks
from ledgerline.sources.sinks import write_table

BUCKETS = 10_000
LONGEST = 3
#: Words that are hashed together, of as many texts as it takes.
TOGETHER = 200_000
#: ASCII letters in lower case, digits and every byte from 128 on; other bytes separate words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _shift_tables() -> np.ndarray:
    """Effect of n x 256^k zero bytes on each byte of a CRC: [k, n, place of the byte, its value]."""
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    columns = np.uint32(1) << np.arange(32, dtype=np.uint32)
    unit = one[columns & 255] ^ columns >> 8  # a CRC of one set bit, after one more zero byte
    tables = np.zeros((4, 256, 4, 256), np.uint32)
    for k in range(4):
        step = _from_columns(unit)
        moved = columns
        for n in range(256):
            tables[k, n] = _from_columns(moved)
            moved = step[0][moved & 255] ^ step[1][moved >> 8 & 255] ^ step[2][moved >> 16 & 255] ^ step[3][moved >> 24]
        unit = moved
    return tables


def _from_columns(columns: np.ndarray) -> np.ndarray:
    """Images of all byte values at the four places of a CRC, from those of its 32 bits."""
    out = np.zeros((4, 256), np.uint32)
    for i in range(8):
        out[:, 1 << i:2 << i] = out[:, :1 << i] ^ columns.reshape(4, 8)[:, i:i + 1]
    return out


SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Part that text before the last ``lengths`` bytes has in a CRC, given the CRCs up to there."""
    out = crcs
    for k in range(4):
        digits = lengths >> 8 * k & 255
        moved = digits > 0
        if moved.any():
            n, c = digits[moved], out[moved]
            out = out.copy()
            out[moved] = (SHIFTS[k, n, 0, c & 255] ^ SHIFTS[k, n, 1, c >> 8 & 255]
                          ^ SHIFTS[k, n, 2, c >> 16 & 255] ^ SHIFTS[k, n, 3, c >> 24])
    return out


def _hashed(words: list[bytes], starts: list[int], seen: list[int], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRCs of all runs of words, with the piece that each lies in.

    Pieces start at ``starts``; the first ``seen`` words of each belong to an
    earlier piece of the same text, and runs within them don't count again.
    """
    crc = 0
    ends = np.array([crc := crc32(word, crc32(b" ", crc)) for word in words], np.uint32)
    earlier = np.r_[np.uint32(0), ends[:-1]]
    before = shifted(earlier, np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    sizes = np.diff([*starts, len(words)])
    piece = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(words)) - np.repeat(starts, sizes)
    new = place >= np.repeat(seen, sizes)
    for n in range(1, longest + 1):
        last = np.flatnonzero(new & (place >= n - 1))
        first = last - n + 1
        begins = np.where(first > 0, stops[first - 1], 0) + 1
        yield piece[last], ends[last] ^ shifted(before[first], stops[last] - begins)


def features(texts: Iterable[bytes | None], longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: the text that each feature comes from, the feature's CRC, and each word's text."""
    words: list[bytes] = []
    starts, seen, owners = [], [], []

    def flush() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner, old = np.array(owners), np.array(seen)
        pieces, crcs = zip(*_hashed(words, starts, seen, longest), strict=True)
        counted = np.repeat(owner, np.diff([*starts, len(words)]) - old)
        return owner[np.concatenate(pieces)], np.concatenate(crcs), counted

    for row, text in enumerate(texts):
        known = 0
        for block in word_blocks((text or b"").translate(WORD_BYTES), longest - 1):
            starts.append(len(words)), seen.append(min(known, longest - 1)), owners.append(row)
            known += len(block) - seen[-1]
            words += block
            if len(words) >= TOGETHER:
                yield flush()
                words, starts, seen, owners = [], [], [], []
    if words:
        yield flush()


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """Features in each bucket, over all rows of a table with one column of texts; each task adds up its own first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, crcs, _ in features(batch.column(0).to_pylist(), longest):
                counts += np.bincount(crcs % buckets, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    binary = texts.select(F.col(texts.columns[0]).cast("binary"))
    for row in binary.mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each count."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(documents: DataFrame, gain: np.ndarray, id: str = "doc_id", text: str = "text", longest: int = LONGEST) -> DataFrame:
    """Each document's id, n_words, n_features and weight."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n, weight = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for rows, crcs, counted in features(batch.column(1).to_pylist(), longest):
                words += np.bincount(counted, minlength=len(words))
                n += np.bincount(rows, minlength=len(n))
                weight += np.bincount(rows, gain[crcs % len(gain)], len(weight)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, n, weight))], names=["id", "n_words", "n_features", "weight"])

    kind = documents.schema[id].dataType.simpleString()
    return documents.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        weighed, f"id {kind}, n_words long, n_features long, weight long")


def rank(scored: DataFrame, drawn: int) -> DataFrame:
    """Add the rank by falling score, then id, to the ``drawn`` first rows; NULL for all others."""
    order = [F.col("score").desc(), F.col("id").asc()]
    dealt = write_table(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), name="score-ranges")
    before, total = [], 0
    for part in dealt.groupBy("part").count().orderBy("part").collect():  # one row for each range
        before.append((part["part"], total))
        total += part["count"]
    offsets = F.broadcast(scored.sparkSession.createDataFrame(before, "part int, before long"))
    placed = dealt.join(offsets, "part")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    ahead = placed.where(F.col("before") < drawn).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    behind = placed.where(F.col("before") >= drawn).withColumn("rank", F.lit(None).cast("long"))
    return ahead.unionByName(behind).drop("part", "before")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words towards the texts of ``target``.

    Returns one row per document: its id, n_words, n_features, weight, score
    and rank; the rank is NULL for documents that aren't drawn.
    """
    gain = gains(bucket_counts(documents.select(text), buckets), bucket_counts(target.select(text), buckets))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    gumbel = -1000 * F.log(-F.log((number.cast("double") + 0.5) / 2.0**32))
    scored = write_table(weigh(documents, gain, id, text).withColumn("score", F.col("weight") + F.floor(gumbel)), name="importance-scores")
    usable = F.col("n_words") >= least_words
    ranked = rank(scored.where(usable), scored.where(usable).count() * percent // 100)
    return ranked.unionByName(scored.where(~usable), allowMissingColumns=True).withColumnRenamed("id", id)
