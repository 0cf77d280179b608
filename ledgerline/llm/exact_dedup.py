"""Exact duplicates found through an extendible-hash index on shared files.

Texts are equal when they are identical without ASCII white space. The first
64 bits of a text's SHA-256 are its key. Keys are dealt into ranges with one
owner task each. The owner walks through its keys in order, chains different
texts that share a key and compares their bytes: a text's group is its key and
its place in the key's chain. Then it splits its range into buckets: while a
bucket is overfull it is split by its next key bit, and the owner's directory
doubles when it has no more bits. The finished index lies in the shared folder.

Only texts whose key occurs more than once are sent to the owners, one copy per
task, so a group with a large part of all rows costs its owner no more than one
text per task. Tasks tell these keys by a bitmap of bounded size; where it
takes a unique text for a repeated one, that text is sent and stays alone.

Defined results: NULL counts as empty, and empty texts are equal to each other.
Of equal texts the longest original stays, then the smallest id (NULL last),
then the first row. Repeated rows are duplicates of each other. Extra columns
are kept by ``remove_duplicates`` and ignored by ``mark_duplicates``.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.texts import SPACES, fresh
from ledgerline.sources.sinks import write_table

BUCKET_KEYS = 4096
#: Keys that an owner's range should hold, the bits by which it may split its range, and the most bits of the bitmap's slots.
OWNED_KEYS, SPLIT_BITS, SLOT_BITS = 100_000, 8, 26
SENT_ONCE = 500_000


def _normalised(text: bytes | None) -> bytes:
    return (text or b"").translate(None, SPACES)


def _key(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big", signed=True)


def _entries(documents: DataFrame, text: str, id: str, row: str | None) -> DataFrame:
    """One row per document, without its text: row, doc_id, key, digest, chars."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(_normalised(x)).digest() for x in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(map(_key, digests), pa.int64()), pa.array(digests, pa.binary())],
                names=["row", "doc_id", "chars", "key", "digest"])

    kind = documents.schema[id].dataType.simpleString()
    return documents.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"), F.col(id).alias("doc_id"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("chars"), F.col(text).cast("binary").alias("text"),
    ).mapInArrow(hashed, f"row long, doc_id {kind}, chars long, key long, digest binary")


def directory(counts: dict[int, int], bits: int, most: int = BUCKET_KEYS) -> list[int]:
    """Bucket of each value of the leading key bits, by directory doubling.

    ``counts`` has the number of keys for each value of the first ``bits``
    bits; no bucket is split beyond them. A bucket's number is its first slot
    in a directory over all ``bits``, so buckets are ranges of keys.
    """
    sums = [0]
    for value in range(1 << bits):
        sums.append(sums[-1] + counts.get(value, 0))
    depth, slots = 0, [(0, 0)]  # bucket of each slot: its first value over all bits, and its own depth
    while True:
        full = {b for b in slots if b[1] < bits and sums[b[0] + (1 << bits - b[1])] - sums[b[0]] > most}
        if not full:
            return [first for first, _ in slots for _ in range(1 << bits - depth)]
        if any(own == depth for _, own in full):
            depth, slots = depth + 1, [b for b in slots for _ in (0, 1)]
        split = []
        for slot, (first, own) in enumerate(slots):
            if (first, own) in full:
                upper = slot >> depth - own - 1 & 1
                first, own = first + (upper << bits - own - 1), own + 1
            split.append((first, own))
        slots = split


def _repeated_slots(entries: DataFrame) -> tuple[int, int, np.ndarray]:
    """Number of repeated keys, and a bitmap of them by their leading bits: the number of these bits and the bitmap."""
    repeated = write_table(entries.groupBy("key").count().where("count > 1").select("key"), name="repeated-keys")
    count = repeated.count()
    bits = min(SLOT_BITS, max(6, (16 * count).bit_length()))
    slot = F.shiftrightunsigned("key", 64 - bits)
    held = repeated.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - bits}) & 63))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << bits - 6, np.int64)
    bitmap[held["word"].to_numpy()] = held["bits"].to_numpy()
    return count, bits, bitmap


def _chains(documents: DataFrame, text: str, entries: DataFrame, most: int) -> DataFrame:
    """The index: bucket of every repeated key, and the place of each of its texts (key, digest) in the key's chain."""
    count, bits, bitmap = _repeated_slots(entries)
    owner_bits = max(10, (count // OWNED_KEYS).bit_length())

    def may_repeat(key: int) -> bool:
        slot = (key & (1 << 64) - 1) >> 64 - bits
        return bool(int(bitmap[slot >> 6]) >> (slot & 63) & 1)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            rows = []
            for value in batch.column(0).to_pylist():
                body = _normalised(value)
                digest = hashlib.sha256(body).digest()
                if may_repeat(_key(digest)) and digest not in seen:
                    if len(seen) >= SENT_ONCE:
                        seen.clear()
                    seen.add(digest)
                    rows.append((_key(digest), digest, body))
            if rows:
                keys, digests, bodies = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests, pa.binary()), pa.array(bodies, pa.binary())],
                                                 names=["key", "digest", "body"])

    def split(owner: int, held: list[tuple[int, bytes, int]]) -> pa.RecordBatch:
        """Texts of one owner's range with their buckets."""
        slots = [(key & (1 << 64) - 1) >> 64 - owner_bits - SPLIT_BITS & (1 << SPLIT_BITS) - 1 for key, _, _ in held]
        buckets = directory(Counter(slots), SPLIT_BITS, most)
        keys, digests, places = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([owner << SPLIT_BITS | buckets[slot] for slot in slots], pa.int64()), pa.array(keys, pa.int64()),
             pa.array(digests, pa.binary()), pa.array(places, pa.int32())], names=["bucket", "key", "digest", "place"])

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, key, chain, held = None, None, [], []
        for batch in batches:
            for range_, own, digest, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if range_ != owner:
                    if held:
                        yield split(owner, held)
                    owner, held = range_, []
                if own != key:
                    key, chain = own, []
                if any(body == other for _, other in chain):
                    continue
                if any(digest == other for other, _ in chain):
                    raise ValueError(f"different texts share the digest {digest.hex()}")
                held.append((own, digest, len(chain)))
                chain.append((digest, body))
        if held:
            yield split(owner, held)

    bodies = documents.select(F.col(text).cast("binary").alias("text")).mapInArrow(sent, "key long, digest binary, body binary")
    return (bodies.withColumn("owner", F.shiftrightunsigned("key", 64 - owner_bits))
            .repartition("owner").sortWithinPartitions("owner", "key", "digest")
            .select("owner", "key", "digest", "body").mapInArrow(owned, "bucket long, key long, digest binary, place int"))


def mark_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", bucket_keys: int = BUCKET_KEYS,
                    row: str | None = None) -> DataFrame:
    """One row per document: row, doc_id, keep_id, group_size, kept and the digest of its normalised text.

    ``row`` names a column that numbers the documents; without one they get numbers of their own.
    """
    entries = write_table(_entries(documents, text, id, row), name="dedup-entries")
    index = write_table(_chains(documents, text, entries, bucket_keys), name="dedup-index")
    placed = write_table(entries.join(index.select("key", "digest", "place"), ["key", "digest"], "left").withColumn(
        "place", F.coalesce("place", F.lit(0))), name="placed-texts")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    groups = (placed.groupBy("key", "place", "chars").agg(first, F.count("*").alias("n"))
              .groupBy("key", "place").agg(F.min(F.struct((-F.col("chars")).alias("shorter"), "first")).alias("best"), F.sum("n").alias("group_size"))
              .select("key", "place", "group_size", F.col("best.first.doc_id").alias("keep_id"), F.col("best.first.row").alias("keep_row")))
    return placed.join(groups, ["key", "place"]).select(
        "row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")


def remove_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without all but one of each group of equal texts, with all their columns.

    They are numbered and written first, as rows may come in another order when they are computed again.
    """
    row = fresh(documents, "row")
    numbered = write_table(documents.withColumn(row, F.monotonically_increasing_id()), name="numbered-documents")
    dropped = mark_duplicates(numbered, id, text, row=row).where(~F.col("kept")).select(F.col("row").alias(row))
    return numbered.join(dropped, row, "left_anti").select(*documents.columns)
