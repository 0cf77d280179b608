"""Benchmark passages in training documents, found with suffix arrays.

Each batch of documents is a shard. Its suffix array lists the word positions
in the order of the words that follow. Every suffix of every benchmark item is
looked up in it by binary search, which gives all places where the next
``window`` words of the item occur verbatim; places that continue each other
join into the longest matches. An item with fewer words than a window is looked
up as a whole.

Positions whose next words don't all occur in the benchmark can't match and are
left out of the array. Every document is searched whole; no rows are shuffled.
The benchmark travels to the tasks in blocks of a bounded number of words, one
pass over the documents for each block.

Defined results: NULL and texts without words have no words and no matches;
benchmark items without words match nothing; repeated items with one id count
once; an item without id counts under the empty id. Extra columns are kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.texts import fresh, word_blocks

WINDOW = 10
BLOCK_WORDS = 1_000_000
#: Digits, lower-cased letters and every non-ASCII byte stay; the rest separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
FOUND = ("struct<n_words: bigint, hits: array<struct<start: bigint, length: bigint>>, "
         "matches: array<struct<item_id: string, item_start: bigint, start: bigint, length: bigint>>>")


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


class Benchmark:
    """Windows of a block of items, as numbers of their words, in a form that sorts like the suffix array."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.ids = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        suffixes = defaultdict(list)
        for item, (_, text) in enumerate(items):
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text]
            size = min(window, len(text))
            for start in range(len(text) - size + 1 if size else 0):
                suffixes[size].append((item, start, numbers[start:start + size]))
        self.by_size = []
        for size, found in suffixes.items():
            item, start, numbers = zip(*found, strict=True)
            begins = np.zeros(len(self.vocabulary) + 1, dtype=bool)
            begins[[n[0] for n in numbers]] = True
            self.by_size.append((size, np.array(item), np.array(start), _sortable(np.array(numbers)), begins))


def _sortable(windows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings in the same order."""
    return np.ascontiguousarray(windows, dtype=">u4").view(f"S{4 * windows.shape[1]}").ravel()


def _runs(order: np.ndarray, *same: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Where a new run starts among sorted rows: another group, or a position that doesn't continue the last."""
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(step[order]) > 1) | np.any([np.diff(x[order]) != 0 for x in same], axis=0)
    return np.flatnonzero(new)


def search(shard: list[bytes | None], benchmark: Benchmark) -> tuple[np.ndarray, list[tuple[int, str, int, int, int]], list[tuple[int, int, int]]]:
    """Word counts; longest matches (document, item id, item start, start, length); merged hit spans (document, start, length)."""
    pieces, counts = [], np.zeros(len(shard), dtype=np.int64)
    for i, text in enumerate(shard):
        for block in word_blocks((text or b"").translate(LETTERS)):
            pieces.append(np.fromiter((benchmark.vocabulary.get(w, 0) for w in block), dtype=np.int32, count=len(block)))
            counts[i] += len(block)
        pieces.append(np.zeros(1, dtype=np.int32))  # no window crosses documents
    numbers = np.concatenate([*pieces, np.zeros(1, dtype=np.int32)])
    begins = np.concatenate([[0], np.cumsum(counts + 1)])
    place = np.arange(len(numbers))
    known = np.minimum.accumulate(np.where(numbers == 0, place, len(numbers))[::-1])[::-1] - place
    matches, covered = [], []
    for size, items, starts, wanted, heads in benchmark.by_size:
        suffixes = np.flatnonzero((known >= size) & heads[numbers])
        if not len(suffixes):
            continue
        keys = _sortable(np.lib.stride_tricks.sliding_window_view(numbers, size)[suffixes])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
        found = high - low
        if not found.sum():
            continue
        which = np.repeat(np.arange(len(wanted)), found)
        at = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found) + low[which]]
        item, start = items[which], starts[which]
        document = np.searchsorted(begins, at, "right") - 1
        order = np.lexsort((at, at - start, item))  # matches that continue each other lie on one diagonal
        first = _runs(order, item, at - start, step=at)
        last = np.append(first[1:], len(order)) - 1
        a, b = order[first], order[last]
        matches += zip(document[a].tolist(), [benchmark.ids[i] for i in item[a]], start[a].tolist(),
                       (at[a] - begins[document[a]]).tolist(), (at[b] - at[a] + size).tolist(), strict=True)
        covered.append(np.c_[at[a], at[b] + size])
    spans = []
    if covered:
        edge = np.zeros(len(numbers) + 1, dtype=np.int64)
        for pair in covered:
            np.add.at(edge, pair[:, 0], 1)
            np.add.at(edge, pair[:, 1], -1)
        inside = np.concatenate([[0], np.cumsum(edge) > 0, [0]]).astype(np.int8)
        starts, ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
        document = np.searchsorted(begins, starts, "right") - 1
        spans = list(zip(document.tolist(), (starts - begins[document]).tolist(), (ends - starts).tolist(), strict=True))
    return counts, matches, spans


def _searched(text: Column, benchmark: Benchmark) -> Column:
    @F.arrow_udf(FOUND)
    def found(shards: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shard in shards:
            counts, matches, spans = search(shard.to_pylist(), benchmark)
            hits, passages = [[] for _ in counts], [[] for _ in counts]
            for document, start, length in spans:
                hits[document].append({"start": start, "length": length})
            for document, item, item_start, start, length in matches:
                passages[document].append({"item_id": item, "item_start": item_start, "start": start, "length": length})
            span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            match = pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(hits, pa.list_(span)), pa.array(passages, pa.list_(match))],
                                             names=["n_words", "hits", "matches"])

    return found(text)


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.col("text").cast("binary").alias("text")).toLocalIterator():
        text = words(row.text)
        if block and size + len(text) > block_words:
            yield block
            block, size = [], 0
        block.append((row.id, text))
        size += len(text)
    yield block


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                  block_words: int = BLOCK_WORDS, into: str = "passages") -> DataFrame:
    """Add a struct column: n_words, n_hit (words inside matches), items (their sorted ids) and the longest matches."""
    parts = []
    for number, block in enumerate(_blocks(benchmark, block_words)):
        parts.append(fresh(documents, f"found_{number}"))
        documents = documents.withColumn(parts[-1], _searched(F.col(text).cast("binary"), Benchmark(block, window)))
    matches = F.concat(*[F.col(p)["matches"] for p in parts])
    if len(parts) == 1:
        hit = F.aggregate(F.col(parts[0])["hits"], F.lit(0).cast("long"), lambda n, s: n + s["length"])
    else:  # spans of different blocks can overlap: count what each adds behind the furthest end so far
        spans = F.array_sort(F.concat(*[F.col(p)["hits"] for p in parts]))
        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
        hit = F.aggregate(spans, zero, lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n"),
            F.greatest(a["end"], s["start"] + s["length"]).alias("end")))["n"]
    items = F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item_id"])))
    return documents.withColumn(into, F.struct(F.col(parts[0])["n_words"].alias("n_words"), hit.alias("n_hit"),
                                               items.alias("items"), matches.alias("matches"))).drop(*parts)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns."""
    into = fresh(documents, "passages")
    return find_passages(documents, benchmark, window, into=into).where(F.col(into)["n_hit"] == 0).select(*documents.columns)
