"""Near-duplicate embeddings found with spherical-cap filters.

A filter is a direction, and a vector belongs to the filters whose directions it
exceeds a height on. Vectors at a small angle share filters, so only vectors
under one filter are compared. The directions form structured random product
codes: a random rotation, then one of ``words`` random directions for each half.
All combinations are filters, but a vector's list is decoded from the best words
of either half alone. The height follows each vector so that the same number of
directions exceed it: a fixed height would list many vectors hundreds of times
and others never.

Every pair under a common filter is verified by its cosine in double precision.
A pair counts under the smallest filter that both share, so pairs never leave
the task that finds them: it returns each vector's number of links and the
smallest vector that it reaches there. A filter with very many vectors is split
into chunks, and each pair of chunks is a unit of work of its own.

The number of words grows with the table, so that a filter's share of it stays
small; codes are tried on random pairs at the limit first and use fewer words
until they find nearly all of them.

Defined results: vectors that are NULL, empty, zero or hold NULL or non-finite
components, and those without a label, are linked with nothing; neither are
vectors of different lengths. Equal vectors are linked and compared once.
Repeated rows are vectors of their own. A NULL id takes part; a group without
any id has a NULL component. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.simhash_dedup import components
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.sources.sinks import write_table

#: Codes, and the filters of each that a vector belongs to.
CODES, LISTED = 2, 12
#: Vectors that a filter should hold, and those that are compared in one piece.
SHARE, CHUNK = 100, 1024
#: Part of random pairs at the limit that must share a filter.
FOUND = 0.995


@dataclass(frozen=True)
class FilterCodes:
    """Product codes for vectors of one length: a rotation and the words of both halves for each code."""

    codes: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]

    def decode(self, vectors: np.ndarray) -> np.ndarray:
        """Sorted numbers of the filters with the best directions for each unit vector."""
        lists = []
        for number, (rotation, *halves) in enumerate(self.codes):
            turned, words = vectors @ rotation, len(halves[0])
            half = halves[0].shape[1]
            heights = [part @ h.T for part, h in zip((turned[:, :half], turned[:, half:]), halves, strict=True)]
            kept = min(LISTED, words)
            best = [np.argsort(-h, axis=1, kind="stable")[:, :kept] for h in heights]
            first, second = (np.take_along_axis(h, b, 1) for h, b in zip(heights, best, strict=True))
            together = (first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1)
            filters = (best[0][:, :, None] * words + best[1][:, None, :]).reshape(len(vectors), -1)
            exceeding = np.argsort(-together, axis=1, kind="stable")[:, :LISTED]
            lists.append(np.take_along_axis(filters, exceeding, 1) * len(self.codes) + number)
        return np.sort(np.concatenate(lists, axis=1), axis=1)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@cache
def filter_codes(dimensions: int, words: int, cosine: float) -> FilterCodes:
    """Codes of at most ``words`` words a half that find nearly all pairs at the given cosine."""
    random = np.random.default_rng(dimensions)
    one = _units(random.normal(size=(2000, dimensions)))
    aside = random.normal(size=one.shape)
    aside -= (aside * one).sum(1, keepdims=True) * one
    norms = np.linalg.norm(aside, axis=1, keepdims=True)
    other = cosine * one + np.sqrt(1 - cosine**2) * aside / np.where(norms > 0, norms, 1)
    half = (dimensions + 1) // 2
    while True:
        codes = FilterCodes(tuple(
            (np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0],
             *(_units(random.normal(size=(words, size))) * np.sqrt(size / dimensions) if size else np.zeros((words, 0))
               for size in (half, dimensions - half)))
            for _ in range(CODES)))
        a, b = codes.decode(one), codes.decode(other)
        if words <= 4 or np.mean([not set(x).isdisjoint(y) for x, y in zip(a.tolist(), b.tolist(), strict=True)]) >= FOUND:
            return codes
        words //= 2


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _listed(vectors: DataFrame, words: int, cosine: float) -> DataFrame:
    """Add the list of filters to each vector."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                filters = filter_codes(int(length), words, cosine).decode(_units(_matrix(part.column("vector"))))
                yield part.append_column("filters", pa.array(filters.tolist(), pa.list_(pa.int64())))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(decoded, f"{schema}, filters array<bigint>")


def _compare(rows: pa.RecordBatch, own: int, split: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Links of the vectors under filter ``own`` that no smaller filter shows: nodes, numbers of links, smallest nodes reached."""
    units = _units(_matrix(rows.column("vector")))
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if split:
        chunk = rows.column("chunk").to_numpy()
        linked &= chunk[:, None] != chunk
    held = np.flatnonzero(linked.any(1))
    if not len(held):
        return None
    linked = linked[np.ix_(held, held)]
    filters = _matrix(rows.column("filters"))[held].astype(np.int64)
    known, place = np.unique(np.where(filters < own, filters, -1), return_inverse=True)
    earlier = np.zeros((len(held), len(known)), np.float32)
    earlier[np.repeat(np.arange(len(held)), filters.shape[1]), place.ravel()] = 1
    earlier[:, known == -1] = 0
    linked &= earlier @ earlier.T == 0
    nodes, copies = (rows.column(c).to_numpy()[held] for c in ("node", "copies"))
    reached = nodes
    while True:
        least = np.minimum(reached, np.where(linked, reached, np.iinfo(np.int64).max).min(1))
        if (least == reached).all():
            break
        reached = least
    found = linked.any(1)
    return nodes[found], (linked @ copies)[found], reached[found]


def _links(listed: DataFrame, cosine: float, chunk: int) -> DataFrame:
    """Rows (node, n, reached): links found in one piece of work and the smallest vector reached there."""
    crowded = listed.select("label", F.size("vector").alias("length"), F.explode("filters").alias("filter")).groupBy(
        "label", "length", "filter").count().where(F.col("count") > chunk)
    place = ["label", "length", "filter"]
    entries = listed.withColumn("length", F.size("vector")).withColumn("filter", F.explode("filters")).join(
        broadcast_if_small(crowded), place, "left")
    chunks = F.coalesce(F.ceil(F.col("count") / chunk), F.lit(1)).cast("int")
    entries = entries.withColumn("chunks", chunks).withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    unit = [*place, "low", "high"]
    entries = entries.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).select(
        *unit, "node", "copies", "vector", "filters", "chunk")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None

        def finish() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            found = _compare(rows, key[2], key[3] != key[4], cosine) if len(rows) > 1 else None
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["node", "n", "reached"])

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in unit), strict=True))
            start = 0
            for i, now in enumerate([*keys, None]):
                if i == len(keys) or now != key:
                    if i > start:
                        held.append(batch.slice(start, i - start))
                    if i < len(keys):
                        if held:
                            yield from finish()
                        held, key, start = [], now, i
        if held:
            yield from finish()

    return entries.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(compared, "node long, n long, reached long")


def link_vectors(embeddings: DataFrame, cosine: float = 0.93, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 chunk: int = CHUNK) -> DataFrame:
    """One row per vector: its id, n_links (vectors with at least this cosine and its label) and component_id, the smallest id its links reach."""
    value = F.col(vector)
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(label).isNotNull() & (F.size(value) > 0) & ~odd & F.exists(value, lambda x: x != 0)
    same = {f"same_{i}": F.when(usable, F.xxhash64(F.lit(i), F.col(label), value)) for i in (1, 2)}
    rows = write_table(embeddings.select(
        F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(label).alias("label"), value.alias("vector"),
        *[c.alias(name) for name, c in same.items()]), name="vectors")
    distinct = rows.where("same_1 is not null").groupBy(*same, "label", "vector").agg(
        F.min("row").alias("node"), F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = write_table(distinct, name="distinct-vectors")
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    words = max(16, int((most * LISTED / SHARE) ** 0.5))
    listed = write_table(_listed(distinct.select("node", "copies", "label", "vector"), words, cosine), name="filter-lists")
    found = write_table(_links(listed, cosine, chunk), name="vector-links")
    edges = found.where("reached < node").select(F.col("reached").alias("a"), F.col("node").alias("b")).distinct()
    groups = components(distinct.select("node", "id"), edges).withColumnRenamed("id", "component_id")
    linked = found.groupBy("node").agg(F.sum("n").alias("n"))
    known = distinct.select(*same, "node", "copies").join(groups, "node").join(linked, "node", "left").select(
        *same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable"))
    return rows.select("id", *same).join(known, [*same], "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
