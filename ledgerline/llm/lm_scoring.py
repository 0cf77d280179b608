"""Language-model scores by context-tree weighting.

A text is a sequence of tokens: its lower-cased words, each closed by a space,
and one end mark. Every byte is coded as eight binary decisions. The context of
a decision is the bits of the byte so far and the ``depth`` bytes before it,
across words; before the first word stand end marks. Each context holds a
Krichevsky-Trofimov estimate, and the weighting mixes the estimates of all
depths, from no context to the longest, with the weights that the training text
supports.

The tree is a Spark table. Tasks count their pairs of context and next byte;
the sums are grouped by the bytes that a subtree shares, and each group weighs
two levels of the tree and hands its sums to the next two. So a group holds at
most 256**3 pairs however large the corpus is, and the depth never changes.
Pairs that only unlearned documents hold take part with a count of zero, which
leaves all probabilities as they are and gives every pair its own.

A text's score is the sum over its pairs. Tasks hold the most frequent pairs, a
bounded number; all other pairs are joined with the table.

Defined results: NULL and empty texts are their end mark alone. Without
training documents every bit has probability one half. Repeated rows are scored
and counted once each. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, DoubleType

from ledgerline.llm.texts import word_blocks
from ledgerline.sources.sinks import write_table

END = b"\n"
DEPTH = 6
#: Most frequent tokens and pairs that tasks hold; the others are joined.
FREQUENT = 200_000
FREQUENT_PAIRS = 2_000_000
HELD = 500_000
HELD_PAIRS = 4_000_000
BLOCK_BYTES = 300_000
#: Values of a pair's eight bits travel as packed numbers: doubles in ``below``, floats in ``mixed`` and ``rest``.
TREE = "parent boolean, pair long, n long, below binary, mixed binary, rest binary"


def token_counts(text: bytes | None) -> Counter[bytes]:
    """Tokens of a text with their numbers, the end mark included."""
    counts = Counter({END: 1})
    for words in word_blocks((text or b"").lower()):
        counts.update(words)
    return counts


def count_tokens(documents: DataFrame, text: str = "text") -> DataFrame:
    """Tokens (token, n) of all documents; each task adds up its own before they are shuffled."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.binary()), pa.array(totals.values(), pa.int64())], names=["token", "n"])
            totals.clear()
            return out

        for batch in batches:
            for value in batch.column(0).to_pylist():
                totals[END] += 1
                for words in word_blocks((value or b"").lower()):
                    totals.update(words)
                if len(totals) > HELD:
                    yield flush()
        yield flush()

    return (documents.select(F.col(text).cast("binary").alias("text")).mapInArrow(counted, "token binary, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


class PairReader:
    """Pairs of context and next byte of texts, in blocks of bounded size.

    A pair is one number: the context's bytes, the latest highest, then the
    next byte. ``add`` takes the next words of a row, ``end`` closes the row;
    both return blocks (row of each pair, pairs) as they fill up.
    """

    def __init__(self, depth: int):
        self.depth, self.before = depth, END * depth
        self.pieces, self.rows, self.size = [], [], 0

    def _append(self, row: int, text: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
        self.pieces.append(self.before + text)
        self.rows.append(row)
        self.size += len(text)
        self.before = self.pieces[-1][-self.depth:]
        return self.flush() if self.size > BLOCK_BYTES else []

    def add(self, row: int, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        return self._append(row, b" ".join(words) + b" ")

    def end(self, row: int) -> list[tuple[np.ndarray, np.ndarray]]:
        out = self._append(row, END)
        self.before = END * self.depth
        return out

    def flush(self) -> list[tuple[np.ndarray, np.ndarray]]:
        if not self.pieces:
            return []
        text = np.frombuffer(b"".join(self.pieces), np.uint8)
        lengths = np.fromiter(map(len, self.pieces), np.int64, len(self.pieces))
        pairs = text[self.depth:].astype(np.int64)
        for back in range(1, self.depth + 1):
            pairs |= text[self.depth - back:len(text) - back].astype(np.int64) << (8 * (self.depth + 1 - back))
        coded = np.ones(len(text), dtype=bool)
        begins = np.cumsum(lengths) - lengths
        for i in range(self.depth):
            coded[begins + i] = False  # context alone
        rows = np.repeat(np.array(self.rows), lengths - self.depth)
        self.pieces, self.rows, self.size = [], [], 0
        return [(rows, pairs[coded[self.depth:]])]


def _add_up(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    pairs, n = pairs[order], n[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(n, first) if len(first) else n


def count_pairs(documents: DataFrame, trained_on: Column, depth: int = DEPTH) -> DataFrame:
    """Pairs of context and next byte (pair, n) of all documents; n counts those where ``trained_on`` holds."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, raw, held = PairReader(depth), [], []

        def count() -> None:
            marked = np.concatenate(raw)
            raw.clear()
            marked.sort()
            pairs = marked >> 1
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            held.append((pairs[first], np.add.reduceat(marked & 1, first)))

        def hold(blocks: list[tuple[np.ndarray, np.ndarray]]) -> None:
            for learned, pairs in blocks:
                raw.append(pairs << 1 | learned)
                if sum(map(len, raw)) > HELD_PAIRS:
                    count()

        def out() -> pa.RecordBatch:
            pairs, n = held[0] if len(held) == 1 else _add_up(*map(np.concatenate, zip(*held, strict=True)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

        for batch in batches:
            for learn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for words in word_blocks((text or b"").lower()):
                    hold(reader.add(int(learn), words))
                hold(reader.end(int(learn)))
                if sum(len(pairs) for pairs, _ in held) > HELD_PAIRS:
                    yield out()
        hold(reader.flush())
        if raw:
            count()
        if held:
            yield out()

    return (documents.select(F.coalesce(trained_on, F.lit(False)).alias("learn"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(counted, "pair long, n long").repartition("pair")  # each task's pairs are distinct already
            .groupBy("pair").agg(F.sum("n").alias("n")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by six."""
    shift = sum(np.log(x + i) for i in range(6))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def weigh(pairs: np.ndarray, n: np.ndarray, below: np.ndarray | None, levels: int) -> tuple[np.ndarray, ...]:
    """Weigh some levels of the tree, from its sorted deepest pairs upwards.

    ``below`` has, for each pair and bit, the log probability that the subtrees
    below give to the training text; None for leaves. Returns, for the given pairs
    and each bit, the probability mixed within these levels and the weight left
    for deeper ones; then the pairs, counts and ``below`` of the next level up.
    """
    steps = []
    for _ in range(levels):
        up, place = np.unique(pairs >> 16 << 8 | pairs & 255, return_inverse=True)
        right, stay, above = np.empty((len(pairs), 8)), np.ones((len(pairs), 8)), np.empty((len(up), 8))
        for bit in range(8):
            new = np.diff(pairs >> (8 - bit), prepend=-1) != 0  # a context with the bits so far
            first, node = np.flatnonzero(new), np.cumsum(new) - 1
            one = pairs >> (7 - bit) & 1
            total, ones = np.add.reduceat(n, first).astype(float), np.add.reduceat(n * one, first).astype(float)
            weighted = estimate = _log_gamma(total - ones + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(total + 1)
            if below is not None:
                weighted = np.logaddexp(estimate, below[first, bit]) - math.log(2)
                stay[:, bit] = np.exp(np.minimum(estimate - math.log(2) - weighted, 0))[node]
            right[:, bit] = (np.where(one == 1, ones[node], (total - ones)[node]) + 0.5) / (total[node] + 1)
            parent = np.cumsum(np.diff(up >> (8 - bit), prepend=-1) != 0) - 1
            above[:, bit] = np.bincount(parent[place[first]], weighted, parent[-1] + 1)[parent]
        steps.append((right, stay, place))
        pairs, n, below = up, np.bincount(place, n, len(up)).astype(np.int64), above
    mixed, rest = np.zeros((len(pairs), 8)), np.ones((len(pairs), 8))
    for right, stay, place in reversed(steps):
        mixed, rest = mixed[place], rest[place]
        mixed, rest = mixed + rest * stay * right, rest * (1 - stay)
    return mixed, rest, pairs, n, below


def _packed(values: np.ndarray) -> pa.Array:
    """Rows of eight numbers as one binary value each."""
    width = 8 * values.itemsize
    ends = pa.py_buffer(np.arange(0, width * len(values) + 1, width, dtype=np.int32))
    return pa.Array.from_buffers(pa.binary(), len(values), [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(values: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(-1, 8)


def _weigh_groups(pairs: DataFrame, levels: int, top: bool) -> DataFrame:
    """``weigh`` for each group of pairs whose contexts agree above these levels; parents are rows of their own."""
    shift = 8 * (levels + 1)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(rows: pa.Table) -> pa.RecordBatch:
            below = None if rows["below"].null_count else _unpacked(rows["below"], np.float64)
            own = rows["pair"].to_numpy()
            mixed, rest, up, n, above = weigh(own, rows["n"].to_numpy(), below, levels)
            a, b = len(own), 0 if top else len(up)
            return pa.RecordBatch.from_arrays([
                pa.array(np.arange(a + b) >= a), pa.array(np.concatenate([own, up[:b]])), pa.array(np.concatenate([rows["n"].to_numpy(), n[:b]])),
                pa.concat_arrays([pa.nulls(a, pa.binary()), _packed(above[:b])]),
                *(pa.concat_arrays([_packed(x.astype(np.float32)), pa.nulls(b, pa.binary())]) for x in (mixed, rest)),
            ], names=["parent", "pair", "n", "below", "mixed", "rest"])

        for batch in batches:
            held.append(batch)
            if not top and sum(b.num_rows for b in held) > HELD:  # all groups but the last are whole
                rows = pa.Table.from_batches(held)
                group = rows["pair"].to_numpy() >> shift
                whole = int(np.searchsorted(group, group[-1]))
                if whole:
                    yield out(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if sum(b.num_rows for b in held):
            yield out(pa.Table.from_batches(held))

    grouped = pairs.repartition(1) if top else pairs.repartition(F.shiftright("pair", shift))
    return grouped.sortWithinPartitions("pair").select("pair", "n", "below").mapInArrow(weighed, TREE)


def grow_tree(pairs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every pair's byte after its context (pair, n, cost)."""
    blocks, left = [], depth
    pairs = pairs.select("pair", "n", F.lit(None).cast("binary").alias("below"))
    while True:
        top = left <= 2
        levels = left + 1 if top else 2
        tree = write_table(_weigh_groups(pairs, levels, top), name="context-tree")
        blocks.append(tree.where("NOT parent").select("pair", "n", "mixed", "rest"))
        if top:
            break
        pairs, left = tree.where("parent"), left - levels
    above = blocks.pop()
    while blocks:
        above = blocks.pop().withColumn("up", F.expr("shiftleft(shiftright(pair, 24), 8) | (pair & 255)")).join(
            above.select(F.col("pair").alias("up"), F.col("mixed").alias("m"), F.col("rest").alias("r")), "up").select(
            "pair", "n", _mixed("m", "r", "mixed").alias("mixed"), _left("r", "rest").alias("rest"))
    return write_table(above.select("pair", "n", _cost("mixed").alias("cost")), name="pair-costs")


@F.arrow_udf(BinaryType())
def _mixed(above: pa.Array, left: pa.Array, mixed: pa.Array) -> pa.Array:
    return _packed(_unpacked(above, np.float32) + _unpacked(left, np.float32) * _unpacked(mixed, np.float32))


@F.arrow_udf(BinaryType())
def _left(above: pa.Array, rest: pa.Array) -> pa.Array:
    return _packed(_unpacked(above, np.float32) * _unpacked(rest, np.float32))


@F.arrow_udf(DoubleType())
def _cost(mixed: pa.Array) -> pa.Array:
    return pa.array(np.log10(_unpacked(mixed, np.float32).astype(np.float64)).sum(axis=1))


class TokenScores(dict):
    """Base scores of frequent tokens; any other token scores zero and is noted in ``rare``."""

    def __init__(self, scores: dict[bytes, float]):
        super().__init__(scores)
        self.rare: list[bytes] = []

    def __missing__(self, token: bytes) -> float:
        self.rare.append(token)
        return 0.0


class HeldCosts:
    """Costs of pairs in a hash table that whole arrays of pairs are looked up in.

    A pair lies in one of three places; the few that find all of theirs taken
    are left out.
    """

    FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)  # odd numbers with mixed bits

    def __init__(self, pairs: np.ndarray, cost: np.ndarray):
        self.shift = np.uint64(63 - len(pairs).bit_length())
        size = 1 << (64 - int(self.shift))
        self.pairs, self.cost = np.full(size, -1), np.zeros(size, np.float32)
        for factor in self.FACTORS:
            place = self._places(pairs, factor)
            free = self.pairs[place] < 0
            self.pairs[place[free]] = pairs[free]
            held = self.pairs[place] == pairs
            self.cost[place[held]] = cost[held]
            pairs, cost = pairs[~held], cost[~held]

    def _places(self, pairs: np.ndarray, factor: int) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(factor) >> self.shift).view(np.int64)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of each pair, zero for those not held, and the positions of these."""
        place = self._places(pairs, self.FACTORS[0])
        held = self.pairs.take(place, mode="clip") == pairs
        cost, left = self.cost.take(place, mode="clip") * held, np.flatnonzero(~held)
        for factor in self.FACTORS[1:]:
            place = self._places(pairs[left], factor)
            held = self.pairs[place] == pairs[left]
            cost[left[held]] = self.cost[place[held]]
            left = left[~held]
        return cost, left


def _most_frequent(costs: DataFrame, most: int) -> HeldCosts:
    """The learned pairs above a count that at most ``most`` pairs reach."""
    size = F.floor(F.log2("n") * 8)
    least, held = None, 0
    for row in costs.where("n > 0").groupBy(size.alias("size")).agg(F.count("*").alias("pairs")).orderBy(F.desc("size")).collect():
        held += row.pairs
        if held > most:
            break
        least = row["size"]
    top = costs.where(F.lit(False) if least is None else (F.col("n") > 0) & (size >= least)).select("pair", F.col("cost").cast("float")).toArrow()
    return HeldCosts(top["pair"].to_numpy(), top["cost"].to_numpy())


def score(documents: DataFrame, trained_on: Column, depth: int = DEPTH, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Score all documents after learning from those where ``trained_on`` holds.

    ``depth`` is the context's length in bytes, 1 to 6. Columns: doc_id;
    n_tokens; n_known, tokens that training documents hold; train_tokens;
    base_score, the log10 probability under smoothed token frequencies; score,
    the model's; n_bytes of the token sequence and bits_per_byte, the model's
    code length.
    """
    if not 1 <= depth <= 6:
        raise ValueError(f"depth must be 1 to 6, not {depth}")
    spark = documents.sparkSession
    vocabulary = write_table(count_tokens(documents.where(trained_on)), name="token-counts")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    costs = grow_tree(count_pairs(documents, trained_on, depth), depth)
    common = spark.sparkContext.broadcast(_most_frequent(costs, frequent_pairs))
    smooth = total + 0.5 * (distinct + 1)
    top = vocabulary.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    frequent = spark.sparkContext.broadcast(dict(zip(
        top["token"].to_pylist(), np.log10((top["n"].to_numpy() + 0.5) / smooth).tolist(), strict=True)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held, base_scores = PairReader(depth), common.value, TokenScores(frequent.value)
        for batch in batches:
            score, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            others: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

            def look_up(blocks: list[tuple[np.ndarray, np.ndarray]]) -> None:
                for row, pairs in blocks:
                    sizes[:] += np.bincount(row, minlength=len(sizes))
                    cost, missed = held.find(pairs)
                    score[:] += np.bincount(row, cost, len(score))
                    others.append((row[missed], pairs[missed]))

            rows, base_scores.rare = [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                before, tokens, base = len(base_scores.rare), 1, base_scores[END]
                for words in word_blocks((text or b"").lower()):
                    tokens += len(words)
                    base += sum(map(base_scores.__getitem__, words))
                    look_up(reader.add(i, words))
                look_up(reader.end(i))
                end = len(base_scores.rare)
                rows.append((tokens, base, tokens - (end - before), end))
            look_up(reader.flush())
            row, pairs = map(np.concatenate, zip(*others, strict=True))  # in the order of the rows
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(rows)))])
            tokens, bases, seens, rare_ends = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64()), pa.array(sizes), pa.array(score),
                 pa.array(bases, pa.float64()), pa.array(seens, pa.int64()), pa.ListArray.from_arrays(pa.array([0, *rare_ends], pa.int32()), pa.array(base_scores.rare, pa.binary())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs))],
                names=["row", "doc_id", "n_tokens", "n_bytes", "score", "base", "seen", "rare", "pairs"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scores = write_table(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scored, f"row long, doc_id {kind}, n_tokens long, n_bytes long, score double, base double, seen long, "
                "rare array<binary>, pairs array<long>"), name="token-scores")
    tokens = (scores.select("row", F.explode("rare").alias("token")).join(vocabulary, "token", "left")
              .select("row", F.log10((F.coalesce("n", F.lit(0)) + 0.5) / smooth).alias("base"),
                      F.col("n").isNotNull().cast("long").alias("seen"), F.lit(0.0).alias("score")))
    pairs = (scores.select("row", F.explode("pairs").alias("pair")).join(costs.select("pair", "cost"), "pair")
             .select("row", F.lit(0.0).alias("base"), F.lit(0).cast("long").alias("seen"), F.col("cost").alias("score")))
    parts = ["base", "seen", "score"]
    rest = tokens.union(pairs).groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in parts])
    whole = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in parts}
    return scores.drop("rare", "pairs").join(rest, "row", "left").select(
        "doc_id", "n_tokens", whole["seen"].alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        whole["base"].alias("base_score"), whole["score"].alias("score"), "n_bytes",
        (-whole["score"] * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
