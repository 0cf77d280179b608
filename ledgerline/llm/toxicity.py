"""Toxicity scores from compression distance.

Two Zstandard dictionaries are made from labelled documents, one on toxic and
one on ordinary text. A text is cut into short windows of whole words; each
window is compressed once with either dictionary, and the bytes that the toxic
dictionary saves over the ordinary one say how close the window is to toxic
text. A logistic calibration turns the windows of a document into a score from
0 to 1.

Both dictionaries consist of contrasting strings: stems of words that
clearly more documents of their own class hold than of the other, by a
significance test, so that words of rarer languages count as soon as enough
documents show them. The dictionaries are as long as it takes to hold them all.
Text common to both classes would compress alike and only add noise.

Defined results: a NULL or blank text has no windows and gets the score of the
calibration at zero evidence; a NULL label is not trained on; without labels of
both classes every score is the share of toxic labels (0.5 without labels).
Extra columns are ignored by training and kept by scoring, but one with the
score's name is replaced.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T


WINDOW_BYTES = 4
GRAM_SIZES = (6, 8)
#: Documents that must hold a word piece, and the log-likelihood ratio (chi-squared, one degree) that it must reach.
LEAST_DOCUMENTS, SIGNIFICANT = 4, 15.0
#: Both dictionaries end in this string and every window starts with it: a
#: block that holds one match is coded, not stored, so that a second match
#: shows up in its length.
LEAD_IN = bytes(range(1, 9)) + bytes(range(14, 32)) + bytes(range(1, 9))[::-1] + bytes(range(14, 32))[::-1]
#: Every window ends in this string, as the compressor starts no match in the last eight bytes.
LEAD_OUT = bytes(range(9, 1, -1))
#: Savings in bytes at which a window counts as evidence.
EVIDENCE = (1, 2, 3, 5)
#: Savings of distinct windows that a task keeps at hand.
HELD = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries and the calibration over document features."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def windows(text: str | None) -> Iterator[bytes]:
    """Lower-cased runs of whole words of at least WINDOW_BYTES, covering the whole text."""
    held, size = [b""], 0
    for word in (text or "").lower().encode("utf-8", "replace").split():
        held.append(word)
        size += len(word) + 1
        if size >= WINDOW_BYTES:
            yield b" ".join(held) + b" "
            held, size = [b""], 0
    if size:
        yield b" ".join(held) + b" "


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    log = max(13, len(content).bit_length())
    settings = zstandard.ZstdCompressionParameters(
        compression_level=3, window_log=14, hash_log=log, chain_log=log, min_match=5,
        strategy=zstandard.STRATEGY_LAZY2, write_checksum=False, write_content_size=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content + LEAD_IN, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class Scorer:
    """Applies a model to texts, within one task."""

    def __init__(self, model: ToxicityModel):
        self.toxic, self.ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        self.weights = np.array(model.weights)
        self.known: dict[bytes, int] = {}

    def saving(self, window: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one."""
        saved = self.known.get(window)
        if saved is None:
            if len(self.known) >= HELD:
                self.known.clear()
            framed = LEAD_IN + window + LEAD_OUT
            saved = self.known[window] = len(self.ordinary.compress(framed)) - len(self.toxic.compress(framed))
        return saved

    def features(self, text: str | None) -> list[float]:
        """Evidence of a document: windows beyond each saving, as logarithm and as share, and its third best saving."""
        saved = Counter(map(self.saving, windows(text)))
        total = sum(saved.values())
        out: list[float] = []
        for least in EVIDENCE:
            found = sum(n for value, n in saved.items() if value >= least)
            out += [math.log1p(found), math.sqrt(found / total) if total else 0.0]
        rank, third = 0, 0
        for value in sorted(saved, reverse=True):
            rank += saved[value]
            if rank >= 3:
                third = max(0, value)
                break
        return [*out, float(third), math.log1p(total)]

    def score(self, text: str | None) -> float:
        return _logistic(float(np.dot(self.weights[:-1], self.features(text)) + self.weights[-1]))


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _distinct_words(text: str) -> np.ndarray:
    """Bytes of a text's distinct lower-cased words, each between two spaces."""
    return np.frombuffer(b"  ".join([b"", *dict.fromkeys(text.lower().encode("utf-8", "replace").split()), b""]), np.uint8)


def _grams(held: np.ndarray, size: int) -> np.ndarray:
    """Each run of ``size`` bytes, at most eight, as a number."""
    if len(held) < size:
        return np.zeros(0, np.uint64)
    padded = np.zeros((len(held) - size + 1, 8), np.uint8)
    padded[:, :size] = np.lib.stride_tricks.sliding_window_view(held, size)
    return padded.view(np.uint64).ravel()


def _frequencies(documents: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams and the number of documents that hold each."""
    return np.unique(np.concatenate([np.unique(_grams(d, size)) for d in documents]), return_counts=True)


def _contrasting(own: list[np.ndarray], other: list[np.ndarray], size: int, ratio: float = 5.0) -> tuple[np.ndarray, np.ndarray]:
    """Grams that a significantly and at least ``ratio`` times larger part of own documents holds than of the others, with the number of own ones."""
    grams, counts = _frequencies(own, size)
    common = counts >= LEAST_DOCUMENTS
    grams, counts = grams[common], counts[common]
    others, other_counts = _frequencies(other, size)
    at = np.minimum(np.searchsorted(others, grams), max(len(others) - 1, 0))
    elsewhere = np.where(others[at] == grams, other_counts[at], 0) if len(others) else np.zeros(len(grams))
    expected = (counts + elsewhere) * len(own) / (len(own) + len(other))
    likelihood = 2 * (counts * np.log(counts / expected) + elsewhere * np.log(np.maximum(elsewhere, 1) / (counts + elsewhere - expected)))
    clear = (counts / len(own) >= ratio * elsewhere / len(other)) & (likelihood >= SIGNIFICANT)
    return grams[clear], counts[clear]


def _support(held: np.ndarray, wanted: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each byte, the documents that hold the most frequent wanted gram around it."""
    most = np.zeros(len(held), dtype=np.int64)
    for size, (grams, counts) in wanted.items():
        if len(grams):
            found = _grams(held, size)
            at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
            for start in np.flatnonzero(grams[at] == found):
                most[start:start + size] = np.maximum(most[start:start + size], counts[at[start]])
    return most


def _without_copies(texts: list[str]) -> list[str]:
    """Texts of which no earlier one is a near copy, by MinHash values of three-word runs: copies are no evidence of their own."""
    factors = np.random.default_rng(1).integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    seen: set[tuple[int, int, int]] = set()
    kept = []
    for text in texts:
        numbers = np.array([xxhash.xxh64_intdigest(w) for w in ["", *text.lower().split(), ""]], np.uint64)
        runs = numbers[:-2] * np.uint64(3) ^ numbers[1:-1] * np.uint64(5) ^ numbers[2:] * np.uint64(7) if len(numbers) > 2 else numbers
        least = [int((runs * factor).min()) for factor in factors]
        marks = {(i, least[i], least[i + 1]) for i in range(0, len(least), 2)}
        if seen.isdisjoint(marks):
            kept.append(text)
        seen |= marks
    return kept


def _pieces(held: np.ndarray, support: np.ndarray) -> set[bytes]:
    """The part of each word that at least half as many documents hold as its most frequent part: a stem without its endings."""
    found = set()
    gaps = np.flatnonzero((held[:-1] == 32) & (held[1:] == 32)) + 1  # each word stands between two spaces
    for start, end in zip(np.r_[0, gaps], np.r_[gaps, len(held)]):
        most = support[start:end].max(initial=0)
        if most:
            edges = np.flatnonzero(np.diff(np.r_[False, 2 * support[start:end] >= most, False])) + start
            found |= {held[i:j].tobytes() for i, j in zip(edges[::2], edges[1::2])}
    return {piece for piece in found if len(piece) >= min(GRAM_SIZES)}


def _dictionary(own: list[str], other: list[str]) -> bytes:
    """All word pieces that contrast own documents with the others, the most frequent last."""
    mine, theirs = [_distinct_words(x) for x in own], [_distinct_words(x) for x in other]
    wanted = {size: _contrasting(mine, theirs, size) for size in GRAM_SIZES}
    pieces = Counter(piece for held in mine for piece in _pieces(held, _support(held, wanted)))
    content = b""
    for piece, _ in sorted(pieces.items(), key=lambda x: (-x[1], x[0])):
        if piece not in content:
            content = piece + content
    return content


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge, on standardised features."""
    mean, spread = features.mean(0), features.std(0) + 1e-6
    x = np.c_[(features - mean) / spread, np.ones(len(features))]
    w, ridge = np.zeros(x.shape[1]), np.diag([0.5] * (x.shape[1] - 1) + [1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - toxic) + ridge @ w)
    return (*(w[:-1] / spread), float(w[-1] - np.dot(w[:-1], mean / spread)))


def fit(toxic: list[str], ordinary: list[str], share: float = 0.5) -> ToxicityModel:
    """Train on two lists of texts; ``share`` is the part of all documents that is toxic."""
    share = min(max(share, 1e-6), 1 - 1e-6)
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", (0.0,) * (2 * len(EVIDENCE) + 2) + (math.log(share / (1 - share)),))
    own, other = _without_copies(toxic), _without_copies(ordinary)
    model = ToxicityModel(_dictionary(own, other), _dictionary(other, own), (0.0,) * (2 * len(EVIDENCE) + 3))
    scorer = Scorer(model)
    held = [(x, 1) for x in toxic] + [(x, 0) for x in ordinary]
    labels = np.array([y for _, y in held], dtype=float)
    *weights, offset = _calibrate(np.array([scorer.features(x) for x, _ in held]), labels)
    sampled = labels.mean()
    offset += math.log(share / (1 - share)) - math.log(sampled / (1 - sampled))
    return ToxicityModel(model.toxic, model.ordinary, (*weights, offset))


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 1500, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    Ids are drawn first: those whose hash lies below a limit that follows from
    the size of their class, about ``max_documents`` of each. Their texts are the
    only ones that leave the scan and reach the driver. Texts of more than
    ``max_chars`` characters are left out of training, never cut. The part of
    toxic labels is counted over all of them.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") != 0).alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5  # from 0 to 1
    limit = F.when(F.col("toxic"), max_documents / max(sizes.get(True, 0), 1)).otherwise(max_documents / max(sizes.get(False, 0), 1))
    drawn = F.broadcast(known.where(place < limit))  # about 2 * max_documents ids, however many labels there are
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars).join(drawn, "doc_id").select(
        "toxic", "text", place.alias("place")).collect()
    own, other = ([r.text for r in sorted(texts, key=lambda r: (r.place, r.text)) if r.toxic == wanted] for wanted in (True, False))
    return fit(own, other, sizes.get(True, 0) / sum(sizes.values()) if sizes else 0.5)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the toxicity score of every whole text, keeping all other columns."""

    @F.pandas_udf(T.DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for batch in batches:
            yield pd.Series([scorer.score(x) for x in batch], dtype="float64")

    return documents.withColumn(into, scored(F.col(text)))
