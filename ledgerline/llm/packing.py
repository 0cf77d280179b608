"""Packing by power-of-two decomposition.

A document's tokens, with an end token behind them, are cut into pieces whose
lengths are powers of two: as many of the longest length as fit, then one for
each binary digit of what is left. Every piece is a sequence of its own and
meets only pieces of its length in a batch, so no sequence crosses documents
and none is padded.

Defined results: a NULL or empty text is its end token alone. Repeated rows are
packed once each. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.texts import PackedTokenizer

MAX_TOKENS = 2048
END_TOKEN = 1
PIECES = "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def cuts(tokens: int, longest: int = MAX_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of each piece, longest first."""
    out, start = [], 0
    while start < tokens:
        length = min(longest, 1 << (tokens - start).bit_length() - 1)
        out.append((start, length))
        start += length
    return out


def pack(documents: DataFrame, tokenizer: str, longest: int = MAX_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """One row per piece, which is a whole sequence; ``tokens`` holds its ids as little-endian unsigned 32-bit numbers.

    ``longest`` is a power of two. ``sequence_id`` numbers the sequences; it is
    unique within one evaluation of the result.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    stop = end.to_bytes(4, "little")
    schema = PIECES.format(id=documents.schema["doc_id"].dataType.simpleString())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = PackedTokenizer(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            rows: list[tuple] = []
            size = 0
            for i in range(len(batch)):
                tokens = encoder.encode(texts[i].as_py() or "") + stop
                total = len(tokens) // 4
                for start, length in cuts(total, longest):
                    rows.append((i, start, length, total, number, tokens[4 * start:4 * (start + length)]))
                    number += 1
                size += len(tokens)
                if size > 1 << 24 or i == len(batch) - 1:
                    source, starts, lengths, totals, numbers, pieces = zip(*rows, strict=True)
                    long = [pa.array(x, pa.int64()) for x in (starts, lengths, totals, numbers)]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(source)), *long, pa.array([0] * len(rows), pa.int64()), pa.array(pieces, pa.binary())],
                        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
                    rows, size = [], 0

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(packed, schema)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, ready to be read as batches of equal lengths."""
    sequences.write.partitionBy("length").parquet(path)
