"""Token totals for every context limit from one exact histogram of lengths.

Documents are encoded once and counted by length. Sums from the long end of
the histogram then answer, for each limit: how many documents are longer, how
many tokens all documents have when cut to the limit, and how many are lost.

The sums run over blocks of lengths in parallel; only one total per block is
summed up in a single task.

Defined results: NULL and empty texts have length zero; an empty table has an
empty histogram. Repeated rows count each. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from ledgerline.llm.texts import PackedTokenizer

BLOCK = 1024


def count_lengths(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Number of documents of each encoded length: (length, documents)."""

    @F.pandas_udf(T.LongType())
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PackedTokenizer(tokenizer)
        for batch in batches:
            yield pd.Series([len(encoder.encode(x or "")) // 4 for x in batch], dtype="int64")

    return documents.select(encoded(F.col(text)).alias("length")).groupBy("length").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row for each length as a context limit.

    ``longer`` documents exceed it; ``truncated_tokens`` remain when all
    documents are cut to it; ``lost_tokens`` go; ``quantile`` is the part of
    documents that fit whole.
    """
    rows = histogram.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"), F.floor(F.col("length") / BLOCK).alias("block"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens")).select(
        "block", F.coalesce(F.sum("block_documents").over(above), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"))
    totals = rows.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.join(blocks, "block").join(F.broadcast(totals)).select(
        "length", "documents", "all_documents", "all_tokens",
        (F.col("documents_above") + F.coalesce(F.sum("documents").over(within), F.lit(0))).alias("longer"),
        (F.col("tokens_above") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).alias("tokens_longer"))
    lost = F.col("tokens_longer") - F.col("longer") * F.col("length")
    return sums.select("length", "documents", "longer", (F.col("all_tokens") - lost).alias("truncated_tokens"), lost.alias("lost_tokens"),
                       F.col("all_tokens").alias("total_tokens"), (1 - F.col("longer") / F.col("all_documents")).alias("quantile"))
