"""Prepare the documents of a corpus for training, stage by stage.

Toxic documents go, then exact and near duplicates, then documents with
benchmark passages; what is left is packed into sequences. Each stage takes
(spark, documents, folder), returns a DataFrame and works on all that the one
before it kept. ``run`` writes each stage's result to the shared folder before
the next one reads it, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import decontamination, exact_dedup, packing, simhash_dedup, toxicity
from ledgerline.llm.texts import fresh, read, tokenizer_path
from ledgerline.sources.sinks import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below 0.5, learned from all labelled documents."""
    model = toxicity.train(docs, read(spark, folder, "labels"))
    score = fresh(docs, "score")
    return toxicity.score(docs, model, into=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.remove_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.remove_near_duplicates(docs, shingle=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.remove_contaminated(docs, read(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of token ids, ready for training."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), name=name.replace(" ", "-"))
    return docs
