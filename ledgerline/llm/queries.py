"""Jobs over a folder of corpus tables, one function of (spark, folder) per result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm import (
    chat_format, conversation_trie, decontamination, embedding_dedup, exact_dedup, html_text, importance_resampling, license_scan, lm_scoring, packing, simhash_dedup, token_counts, toxicity,
)
from ledgerline.llm.texts import read, tokenizer_path
from ledgerline.sources.sinks import write_table


def _fold(of: Column) -> Column:
    """Fold 0 to 4 of a document, from its id."""
    return F.crc32(of.cast("string").cast("binary")) % 5


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document whose 3-word SimHash links at 2 or fewer differing bits."""
    groups = simhash_dedup.group_near_duplicates(read(spark, folder, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds of five."""
    documents = read(spark, folder, "documents")
    held_out = F.coalesce(_fold(F.col("doc_id")) == 0, F.lit(False))
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where(_fold(F.col("doc_id")) != 0)
    model = toxicity.train(documents, labels)
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside verbatim benchmark passages, and the items they come from."""
    found = decontamination.find_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    passages = F.col("passages")
    return found.select(
        "doc_id", passages["n_words"].alias("n_words"), passages["n_hit"].alias("n_hit"),
        F.size(passages["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(passages["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (passages["n_hit"] > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every power-of-two piece of every document."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.mark_duplicates(read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from four folds of five."""
    documents = read(spark, folder, "documents")
    trained_on = F.coalesce(_fold(F.col("doc_id")) != 1, F.lit(True))
    scored = lm_scoring.score(documents, trained_on)
    return scored.select("doc_id", F.coalesce(_fold(F.col("doc_id")) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.find_licenses(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join(F.col("licenses")["license"], ",").alias("licenses"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.add_text(read(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def context_limit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that fit, for every context limit."""
    return token_counts.context_limits(write_table(token_counts.count_lengths(read(spark, folder, "documents"), tokenizer_path()), name="lengths"))


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the training text."""
    chats = chat_format.format_chats(chat_format.gather_messages(rows))
    turns = chat_format.read_turns(F.col("formatted"))
    learned = chat_format.read_learned(F.col("formatted"), F.col("loss_mask"))
    return chats.withColumns({"turns": turns, "learned": learned}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conversation ids of every node, in numeric order; each task streams them."""

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist([{"key": k, "digest": d} for k, d in done], schema=out)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"key": node, "digest": digest.hexdigest()}], schema=out)

    out = pa.schema([("key", pa.string()), ("digest", pa.string())])
    key = F.concat_ws(" ", "node.id_1", "node.id_2")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    return (ends.groupBy(key.alias("key"), F.shiftright("conv_id", 12).alias("place")).agg(ids.alias("ids"))
            .repartition("key").sortWithinPartitions("key", "place").select("key", "ids")
            .mapInArrow(streamed, "key string, digest string"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with what sharing its computation saves."""
    trie = conversation_trie.prefix_trie(turns, conversations)
    return trie.nodes.withColumn("key", F.concat_ws(" ", "node.id_1", "node.id_2")).join(_digests(trie.ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def benchmark_like_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for the benchmark's distribution, and the ranks of the twentieth drawn."""
    return importance_resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=5).select(
        "doc_id", "n_features", "weight", "score", "rank")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label whose cosine is at least 0.93."""
    links = embedding_dedup.link_vectors(read(spark, folder, "embeddings"), cosine=0.93)
    return links.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
