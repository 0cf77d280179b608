"""Prefix trie of conversations, built with ROLLUP over positional turn columns.

Conversations that start with the same turns share a path from the root. Each
turn gets a 16-byte id from its role and text, and each conversation becomes
rows of a fixed number of turn columns. One ``GROUP BY ... ROLLUP`` over these
columns aggregates the prefixes of all lengths together, and GROUPING tells
their depth. A long conversation goes on in further rows, each keyed by the
node that the row before it ends at, so any length works and no row grows.

Sums over subtrees come from a second ROLLUP, without walking the tree. Every
node is represented by its smallest conversation. Down a conversation's path
the smallest member only grows, so a conversation represents the nodes from one
depth on, and what these nodes hold is counted where that conversation is.

Defined results: NULL roles and texts are empty; turns with a NULL position come
first, and turns with equal positions are ordered by their ids. Repeated rows
are turns of their own. Rows without a conversation id are left out. Without any
conversation there are no nodes. Extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.sources.sinks import write_table

#: Turn columns of one row.
WIDTH = 8


@dataclass(frozen=True)
class PrefixTrie:
    """Nodes of the trie, and the node where each conversation ends.

    ``nodes`` has one row per node: node and parent (128-bit ids), depth,
    conv_id (the smallest member), parent_conv_id, n_convs, n_children,
    n_leaves and saved_bytes: the text bytes below and at the node that need
    no second computation when equal prefixes are computed once. ``ends`` has
    conv_id and node.
    """

    nodes: DataFrame
    ends: DataFrame


def _id_part(seed: int, position: Column, turn: Column) -> Column:
    return F.xxhash64(F.lit(seed), position.cast("long"), turn)


def _node(last: Column, width: int) -> Column:
    """Id of the prefix that ends with turn column number ``last`` of a row; 0: where the row before it ended."""
    parts = []
    for seed, prior in enumerate(("prior_1", "prior_2")):
        part = F.col(prior)
        for i in range(1, width + 1):
            own = _id_part(seed, F.col("block") * width + i - 1, F.col(f"turn_{i}"))
            part = part.bitwiseXOR(F.when(last >= i, own).otherwise(0))
        parts.append(part.alias(f"id_{seed + 1}"))
    return F.struct(*parts)


def _rows(turns: DataFrame, conversations: DataFrame | None, width: int) -> DataFrame:
    """Conversations as rows of ``width`` turns.

    Columns: conv_id, block (the row's number), prior_1 and prior_2 (the node
    before it), before (text bytes up to there), length and total (turns and
    bytes of the conversation), and turn_i and bytes_i for each turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    spelled = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    told = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.unhex(F.substring(F.sha2(spelled.cast("binary"), 256), 1, 32)).alias("turn_"),
        F.octet_length(text).cast("long").alias("bytes_"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "turn_")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cells = {f"{name}{i + 1}": F.lead(name, i).over(order) for i in range(width) for name in ("turn_", "bytes_")}
    priors = {f"prior_{seed + 1}": F.coalesce(F.bit_xor(_id_part(seed, F.col("position"), F.col("turn_"))).over(before), F.lit(0))
              for seed in (0, 1)}
    rows = told.withColumn("position", F.row_number().over(order) - 1).withColumns(cells | priors | {
        "before": F.coalesce(F.sum("bytes_").over(before), F.lit(0)),
        "length": F.count("*").over(whole), "total": F.sum("bytes_").over(whole)})
    block = F.floor(F.col("position") / width).cast("long").alias("block")
    numbers = ["prior_1", "prior_2", "before", "length", "total"]
    rows = rows.where(F.col("position") % width == 0).select("conv_id", block, *numbers, *cells)
    if conversations is None:
        return rows
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(
        turns.select("conv_id"), "conv_id", "left_anti")
    return rows.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("block", *numbers)]),
                            allowMissingColumns=True)


def _prefixes(rows: DataFrame, width: int, aggregates: str) -> DataFrame:
    """One row per node: node, parent, depth, before (bytes up to its parent) and ``aggregates`` over its members."""
    columns = range(1, width + 1)
    level = " + ".join(f"(1 - grouping(turn_{i}))" for i in columns)
    reached = " + ".join(f"int(turn_{i} IS NOT NULL)" for i in columns)
    cells = [f"turn_{i}, bytes_{i}" for i in columns]
    grouped = rows.sparkSession.sql(f"""
        SELECT block, prior_1, prior_2, before AS row_before, {', '.join(cells)}, {level} AS level, {aggregates}
        FROM {{rows}}
        GROUP BY block, prior_1, prior_2, before, ROLLUP({', '.join(f'({cell})' for cell in cells)})
        HAVING {reached} = {level} AND ({level} > 0 OR block = 0)""", rows=rows)
    before = F.col("row_before")
    for i in columns:
        before = before + F.when(F.col("level") > i, F.col(f"bytes_{i}")).otherwise(0)
    depth = F.col("block") * width + F.col("level")
    measures = grouped.columns[grouped.columns.index("level") + 1:]
    return grouped.select(_node(F.col("level"), width).alias("node"), F.when(depth > 0, _node(F.col("level") - 1, width)).alias("parent"),
                          depth.alias("depth"), before.alias("before"), *measures)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds conversations that may have no turns.
    """
    rows = write_table(_rows(turns, conversations, width), name="turn-columns")
    # Up to how many bytes a conversation's nodes are represented by smaller ones, and whether it represents its last node as a leaf.
    own = _prefixes(rows, width, "min(conv_id) AS conv_id, max(length) AS longest").groupBy("conv_id").agg(
        F.min_by("before", "depth").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    weighted = rows.join(own, "conv_id", "left").withColumns(
        {"shared": F.coalesce("shared", "total"), "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = _prefixes(weighted, width, """min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves,
        sum(shared) - min_by(shared, conv_id) AS shared""")
    saved = F.col("shared") - (F.col("n_convs") - 1) * F.col("before")
    nodes = write_table(nodes.select("node", "parent", "depth", "conv_id", "n_convs", "n_leaves", saved.alias("saved_bytes")), name="trie-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    complete = nodes.join(above, "parent", "left").join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_bytes")
    last = F.col("length") - F.col("block") * width
    return PrefixTrie(complete, rows.where(last <= width).select("conv_id", _node(last, width).alias("node")))
