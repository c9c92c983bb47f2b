"""The tree of shared conversation beginnings, and what caching them saves.

Every distinct sequence of first turns is a node, and a conversation passes from the
root through one node per turn.  A model that has read a node's turns once need not
read them again for the other conversations there, which saves their tokens.

Sums over subtrees come from an Euler tour: each node is entered and left once, and
each of these steps (arcs) knows the one that follows it.  Ranking this linked list
puts all arcs in order without walking the tree, however deep it is.  With weights
added up along that order, a subtree's sum is the difference between entering and
leaving its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtables.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Children of one node are linked in this many groups, so no group holds the children of a very wide node.
SIBLING_GROUPS = 4096
#: A list that has shrunk to this many items is ranked by one task.
SHORT_LIST = 1 << 17
#: Ranks per group when weights are added up along the list.
SUM_BLOCK = 1 << 13

_KEY = ["depth", "high", "low"]


def _visits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and node that it passes, the root included.

    A node's key is made of its depth and the combined hashes of its turns, 128 bits
    in all, so texts are not shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.lit(1).alias("after"),
        F.xxhash64(F.lit("high"), role, text).alias("a"), F.xxhash64(F.lit("low"), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    roots = conversations.where("conv_id is not null").select("conv_id").distinct()
    roots = roots.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *(F.lit(0).alias(c) for c in ("after", "a", "b", "words")))
    order = Window.partitionBy("conv_id").orderBy("after", F.asc_nulls_first("turn"), "a", "b")
    path = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = roots.unionByName(own).select(
        "conv_id", "words", (F.row_number().over(order) - 1).alias("depth"), "after", "turn", "a", "b",
        F.lead("after").over(order).isNull().alias("ends"),
    )
    for name in ("a", "b"):  # the place counts, so the same turns in another order are another path
        placed = placed.withColumn(f"step_{name}", F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("depth", name)))
    summed = placed.select("*", F.bit_xor("step_a").over(path).alias("high"), F.bit_xor("step_b").over(path).alias("low"))
    return summed.select(
        "conv_id", *_KEY, "words", "ends",
        F.expr("high ^ step_a").alias("parent_high"), F.expr("low ^ step_b").alias("parent_low"),
    )


def _digests(ends: DataFrame) -> DataFrame:
    """Digest of the ascending ids of the conversations that end at each node.

    Ids are put together in pieces first; the pieces of a node then pass one task in
    order, which keeps only the state of the digest.
    """
    pieces = ends.groupBy(*_KEY, F.shiftright("conv_id", 10).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple] = []
            for key, ids in zip(zip(*(batch.column(c).to_pylist() for c in _KEY)), batch.column("ids").to_pylist(), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield _rows(done)
        if node is not None:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], [*_KEY, "ends_sha256"])

    sorted_pieces = pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "piece")
    return sorted_pieces.mapInArrow(digest, "depth int, high long, low long, ends_sha256 string")


def _rank_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks of a whole list that fits into one task, by jumps of doubling length."""
    table = pa.Table.from_batches(batches)
    if not len(table):
        return
    ids, following, rank = (table[c].to_numpy() for c in ("id", "following", "step"))
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, following, sorter=order), len(ids) - 1)]
    at = np.where(following < 0, len(ids), at)  # the end of the list leads to an extra item without length
    at, rank = np.append(at, len(ids)), np.append(rank, 0)
    while (at < len(ids)).any():
        rank, at = rank + rank[at], at[at]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(rank[:-1])], ["id", "rank"])


def list_ranks(links: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """How many items follow each item of a linked list.

    Takes ``id`` (0 or more) and ``following``, the id of the next item, -1 at the end; returns
    ``id`` and ``rank``.  Each round takes out items that draw a 0 and are followed by one that
    draws a 1.  No two of them are neighbours, so the item before each can skip it with a
    single join.  About a quarter goes each round.  Once ``short`` items are left, one task
    ranks them, and the items taken out get their ranks back in reverse order.
    """
    rest = links.select("id", "following", F.when(F.col("following") < 0, 0).otherwise(1).cast("long").alias("step"))
    rest, taken = stored(rest, "list"), []
    while rest.count() > short:
        draw, next_draw = (F.pmod(F.xxhash64(F.lit(len(taken)), c), F.lit(2)) for c in ("id", "following"))
        goes = (F.col("following") >= 0) & (draw == 0) & (next_draw == 1)
        out = rest.where(goes)
        skipped = out.select(F.col("id").alias("following"), F.col("following").alias("beyond"), F.col("step").alias("more"))
        kept = rest.where(~goes).join(skipped, "following", "left").select(
            "id", F.coalesce("beyond", "following").alias("following"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")
        )
        taken.append(out)
        rest = stored(kept, "list")
    ranks = rest.coalesce(1).mapInArrow(_rank_short, "id long, rank long")
    for out in reversed(taken):
        ranks = stored(ranks, "ranks")
        known = ranks.select(F.col("id").alias("following"), "rank")
        ranks = ranks.unionByName(out.join(known, "following").select("id", (F.col("rank") + F.col("step")).alias("rank")))
    return ranks


def _tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The arcs of the tour: entering node ``n`` is arc ``2n``, leaving it ``2n + 1``."""
    def enter(column: str) -> Column:
        return 2 * F.col(column)

    def leave(column: str) -> Column:
        return 2 * F.col(column) + 1

    grouped = children.select("parent", "node", F.pmod(F.xxhash64("node"), F.lit(SIBLING_GROUPS)).alias("part"))
    within = Window.partitionBy("parent", "part").orderBy("node")
    inner = grouped.select("node", F.lead("node").over(within).alias("next")).where("next is not null")
    between = Window.partitionBy("parent").orderBy("part")
    groups = grouped.groupBy("parent", "part").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    groups = groups.select("*", F.lead("first").over(between).alias("next"), F.row_number().over(between).alias("place"))
    inside = nodes.select("node", "is_leaf")
    return (
        inner.select(leave("node").alias("id"), enter("next").alias("following"))
        .unionByName(groups.select(leave("last").alias("id"), F.coalesce(enter("next"), leave("parent")).alias("following")))
        .unionByName(groups.where("place = 1").select(enter("parent").alias("id"), enter("first").alias("following")))
        .unionByName(inside.where("is_leaf").select(enter("node").alias("id"), leave("node").alias("following")))
        .unionByName(nodes.where("depth = 0").select(leave("node").alias("id"), F.lit(-1).cast("long").alias("following")))
    )


def _subtree_sums(ranks: DataFrame, weights: DataFrame, columns: list[str]) -> DataFrame:
    """Sum of each weight over every node's subtree, from running sums along the ranks."""
    arcs = ranks.select("rank", F.shiftright("id", 1).alias("node"), (F.col("id") % 2 == 0).alias("enters"))
    weighed = arcs.join(weights.select("node", *columns), "node").select(
        "node", "enters", "rank", F.floor(F.col("rank") / SUM_BLOCK).alias("block"),
        *(F.when(F.col("enters"), F.col(c)).otherwise(0).alias(c) for c in columns),
    )
    weighed = stored(weighed, "arcs")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = weighed.groupBy("block").agg(*(F.sum(c).alias(c) for c in columns))
    before = totals.select("block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns))
    running = Window.partitionBy("block").orderBy("rank")
    summed = weighed.select("block", "node", "enters", *(F.sum(c).over(running).alias(c) for c in columns)).join(before, "block")
    signed = [F.when(F.col("enters"), 1).otherwise(-1) * (F.col(c) + F.col(f"{c}_before")) for c in columns]
    return summed.groupBy("node").agg(*(F.sum(x).alias(c) for x, c in zip(signed, columns, strict=True)))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT_LIST) -> DataFrame:
    """One row per distinct beginning of conversations.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn, and optionally a table
    with the ``conv_id`` of all conversations, for those without turns.  Returns ``conv_id``
    (the smallest of the conversations that begin this way), ``depth`` (turns),
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (ends of
    branches in the subtree), ``saved_tokens`` (words of the subtree that need not be read
    again) and ``ends_sha256`` (digest of the ids of the conversations that end here).

    Turns are ordered by ``turn``, null first, equal ones by a hash of their content.  A
    null role or text counts as empty, repeated rows are repeated turns, and rows without
    ``conv_id`` belong to no conversation.  Other columns are ignored.  Without any
    conversation there is no row.
    """
    visits = stored(_visits(turns, turns if conversations is None else conversations), "visits")
    found = visits.groupBy(*_KEY, "parent_high", "parent_low", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(found.withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    children = stored(nodes.where("depth > 0").join(above, ["depth", "parent_high", "parent_low"]).select("node", "parent", "parent_conv_id"), "children")
    counts = children.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = nodes.join(counts, "node", "left").join(children.select("node", "parent_conv_id"), "node", "left")
    known = known.join(_digests(visits.where("ends").select(*_KEY, "conv_id")), _KEY, "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("n_children").isNull().alias("is_leaf"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
    known = stored(known, "nodes")
    sums = _subtree_sums(list_ranks(_tour(known, children), short), known, ["n_leaves", "saved_tokens"])
    return known.drop("n_leaves", "saved_tokens").join(sums, "node").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
