"""Groups of similar items: candidate pairs from shared keys, and connected groups.

Items of a key that very many share are first compared with a few central ones.
That joins most of a large group of copies.  Only items that are still in different
groups then meet each other, so no link between two items of a key is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtables.llm.tables import key_filter, may_hold, shared_value, stored

#: Keys with up to this many items give all their pairs.
ALL_PAIRS = 12
#: Items of a more frequent key are first compared with this many central ones.
HUBS = 6


def shared_keys(keys: DataFrame, only_keys: DataFrame | None = None) -> DataFrame:
    """The rows (key, node, ...) whose key occurs more than once, with its ``size``.

    ``only_keys`` has the column ``key`` of the same rows, if that is cheaper to compute alone.
    """
    # written first, so that the join can split the rows of a very frequent key
    sizes = stored((only_keys or keys).groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key-sizes")
    # most keys belong to one node only, and need not be shuffled again
    bits = shared_value(keys.sparkSession, key_filter(sizes, "key"))

    def may_be_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits.value, batch.column("key").to_numpy())))

    return stored(keys.mapInArrow(may_be_shared, keys.schema).join(sizes, "key"), "shared-keys")


def _about(shared: DataFrame) -> list[str]:
    return [c for c in shared.columns if c not in ("key", "node", "size")]


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))


def candidate_pairs(shared: DataFrame, alike: str = "true", once: str = "true") -> DataFrame:
    """Pairs (a, b), a < b, of nodes to compare first, from the rows of ``shared_keys``.

    ``alike`` is a condition on the other columns of the two nodes, named ``a`` and
    ``b``.  It is part of the joins, so pairs that fail it are never written.  So is
    ``once``, which may leave out a pair under some of its keys, but not under all.
    Hubs are met under every key, as they differ from key to key.

    Nodes that share a key of at most ``ALL_PAIRS`` nodes are all paired.  For a
    more frequent key, the nodes are dealt into ``HUBS`` parts; in each part the
    node that meets the most others over all its keys is the hub, and every node
    of the key is paired with every hub.  The original of a large group of edited
    copies is such a hub, as it shares more keys with the copies than they do
    with each other.
    """
    about = _about(shared)
    few = shared.where(F.col("size") <= ALL_PAIRS).select("key", "node", *about)
    close = few.alias("a").join(few.alias("b"), "key").where("a.node < b.node").where(alike).where(once)
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    many = shared.where(F.col("size") > ALL_PAIRS).select("key", "node", *about)
    hubs = (
        many.join(met, "node")
        .groupBy("key", F.pmod(F.xxhash64("node"), F.lit(HUBS)).alias("part"))
        .agg(F.max(F.struct("met", "node", *about)).alias("top"))
        .select("key", "top.node", *(f"top.{c}" for c in about))
    )
    spokes = many.alias("a").join(hubs.alias("b"), "key").where("a.node != b.node").where(alike)
    return _ends(close).union(_ends(spokes)).distinct()


def open_pairs(shared: DataFrame, groups: DataFrame, alike: str = "true", once: str = "true") -> DataFrame:
    """Pairs (a, b) under frequent keys whose nodes are in different groups so far.

    The nodes of a key's largest group need not meet each other, so one very large
    group costs no more than its size times the number of nodes outside it.
    """
    about = _about(shared)
    many = shared.where(F.col("size") > ALL_PAIRS).join(groups, "node", "left")
    many = stored(many.select("key", "node", F.coalesce("component", "node").alias("component"), *about), "frequent-keys")
    parts = many.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    rows = many.join(largest, "key").select(*many.columns, (F.col("component") == F.col("top.component")).alias("central"))
    rows = stored(rows, "open-keys")
    met = rows.where("not central").alias("a").join(rows.alias("b"), "key")
    apart = met.where("a.component != b.component and (b.central or a.node < b.node)").where(alike).where(once)
    return _ends(apart).distinct()


def linked_groups(keys: DataFrame, confirm: Callable[[DataFrame], DataFrame], alike: str = "true", only_keys: DataFrame | None = None, once: str = "true") -> DataFrame:
    """(node, component) of all nodes that links connect, from rows (key, node, ...).

    Two nodes are linked if they share a key, are ``alike`` and ``confirm`` keeps
    their pair; it takes and returns pairs (a, b).  Repeated rows do not matter.
    ``only_keys`` is as in ``shared_keys``, and ``once`` as in ``candidate_pairs``.
    """
    shared = shared_keys(keys, only_keys)
    links = stored(confirm(candidate_pairs(shared, alike, once)).select("a", "b"), "first-links")
    groups = connected_groups(links)
    more = stored(confirm(open_pairs(shared, groups, alike, once)).select("a", "b"), "more-links")
    return groups if more.isEmpty() else connected_groups(links.union(more))


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is one of its nodes.

    In each round every node moves to its neighbour with the most links (or stays,
    if it has the most itself), and the links are renamed and freed of repeats.
    The image of a connected group stays connected, so groups shrink to one node.
    Ties are broken by a hash that changes with the round, so long chains shrink
    by a constant factor.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    names: DataFrame | None = None
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        degree = both.groupBy("a").agg(F.count("*").alias("degree"))
        rank = F.struct(F.col("degree"), F.xxhash64("a", F.lit(turn)).alias("tie"), F.col("a").alias("node"))
        ranked = stored(degree.select("a", rank.alias("rank")), "ranks")
        best = both.join(ranked.select(F.col("a").alias("b"), "rank"), "b").groupBy("a").agg(F.max("rank").alias("best"))
        moves = stored(
            best.join(ranked, "a").select(F.col("a").alias("node"), F.greatest("best", "rank")["node"].alias("target")), "moves"
        )
        names = (
            moves.withColumnRenamed("target", "component")
            if names is None
            else names.join(moves.select(F.col("node").alias("component"), "target"), "component", "left").select(
                "node", F.coalesce("target", "component").alias("component")
            )
        )
        names = stored(names, "groups")
        to_a = moves.select(F.col("node").alias("a"), F.col("target").alias("to_a"))
        to_b = moves.select(F.col("node").alias("b"), F.col("target").alias("to_b"))
        links = stored(
            links.join(to_a, "a").join(to_b, "b").where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "links",
        )
        turn += 1
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names
