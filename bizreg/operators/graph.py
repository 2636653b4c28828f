"""Connected components of members linked through shared keys.

Input is a table of (member, key) pairs — an establishment and an email it
uses, say. Two members are connected when they share a key, directly or
through a chain of others. Each member is labelled with the smallest member
of its component:

1. A key that several members share becomes links from each of them to the
   smallest one. Keys of a single member link nothing and are gone after this
   step, as are the keys' own texts.
2. Every member points to its smallest neighbour's own neighbour, and its other
   links move to that neighbour, until all links of a component end in its
   smallest member. The number of links never grows, and a long chain takes a
   number of rounds that grows with the logarithm of its length.

So the pairs are shuffled once, and the rounds handle only the links. Keys that
hold a large share of the pairs (provably few) take their smallest member
through a broadcast, so a hot key is never shuffled whole into one task; other
joins go by shuffle, where adaptive execution can still split a skewed partition.
Every round is written as Parquet under the shared checkpoint folder and read
back: that bounds the lineage, lets a lost executor cost one round, and gives
the next round's joins the real size of their input. A checkpoint would pass on
sizes estimated from the round before, which are multiplied in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.session import scratch_path


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _links_of_keys(p: DataFrame, hot_share: float, hot_min: int) -> DataFrame:
    """(node, up): every member that shares a key, with the smallest member of that key.

    Keys with more than ``hot_share`` of all pairs (and over ``hot_min`` of them) are
    at most ``1 / hot_share``, which bounds the table that is broadcast for them.
    """
    heads = p.groupBy("k").agg(F.min("m").alias("up"), F.max("m").alias("last"), F.count(F.lit(1)).alias("n"))
    shared = _stored(heads.where("up < last").select("k", "up", "n"))
    limit = max(int(p.count() * hot_share), hot_min)
    hot, cold = shared.where(F.col("n") > limit).select("k", "up"), shared.where(F.col("n") <= limit).select("k", "up")
    links = p.join(cold, "k")
    if hot.limit(1).count():
        links = links.unionByName(p.join(F.broadcast(hot), "k"))
    return links.where("m > up").select(F.col("m").alias("node"), "up")


def _member_keys(pairs: DataFrame, member: str, key: str) -> DataFrame:
    return _stored(pairs.select(F.col(member).alias("m"), F.col(key).alias("k")).where("m is not null and k is not null"))


def _roots(p: DataFrame, max_rounds: int | None, hot_share: float, hot_min: int) -> DataFrame:
    """(node, root): every member that isn't the smallest of its component, with the smallest."""
    links, rounds = _links_of_keys(p, hot_share, hot_min), 0
    while True:
        rounds += 1
        edges = _stored(links.distinct())
        lowest = edges.groupBy("node").agg(F.min("up").alias("root"), F.count(F.lit(1)).alias("ups"))
        above = lowest.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = _stored(lowest.join(above, "root", "left"))
        if not jumped.where("ups > 1 or next is not null").limit(1).count():
            return jumped.select("node", "root")
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        others = edges.join(jumped.where("ups > 1").select("node", "root"), "node").where("up != root")
        links = jumped.select("node", F.coalesce("next", "root").alias("up")).unionByName(
            others.select(F.col("up").alias("node"), F.col("root").alias("up")))


def connected_components(pairs: DataFrame, member: str = "member", key: str = "key",
                         max_rounds: int | None = None, hot_share: float = 1e-4,
                         hot_min: int = 10_000) -> DataFrame:
    """(member, component) for every member of ``pairs``; component is the smallest member.

    Keys shared by more than ``hot_share`` of all pairs (and more than ``hot_min``)
    are joined by broadcast. ``max_rounds`` only guards against runaway jobs:
    reaching it raises rather than returning labels that have not converged.
    """
    p = _member_keys(pairs, member, key)
    roots = _roots(p, max_rounds, hot_share, hot_min)
    labels = p.select("m").distinct().join(roots.withColumnRenamed("node", "m"), "m", "left")
    return labels.select(F.col("m").alias(member), F.coalesce("root", "m").alias("component"))


def linked_components(pairs: DataFrame, member: str = "member", key: str = "key",
                      max_rounds: int | None = None, hot_share: float = 1e-4,
                      hot_min: int = 10_000) -> DataFrame:
    """``connected_components`` without members that share no key with another.

    These are most members where few keys are shared, and they are never shuffled again
    once the links are found.
    """
    roots = _roots(_member_keys(pairs, member, key), max_rounds, hot_share, hot_min)
    labels = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    return labels.select(F.col("node").alias(member), F.col("root").alias("component"))


def component_sizes(labels: DataFrame, member: str = "member", component: str = "component") -> DataFrame:
    """Adds the size of each member's component (one aggregate and a join, no window)."""
    sizes = labels.groupBy(component).agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, component)
