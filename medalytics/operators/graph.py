"""Graph operators as iterated joins: connected components and hop counts.

Each iteration is a small number of shuffles over edge and label tables, and
its result is written to the shared work folder and read back, so lineage
does not grow with the number of iterations and a lost executor only
recomputes the current step.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalytics.session import work_root


def _cut(df: DataFrame) -> DataFrame:
    """Write one round's table to the shared folder and read it back.

    A written table starts the next round from a plain scan with real file
    statistics. A checkpoint would also cut the lineage, but it keeps the
    original plan's constraints, which pile up round after round and make
    planning slower each time.
    """
    path = os.path.join(work_root(df.sparkSession), "medalytics", "rounds", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def group_components(nodes: DataFrame, memberships: DataFrame, node: str,
                     group: str) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` lists every node (one column ``node``); ``memberships`` holds
    (node, group) rows, and nodes sharing a group are linked. A group is
    never expanded into pairs: each member is linked to the group's smallest
    member (a star), which connects the group with one edge per member.
    Groups with one member link nothing. Components of those edges come from
    ``edge_components``. Nodes without links keep their own value. Returns
    (node, component).
    """
    # Groups may have long names, so they are shuffled once and not kept.
    centre = F.min(node).over(Window.partitionBy(group))
    edges = (memberships.select(node, group).where(F.col(group).isNotNull())
             .select(node, centre.alias("_center")).where(F.col(node) != F.col("_center"))
             .select(F.col(node).alias("_a"), F.col("_center").alias("_b")).distinct())
    labels = edge_components(edges)
    everyone = nodes.select(node).distinct()
    return (everyone.join(labels, everyone[node] == labels["_a"], "left")
            .select(node, F.coalesce("_b", F.col(node)).alias("component")))


def edge_components(edges: DataFrame) -> DataFrame:
    """(node, smallest node of its component) for nodes of undirected edges.

    ``edges`` has columns ``_a`` > ``_b``. Alternating large-star and
    small-star steps rewrite the edge set into one star per component
    centred on its smallest node; the number of rounds grows with the log of
    the component size, not with its diameter. Each step is one aggregate
    and one join over the edge table, written out and read back. Returns
    columns ``_a`` (every non-centre node) and ``_b`` (its centre).
    """
    current = _cut(edges.where(F.col("_a") > F.col("_b")).distinct())
    while True:
        large = _cut(_large_star(current))
        small = _cut(_small_star(large))
        # Both edge sets are distinct, so equal sizes and no new edge mean
        # they are equal; the counts come from the written files.
        same = (small.count() == current.count()
                and small.join(current, ["_a", "_b"], "left_anti").limit(1).count() == 0)
        current = small
        if same:
            return current


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("_a").alias("_u"), F.col("_b").alias("_v"))
            .unionByName(edges.select(F.col("_b").alias("_u"), F.col("_a").alias("_v"))))


def _large_star(edges: DataFrame) -> DataFrame:
    # Every neighbour larger than u is linked to the smallest of u's
    # neighbourhood (u included).
    adj = _both_ways(edges)
    low = adj.groupBy("_u").agg(F.least(F.min("_v"), F.col("_u")).alias("_m"))
    return (adj.where(F.col("_v") > F.col("_u"))
            .join(low.hint("shuffle_hash"), "_u")
            .select(F.col("_v").alias("_a"), F.col("_m").alias("_b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # u and its smaller neighbours are all linked to the smallest of them.
    low = edges.groupBy("_a").agg(F.min("_b").alias("_m"))
    linked = edges.join(low.hint("shuffle_hash"), "_a")
    to_centre = linked.where(F.col("_b") != F.col("_m")).select(
        F.col("_b").alias("_a"), F.col("_m").alias("_b"))
    self_link = low.select("_a", F.col("_m").alias("_b"))
    return to_centre.unionByName(self_link).distinct()


def min_hops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Shortest path length between every ordered pair of distinct nodes.

    ``edges`` holds directed (src, dst) links. Breadth-first: the frontier
    of pairs first reached at ``k`` hops is extended by one edge, and pairs
    already reached are removed by an anti-join. Returns (src, dst, hops).
    """
    links = _cut(edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
                 .where(F.col("_s") != F.col("_d")).distinct())
    reached = _cut(links.withColumn("hops", F.lit(1)))
    frontier = reached
    k = 1
    while True:
        k += 1
        step = links.select(F.col("_s").alias("_m"), F.col("_d").alias("_n"))
        extended = (frontier.join(step, frontier["_d"] == step["_m"])
                    .select("_s", F.col("_n").alias("_d"))
                    .where(F.col("_s") != F.col("_d")).distinct())
        fresh = _cut(extended.join(reached, ["_s", "_d"], "left_anti")
                     .withColumn("hops", F.lit(k)))
        if fresh.isEmpty():
            break
        reached = _cut(reached.unionByName(fresh))
        frontier = fresh
    return reached.select(F.col("_s").alias(src), F.col("_d").alias(dst),
                          F.col("hops").cast("int").alias("hops"))
