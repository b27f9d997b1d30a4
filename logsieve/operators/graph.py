"""Groups of users linked by sharing a client address.

Users are nodes; two users are linked when clean rows of both carry the same
address. Rather than emitting every pair of users behind an address (which
is quadratic for a busy address), each address links its users to the
smallest of them: a star with one edge per user. Connected components of the
resulting user graph are then found by iterative minimum-label propagation
with pointer jumping, as DataFrame joins and grouped minimums. The linked pairs and
each round's labels are stored in the shared folder, so the rules run once, the
plan stays short and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.session import stored


def _spread_join(rows: DataFrame, groups: DataFrame, key: str, by: str, ways: int = 16, how: str = "inner") -> DataFrame:
    """Join rows with the one line of their group, dealing a large group to ``ways`` tasks.

    The line of each group is repeated, and every row picks a repetition by a hash of ``by``.
    """
    left = rows.withColumn("_way", F.pmod(F.xxhash64(by), F.lit(ways)).cast("int"))
    right = groups.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return left.join(right, on=[key, "_way"], how=how).drop("_way")


def _edges(seen: DataFrame, node: str, via: str) -> DataFrame:
    """Links in both directions between the nodes that share a ``via``, from distinct pairs."""
    pairs = seen.where(F.col(via).isNotNull())
    # Most addresses have a single user and link nobody.
    hub = pairs.groupBy(via).agg(F.min(node).alias("hub"), F.max(node).alias("last")).where("hub < last").drop("last")
    star = _spread_join(pairs, hub, via, node).where(F.col(node) != F.col("hub")).select(
        F.col(node).alias("src"), F.col("hub").alias("dst")
    )
    return star.union(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): label is the smallest node id of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` in
    both directions. Each round takes the smallest label among a node and its
    neighbours, then replaces every label by its own label's label (pointer
    jumping), which roughly halves the remaining distance to the minimum.
    """
    labels = stored(nodes.select(F.col("node"), F.col("node").alias("label")), "labels")
    edges = stored(edges, "edges")
    while True:  # labels only ever fall, so this ends
        offered = edges.join(labels.withColumnRenamed("node", "dst"), on="dst").select(
            F.col("src").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("before")
        )
        own = labels.select("node", "label", F.col("label").alias("before"))
        best = own.union(offered).groupBy("node").agg(F.min("label").alias("label"), F.max("before").alias("before"))
        # Each label in use is looked up once; the members of a giant group are then dealt to many tasks.
        used = best.where(F.col("label") != F.col("node")).select("label").distinct()
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("grand")).join(used, on="label")
        jumped = _spread_join(best, parent, "label", "node", how="left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label"), "before"
        )
        jumped = stored(jumped, "labels")
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("before")).isEmpty():
            return labels


def shared_address_groups(clean: DataFrame, user: str = "user_id", address: str = "ip_address") -> DataFrame:
    """(user_id, group_id, group_size) for users linked through shared addresses."""
    seen = stored(clean.where(F.col(user).isNotNull()).select(user, address).distinct(), "addresses")
    labels = connected_components(seen.select(F.col(user).alias("node")).distinct(), _edges(seen, user, address))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return _spread_join(labels, sizes, "label", "node").select(
        F.col("node").alias(user), F.col("label").alias("group_id"), "group_size"
    )
