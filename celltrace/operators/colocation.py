"""Co-location: users seen at the same place in the same 30-second slot, and their clusters.

Pairs are found by a self-join on (slot, location). A busy place can hold many users in one
slot, and a plain join would pair all of them inside one task. Each (slot, location) group is
therefore split into blocks of at most ``block_size`` users by a hash of the user id; a group
with S blocks becomes S(S+1)/2 block-pair join keys, so no task pairs more than
``block_size``² users whatever the group size, and small groups (S = 1) are joined as they are.
Every pair of the group is still produced exactly once.

Connected components use the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log² n) rounds.
The edge set is checkpointed every round so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.plans.workspace import ensure_checkpoint_dir

GROUP = ("START_TIME_LOCAL", "LATITUDE", "_lon", "_lon_null")


def _presence(trace: DataFrame) -> DataFrame:
    """User presence rows keyed by slot and location, the null longitude made a plain key."""
    return trace.select(
        "USER_ID",
        "START_TIME_LOCAL",
        "LATITUDE",
        F.coalesce("LONGITUDE", F.lit(0.0)).alias("_lon"),
        F.col("LONGITUDE").isNull().alias("_lon_null"),
    )


def pairs_within_groups(df: DataFrame, group_cols: list[str], id_col: str, block_size: int = 1024) -> DataFrame:
    """Every unordered pair of distinct ids that share a group, once per group, as (_u, _v, groups).

    Groups larger than ``block_size`` are split into hash blocks and joined block pair by block
    pair, so the work of one join key is bounded by ``block_size``² however large a group is.
    ``df`` must hold each (group, id) at most once.
    """
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    p = df.join(sizes.where(F.col("_size") > 1), group_cols).withColumn("_blocks", F.ceil(F.col("_size") / F.lit(block_size)).cast("int"))
    p = p.withColumn("_block", F.pmod(F.xxhash64(id_col), F.col("_blocks")).cast("int"))
    left = p.select(
        *group_cols, F.col(id_col).alias("_u"), F.col("_block").alias("_lo"),
        F.explode(F.sequence(F.col("_block"), F.col("_blocks") - 1)).alias("_hi"),
    )
    right = p.select(
        *group_cols, F.col(id_col).alias("_v"), F.col("_block").alias("_hi"),
        F.explode(F.sequence(F.lit(0), F.col("_block"))).alias("_lo"),
    )
    pairs = left.join(right, [*group_cols, "_lo", "_hi"]).where(
        ((F.col("_lo") < F.col("_hi")) & (F.col("_u") != F.col("_v"))) | (F.col("_u") < F.col("_v"))
    )
    return pairs.select(F.least("_u", "_v").alias("_u"), F.greatest("_u", "_v").alias("_v"), *group_cols)


def shared_slots(trace: DataFrame, block_size: int = 1024) -> DataFrame:
    """Every pair USER_A < USER_B with the number of (slot, location) groups they share."""
    pairs = pairs_within_groups(_presence(trace), list(GROUP), "USER_ID", block_size)
    return pairs.groupBy(F.col("_u").alias("USER_A"), F.col("_v").alias("USER_B")).agg(
        F.count(F.lit(1)).alias("SHARED_SLOTS")
    )


def co_location_pairs(trace: DataFrame, min_shared: int = 2, block_size: int = 1024) -> DataFrame:
    """Pairs of users sharing at least ``min_shared`` slots at the same location."""
    return shared_slots(trace, block_size).where(F.col("SHARED_SLOTS") >= min_shared)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    lower = both.where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    linked = lower.join(m, "u")
    to_min = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    self_link = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return to_min.unionByName(self_link).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph given as edges (a, b) of bigint ids.

    Returns USER_ID, COMPONENT_ID (the smallest id in the component) and COMPONENT_SIZE.
    Convergence is checked with a distributed count of edges that changed; only that number
    reaches the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).where(F.col("a") != F.col("b"))
    e = e.select("a", "b").distinct().checkpoint()
    changed = 1
    while changed:
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
    # After convergence every component is a star whose centre is its smallest id.
    labels = e.select(F.col("a").alias("USER_ID"), F.col("b").alias("COMPONENT_ID")).unionByName(
        e.select(F.col("b").alias("USER_ID"), F.col("b").alias("COMPONENT_ID"))
    ).distinct()
    sizes = labels.groupBy("COMPONENT_ID").agg(F.count(F.lit(1)).alias("COMPONENT_SIZE"))
    return labels.join(sizes, "COMPONENT_ID").select("USER_ID", "COMPONENT_ID", "COMPONENT_SIZE")
