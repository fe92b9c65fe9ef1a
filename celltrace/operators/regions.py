"""Functional regions: groups of locations within which people move far more than between them.

Regions maximize modularity in the graph of moves by local moves and merging, as in the Louvain method.
Here all nodes look for a better region at once, and about half of those that found one go, so that two
neighbours rarely just swap places. Several searches with other draws run side by side in the same
tables, and the best one counts. Weights are whole numbers, so every run gives the same regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.operators.mobility import transition_model
from celltrace.plans.workspace import materialized

PLACE = ["LATITUDE", "LONGITUDE"]
#: Rounds in a row without a gain in modularity above LEAST_GAIN that end a search.
PATIENCE, LEAST_GAIN = 2, 1e-4


def _exact(column: str):
    return F.col(column).cast("decimal(19,0)")


def modularity(links: DataFrame, nodes: DataFrame) -> dict[int, float]:
    """Modularity of each search: links (search, a, b, w; both ways), nodes (search, node, k, region)."""
    total = links.groupBy("search").agg(F.sum("w").cast("double").alias("_all"))
    ends = nodes.select("search", F.col("node").alias("a"), F.col("region").alias("_from"))
    other = nodes.select("search", F.col("node").alias("b"), F.col("region").alias("_to"))
    inside = links.join(ends, ["search", "a"]).join(other, ["search", "b"]).where("_from = _to").groupBy("search").agg(F.sum("w").alias("_inside"))
    chance = nodes.groupBy("search", "region").agg(F.sum("k").cast("double").alias("_k")).groupBy("search").agg(F.sum(F.col("_k") * F.col("_k")).alias("_chance"))
    rows = total.join(chance, "search").join(inside, "search", "left").collect()  # one row for each search
    return {r["search"]: (r["_inside"] or 0) / r["_all"] - r["_chance"] / r["_all"] ** 2 for r in rows}


def _settle(links: DataFrame, nodes: DataFrame, weight: int, draw: int) -> DataFrame:
    """``nodes`` after local moves, until modularity stops growing; the best state of all searches together."""
    best, best_sum, idle = nodes, sum(modularity(links, nodes).values()), 0
    pulls_from = links.where("a <> b")
    while idle < PATIENCE:
        draw += 1
        other = nodes.select("search", F.col("node").alias("b"), F.col("region").alias("_to"))
        pulls = pulls_from.join(other, ["search", "b"]).groupBy("search", F.col("a").alias("node"), "_to").agg(F.sum("w").alias("_pull"))
        own = nodes.select("search", "node", F.col("region").alias("_to"), F.lit(0).cast("bigint").alias("_pull"))
        pulls = pulls.unionByName(own).groupBy("search", "node", "_to").agg(F.sum("_pull").alias("_pull"))
        sizes = nodes.groupBy("search", F.col("region").alias("_to")).agg(F.sum("k").alias("_size"))
        choices = pulls.join(sizes, ["search", "_to"]).join(nodes, ["search", "node"])
        stays = F.col("_to") == F.col("region")
        others = F.when(stays, F.col("_size") - F.col("k")).otherwise(F.col("_size")).cast("decimal(19,0)")
        gain = _exact("_pull") * F.lit(weight).cast("decimal(19,0)") - _exact("k") * others
        goes = F.pmod(F.xxhash64("search", "node", F.lit(draw)), F.lit(2)) == 0
        # Equal gains keep a node where it is, then the smaller region wins.
        found = choices.groupBy("search", "node", "k", "region").agg(F.max(F.struct(gain.alias("gain"), stays.alias("stays"), (-F.col("_to")).alias("to"))).alias("_best"))
        nodes = materialized(found.select("search", "node", "k", F.when(goes, -F.col("_best.to")).otherwise(F.col("region")).alias("region")), "regions")
        now = sum(modularity(links, nodes).values())
        idle = 0 if now > best_sum + LEAST_GAIN else idle + 1
        if now > best_sum:
            best, best_sum = nodes, now
    return best


def communities(edges: DataFrame, searches: int = 4) -> DataFrame:
    """node and region for an undirected graph of ``edges`` (a, b, w: whole numbers; each pair once, a <> b)."""
    both = edges.select("a", "b", "w").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    weight = both.agg(F.sum("w")).first()[0]
    if weight is None:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("region"))
    first = materialized(both.select(F.explode(F.sequence(F.lit(1), F.lit(searches))).alias("search"), "*"), "links")
    strengths = first.groupBy("search", F.col("a").alias("node")).agg(F.sum("w").alias("k"))
    links, home, size, level = first, strengths.select("*", F.col("node").alias("region")), None, 0
    while True:
        nodes = links.groupBy("search", F.col("a").alias("node")).agg(F.sum("w").alias("k")).withColumn("region", F.col("node"))
        nodes = _settle(links, materialized(nodes, "regions"), weight, 1000 * level)
        merged = nodes.select("search", F.col("node").alias("region"), F.col("region").alias("_new"))
        home = materialized(home.join(merged, ["search", "region"]).select("search", "node", "k", F.col("_new").alias("region")), "regions")
        now = home.select("search", "region").distinct().count()
        if now == size:
            break
        size, level = now, level + 1
        ends = [nodes.select("search", F.col("node").alias(c), F.col("region").alias(f"_{c}")) for c in "ab"]
        joined = links.join(ends[0], ["search", "a"]).join(ends[1], ["search", "b"])
        links = materialized(joined.groupBy("search", F.col("_a").alias("a"), F.col("_b").alias("b")).agg(F.sum("w").alias("w")), "links")
    home = _settle(first, home, weight, 1000 * (level + 1))  # single locations at the borders may still gain
    scores = modularity(first, home)
    winner = max(sorted(scores), key=scores.get)
    return home.where(F.col("search") == winner).select("node", "region")


def functional_regions(trace: DataFrame, max_gap_minutes: int = 60, searches: int = 4) -> DataFrame:
    """LATITUDE, LONGITUDE, REGION and MOVES of every location with moves.

    A move is a pair of a user's consecutive trace rows at different locations. Regions are numbered
    from 1 by their number of locations, ties by the smallest latitude, then longitude, null last.
    """
    ends = [[F.col(f"{side}_{c}").alias(c) for c in PLACE] for side in ("ORIG", "DEST")]
    pairs = transition_model(trace, max_gap_minutes).select(*[F.struct(*e).alias(n) for e, n in zip(ends, "ab")], F.col("TRANSITIONS").alias("w"))
    moves = materialized(pairs.where("not (a <=> b)"), "moves")
    places = moves.select(F.col("a").alias("place"), "w").unionByName(moves.select(F.col("b").alias("place"), "w"))
    # 63 bits name a location; a network has far too few of them for two to share a name.
    name = lambda c: F.shiftrightunsigned(F.xxhash64(F.col(f"{c}.LATITUDE"), F.col(f"{c}.LONGITUDE"), F.col(f"{c}.LONGITUDE").isNull()), 1)
    places = places.groupBy("place").agg(F.sum("w").alias("MOVES")).withColumn("node", name("place"))
    edges = moves.select(F.least(name("a"), name("b")).alias("a"), F.greatest(name("a"), name("b")).alias("b"), "w")
    found = communities(edges.groupBy("a", "b").agg(F.sum("w").alias("w")), searches)
    rows = places.join(found, "node").select("place.*", "region", "MOVES")
    smallest = F.min(F.struct("LATITUDE", F.col("LONGITUDE").isNull().alias("_null"), "LONGITUDE"))
    # One row per region: a few hundred for a country.
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("_n"), "_first")
    numbers = rows.groupBy("region").agg(F.count(F.lit(1)).alias("_n"), smallest.alias("_first")).select("region", F.row_number().over(order).alias("REGION_NO"))
    return rows.join(numbers, "region").select(*PLACE, F.col("REGION_NO").alias("REGION"), "MOVES")
