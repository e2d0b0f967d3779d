"""Graph jobs over the station trip graph, as iterated DataFrame joins.

Nodes are station keys (names with commas removed); edge weights count staged rows. Both
jobs iterate a small node table against an edge table that is hash-partitioned by source
once and reused, and cut lineage every few rounds with a reliable checkpoint (or a written
table), so long iterations neither grow the plan nor depend on lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.trips import station_key
from ..session import materialize


def trip_edges(trips: DataFrame) -> DataFrame:
    """Directed edges ``(src, dst, w)``: staged rows from key src to key dst, self-loops kept."""
    return (trips.select(station_key("startstation_name").alias("src"),
                         station_key("endstation_name").alias("dst"))
                 .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("long").alias("w")))


def station_flow_rank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      max_iter: int = 200, cut_every: int = 5) -> DataFrame:
    """PageRank over the trip graph: ``(station_key, rank, out_hires, in_hires)``; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over u of rank(u) * w(u, v) / out(u) + dangling mass / N),
    iterated until the L1 change is below ``tol``.
    """
    edges = materialize(trip_edges(trips))
    out_w = edges.groupBy(F.col("src").alias("key")).agg(F.sum("w").cast("long").alias("out_hires"))
    in_w = edges.groupBy(F.col("dst").alias("key")).agg(F.sum("w").cast("long").alias("in_hires"))
    nodes = materialize(
        edges.select(F.col("src").alias("key")).union(edges.select(F.col("dst").alias("key"))).distinct()
             .join(out_w, "key", "left").join(in_w, "key", "left")
             .select("key", F.coalesce("out_hires", F.lit(0)).alias("out_hires"),
                     F.coalesce("in_hires", F.lit(0)).alias("in_hires")))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("key").alias("station_key"), F.lit(0.0).alias("rank"), "out_hires", "in_hires")
    share = materialize(edges.join(out_w.withColumnRenamed("key", "src"), "src")
                             .select("src", "dst", (F.col("w") / F.col("out_hires")).alias("p"))
                             .repartition("src"))
    flags = nodes.select("key", (F.col("out_hires") == 0).alias("dangling"))
    rank = flags.withColumn("rank", F.lit(1.0 / n))
    dangling = flags.where("dangling").count() / n
    for i in range(1, max_iter + 1):
        contrib = (share.join(rank.select(F.col("key").alias("src"), "rank"), "src")
                        .groupBy(F.col("dst").alias("key")).agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = flags.join(contrib, "key", "left").select(
            "key", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"))
        # reliable cut every few rounds; cached in between (recomputable from the last cut)
        new = materialize(new) if i % cut_every == 0 else new.cache()
        stats = (new.join(rank.select("key", F.col("rank").alias("old")), "key")
                    .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                         F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"))
                    .collect()[0])
        rank.unpersist()
        rank, dangling = new, stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    return (rank.join(nodes, "key")
                .select(F.col("key").alias("station_key"), "rank", "out_hires", "in_hires"))


def station_borough_propagation(trips: DataFrame, stations: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Spread seed boroughs to unmapped station keys along trip links until stable.

    Fixed nodes are keys equal to seed names with exactly one distinct borough. Every other
    node takes, each round, the borough with the largest summed link weight among labelled
    neighbours (ties to the smaller name); without such neighbours it keeps its label.
    Returns ``(station_key, borough, changed_round)`` for the non-fixed nodes.
    """
    e = trip_edges(trips).where(F.col("src") != F.col("dst"))
    und = materialize(
        e.select("src", "dst", "w").union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
         .groupBy("src", "dst").agg(F.sum("w").alias("w")).repartition("src"))
    keys = (trip_edges(trips).select(F.col("src").alias("key"))
            .union(trip_edges(trips).select(F.col("dst").alias("key"))).distinct())
    seed = (stations.groupBy(F.col("station_name").alias("key"))
                    .agg(F.countDistinct("borough").alias("_n"), F.min("borough").alias("fixed")))
    fixed = seed.where(F.col("_n") == 1).select("key", "fixed")
    labels = materialize(keys.join(fixed, "key", "left").select(
        "key", F.col("fixed").isNotNull().alias("is_fixed"), F.col("fixed").alias("borough"),
        F.lit(0).alias("changed_round")))
    for r in range(1, max_rounds + 1):
        votes = (und.join(labels.where(F.col("borough").isNotNull())
                               .select(F.col("key").alias("dst"), "borough"), "dst")
                    .groupBy(F.col("src").alias("key"), "borough").agg(F.sum("w").alias("score")))
        best = votes.groupBy("key").agg(
            F.min(F.struct((-F.col("score")).alias("neg"), F.col("borough").alias("b"))).alias("top"))
        nxt = (labels.join(best, "key", "left")
                     .select("key", "is_fixed",
                             F.when(F.col("is_fixed") | F.col("top").isNull(), F.col("borough"))
                              .otherwise(F.col("top.b")).alias("new_borough"),
                             "borough", "changed_round"))
        changed = ~F.col("new_borough").eqNullSafe(F.col("borough"))
        nxt = materialize(nxt.select(
            "key", "is_fixed", F.col("new_borough").alias("borough"),
            F.when(changed, F.lit(r)).otherwise(F.col("changed_round")).alias("changed_round"),
            changed.alias("_changed")))
        n_changed = nxt.where("_changed").count()
        labels = nxt.drop("_changed")
        if n_changed == 0:
            break
    return labels.where(~F.col("is_fixed")).select(
        F.col("key").alias("station_key"), "borough", F.col("changed_round").cast("int"))
