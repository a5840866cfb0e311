"""The department graph: nodes, weighted edges, all-pairs shortest paths, components.

The graph has one node per department that ends a well-observed pair, so
its size is bounded by the department dimension rather than by the
event volume.  Paths are computed as an iterative Spark job: every round
relaxes only the distances that improved in the previous round against
the edge list, and each round's state is checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics.functions.frames import bounded_broadcast, cut_lineage, dense_number


def department_nodes(stats: DataFrame) -> DataFrame:
    """Departments at either end of a qualifying pair, numbered densely in dept order."""
    depts = (
        stats.select(F.col("from_dept").alias("dept"))
        .unionByName(stats.select(F.col("to_dept").alias("dept")))
        .distinct()
    )
    return dense_number(depts, [F.col("dept").asc()], name="id").select("dept", "id")


def weighted_edges(stats: DataFrame, nodes: DataFrame) -> DataFrame:
    """Directed edges between node ids, weighted by the pair's mean minutes."""
    n = bounded_broadcast(nodes)
    f = n.select(F.col("dept").alias("__fd"), F.col("id").alias("from"))
    t = n.select(F.col("dept").alias("__td"), F.col("id").alias("to"))
    return (
        stats.join(f, stats["from_dept"] == f["__fd"], "left")
        .join(t, stats["to_dept"] == t["__td"], "left")
        .select("from", "to", F.col("avg_time").alias("weight"))
    )


def _relaxable_edges(edges: DataFrame, directed: bool) -> DataFrame:
    e = edges.select(F.col("from").alias("src"), F.col("to").alias("dst"), "weight")
    if not directed:
        e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    return (
        e.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst").agg(F.min("weight").alias("weight"))
    )


def shortest_distances(nodes: DataFrame, edges: DataFrame, directed: bool = False,
                       max_rounds: int | None = None) -> DataFrame:
    """Least path weight for every reachable ordered pair of node ids.

    Semi-naive Bellman-Ford from all sources at once: round ``k`` extends
    the distances improved in round ``k - 1`` by one edge, keeps a
    candidate only when it beats the known distance, and stops when no
    distance improves.  Weights are positive, so this ends after at most
    as many rounds as the longest shortest path has edges.
    """
    e = cut_lineage(_relaxable_edges(edges, directed))
    e = bounded_broadcast(e)
    dist = cut_lineage(nodes.select(F.col("id").alias("s"), F.col("id").alias("t"),
                                    F.lit(0.0).alias("d"), F.lit(True).alias("improved")))
    n_nodes = nodes.count()
    limit = max_rounds if max_rounds is not None else n_nodes + 1
    rounds = 0
    while True:
        # The frontier is a filter over the checkpointed distances, so it is
        # read, not recomputed.
        frontier = dist.where("improved")
        if frontier.isEmpty():
            break
        rounds += 1
        if rounds > limit:
            raise RuntimeError(f"shortest paths did not converge in {limit} rounds")
        cand = (
            frontier.join(e, frontier["t"] == e["src"])
            .select("s", F.col("dst").alias("t"), (F.col("d") + F.col("weight")).alias("c"))
            .groupBy("s", "t").agg(F.min("c").alias("c"))
        )
        better = F.col("c").isNotNull() & (F.col("d").isNull() | (F.col("c") < F.col("d")))
        dist = cut_lineage(
            dist.select("s", "t", "d").join(cand, ["s", "t"], "full_outer")
            .select("s", "t", F.when(better, F.col("c")).otherwise(F.col("d")).alias("d"),
                    better.alias("improved"))
        )
    return dist.select("s", "t", "d")


def all_pairs_shortest_paths(nodes: DataFrame, edges: DataFrame, directed: bool = False) -> DataFrame:
    """Shortest path minutes for every ordered pair of departments (V x V rows).

    0 from a department to itself, null when no walk exists.  Undirected
    mode walks each edge either way at its own weight.
    """
    dist = shortest_distances(nodes, edges, directed)
    n_nodes = nodes.count()
    nb = bounded_broadcast(nodes)
    grid = nb.select(F.col("id").alias("s"), F.col("dept").alias("from_dept"),
                     F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_nodes).cast("long"))).alias("t"))
    to_nodes = nb.select(F.col("id").alias("t"), F.col("dept").alias("to_dept"))
    return (
        grid.join(to_nodes, "t")
        .join(dist, ["s", "t"], "left")
        .select("from_dept", "to_dept", F.col("d").alias("shortest_path_dept"))
    )


def department_components(nodes: DataFrame, stats: DataFrame) -> DataFrame:
    """Connected components of the undirected pair graph.

    Each node repeatedly takes the smallest department label among itself
    and its neighbours, until no label changes; ``component`` is the
    smallest department of the component and ``size`` its node count.
    """
    links = stats.select(F.col("from_dept").alias("a"), F.col("to_dept").alias("b"))
    links = cut_lineage(
        links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .where(F.col("a") != F.col("b")).distinct()
    )
    labels = cut_lineage(nodes.select(F.col("dept"), F.col("dept").alias("label")))
    n_nodes = nodes.count()
    for _ in range(n_nodes + 1):
        proposals = (
            links.join(labels.select(F.col("dept").alias("a"), F.col("label").alias("l")), "a")
            .groupBy(F.col("b").alias("dept")).agg(F.min("l").alias("l"))
        )
        new_labels = cut_lineage(
            labels.join(proposals, "dept", "left")
            .select("dept", F.least("label", F.coalesce("l", "label")).alias("label"))
        )
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "dept") \
            .where(F.col("label") != F.col("old"))
        labels = new_labels
        if changed.isEmpty():
            break
    else:
        raise RuntimeError("component labels did not converge")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("dept", F.col("label").alias("component"), "size")
