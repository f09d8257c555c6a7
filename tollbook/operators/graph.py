"""Graph algorithms implemented as iterative joins and aggregations.

Edges are rows of `src` and `dst`. Adjacency lists are never collected, so the cost of a
high-degree node is proportional to its edge count. Every iteration is checkpointed to shared
storage, so losing an executor recomputes at most one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tollbook.operators.skew import RepeatedLookup, skew_join
from tollbook.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_folder,
)


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(directions), *edges.drop("src", "dst").columns)


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve each `node`'s `root` and `depth` via `parent`; both are null if no root is reached.

    A node is a root if it has no parent, has no row, or is its own parent. `in_loop` flags the
    nodes on a cycle. Pointer jumping doubles the distance covered in each iteration, so the number
    of iterations is logarithmic in the chain length.
    """
    is_root = F.coalesce("parent", "node") == F.col("node")
    pointers = materialize(
        parent_links.select(
            "node",
            F.coalesce("parent", "node").alias("target"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("rooted"),
        ),
        "jumps",
    )
    resolved = pointers.filter("rooted")
    unresolved = pointers.filter(~F.col("rooted"))
    prev_counts = None
    # Once both counts converge, the remaining nodes have no root and their targets are exactly the
    # nodes on cycles.
    while (
        counts := unresolved.agg(F.count("*"), F.count_distinct("target")).first()
    ) != prev_counts:
        prev_counts = counts
        if not counts[0]:
            break
        next_pointers = resolved.union(unresolved).select(
            F.col("node").alias("target"),
            F.struct("target", "depth", "rooted").alias("onward"),
        )
        pointers = materialize(
            skew_join(unresolved, next_pointers, ["target"]).select(
                "node",
                F.coalesce("onward.target", "target").alias("target"),
                (F.col("depth") + F.zeroifnull("onward.depth")).alias("depth"),
                F.coalesce("onward.rooted", F.lit(True)).alias("rooted"),
            ),
            "jumps",
        )
        resolved = resolved.union(pointers.filter("rooted"))
        unresolved = pointers.filter(~F.col("rooted"))
    cycle_nodes = unresolved.select(
        F.col("target").alias("node"), F.lit(True).alias("in_loop")
    ).distinct()
    return (
        resolved.select("node", F.col("target").alias("root"), "depth")
        .unionByName(
            skew_join(unresolved.select("node"), cycle_nodes, ["node"]),
            allowMissingColumns=True,
        )
        .fillna({"in_loop": False})
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` that has an edge to a `component`, identified by an arbitrary member.

    Each iteration contracts every node into the node with the smallest hash within two hops.
    Reseeding the hash each time shrinks even a long path by a constant factor, so the number of
    iterations is logarithmic (Łącki, Mirrokni and Włodarczyk: Connected Components at Scale via
    Local Contractions).
    """
    active_edges = materialize(symmetrise_edges(edges).distinct(), "links")
    mappings = []
    for iteration in count():
        one_hop = active_edges.groupBy("dst").agg(
            F.min(
                F.least(_hash_rank("src", iteration), _hash_rank("dst", iteration))
            ).alias("least")
        )
        two_hops = skew_join(active_edges, one_hop, ["dst"], "inner").groupBy(
            F.col("src").alias("node")
        )
        mapping = materialize(
            two_hops.agg(F.min("least")["node"].alias("component")), "merges"
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(active_edges, "src", mapping), "dst", mapping
        )
        active_edges, edge_count = materialize_with_metric(
            contracted.filter(F.col("src") != F.col("dst")).distinct(),
            "links",
            F.count("*"),
        )
        if not edge_count:
            break
    return reduce(
        lambda acc, earlier: _relabel_nodes(earlier, "component", acc),
        reversed(mappings),
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and the distance in `hops`.

    Runs a multi-source breadth-first search (BFS); ties go to the smallest source. Edges are
    undirected, so a node's neighbours are at most one level back and each iteration checks only
    the last two levels instead of the full visited set. Whenever half of the edges have been
    traversed, edges into visited nodes are pruned, so late iterations with a small frontier do
    not scan the whole graph.
    """
    spark = edges.sparkSession
    levels_dir = scratch_folder(edges.sparkSession, "levels")
    seeds = sources.select(F.col("node").alias("src"), F.col("node").alias("source"))
    seeds = seeds.withColumn("hops", F.lit(0))
    seeds.write.parquet(f"{levels_dir}/0")
    read_levels = (
        spark.read.schema(seeds.schema).option("recursiveFileLookup", "true").parquet
    )

    def expand_frontier(neighbours: RepeatedLookup, hops: int) -> dict[str, int]:
        """Write the next BFS level and return counts of `new` nodes and `walked` edges."""
        is_new = F.col("hops") == hops
        observation = Observation()
        recent_levels = read_levels(
            *(f"{levels_dir}/{level}" for level in range(max(hops - 2, 0), hops))
        )
        candidates = neighbours.join(read_levels(f"{levels_dir}/{hops - 1}"))
        (
            recent_levels.union(candidates.select("dst", "source", F.lit(hops)))
            .groupBy("src")
            .agg(
                F.min("source").alias("source"),
                F.min("hops").alias("hops"),
                F.count_if(is_new).alias("offers"),
            )
            .observe(
                observation,
                F.count_if(is_new).alias("new"),
                F.sum("offers").alias("walked"),
            )
            .filter(is_new)
            .drop("offers")
            .write.parquet(f"{levels_dir}/{hops}")
        )
        return observation.get

    active_edges, hops = symmetrise_edges(edges).distinct(), 0
    while True:
        active_edges, edge_count = materialize_with_metric(
            active_edges, "links", F.count("*")
        )
        with RepeatedLookup(active_edges, ["src"]) as neighbours:
            traversed_count = 0
            while 2 * traversed_count <= edge_count:
                hops += 1
                metrics = expand_frontier(neighbours, hops)
                if not metrics["new"]:
                    return read_levels(levels_dir).withColumnRenamed("src", "node")
                traversed_count += metrics["walked"]
        active_edges = skew_join(
            active_edges,
            read_levels(levels_dir).select(F.col("src").alias("dst")),
            ["dst"],
            "anti",
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over edges with a `weight` column.

    Dangling nodes distribute their score evenly across all nodes. Each score is represented as a
    uniform base plus incoming contributions, so an iteration is one join and one aggregation.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = skew_join(edges, out_weights, ["src"], "inner").select(
        "src", "dst", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    transitions = materialize(
        transitions.union(nodes.select("node", "node", F.lit(0.0))), "shares"
    )
    contributions = nodes.select(
        F.col("node").alias("src"), F.lit(0.0).alias("received")
    )
    base_score = 1 / node_count
    with RepeatedLookup(transitions, ["src"], iterations) as out_edges:
        for _ in range(iterations):
            next_contributions = (
                out_edges.join(contributions)
                .groupBy(F.col("dst").alias("src"))
                .agg(
                    F.sum((base_score + F.col("received")) * F.col("share")).alias(
                        "received"
                    )
                )
            )
            contributions, total = materialize_with_metric(
                next_contributions, "scores", F.sum("received")
            )
            base_score = (1 - (total or 0)) / node_count
    return contributions.select(
        F.col("src").alias("node"), (base_score + F.col("received")).alias("score")
    )


def propagate_labels(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each `node` a `label` by label propagation over edges with a `weight` column.

    Edges are undirected and ties go to the smallest label. Each node votes for its own label with
    its maximum edge weight, which prevents two nodes from swapping labels indefinitely.
    """
    undirected_edges = (
        symmetrise_edges(edges)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    self_loops = (
        undirected_edges.select("src", "weight")
        .union(nodes.select("node", F.lit(0)))
        .groupBy("src")
        .agg(F.col("src").alias("dst"), F.max("weight").alias("weight"))
    )
    votes = materialize(undirected_edges.union(self_loops), "votes")
    labels = nodes.select(F.col("node").alias("src"), F.col("node").alias("label"))
    with RepeatedLookup(votes, ["src"], iterations) as vote_lookup:
        for _ in range(iterations):
            next_labels = (
                vote_lookup.join(labels)
                .groupBy("dst", "label")
                .agg((-F.sum("weight")).alias("rank"))
                .groupBy(F.col("dst").alias("src"))
                .agg(F.min(F.struct("rank", "label"))["label"].alias("label"))
            )
            labels = materialize(next_labels, "labels")
    return labels.withColumnRenamed("src", "node")


def _hash_rank(column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(column, F.lit(seed)).alias("rank"), F.col(column).alias("node")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with the ids of the components they were merged into."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("merged")
    )
    relabelled = skew_join(df, lookup, [column]).withColumn(
        column, F.coalesce("merged", column)
    )
    return relabelled.select(*df.columns)
