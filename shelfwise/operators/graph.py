"""Graph algorithms on the product co-visitation table.

The iterative jobs use joins and aggregates, checkpointing to shared storage to truncate lineage.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import TOP_K
from shelfwise.functions.keys import join_skewed
from shelfwise.operators.ranking import top_n
from shelfwise.operators.similar import drop_self_and_null_pairs, neighbour_lists
from shelfwise.sources.scratch import materialize, store

DAMPING = 0.85
PAGERANK_ITERATIONS = 20
STEPS_PER_CHECKPOINT = 4
MAX_HOPS = 3


def product_clusters(co_visitation: DataFrame, k: int = TOP_K) -> DataFrame:
    """Find connected components of mutual top-``k`` edges, labelled by smallest product id."""
    mutual_edges = (
        neighbour_lists(co_visitation, k)
        .groupBy(
            F.least("product_id", "similar_product").alias("a"),
            F.greatest("product_id", "similar_product").alias("b"),
        )
        .count()
        .filter("count = 2")
    )
    components = connected_components(mutual_edges.select("a", "b"))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    return join_skewed(components, clusters, "component", "inner").selectExpr(
        "node AS product_id", "family_id", "family_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected (a, b) edges with its component's representative node.

    Each pass contracts every node into the node with the lowest hash in its neighbourhood. The
    graph shrinks geometrically, even along chains, so the number of passes is logarithmic and the
    total cost is a small multiple of the first pass (Boegeholz, Brand and Todor, 2020).
    """
    symmetrize_sql = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    edges = store(edges)
    contractions = []
    for seed in count():
        node_key, other_key = (
            f"struct(xxhash64({seed}, {col}), {col} AS id)" for col in ("node", "other")
        )
        parents = materialize(
            edges.selectExpr(symmetrize_sql)
            .groupBy("node")
            .agg(F.expr(f"min(least({node_key}, {other_key})).id AS component"))
        )
        contractions.append(parents)
        edges = store(
            edges.join(parents.toDF("a", "new_a"), "a")
            .join(parents.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = contractions.pop()
    for parents in reversed(contractions):
        labels = parents.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return materialize(labels)


def product_centrality(
    co_visitation: DataFrame,
    iterations: int = PAGERANK_ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute weighted PageRank and degrees for every product with an edge. Scores sum to one.

    Teleportation mass and the mass of dangling nodes are redistributed uniformly over all
    products. A final score is thus a weighted sum of a uniform distribution propagated for
    0, 1, 2, ... steps along the edges. No global aggregate is needed between steps, so several
    run as one query that shuffles the edges once.
    """
    edges = store(drop_self_and_null_pairs(co_visitation))
    endpoints_sql = (
        "stack(2, product_a, co_occurrences, product_b, NULL) AS (product_id, outgoing)"
    )
    nodes = materialize(
        edges.selectExpr(endpoints_sql)
        .groupBy("product_id")
        .agg(
            F.expr("sum(outgoing) AS out_weight"),
            F.expr("count(outgoing) AS out_degree"),
            F.expr("count_if(outgoing IS NULL) AS in_degree"),
        )
    )
    transitions = store(
        edges.withColumnRenamed("product_a", "product_id")
        .join(nodes, "product_id")
        .select(
            "product_id", "product_b", damping * F.expr("co_occurrences / out_weight")
        )
        .toDF("product_id", "target", "weight")
    )
    mass = _propagate_uniform_mass(nodes, transitions, iterations)
    totals = dict(mass.groupBy("steps").sum("amount").collect())
    # weights[n] is the mass redistributed to each product n iterations before the last.
    weights = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * totals.get(n, 0) for n, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated) / totals.get(0, 1))
    score = F.sum(F.col("amount") * F.lit(weights)[F.col("steps")]).alias("score")
    return (
        mass.groupBy("product_id")
        .agg(score)
        .join(nodes.drop("out_weight"), "product_id")
    )


def _propagate_uniform_mass(
    nodes: DataFrame, transitions: DataFrame, max_steps: int
) -> DataFrame:
    """Propagate unit mass from every node and return each node's ``amount`` at every step."""
    # Spark infers this filter only for intermediate steps. Adding it lets all steps reuse shuffles.
    transitions = transitions.filter("target IS NOT NULL")
    current = nodes.selectExpr("product_id", "1D AS amount", "0 AS steps")
    checkpoints, pending = [current], []
    for step in range(1, max_steps + 1):
        current = (
            join_skewed(transitions, current, "product_id", "inner")
            .groupBy("target")
            .agg(F.expr("sum(weight * amount) AS amount"))
            .selectExpr("target AS product_id", "amount", f"{step} AS steps")
        )
        pending.append(current)
        if len(pending) == STEPS_PER_CHECKPOINT or step == max_steps:
            checkpoints.append(store(reduce(DataFrame.union, pending)))
            current = checkpoints[-1].filter(f"steps = {step}")
            pending = []
    return reduce(DataFrame.union, checkpoints)


def similar_items_multi_hop(
    co_visitation: DataFrame, k: int = TOP_K, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Fill neighbour lists up to ``k`` with multi-hop neighbours, ranked by hops, then strength.

    A path's strength is its minimum edge weight. Only lists with fewer than ``k`` entries are
    extended, each by fewer than ``k * k`` rows per hop.
    """
    direct = materialize(
        neighbour_lists(co_visitation, k).selectExpr(
            "product_id", "similar_product", "1 AS hops", "co_occurrences AS strength"
        )
    )
    next_hop = direct.selectExpr(
        "product_id AS similar_product",
        "similar_product AS reached",
        "strength AS edge",
    )
    visited = direct
    for hops in range(2, max_hops + 1):
        underfilled = visited.groupBy("product_id").count().filter(f"count < {k}")
        new_neighbours = (
            visited.filter(f"hops = {hops - 1}")
            .join(underfilled, "product_id", "left_semi")
            .join(next_hop, "similar_product")
            .filter("reached != product_id")
            .groupBy("product_id", F.col("reached").alias("similar_product"))
            .agg(
                F.lit(hops).alias("hops"),
                F.expr("max(least(strength, edge)) AS strength"),
            )
            .join(visited, ["product_id", "similar_product"], "left_anti")
        )
        visited = materialize(visited.unionByName(new_neighbours))
    ranked = top_n(
        visited, k, ["hops", F.desc("strength"), "similar_product"], per=["product_id"]
    )
    return ranked.select("product_id", "rank", "similar_product", "hops", "strength")
