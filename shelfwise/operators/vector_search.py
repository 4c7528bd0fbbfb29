"""Top-k vector search by dot product, without materializing the query-item cross join.

Scores are computed by matrix multiplication within each task, and only the top matches are emitted
as rows. Similar items are clustered into cells. An initial search of a query's best cells gives a
score threshold, and items whose upper bound is below it are pruned, so the result stays exact. Items
are broadcast if their measured size is small; otherwise they are distributed in a `VectorIndex`.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import join_skewed
from shelfwise.functions.matrices import (
    MATCH_COLUMNS,
    ApproximateSearchConfig,
    ItemBlock,
)
from shelfwise.functions.parallelism import estimate_partition_count
from shelfwise.operators.ranking import GROUP_LIMIT, top_n_by_group_limit, top_n
from shelfwise.operators.vector_index import VectorIndex, plan_approximation
from shelfwise.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20


def top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int | Column,
    *,
    excluded: DataFrame | None = None,
    skip_self: bool = False,
    recall: float | None = None,
) -> DataFrame:
    """Return (query, rank, item, score), ranked by descending score with ties broken by item.

    Args:
        queries: rows of a unique ``query`` id and its ``vector``.
        items: rows of a unique ``item`` id and its ``vector``.
        k: the number of matches per query, as a constant or a column of ``queries``.
        excluded: distinct (query, item) pairs that must not be returned.
        skip_self: whether to exclude the item with the same id as the query.
        recall: the target recall for approximate search. If omitted, the search is exact.
    """
    items = items.select("item", "vector")
    item_count, item_bytes = items.selectExpr(
        "count(*)", "sum(octet_length(item) + 8L * size(vector))"
    ).first()
    queries = _with_search_depth(queries, k, item_count, excluded, skip_self)
    if not item_count:
        return _empty_matches(queries).drop("wanted")
    approximation = recall and plan_approximation(queries, items, item_count, recall)
    search = (
        _match_broadcast if item_bytes <= MAX_BROADCAST_BYTES else _match_distributed
    )
    matches = search(queries, items, approximation)

    if skip_self:
        matches = matches.filter("query != item")
    if excluded is not None:
        matches = matches.join(excluded, ["query", "item"], "left_anti")
    if skip_self or excluded is not None:
        matches = matches.drop("rank")
        if isinstance(k, int):
            matches = top_n(matches, k, _match_order(), per=["query"])
        else:
            matches = top_n_by_group_limit(
                matches, "wanted", queries, _match_order(), per=["query"]
            )
    return matches.select("query", "rank", "item", "score")


def _with_search_depth(
    queries: DataFrame,
    k: int | Column,
    item_count: int,
    excluded: DataFrame | None,
    skip_self: bool,
) -> DataFrame:
    """Set ``depth`` to over-fetch one match per possible exclusion, so ``k`` survive filtering."""
    if isinstance(k, int) and k < 1:
        raise ValueError(f"a list needs at least one place, got {k}")
    queries = queries.withColumn(
        "wanted", F.least(F.lit(k), F.lit(item_count)).cast("bigint")
    )
    overfetch_expr = str(int(skip_self))
    if excluded is not None:
        queries = queries.join(excluded.groupBy("query").count(), "query", "left")
        overfetch_expr += " + coalesce(count, 0)"
    return queries.selectExpr(
        "query",
        "vector",
        "wanted",
        f"wanted + {overfetch_expr} AS depth",
        "double('-inf') AS floor",
    )


def _match_broadcast(
    queries: DataFrame, items: DataFrame, approximation: ApproximateSearchConfig | None
) -> DataFrame:
    # Build the block once on the driver. Spark automatically broadcasts large closures.
    block = ItemBlock(items.toArrow(), approximation)
    spark = queries.sparkSession

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from block.match(batch)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, estimate_partition_count(spark)
    )
    return queries.repartition(num_partitions, "query").mapInArrow(
        match_batches, MATCH_COLUMNS
    )


def _match_distributed(
    queries: DataFrame, items: DataFrame, approximation: ApproximateSearchConfig | None
) -> DataFrame:
    """Search a distributed index once per distinct (vector, depth) and join the results back.

    No index can separate identical vectors, so items sharing a vector are first capped at the
    maximum search depth.
    """
    dedup_keys = ["vector", "depth"]
    unique_queries = materialize(
        queries.groupBy(*dedup_keys, "floor")
        .agg(F.min("query").alias("query"))
        .withColumn("wanted", F.col("depth"))
    )
    (max_depth,) = unique_queries.agg(F.max("depth")).first()
    if max_depth is None:
        return _empty_matches(queries)
    capped_items = materialize(top_n(items, max_depth, ["item"], per=["vector"]))
    if approximation:
        index = VectorIndex(capped_items, unique_queries, approximation.centres)
        candidates = index.likely_matches(unique_queries, approximation.probes)
    else:
        index = VectorIndex(capped_items, unique_queries)
        shallow_queries = unique_queries.filter(f"depth < {GROUP_LIMIT}")
        # The k-th best score in any block is a lower bound on the global k-th best score.
        kth_matches = index.first_look(shallow_queries).filter("rank = wanted")
        thresholds = kth_matches.groupBy("query").agg(F.max("score").alias("score"))
        bounded_queries = unique_queries.join(thresholds, "query", "left")
        candidates = index.matches_above_floor(
            bounded_queries.withColumn("floor", F.coalesce("score", "floor"))
        )
    matches = _rerank_matches(candidates, unique_queries).selectExpr(
        "query AS leader", "rank", "item", "score"
    )
    query_mapping = queries.join(
        unique_queries.selectExpr(*dedup_keys, "query AS leader"), dedup_keys
    )
    return join_skewed(
        query_mapping.select("query", "wanted", "leader"), matches, "leader", "inner"
    )


def _rerank_matches(matches: DataFrame, queries: DataFrame) -> DataFrame:
    """Rerank each query's matches across blocks; each block contributes at most ``depth`` rows."""
    return top_n_by_group_limit(
        matches.drop("rank"), "wanted", queries, _match_order(), per=["query"]
    )


def _match_order() -> list[Column]:
    return [F.desc("score"), F.asc("item")]


def _empty_matches(queries: DataFrame) -> DataFrame:
    return queries.sparkSession.createDataFrame([], MATCH_COLUMNS)
