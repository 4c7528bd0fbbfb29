"""Co-visitation: how often one product follows another within the gap limit in a session.

Session length is unbounded, so a self-join is avoided. Events are bucketed into time *slots* as long
as the gap limit. An event can then only follow

* an earlier event in the same slot, or
* an event in the previous slot with a greater offset.

Each event is therefore exploded into two rows (*marks*) with the same offset: the original
(``own`` is true) and a replica in the next slot. Marks are grouped by session and slot into
*cells*, which are counted independently. Regular cells are small enough to compare pairwise. Skewed
cells are split into slices of bounded size and distributed across the cluster. Pairs across slices
come from running counts per product, so the cost scales with products rather than event pairs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.defaults import MAX_GAP_MINUTES, MIN_CO_OCCURRENCES, WINDOW_DAYS
from shelfwise.functions.keys import join_skewed
from shelfwise.functions.parallelism import estimate_partition_count
from shelfwise.functions.times import gap_limit, to_micros, period_number
from shelfwise.operators.ranking import with_global_position
from shelfwise.operators.windows import rolling_window
from shelfwise.sources.scratch import materialize, store

PAIR = ("product_a", "product_b")
# At equal offsets a replica sorts first: it is exactly one gap limit away and must not be paired.
MARK_ORDER = ("offset", "own", "event_id", "product_id")
CROWDED_SLOT_EVENTS = 512
SLICE_MARKS = 128
# Regular cells are partitioned by ``stretch``, a range of 2^5 consecutive slots.
STRETCH_BITS = 5


def co_visitation(
    events: DataFrame,
    run_date: date,
    days: int = WINDOW_DAYS,
    max_minutes: int = MAX_GAP_MINUTES,
    min_count: int = MIN_CO_OCCURRENCES,
) -> DataFrame:
    """Return directed product pairs with at least ``min_count`` co-occurrences in the window."""
    visits = session_visits(rolling_window(events, run_date, days))
    return frequent_pairs(pair_counts(visits, max_minutes), min_count)


def session_visits(events: DataFrame, *keep: str) -> DataFrame:
    """Select the pairing columns and ``keep`` from events with a session id and timestamp."""
    return events.filter("session_id IS NOT NULL AND event_ts IS NOT NULL").selectExpr(
        "session_id", "event_ts", "event_id", "product_id", *keep
    )


def frequent_pairs(counts: DataFrame, min_count: int = MIN_CO_OCCURRENCES) -> DataFrame:
    return counts.filter(F.col("co_occurrences") >= min_count)


def pair_counts(
    visits: DataFrame, max_minutes: int = MAX_GAP_MINUTES, by: Sequence[str] = ()
) -> DataFrame:
    """Count co-occurrences per (earlier product, later product) within each ``by`` group.

    Timestamp ties are broken by event id, then product id. A product may pair with itself, and
    a null product id is treated like any other value.
    """
    partial_counts = _partial_pair_counts(visits, max_minutes, by)
    return partial_counts.groupBy(*by, *PAIR).agg(
        F.sum("pairs").alias("co_occurrences")
    )


def _partial_pair_counts(
    visits: DataFrame, max_minutes: int, by: Sequence[str]
) -> DataFrame:
    """Return the partial ``pairs`` counts that `pair_counts` sums."""
    max_gap = gap_limit(max_minutes)
    cell = [*by, "session_id", "slot"]
    bucketed = visits.withColumns(
        {
            "slot": period_number("event_ts", max_gap),
            "offset": F.expr(f"pmod(unix_micros(event_ts), {to_micros(max_gap)})"),
            "roles": F.expr("array(true, false)"),
        }
    )
    slot_counts = bucketed.groupBy(*cell).count()
    skewed_slots = materialize(slot_counts.filter(f"count > {CROWDED_SLOT_EVENTS}"))
    (num_skewed,) = skewed_slots.agg(F.sum("count")).first()
    if not num_skewed:
        return _count_regular_cells(bucketed, cell)
    regular, skewed = _split_skewed_cells(bucketed, skewed_slots, cell)
    num_partitions = estimate_partition_count(
        visits.sparkSession, pairs=num_skewed * SLICE_MARKS
    )
    return _count_regular_cells(regular, cell).unionByName(
        _count_skewed_cells(skewed, cell, num_partitions)
    )


def incremental_pair_counts(
    stored: DataFrame, new: DataFrame, max_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Return the increase in pair counts from adding ``new`` visits to the ``stored`` visits.

    New visits may fall anywhere in a session. Only stored visits in the same or an adjacent
    slot can pair with them; the delta comes from counting these with and without the new visits.
    """
    if stored.isEmpty():
        return pair_counts(new, max_minutes)
    slot = period_number("event_ts", gap_limit(max_minutes))
    adjacent = new.select(
        "session_id", F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
    )
    affected = store(adjacent.distinct())
    nearby = join_skewed(
        stored.withColumn("slot", slot), affected, ["session_id", "slot"], "left_semi"
    )
    signed_visits = (
        materialize(nearby.drop("slot"))
        .selectExpr("*", "explode(array(1, -1)) AS sign")
        .unionByName(new.withColumn("sign", F.lit(1)))
    )
    return (
        _partial_pair_counts(signed_visits, max_minutes, by=["sign"])
        .groupBy(*PAIR)
        .agg(F.expr("sum(sign * pairs) AS co_occurrences"))
        .filter("co_occurrences > 0")
    )


def _split_skewed_cells(
    bucketed: DataFrame, skewed_slots: DataFrame, cell: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split each event's two ``roles`` between regular and skewed cells.

    A skewed slot affects its own cell and the next. Events in adjacent slots therefore have one
    mark in a skewed cell: the replica for the previous slot, and the original for the next slot.
    """
    affected = store(
        skewed_slots.selectExpr(
            *cell, "stack(4, -1, false, 0, true, 0, false, 1, true) AS (shift, own)"
        )
        .withColumn("slot", F.expr("slot + shift"))
        .groupBy(*cell)
        .agg(F.collect_set("own").alias("crowded_roles"))
    )
    flagged = bucketed.join(affected, list(cell), "left")
    return (
        flagged.withColumn(
            "roles", F.expr("coalesce(array_except(roles, crowded_roles), roles)")
        ),
        flagged.filter("crowded_roles IS NOT NULL").withColumn(
            "roles", F.col("crowded_roles")
        ),
    )


def _explode_roles(bucketed: DataFrame) -> DataFrame:
    """Emit one mark per role: ``own`` is true in the event's own cell and false in the next."""
    return bucketed.withColumn("own", F.explode("roles")).withColumns(
        {
            "slot": F.expr("if(own, slot, slot + 1)"),
            "event_id": F.expr("if(own, event_id, NULL)"),
        }
    )


def _count_regular_cells(bucketed: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Count pairs, exploding roles after the shuffle so only a range's last slot is sent twice."""
    slot_ranges = f"sequence(slot >> {STRETCH_BITS}, (slot + 1) >> {STRETCH_BITS})"
    shuffled = bucketed.withColumn(
        "stretch", F.explode(F.expr(slot_ranges))
    ).repartition(
        estimate_partition_count(bucketed.sparkSession), "session_id", "stretch"
    )
    marks = _explode_roles(shuffled).filter(f"slot >> {STRETCH_BITS} = stretch")
    return _count_pairs_in_groups(
        marks.selectExpr("*", "1L AS weight"), [*cell, "stretch"]
    ).drop("stretch")


def _count_pairs_in_groups(marks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count pairs of marks within each group. The caller must bound the group size."""
    return (
        marks.groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct(*MARK_ORDER, "weight"))).alias("marks")
        )
        .selectExpr(*group_cols, "marks", "posexplode(marks) AS (place, mark)")
        .filter("mark.own")
        .selectExpr(
            *group_cols,
            "mark",
            "explode(slice(marks, place + 2, size(marks))) AS other",
        )
        .selectExpr(
            *group_cols,
            "if(other.own, mark.product_id, other.product_id) AS product_a",
            "if(other.own, other.product_id, mark.product_id) AS product_b",
            "mark.weight * other.weight AS pairs",
        )
    )


def _count_skewed_cells(
    bucketed: DataFrame, cell: Sequence[str], num_partitions: int
) -> DataFrame:
    """Count pairs in cells of any size: among duplicates, within slices and between slices."""
    marks = (
        _explode_roles(bucketed)
        .groupBy(*cell, *MARK_ORDER)
        .agg(F.count("*").alias("weight"))
    )
    sliced = with_global_position(marks, [*cell, *MARK_ORDER]).withColumn(
        "slice", F.expr(f"position div {SLICE_MARKS}")
    )
    duplicate_pairs = sliced.filter("own AND weight > 1").selectExpr(
        *cell,
        "product_id AS product_a",
        "product_id AS product_b",
        "weight * (weight - 1) div 2 AS pairs",
    )
    by_slice = sliced.repartition(num_partitions, *cell, "slice")
    slice_pairs = _count_pairs_in_groups(by_slice, [*cell, "slice"]).drop("slice")
    return duplicate_pairs.unionByName(slice_pairs).unionByName(
        _count_between_slices(sliced, cell, num_partitions)
    )


def _count_between_slices(
    sliced: DataFrame, cell: Sequence[str], num_partitions: int
) -> DataFrame:
    """Multiply each slice's product counts by running counts of earlier events in the gap limit.

    An original mark pairs with events in every later slice, a replica with every earlier slice.
    """
    slice_bounds = sliced.groupBy(*cell).agg(
        F.min("slice").alias("first_slice"), F.max("slice").alias("last_slice")
    )
    count_deltas = (
        join_skewed(sliced, slice_bounds, cell, "inner")
        .selectExpr(
            *cell,
            "last_slice",
            "product_id AS product_a",
            """inline(if(own,
                array(struct(slice + 1 AS since, weight AS step)),
                array(struct(first_slice AS since, weight AS step),
                      struct(slice AS since, -weight AS step))))""",
        )
        .groupBy(*cell, "last_slice", "product_a", "since")
        .agg(F.sum("step").alias("step"))
    )
    product_window = Window.partitionBy(*cell, "product_a").orderBy("since")
    running_counts = (
        count_deltas.withColumn("earlier", F.sum("step").over(product_window))
        .withColumn(
            "until", F.coalesce(F.lead("since").over(product_window) - 1, "last_slice")
        )
        .filter("earlier > 0 AND since <= until")
        .selectExpr(
            *cell, "product_a", "earlier", "explode(sequence(since, until)) AS slice"
        )
    )
    counts = (
        sliced.filter("own")
        .groupBy(*cell, "slice", F.col("product_id").alias("product_b"))
        .agg(F.sum("weight").alias("later"))
    )
    left, right = (
        df.repartition(num_partitions, *cell, "slice")
        for df in (running_counts, counts)
    )
    joined = left.join(right, [*cell, "slice"])
    return joined.selectExpr(*cell, *PAIR, "earlier * later AS pairs")
