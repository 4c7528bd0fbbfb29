"""The four feature tables used for serving, updated incrementally between full refreshes.

Each batch of new events is aggregated into per-table deltas, which are appended to the table's
*recent* rows and merged with the base table on read. Once the deltas are large enough to justify a
rewrite they are compacted into the base table, so a batch's cost scales with its own size rather
than with the size of the tables.

New visits can pair with earlier ones and push a rare pair over the co-occurrence threshold. From its
first incremental batch, co-visitation therefore maintains two state tables: the window's visits and
its rare pairs.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.defaults import MAX_GAP_MINUTES, MIN_CO_OCCURRENCES, WINDOW_DAYS
from shelfwise.functions.times import gap_limit, to_micros, utc_date
from shelfwise.operators.co_visitation import (
    PAIR,
    incremental_pair_counts,
    co_visitation,
    frequent_pairs,
    pair_counts,
    session_visits,
)
from shelfwise.operators.features import user_daily_activity, user_product_interactions
from shelfwise.operators.popularity import product_popularity
from shelfwise.operators.windows import rolling_window, window_start
from shelfwise.sources.concurrency import run_concurrently
from shelfwise.sources.merging import sum_by
from shelfwise.sources.schemas import (
    CO_VISITATION,
    PRODUCT_POPULARITY,
    RARE_PAIRS,
    SESSION_VISITS,
    USER_DAILY_ACTIVITY,
    USER_PRODUCT_INTERACTIONS,
    TableSpec,
)
from shelfwise.sources.scratch import store
from shelfwise.sources.tables import Table, append_atomically, replace_atomically
from shelfwise.sources.warehouse import Warehouse

CORE_TABLES = (
    USER_DAILY_ACTIVITY,
    USER_PRODUCT_INTERACTIONS,
    PRODUCT_POPULARITY,
    CO_VISITATION,
)
# Deltas are compacted once they exceed both this fraction of the base table and this many bytes.
FOLD_SHARE = 0.1
FOLD_BYTES = 256 << 10
UNCOUNTED_COLUMNS = ("currency", "source", "attributes")

TableContents = dict[Table, DataFrame]


class FeatureTables:
    """Manage core feature tables in ``warehouse``, built from events and products in ``source``."""

    def __init__(
        self,
        warehouse: Warehouse,
        specs: Sequence[TableSpec] = CORE_TABLES,
        source: Warehouse | None = None,
    ):
        self.warehouse = warehouse
        self.specs = specs
        self.source = source or warehouse

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, merging in any uncompacted deltas."""
        table = self.warehouse.table(spec)
        if not table.recent().exists():
            return table.read()
        return (
            frequent_pairs(self.totals(spec))
            if spec is CO_VISITATION
            else self.totals(spec)
        )

    def totals(self, spec: TableSpec) -> DataFrame:
        """Like `read`, but co-visitation includes pairs below the co-occurrence threshold."""
        table = self.warehouse.table(spec)
        parts = [table, table.recent()]
        if spec is CO_VISITATION:
            parts.append(self.warehouse.table(RARE_PAIRS))
        rows = reduce(DataFrame.union, (part.read() for part in parts if part.exists()))
        return sum_by(rows, spec.sort_order)

    def window(self, spec: TableSpec) -> tuple[date, int]:
        """Return the run date and lookback days from a table's metadata."""
        metadata = self.warehouse.table(spec).note()
        if not metadata:
            raise FileNotFoundError(f"table {spec.name} has not been refreshed yet")
        return date.fromisoformat(metadata["run_date"]), metadata["days"]

    def rebuild(
        self,
        events: DataFrame,
        run_date: date,
        days: int = WINDOW_DAYS,
        for_batches: bool = False,
    ) -> None:
        """Recompute the tables from ``events`` for a run date and replace them atomically.

        ``for_batches`` also builds the co-visitation state tables, maintained from then on.
        """
        contents = {}
        for spec in self.specs:
            if spec is not CO_VISITATION:
                contents[self.warehouse.table(spec)] = self._aggregate(
                    spec, events, run_date, days
                )
            elif for_batches or self._visits().exists():
                visits = _dated_visits(rolling_window(events, run_date, days))
                contents |= self._split_pairs(pair_counts(session_visits(visits)))
                contents[self._visits()] = visits
            else:
                contents[self.warehouse.table(spec)] = co_visitation(
                    events, run_date, days
                )
        replace_atomically(contents, window_metadata(run_date, days))

    def start_empty(self, run_date: date, days: int = WINDOW_DAYS) -> "FeatureTables":
        """Replace the tables with empty ones, ready for incremental updates."""
        self.rebuild(self.source.events().limit(0), run_date, days, for_batches=True)
        return self

    def counted_part(self, events: DataFrame) -> DataFrame:
        """Prune the dates and columns of ``events`` that none of the tables uses."""
        start_date = min(
            (window_start(*self.window(spec)) for spec in self.specs), default=None
        )
        return events.filter(F.col("event_date") >= start_date).drop(*UNCOUNTED_COLUMNS)

    def additions(self, events: DataFrame) -> TableContents:
        """Compute the delta rows to append to each table. ``events`` is read multiple times."""
        contents = {}
        for spec in self.specs:
            window = self.window(spec)
            if spec is CO_VISITATION:
                if not self._visits().exists():
                    pair_tables = FeatureTables(self.warehouse, [spec], self.source)
                    pair_tables.rebuild(self.source.events(), *window, for_batches=True)
                visits = _dated_visits(rolling_window(events, *window))
                nearby_visits = session_visits(self._visits_near(visits))
                delta = incremental_pair_counts(nearby_visits, session_visits(visits))
                contents[self._visits()] = visits
            else:
                delta = self._aggregate(spec, events, *window)
            contents[self.warehouse.table(spec).recent()] = delta
        return contents

    def take_in(
        self,
        events: DataFrame,
        change_id: str,
        also: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Atomically apply new events and the appends in ``also``. Idempotent per ``change_id``."""
        append_atomically({**(also or {}), **self.additions(events)}, change_id)
        run_concurrently(
            self.warehouse.spark, self.settle, filter(self._is_due_to_fold, self.specs)
        )

    def settle(self, spec: TableSpec) -> Table:
        """Compact a table's delta rows, if any, into the base table."""
        table = self.warehouse.table(spec)
        table.recent().finish_interrupted_change()
        if table.recent().exists():
            totals = self.totals(spec)
            contents = (
                self._split_pairs(totals) if spec is CO_VISITATION else {table: totals}
            )
            replace_atomically(contents, table.note())
        return table

    def move_to(self, run_date: date) -> None:
        """Atomically advance the tables to a later run date, expiring old events.

        Daily activity drops expired dates, co-visitation subtracts the pair counts of expired
        visits, and interactions and popularity are recomputed from the stored events.
        """
        windows = [self.window(spec) for spec in self.specs]
        latest_run_date, days = max(windows)
        if run_date < latest_run_date or any(
            lookback != days for _, lookback in windows
        ):
            raise ValueError(
                f"only a refresh can take tables at {set(windows)} to {run_date}"
            )
        if min(windows)[0] == run_date:
            return
        contents = {}
        for spec in self.specs:
            table = self.warehouse.table(spec)
            table.recent().finish_interrupted_change()
            if spec is USER_DAILY_ACTIVITY:
                contents[table] = rolling_window(self.read(spec), run_date, days)
            elif spec is not CO_VISITATION:
                contents[table] = self._aggregate(
                    spec, self.source.events(), run_date, days
                )
            elif self._visits().exists():
                contents |= self._without_visits_before(window_start(run_date, days))
            else:
                contents[table] = co_visitation(self.source.events(), run_date, days)
        replace_atomically(contents, window_metadata(run_date, days))

    def _is_due_to_fold(self, spec: TableSpec) -> bool:
        table = self.warehouse.table(spec)
        return table.recent().size_in_bytes() > max(
            FOLD_SHARE * table.size_in_bytes(), FOLD_BYTES
        )

    def _aggregate(
        self, spec: TableSpec, events: DataFrame, run_date: date, days: int
    ) -> DataFrame:
        if spec is PRODUCT_POPULARITY:
            return product_popularity(events, self.source.products(), run_date, days)
        agg_fn = (
            user_daily_activity
            if spec is USER_DAILY_ACTIVITY
            else user_product_interactions
        )
        return agg_fn(events, run_date, days)

    def _split_pairs(self, counts: DataFrame) -> TableContents:
        counts = store(counts)
        rare_pairs = counts.filter(
            F.col("co_occurrences").between(1, MIN_CO_OCCURRENCES - 1)
        )
        table = self.warehouse.table
        return {
            table(CO_VISITATION): frequent_pairs(counts),
            table(RARE_PAIRS): rare_pairs,
        }

    def _without_visits_before(self, start_date: date) -> TableContents:
        visits = self._visits().open_for_changes().read()
        is_expired = F.col("event_date") < start_date
        retained = visits.filter(~is_expired)
        expired = visits.filter(is_expired)
        nearby_visits = session_visits(self._visits_near(expired).filter(~is_expired))
        expired_counts = incremental_pair_counts(nearby_visits, session_visits(expired))
        signed_counts = self.totals(CO_VISITATION).union(
            expired_counts.select(*PAIR, -F.col("co_occurrences"))
        )
        return {
            **self._split_pairs(sum_by(signed_counts, PAIR)),
            self._visits(): retained,
        }

    def _visits(self) -> Table:
        return self.warehouse.table(SESSION_VISITS)

    def _visits_near(self, new: DataFrame) -> DataFrame:
        """Read stored visits within `MAX_GAP_MINUTES` of each date's time range in ``new``."""
        table = self._visits()
        event_micros = F.unix_micros("event_ts")
        table.finish_interrupted_change()
        gap_micros = to_micros(gap_limit(MAX_GAP_MINUTES))
        day_micros = to_micros(timedelta(days=1))
        intervals = (
            new.groupBy("visit_date")
            .agg(F.min(event_micros) - gap_micros, F.max(event_micros) + gap_micros)
            .collect()
        )
        predicates = (
            f"visit_date BETWEEN date_from_unix_date({start // day_micros}) "
            f"AND date_from_unix_date({end // day_micros}) "
            f"AND event_ts BETWEEN timestamp_micros({start}L) AND timestamp_micros({end}L)"
            for start, end in _merge_intervals(sorted(row[1:] for row in intervals))
        )
        return table.read().filter(" OR ".join(["false", *predicates]))


def window_metadata(run_date: date, days: int) -> dict:
    """Build the metadata that records which window a feature table covers."""
    return {"run_date": run_date.isoformat(), "days": days}


def _dated_visits(events: DataFrame) -> DataFrame:
    return session_visits(events, "event_date").withColumn(
        "visit_date", utc_date("event_ts")
    )


def _merge_intervals(
    sorted_intervals: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted_intervals:
        overlaps = merged and start <= merged[-1][1]
        merged.append((merged.pop()[0] if overlaps else start, end))
    return merged
