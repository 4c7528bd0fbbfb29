"""Rebuild feature tables from the event table."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from shelfwise.defaults import LONG_WINDOW_DAYS, WINDOW_DAYS
from shelfwise.functions.events import RATING_EXPRESSION
from shelfwise.operators import features, popularity
from shelfwise.operators.co_visitation import co_visitation
from shelfwise.plans.feature_tables import CORE_TABLES, FeatureTables
from shelfwise.sources import schemas
from shelfwise.sources.concurrency import run_concurrently
from shelfwise.sources.schemas import TableSpec
from shelfwise.sources.tables import Table
from shelfwise.sources.warehouse import Warehouse

RATINGS_VIEW = "interactions_for_ml"


class FeatureRefresh:
    """Rebuild feature tables in ``target`` from the star schema in ``source``, for one run date.

    Each method fully overwrites its table and returns it. Readers see the previous version until
    the write commits. Source and target are usually the same warehouse.
    """

    def __init__(
        self,
        source: Warehouse,
        target: Warehouse,
        run_date: date,
        days: int = WINDOW_DAYS,
    ):
        self.source = source
        self.target = target
        self.run_date = run_date
        self.days = days
        # List the files once so all tables use the same snapshot, even during concurrent ingestion.
        self._events = source.events()

    def core_tables(self) -> list[Table]:
        """Run the scheduled refresh, atomically replacing the four tables that serving needs."""
        return self._rebuild(*CORE_TABLES)

    def extra_tables(self) -> list[Table]:
        """Rebuild the ranking and analytics tables, which can be refreshed less often."""
        tasks = self.user_features, self.product_features, self.long_co_visitation
        return run_concurrently(self.target.spark, lambda task: task(), tasks)

    def user_daily_activity(self) -> Table:
        return self._rebuild(schemas.USER_DAILY_ACTIVITY)[0]

    def user_product_interactions(self) -> Table:
        return self._rebuild(schemas.USER_PRODUCT_INTERACTIONS)[0]

    def product_popularity(self) -> Table:
        return self._rebuild(schemas.PRODUCT_POPULARITY)[0]

    def co_visitation(self) -> Table:
        return self._rebuild(schemas.CO_VISITATION)[0]

    def long_co_visitation(self) -> Table:
        df = co_visitation(self._events, self.run_date, LONG_WINDOW_DAYS)
        return self._replace(schemas.CO_VISITATION_90D, df)

    def user_features(self) -> Table:
        df = features.user_features(
            self._events, self.source.users(), self.run_date, self.days
        )
        return self._replace(schemas.USER_FEATURES, df)

    def product_features(self) -> Table:
        products = self.source.products()
        df = features.product_features(self._events, products, self.run_date, self.days)
        return self._replace(schemas.PRODUCT_FEATURES, df)

    def _rebuild(self, *specs: TableSpec) -> list[Table]:
        tables = FeatureTables(self.target, specs, self.source)
        tables.rebuild(self._events, self.run_date, self.days)
        return [self.target.table(spec) for spec in specs]

    def _replace(self, spec: TableSpec, df: DataFrame) -> Table:
        return self.target.table(spec).replace(df)


def describe_core_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, main measure total and earliest date of each core feature table."""
    main_measures = (
        (schemas.USER_DAILY_ACTIVITY, "events"),
        (schemas.USER_PRODUCT_INTERACTIONS, "interactions"),
        (schemas.PRODUCT_POPULARITY, "views"),
        (schemas.CO_VISITATION, "co_occurrences"),
    )
    tables = FeatureTables(warehouse)
    summaries = (
        tables.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({measure}), 0) AS total",
            f"min({spec.partition_by or 'date(NULL)'}) AS first_date",
        )
        for spec, measure in main_measures
    )
    return reduce(DataFrame.unionByName, summaries)


def backfill_popularity_history(
    warehouse: Warehouse,
    events: DataFrame,
    start_date: date,
    end_date: date,
    days: int = WINDOW_DAYS,
) -> Table:
    """Overwrite only the snapshot partitions in the date range, clearing any with no new rows."""
    snapshots = popularity.popularity_history(events, start_date, end_date, days)
    dates = (
        str(start_date + timedelta(n)) for n in range((end_date - start_date).days + 1)
    )
    return warehouse.table(schemas.POPULARITY_HISTORY).replace_partitions(
        snapshots, also=dates
    )


def publish_ratings_view(
    warehouse: Warehouse,
    run_date: date | None = None,
    days: int = WINDOW_DAYS,
    name: str = RATINGS_VIEW,
    source: Warehouse | None = None,
) -> DataFrame:
    """Create or replace the training ratings view and return it.

    The view queries the event table in ``source`` (default: ``warehouse``), so each read sees the
    latest events. Without a run date, the window is relative to the current UTC date.
    """
    utc_today_sql = "date(convert_timezone('UTC', localtimestamp()))"
    run_date_sql = f"DATE '{run_date}'" if run_date else utc_today_sql
    view_sql = f"""
        SELECT user_id, product_id, {RATING_EXPRESSION} AS rating
        FROM ({(source or warehouse).table(schemas.FACT_EVENTS).as_sql()})
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_date >= {run_date_sql} - {days:d}
    """
    warehouse.save_view(name, view_sql)
    return warehouse.view(name)
