"""The command line: one command for each job that a team schedules or runs by hand."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import defaults
from shelfwise.operators import quality, recommend
from shelfwise.operators.factorization import TrainingSettings
from shelfwise.operators.messages import fallback_event_id, normalize_events
from shelfwise.operators.ratings import interactions_for_ml, purchase_interactions
from shelfwise.operators.similar import similar_items
from shelfwise.operators.windows import window_start
from shelfwise.plans import loading, maintenance, merges, serving, training
from shelfwise.plans.daily import daily_run
from shelfwise.plans.feature_tables import CORE_TABLES, FeatureTables
from shelfwise.plans.refresh import (
    RATINGS_VIEW,
    FeatureRefresh,
    describe_core_tables,
    publish_ratings_view,
)
from shelfwise.queries.catalog import find_queries
from shelfwise.session import build_session
from shelfwise.sources import schemas
from shelfwise.sources.models import NoSuchVersionError
from shelfwise.sources.streams import kafka_stream, parquet_stream
from shelfwise.sources.tables import SchemaMismatchError, Table
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.features import expire_views, start_trending
from shelfwise.streaming.health import expire_deliveries, start_ingest_health
from shelfwise.streaming.ingest import start_ingest, start_unique_ingest

Arguments = argparse.Namespace
PREVIEW_ROWS = 100
TABLES = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}


def create(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Create the star schema, empty or loaded from a folder of Parquet tables."""
    loading.load_star_schema(
        warehouse, args.source and Warehouse(warehouse.spark, args.source)
    )
    return loading.control_totals(warehouse)


def ingest(warehouse: Warehouse, args: Arguments) -> None:
    """Stream raw messages into the event table and, with --live, into the feature tables."""
    inputs = (
        _read_message_stream(warehouse, args),
        warehouse,
        args.interval,
        _get_live_tables(args),
    )
    if args.unique or args.forget_after:
        start_unique_ingest(*inputs, args.forget_after).awaitTermination()
    else:
        start_ingest(*inputs).awaitTermination()


def stream(warehouse: Warehouse, args: Arguments) -> None:
    """Keep the trending lists or the ingest health up to date straight from the message stream."""
    messages = _read_message_stream(warehouse, args)
    if args.table == "trending":
        running = start_trending(
            normalize_events(messages), warehouse, interval=args.interval
        )
    else:
        running = start_ingest_health(messages, warehouse, args.interval)
    running.awaitTermination()


def merge(warehouse: Warehouse, args: Arguments) -> None:
    """Insert the events of a batch that are not stored yet and, with --live, count them in."""
    batch = Table(warehouse.spark, args.messages, schemas.RAW_MESSAGES).verify()
    merges.merge_new_events(
        warehouse, batch.read(), _get_live_tables(args), fallback_event_id()
    )


def roll(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Move the feature tables on to a later run date, so that the oldest events stop counting."""
    tables = FeatureTables(warehouse)
    tables.move_to(args.run_date)
    window = tables.window(schemas.PRODUCT_POPULARITY)
    publish_ratings_view(warehouse, *window)
    expire_views(warehouse, window_start(*window))
    expire_deliveries(warehouse, window_start(*window))
    return describe_core_tables(warehouse)


def backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Add the users and products that only events know to the dimensions."""
    events = warehouse.events()
    loading.backfill_users(warehouse, events)
    loading.backfill_products(warehouse, events)


def compact(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite the fragmented dates of the event table. Pause ingestion meanwhile."""
    maintenance.compact(warehouse.table(schemas.FACT_EVENTS))


def check(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Log a run of the event checks, or check the dimensions."""
    events = warehouse.events()
    if args.dimensions:
        return quality.check_dimensions(events, warehouse.users(), warehouse.products())
    log = maintenance.log_quality_checks(warehouse, events, args.now).read()
    return log.orderBy(log.run_ts.desc(), "check_name", "subject")


def refresh(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Rebuild the feature tables for one run date."""
    job = FeatureRefresh(warehouse, warehouse, args.run_date, args.days)
    if args.scope == "recent":
        merges.merge_recent_activity(warehouse, warehouse.events(), args.run_date)
    else:
        job.core_tables()
        publish_ratings_view(warehouse, args.run_date, args.days)
    if args.scope == "all":
        job.extra_tables()
    return describe_core_tables(warehouse)


def train(warehouse: Warehouse, args: Arguments) -> None:
    """Fit the recommender on recent events and put it into service."""
    store = training.model_store(warehouse, keep=args.keep)
    training.train(
        store,
        _ratings(warehouse, args),
        args.run_date,
        _build_training_settings(args),
        args.implicit,
    )


def tune(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Try several model settings and put the one with the lowest holdout error into service."""
    store = training.model_store(warehouse, keep=args.keep)
    return training.tune(store, _ratings(warehouse, args), args.run_date)


def evaluate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Measure rating error, or precision and recall, on a holdout."""
    ratings = _ratings(warehouse, args)
    if args.ranking:
        training.evaluate_ranking(
            warehouse, ratings, args.top_k, _build_training_settings(args)
        )
        return warehouse.read(schemas.RANKING_METRICS)
    training.evaluate_ratings(warehouse, ratings, _build_training_settings(args))
    return warehouse.read(schemas.RATING_METRICS)


def rollback(warehouse: Warehouse, args: Arguments) -> None:
    """Put the previous model version into service again."""
    print(
        f"Version {training.model_store(warehouse).roll_back().version} is in service."
    )


def publish(warehouse: Warehouse, args: Arguments) -> None:
    """Store the embeddings, every user's top products and every product's similar ones."""
    model = training.load_model(training.model_store(warehouse))
    training.export_embeddings(warehouse, model, args.now)
    serving.write_user_recommendations(warehouse, model, args.top_k, args.recall)
    serving.write_similar_products(
        warehouse,
        warehouse.products(),
        FeatureTables(warehouse).read(schemas.CO_VISITATION),
        FeatureTables(warehouse).read(schemas.PRODUCT_POPULARITY),
        args.top_k,
    )


def suggest(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Recommend products to the given users, from the model or else by popularity."""
    # Filtering on the clustering key lets the scan skip the files of all other users.
    events = warehouse.events().filter(F.col("user_id").isin(args.users))
    inputs = (
        _ids(warehouse.spark, "user_id", args.users),
        training.load_model(training.model_store(warehouse)),
        interactions_for_ml(events, args.run_date, args.days),
        FeatureTables(warehouse).read(schemas.PRODUCT_POPULARITY),
    )
    if args.unblended:
        return recommend.recommend_with_fallback(*inputs, args.top_k).orderBy(
            "user_id", "rank"
        )
    return recommend.recommend_blended(*inputs, args.alpha, args.top_k).orderBy(
        "user_id", "rank"
    )


def similar(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """List the products most often visited after the given ones."""
    products = _ids(warehouse.spark, "product_id", args.products)
    pairs = FeatureTables(warehouse).read(schemas.CO_VISITATION)
    outgoing = pairs.filter(F.col("product_a").isin(args.products))
    return similar_items(outgoing, products, args.top_k).orderBy("product_id", "rank")


def respond(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Answer a table of requests to any endpoint, log them, and set the invalid ones aside."""
    requests = Table(
        warehouse.spark, args.requests, schemas.RECOMMENDATION_REQUESTS
    ).verify()
    model = training.load_model(training.model_store(warehouse))
    return serving.respond(warehouse, requests.read(), model).read()


def extend(warehouse: Warehouse, args: Arguments) -> None:
    """Add vectors for new users and products to the published embeddings, without retraining."""
    training.add_content_vectors(warehouse, warehouse.products(), args.now)
    training.add_folded_in_users(warehouse, warehouse.view(RATINGS_VIEW), args.now)


def rank(warehouse: Warehouse, args: Arguments) -> None:
    """Store two-stage lists for all listed users, from the published embeddings and the ranker."""
    if args.learn:
        depth = defaults.CANDIDATES_PER_RESULT * args.top_k
        candidates = training.load_exported_model(warehouse).top_products(k=depth)
        training.train_ranker(warehouse, warehouse, candidates, args.run_date)
    serving.write_ranked_recommendations(
        warehouse, warehouse.users(), args.run_date, k=args.top_k
    )


def daily(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest, refresh, retrain and store blended recommendations for all listed users."""
    messages = _read_message_stream(warehouse, args)
    daily_run(warehouse, messages, warehouse.users(), args.run_date, args.keep)


def locate(warehouse: Warehouse, args: Arguments) -> None:
    """Print the folder that holds a table's rows in service."""
    print(warehouse.table(TABLES[args.table]).verify().path)


def query(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a query by name, such as session_funnel. The warehouse is only read."""
    function = find_queries()[args.name]
    clock = {"run_date": args.now.date(), "now": args.now}
    accepted = {
        key: value
        for key, value in clock.items()
        if key in signature(function).parameters
    }
    return function(warehouse.spark, warehouse.root, **accepted)


def build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)

    def options() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    common, window, clock, source, trigger, lists, kept, data, model = (
        options() for _ in range(9)
    )
    dated, live = options(), options()
    dated.add_argument("--run-date", type=date.fromisoformat, default=now.date())
    live.add_argument(
        "--live", action="store_true", help="also update the four feature tables"
    )
    common.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    common.add_argument("--output", help="write the result to this new Parquet folder")
    window.add_argument("--run-date", type=date.fromisoformat, default=now.date())
    window.add_argument(
        "--days", type=int, default=defaults.WINDOW_DAYS, help="window length"
    )
    clock.add_argument(
        "--now", type=datetime.fromisoformat, default=now, help="ISO time, in UTC"
    )
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--messages", help="folder into which Parquet files of messages arrive"
    )
    origin.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    trigger.add_argument("--interval", help="keep running, such as every '1 minute'")
    lists.add_argument("--top-k", type=int, default=defaults.TOP_K)
    kept.add_argument("--keep", type=int, default=2, help="model versions to keep")
    data.add_argument(
        "--purchases-only", action="store_true", help="ignore other events"
    )
    model.add_argument("--factors", type=int, default=defaults.FACTORS)
    model.add_argument("--l2", type=float, default=defaults.L2_REGULARIZATION)
    model.add_argument("--iterations", type=int, default=defaults.MAX_ITERATIONS)

    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            parents=[common, *shared],
        )
        added.set_defaults(run=run)
        return added

    command(create).add_argument("--source", help="folder of Parquet tables to load")
    ingesting = command(ingest, source, trigger, live)
    ingesting.add_argument(
        "--unique", action="store_true", help="store each event id only once"
    )
    ingesting.add_argument(
        "--forget-after", help="like --unique, keeping ids for, say, '7 days'"
    )
    command(stream, source, trigger).add_argument(
        "table", choices=["trending", "health"]
    )
    command(merge, live).add_argument(
        "--messages", required=True, help="Parquet table of messages"
    )
    command(roll, dated)
    command(backfill)
    command(compact)
    command(check, clock).add_argument("--dimensions", action="store_true")
    command(refresh, window).add_argument(
        "--scope",
        choices=["recent", "core", "all"],
        default="core",
        help="the last two days of activity, the four core tables, or every feature table",
    )
    command(train, window, data, model, kept).add_argument(
        "--implicit", action="store_true"
    )
    command(tune, window, data, kept)
    command(evaluate, window, data, model, lists).add_argument(
        "--ranking", action="store_true"
    )
    command(rollback)
    command(publish, clock, lists).add_argument(
        "--recall",
        type=float,
        help="search approximately, for this share of the exact lists",
    )
    suggesting = command(suggest, window, lists)
    suggesting.add_argument("users", nargs="+", metavar="USER")
    suggesting.add_argument(
        "--alpha", type=float, default=defaults.ALPHA, help="model's weight"
    )
    suggesting.add_argument(
        "--unblended", action="store_true", help="rank by the model alone"
    )
    command(similar, lists).add_argument("products", nargs="+", metavar="PRODUCT")
    command(respond).add_argument("--requests", required=True, help="Parquet table")
    command(extend, clock)
    command(rank, dated, lists).add_argument(
        "--learn", action="store_true", help="fit a new ranker first"
    )
    command(daily, source, kept, dated)
    command(locate).add_argument("table", choices=list(TABLES), metavar="TABLE")
    command(query, clock).add_argument(
        "name", choices=list(find_queries()), metavar="NAME", help="one of %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfwise {args.run.__name__}"
    )
    try:
        result = args.run(Warehouse(spark, args.warehouse), args)
    except (
        FileExistsError,
        FileNotFoundError,
        NoSuchVersionError,
        SchemaMismatchError,
    ) as error:
        parser.exit(1, f"shelfwise: {error}\n")
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=False)


def _read_message_stream(warehouse: Warehouse, args: Arguments) -> DataFrame:
    if args.kafka:
        return kafka_stream(warehouse.spark, *args.kafka)
    return parquet_stream(warehouse.spark, args.messages)


def _get_live_tables(args: Arguments) -> Sequence[schemas.TableSpec]:
    return CORE_TABLES if args.live else ()


def _ratings(warehouse: Warehouse, args: Arguments) -> DataFrame:
    select = purchase_interactions if args.purchases_only else interactions_for_ml
    return select(warehouse.events(), args.run_date, args.days)


def _build_training_settings(args: Arguments) -> TrainingSettings:
    return TrainingSettings(args.factors, args.l2, args.iterations)


def _ids(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(value,) for value in values], f"{column} string")
