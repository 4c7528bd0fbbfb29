"""Columns and physical layout of every stored table. Schemas are declared, never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from shelfwise.functions.money import MONEY


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types, partition column and file sort keys."""

    name: str
    types: Mapping[str, str]
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    @property
    def sort_order(self) -> list[str]:
        return [key for key in (self.partition_by, *self.cluster_by) if key]

    def named(self, name: str) -> "TableSpec":
        return replace(self, name=name)


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(", "))


# Inputs

RAW_MESSAGES = TableSpec(
    "raw_messages",
    _parse_column_types("message_id bigint, publish_ts timestamp, payload binary"),
)
RECOMMENDATION_REQUESTS = TableSpec(
    "recommendation_requests",
    _parse_column_types(
        "request_id bigint, requested_at timestamp, endpoint string, user_id string, "
        "product_id string, category string, top_k bigint, alpha double, page_offset bigint"
    ),
)

# Star schema. Keys are not enforced: all columns are nullable and rows may be duplicated.

FACT_EVENTS = TableSpec(
    "fact_events",
    _parse_column_types(
        "event_id string, user_id string, session_id string, product_id string, "
        "event_type string, event_ts timestamp, event_date date, quantity bigint, "
        f"price {MONEY}, currency string, source string, attributes string"
    ),
    partition_by="event_date",
    cluster_by=("user_id", "product_id"),
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    _parse_column_types(
        "order_id string, user_id string, order_ts timestamp, order_date date, "
        f"order_total {MONEY}, currency string, status string, payment_method string, "
        "attributes string"
    ),
    partition_by="order_date",
    cluster_by=("user_id",),
)
FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items",
    _parse_column_types(
        f"order_id string, product_id string, quantity bigint, unit_price {MONEY}, currency string"
    ),
)
DIM_USERS = TableSpec(
    "dim_users",
    _parse_column_types(
        "user_id string, created_at timestamp, first_seen_ts timestamp, email string, "
        "country string, city string, device_type string, marketing_opt_in boolean"
    ),
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    _parse_column_types(
        "product_id string, sku string, name string, description string, category string, "
        f"brand string, price {MONEY}, currency string, image_url string, is_active boolean, "
        "created_at timestamp, updated_at timestamp"
    ),
)
STAR_SCHEMA = (FACT_EVENTS, FACT_ORDERS, FACT_ORDER_ITEMS, DIM_USERS, DIM_PRODUCTS)

# Ingestion

DEAD_LETTERS = TableSpec("dead_letters", {**RAW_MESSAGES.types, "reason": "string"})
UNIQUE_EVENTS = replace(
    FACT_EVENTS,
    name="unique_events",
    types={"event_id": "string", "message_id": "bigint", **FACT_EVENTS.types},
)
DELIVERY_LOG = TableSpec(
    "delivery_log",
    _parse_column_types(
        "message_id bigint, publish_hour timestamp, deliveries bigint, accepted bigint, "
        "without_id bigint, late bigint, future bigint, publish_date date"
    ),
    partition_by="publish_date",
    cluster_by=("publish_hour",),
)
INGEST_HEALTH = TableSpec(
    "ingest_health",
    _parse_column_types(
        "publish_hour timestamp, deliveries bigint, messages bigint, accepted bigint, "
        "rejected bigint, without_id bigint, late bigint, future bigint"
    ),
)
DQ_RESULTS = TableSpec(
    "dq_results",
    _parse_column_types(
        "run_ts timestamp, check_name string, subject string, value double, passed boolean"
    ),
)

# Features

USER_DAILY_ACTIVITY = TableSpec(
    "user_daily_activity",
    _parse_column_types(
        "user_id string, event_date date, events bigint, views bigint, adds bigint, "
        f"purchases bigint, revenue {MONEY}"
    ),
    partition_by="event_date",
    cluster_by=("user_id",),
)
USER_PRODUCT_INTERACTIONS = TableSpec(
    "user_product_interactions",
    _parse_column_types(
        "user_id string, product_id string, interactions bigint, purchases bigint, "
        "last_event_ts timestamp, partition_date date"
    ),
    partition_by="partition_date",
    cluster_by=("user_id", "product_id"),
)
PRODUCT_POPULARITY = TableSpec(
    "product_popularity",
    _parse_column_types(
        f"product_id string, category string, views bigint, purchases bigint, revenue {MONEY}, "
        "partition_date date"
    ),
    partition_by="partition_date",
    cluster_by=("product_id", "category"),
)
POPULARITY_HISTORY = TableSpec(
    "popularity_history",
    _parse_column_types(
        f"snapshot_date date, product_id string, views bigint, purchases bigint, revenue {MONEY}"
    ),
    partition_by="snapshot_date",
    cluster_by=("product_id",),
)
CO_VISITATION = TableSpec(
    "co_visitation",
    _parse_column_types("product_a string, product_b string, co_occurrences bigint"),
    cluster_by=("product_a", "product_b"),
)
CO_VISITATION_90D = CO_VISITATION.named("co_visitation_90d")
# Pairs below the co_visitation count threshold, which they may reach with later events. They are
# never looked up by product, so the table is not sorted.
RARE_PAIRS = TableSpec("rare_pairs", CO_VISITATION.types)
SESSION_VISITS = TableSpec(
    "session_visits",
    _parse_column_types(
        "session_id string, event_ts timestamp, event_id string, product_id string, "
        "event_date date, visit_date date"
    ),
    partition_by="visit_date",
    cluster_by=("event_ts",),
)
USER_FEATURES = TableSpec(
    "user_features",
    _parse_column_types(
        "user_id string, events bigint, views bigint, adds bigint, purchases bigint, "
        f"active_days bigint, distinct_products bigint, revenue {MONEY}, "
        "last_event_ts timestamp, recency_days int, country string, device_type string"
    ),
    cluster_by=("user_id",),
)
PRODUCT_FEATURES = TableSpec(
    "product_features",
    _parse_column_types(
        "product_id string, events bigint, views bigint, adds bigint, purchases bigint, "
        f"distinct_users bigint, revenue {MONEY}, purchases_per_view double, category string, "
        "brand string"
    ),
    cluster_by=("product_id", "category"),
)
SLOT_VIEWS = TableSpec(
    "slot_views",
    _parse_column_types("slot bigint, product_id string, views bigint, day bigint"),
    partition_by="day",
    cluster_by=("slot", "product_id"),
)
TRENDING = TableSpec(
    "trending",
    _parse_column_types(
        "window_start timestamp, rank int, product_id string, views bigint"
    ),
)

# Models

MODEL_FACTORS = TableSpec(
    "factors",
    _parse_column_types(
        "kind string, id string, ratings bigint, factors array<double>"
    ),
    "kind",
)
PRODUCT_EMBEDDINGS = TableSpec(
    "product_embeddings",
    _parse_column_types(
        "product_id string, embedding array<double>, updated_at timestamp"
    ),
)
USER_EMBEDDINGS = TableSpec(
    "user_embeddings",
    _parse_column_types(
        "user_id string, embedding array<double>, updated_at timestamp"
    ),
)
FOLDED_IN_USERS = TableSpec("folded_in_users", _parse_column_types("user_id string"))
CONTENT_WEIGHTS = TableSpec(
    "content_weights", _parse_column_types("feature int, weights array<double>")
)
RATING_METRICS = TableSpec(
    "rating_metrics",
    _parse_column_types(
        "scored_ratings bigint, unscored_ratings bigint, rmse double, baseline_rmse double"
    ),
)
RANKING_METRICS = TableSpec(
    "ranking_metrics",
    _parse_column_types(
        "k int, users bigint, mean_precision double, mean_recall double"
    ),
)

# Serving

USER_RECOMMENDATIONS = TableSpec(
    "user_recommendations",
    _parse_column_types(
        "user_id string, rank int, product_id string, predicted_rating double"
    ),
    cluster_by=("user_id",),
)
BLENDED_RECOMMENDATIONS = TableSpec(
    "blended_recommendations",
    _parse_column_types(
        "user_id string, rank int, is_warm boolean, product_id string, "
        "predicted_rating double, pop_score double, blended_score double"
    ),
    cluster_by=("user_id",),
)
RANKED_RECOMMENDATIONS = TableSpec(
    "ranked_recommendations",
    _parse_column_types(
        "user_id string, rank int, source string, product_id string, predicted_rating double, "
        "score double"
    ),
    cluster_by=("user_id",),
)
SIMILAR_PRODUCTS = TableSpec(
    "similar_products",
    _parse_column_types(
        "product_id string, rank int, similar_product string, score bigint, source string"
    ),
    cluster_by=("product_id",),
)
RESPONSES = TableSpec(
    "recommendation_responses",
    _parse_column_types(
        "request_id bigint, rank int, user_id string, product_id string, source string, "
        "category string, predicted_rating double, pop_score double, blended_score double"
    ),
)
ALL_RESPONSES = TableSpec(
    "responses",
    _parse_column_types(
        "request_id bigint, rank int, endpoint string, product_id string, score double, "
        "source string, category string, pop_score double, blended_score double"
    ),
)
REQUEST_LOG = TableSpec(
    "request_log",
    _parse_column_types(
        "request_id bigint, requested_at timestamp, endpoint string, user_id string, "
        "product_id string, branch string, results bigint"
    ),
)
REJECTED_REQUESTS = TableSpec(
    "rejected_requests", {**RECOMMENDATION_REQUESTS.types, "reason": "string"}
)
