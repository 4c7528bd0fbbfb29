"""Brute-force DuckDB reference queries for `shelfwise.queries.similarity`."""

from shelfwise.queries.features_sql import CO_VISITATION, PRODUCT_POPULARITY
from shelfwise.queries.serving_sql import POPULARITY_ORDER


def build_top_edges_sql(
    pairs_sql: str, condition: str = "product_a <> product_b"
) -> str:
    return f"""
        SELECT product_a AS product_id,
               row_number() OVER (PARTITION BY product_a
                                  ORDER BY co_occurrences DESC, product_b NULLS FIRST)::INT AS rank,
               product_b AS similar_product, co_occurrences
        FROM ({pairs_sql}) WHERE {condition} QUALIFY rank <= 10"""


SIMILAR_ITEMS = build_top_edges_sql(
    CO_VISITATION,
    "product_a IN (SELECT product_id FROM recommendation_requests WHERE endpoint = 'similar')",
)

SIMILAR_ITEMS_FALLBACK = f"""
    WITH visited AS (
        {build_top_edges_sql(CO_VISITATION, "product_a IN (SELECT product_id FROM dim_products)")}),
    lonely AS (
        SELECT DISTINCT product_id AS lonely_id FROM dim_products
        ANTI JOIN visited USING (product_id) WHERE product_id IS NOT NULL)
    SELECT product_id, rank, similar_product, co_occurrences AS score, 'co_visitation' AS source
    FROM visited
    UNION ALL
    SELECT lonely_id,
           row_number() OVER (PARTITION BY lonely_id ORDER BY {POPULARITY_ORDER})::INT AS rank,
           product_id, views, 'popular'
    FROM lonely JOIN ({PRODUCT_POPULARITY}) ON product_id IS DISTINCT FROM lonely_id
    QUALIFY rank <= 10"""

SIMILAR_ITEMS_MULTI_HOP = f"""
    WITH RECURSIVE edges AS MATERIALIZED ({build_top_edges_sql(CO_VISITATION)}),
    paths AS (
        SELECT product_id, similar_product, 1 AS hops, co_occurrences AS strength FROM edges
        UNION
        SELECT paths.product_id, edges.similar_product, hops + 1, least(strength, co_occurrences)
        FROM paths JOIN edges ON paths.similar_product = edges.product_id WHERE hops < 3),
    best AS (
        SELECT * FROM paths WHERE product_id <> similar_product
        QUALIFY row_number() OVER (
            PARTITION BY product_id, similar_product ORDER BY hops, strength DESC) = 1)
    SELECT product_id,
           row_number() OVER (
               PARTITION BY product_id ORDER BY hops, strength DESC, similar_product)::INT AS rank,
           similar_product, hops, strength
    FROM best QUALIFY rank <= 10"""

PRODUCT_FAMILIES = f"""
    WITH RECURSIVE edges AS MATERIALIZED ({build_top_edges_sql(CO_VISITATION)}),
    links AS MATERIALIZED (
        SELECT product_id, similar_product FROM edges
        INTERSECT SELECT similar_product, product_id FROM edges),
    reached AS (
        SELECT product_id, product_id AS relative FROM links
        UNION
        SELECT similar_product, relative FROM reached JOIN links USING (product_id)
        WHERE relative < similar_product)
    SELECT product_id, min(relative) AS family_id,
           count(*) OVER (PARTITION BY min(relative)) AS family_size
    FROM reached GROUP BY product_id"""

_PAGERANK_STEPS = ", ".join(f"""scores_{step + 1} AS MATERIALIZED (
        SELECT product_id, out_degree, in_degree, 0.15 / count(*) OVER () + 0.85 * (
            coalesce(received, 0) + avg(if(out_degree = 0, score, 0)) OVER ()) AS score
        FROM scores_{step} LEFT JOIN (
            SELECT product_b AS product_id, sum(score * share) AS received
            FROM edges JOIN scores_{step} sender ON product_a = sender.product_id GROUP BY product_b
        ) USING (product_id))""" for step in range(20))
PRODUCT_CENTRALITY = f"""
    WITH edges AS MATERIALIZED (
        SELECT *, co_occurrences / sum(co_occurrences) OVER (PARTITION BY product_a) AS share
        FROM ({CO_VISITATION}) WHERE product_a <> product_b),
    scores_0 AS MATERIALIZED (
        SELECT product_id, count(*) FILTER (outgoing) AS out_degree,
               count(*) FILTER (NOT outgoing) AS in_degree, 1 / count(*) OVER () AS score
        FROM (SELECT product_a AS product_id, true AS outgoing FROM edges
              UNION ALL SELECT product_b, false FROM edges)
        GROUP BY product_id),
    {_PAGERANK_STEPS}
    SELECT product_id, score, out_degree, in_degree FROM scores_20"""

SIMILAR_ITEMS_BY_FACTORS = """
    WITH vectors AS (
        SELECT *, sqrt(list_dot_product(embedding, embedding)) AS norm
        FROM product_embeddings WHERE norm > 0),
    cosines AS (
        SELECT a.product_id, b.product_id AS similar_product,
               list_dot_product(a.embedding, b.embedding) / (a.norm * b.norm) AS cosine
        FROM vectors a JOIN vectors b ON a.product_id <> b.product_id)
    SELECT product_id,
           row_number() OVER (
               PARTITION BY product_id ORDER BY cosine DESC, similar_product)::INT AS rank,
           similar_product, cosine
    FROM cosines QUALIFY rank <= 10"""
