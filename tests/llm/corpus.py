"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product

VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiou", "lmnrs", "aeio")
]


def words(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(VOCABULARY[:5])
    return " ".join(tokens)


def make_documents_df(spark, rows, dummy_columns=()):
    """Build a (doc_id, text) DataFrame, adding ``dummy_columns`` to test name collisions."""
    return add_dummy_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string"), dummy_columns
    )


def add_dummy_columns(df, names):
    return df.selectExpr("*", *(f"'clutter' AS `{name}`" for name in names))


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def collect_by_id(df, key="doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
