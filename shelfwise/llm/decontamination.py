"""Finding benchmark items inside documents, with built-in functions only.

1. Windows of a document, as many words long as an item, get a 64-bit SimHash of their words
   (Charikar, 2002). A window that holds no shingle of any item of its size has similarity zero, so
   it is skipped. That loses nothing, and lets almost all text stay in the task that read it.
2. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every item whose fingerprint is
   within the Hamming radius: one of four 16-bit blocks must differ by at most a quarter of it.
3. Each candidate is verified exactly: the window must hold enough of the weight of the item's
   shingles. A shingle that many items share, such as a prompt template, weighs little.
4. No radius holds every similar window. So where a stretch of text has enough of an item's weight
   and the index found no whole copy, all its windows are verified. The radius thus only divides the
   work between the two searches, and never changes the result.

Words are runs of letters and digits in lower case, so case, punctuation and layout never matter.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.keys import join_skewed
from shelfwise.sources.scratch import store

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 11
# The most benchmark words whose shingles are broadcast at once; more take further passes.
BROADCAST_WORDS = 2_000_000
# Longer items are matched in passages of this size. It also lets a bit's count fit a signed byte.
PASSAGE_WORDS = 120

_BLOCKS, _BLOCK_BITS = 4, 16
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
_PAIR_KEYS = ["stretch", "passage"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """One row for each of ``documents`` (doc_id, text) and ``benchmark`` (item_id, text) in it.

    The row has the best window's ``similarity``, its ``first_word`` (from 0; the earliest of equal
    windows) and its Hamming ``distance``. Texts that are null or have no words match nothing. An
    item shorter than a shingle matches wherever all its words stand in a row. Repeated rows count
    once, null ids are carried like any other, and other columns are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, got {min_similarity}"
        )
    passages = build_benchmark_passages(benchmark, shingle_words)
    stretches = _find_candidate_spans(
        documents, passages, shingle_words, broadcast_words
    )
    indexed = store(compute_window_fingerprints(passages, "passage").drop("start"))
    candidates = join_hamming_neighbours(
        compute_window_fingerprints(stretches, "stretch"), indexed, radius
    )
    near = store(
        _filter_similar_windows(candidates, stretches, passages, min_similarity)
    )
    possible = _find_candidate_pairs(stretches, passages, min_similarity, shingle_words)
    unsettled = store(
        possible.join(near.filter("is_first_copy"), _PAIR_KEYS, "left_anti")
    )
    others = _enumerate_windows(unsettled, stretches, indexed)
    verified = near.unionByName(
        _filter_similar_windows(others, stretches, passages, min_similarity)
    )
    best = F.min(F.struct(-F.col("similarity"), "first_word", "distance", "similarity"))
    return verified.groupBy("doc_id", "item_id").agg(
        *(best[name].alias(name) for name in ("similarity", "first_word", "distance"))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """The rows, with all their columns, whose id `find_contamination` does not report."""
    leaks = store(
        find_contamination(documents, benchmark, **options).select("doc_id").distinct()
    )
    return documents.join(
        leaks, documents["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti"
    )


def build_benchmark_passages(
    benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """A stored table of (passage, item_id, size, words, shingles), the last with their weights.

    The final passage of a long item overlaps the one before it, so that it is as long.
    """
    words = F.col("words")
    last_start = F.greatest(F.size(words) - PASSAGE_WORDS, F.lit(0))
    regular_starts = F.sequence(F.lit(0), last_start, F.lit(PASSAGE_WORDS))
    starts = F.array_union(regular_starts, F.array(last_start))
    passages = store(
        benchmark.select("item_id", _words("text").alias("words"))
        .filter(F.size(words) > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id", F.slice(words, F.col("start") + 1, PASSAGE_WORDS).alias("words")
        )
        .distinct()
        .withColumns(
            {"size": F.size(words), "passage": F.monotonically_increasing_id()}
        )
    )
    shingle = _ngram_text(F.col("position"), shingle_words)
    positions = _explode_shingle_positions(passages, shingle_words)
    held = positions.select("passage", shingle.alias("shingle")).distinct()
    # Whole numbers, so that sums do not depend on their order.
    weight = (
        F.round(1000 * F.log1p(passages.count() / F.count("*")))
        .cast("long")
        .alias("weight")
    )
    weighted = (
        join_skewed(held, held.groupBy("shingle").agg(weight), "shingle", "inner")
        .groupBy("passage")
        .agg(F.collect_list(F.struct("shingle", "weight")).alias("shingles"))
    )
    return store(passages.join(weighted, "passage"))


def compute_window_fingerprints(rows: DataFrame, key: str) -> DataFrame:
    """(key, size, start, fingerprint) for each run of ``size`` of a row's ``words``.

    Fewer words than that are one window. Each sum counts eight of the 64 bits, one per byte.
    """
    last_start = F.greatest(F.size("hashes") - F.col("size"), F.lit(0))
    sums = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(_LOWEST_BIT_OF_EACH_BYTE)).alias(
            f"ones_{bit}"
        )
        for bit in range(8)
    ]
    majority = " | ".join(
        f"shiftleft(bigint(2 * (shiftright(ones_{bit % 8}, {bit // 8 * 8}) & 255) > count), {bit})"
        for bit in range(64)
    )
    return (
        rows.selectExpr(
            key, "size", "transform(words, word -> xxhash64(word)) AS hashes"
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("hash", F.explode(F.slice("hashes", F.col("start") + 1, "size")))
        .groupBy(key, "size", "start")
        .agg(F.count("*").alias("count"), *sums)
        .select(
            key,
            "size",
            "start",
            F.coalesce(F.expr(majority), F.lit(0)).alias("fingerprint"),
        )
    )


def join_hamming_neighbours(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join, once each, the rows of equal ``size`` whose ``fingerprint`` is within the radius.

    The indexed side is listed under every value that is near enough to one of its blocks.
    """
    slack = radius // _BLOCKS
    flips = [mask for mask in range(1 << _BLOCK_BITS) if mask.bit_count() <= slack]
    listed = (
        indexed.select(
            "*", F.posexplode(_blocks(F.col("fingerprint"))).alias("block", "own")
        )
        .withColumn("flip", F.explode(F.from_json(F.lit(str(flips)), "array<bigint>")))
        .withColumn("value", F.col("own").bitwiseXOR(F.col("flip")))
        .withColumnRenamed("fingerprint", "indexed")
        .drop("own", "flip")
    )
    difference = F.col("fingerprint").bitwiseXOR(F.col("indexed"))
    near = (
        F.when(F.bit_count(_extract_bit_block(difference, n)) <= slack, n)
        for n in range(_BLOCKS)
    )
    return (
        probes.select(
            "*", F.posexplode(_blocks(F.col("fingerprint"))).alias("block", "value")
        )
        .join(listed, ["size", "block", "value"])
        .withColumn("distance", F.bit_count(difference))
        .filter((F.col("distance") <= radius) & (F.col("block") == F.coalesce(*near)))
        .drop("block", "value", "fingerprint", "indexed")
    )


def _find_candidate_spans(
    documents: DataFrame, passages: DataFrame, shingle_words: int, broadcast_words: int
) -> DataFrame:
    """A stored table of (stretch, doc_id, size, first_word, words) around benchmark shingles.

    A stretch holds the windows that start in one cell of a grid of ``size`` words, so neighbouring
    shingles name the same few stretches and no window belongs to two.
    """
    length = F.least("size", F.lit(shingle_words))
    total_words, lengths = passages.agg(F.sum("size"), F.collect_set(length)).first()
    lengths = sorted(lengths) or [shingle_words]
    shingle = _hash_ngram(shingle_words).alias("shingle")
    known = (
        _explode_shingle_positions(passages, shingle_words)
        .select(shingle, "size")
        .distinct()
    )
    texts = documents.select("doc_id", _words("text").alias("words"))
    runs = F.explode(F.array(*map(_hash_ngram, lengths)))
    in_texts = _explode_shingle_positions(texts, lengths[0]).withColumn("shingle", runs)
    passes = math.ceil((total_words or 1) / broadcast_words)
    parts = (
        known.filter(F.pmod("shingle", F.lit(passes)) == part) for part in range(passes)
    )
    hits = reduce(
        DataFrame.union, (in_texts.join(F.broadcast(part), "shingle") for part in parts)
    )

    earliest = f"greatest(position - greatest(size - {shingle_words}, 0), 0)"
    cells = F.expr(f"sequence({earliest} div size, position div size)")
    text = F.array_join(
        F.slice("words", F.col("first_word") + 1, 2 * F.col("size") - 1), " "
    )
    return store(
        hits.withColumn("cell", F.explode(cells))
        .withColumn("first_word", (F.col("cell") * F.col("size")).cast("int"))
        .select("doc_id", "size", "first_word", text.alias("words"))
        .distinct()
        .withColumns(
            {"words": F.split("words", " "), "stretch": F.monotonically_increasing_id()}
        )
    )


def _find_candidate_pairs(
    stretches: DataFrame, passages: DataFrame, min_similarity: float, shingle_words: int
) -> DataFrame:
    """The (stretch, passage) of equal size where the whole stretch reaches the similarity.

    A passage's commonest shingles are not looked up as long as they fall short of it together, so
    a template does not pair every stretch with every item.
    """
    of_passage = Window.partitionBy("passage")
    so_far = F.sum("weight").over(of_passage.orderBy("weight", "shingle"))
    telling = (
        passages.select("passage", "size", F.inline("shingles"))
        .withColumn("share", so_far / F.sum("weight").over(of_passage))
        .filter(F.col("share") >= min_similarity)
        .select("passage", "size", F.xxhash64("shingle").alias("shingle"))
    )
    length = F.least("size", F.lit(shingle_words))
    shingle = F.xxhash64(_ngram_text(F.col("position"), length)).alias("shingle")
    held = _explode_shingle_positions(stretches, length).select(
        "stretch", "size", shingle
    )
    whole = _pad_with_spaces(F.array_join("words", " ")).alias("text")
    return (
        held.join(store(telling), ["size", "shingle"])
        .select(*_PAIR_KEYS)
        .distinct()
        .join(stretches.select("stretch", whole), "stretch")
        .join(passages.select("passage", "shingles"), "passage")
        .filter(
            _weighted_containment(F.col("text"), F.col("shingles")) >= min_similarity
        )
        .select(*_PAIR_KEYS)
    )


def _enumerate_windows(
    pairs: DataFrame, stretches: DataFrame, indexed: DataFrame
) -> DataFrame:
    """(stretch, passage, start, distance) for all windows of the pairs, however distant."""
    windows = compute_window_fingerprints(
        stretches.join(pairs, "stretch", "left_semi"), "stretch"
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed")))
    return (
        pairs.join(windows, "stretch")
        .join(
            indexed.select("passage", F.col("fingerprint").alias("indexed")), "passage"
        )
        .select(*_PAIR_KEYS, "start", distance.alias("distance"))
    )


def _filter_similar_windows(
    candidates: DataFrame,
    stretches: DataFrame,
    passages: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Those ``candidates`` (stretch, passage, start, distance) that reach the similarity.

    A window ``is_first_copy`` if it has every shingle, which no earlier one of its stretch can.
    """
    start = F.col("start")
    size = F.col("size")
    shingles = F.col("shingles")
    is_first = _weighted_containment(F.col("before_last_word"), shingles) < 1
    return (
        candidates.select(*_PAIR_KEYS, "start", "distance")
        .join(stretches, "stretch")
        .select(
            *_PAIR_KEYS,
            "doc_id",
            "distance",
            (F.col("first_word") + start).alias("first_word"),
            _ngram_text(start, size).alias("window"),
            _ngram_text(F.lit(0), start + size - 1).alias("before_last_word"),
        )
        .join(passages.select("passage", "item_id", "shingles"), "passage")
        .withColumn("similarity", _weighted_containment(F.col("window"), shingles))
        .filter(F.col("similarity") >= min_similarity)
        .withColumn("is_first_copy", (F.col("similarity") == 1) & is_first)
        .drop("window", "before_last_word", "shingles")
    )


def _words(text: str) -> Column:
    lower = F.lower(F.coalesce(F.make_valid_utf8(text), F.lit("")))
    return F.regexp_extract_all(lower, F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _explode_shingle_positions(
    rows: DataFrame, shingle_words: Column | int
) -> DataFrame:
    """A row per ``position`` at which a shingle of ``words`` starts; one if they are too few."""
    last = F.greatest(F.size("words") - shingle_words, F.lit(0))
    return rows.withColumn("position", F.explode(F.sequence(F.lit(0), last)))


def _hash_ngram(length: int) -> Column:
    """A hash of so many ``words`` from ``position`` on, or of as many as are left."""
    return F.xxhash64(*(F.get("words", F.col("position") + n) for n in range(length)))


def _ngram_text(start: Column, length: Column | int) -> Column:
    return _pad_with_spaces(F.array_join(F.slice("words", start + 1, length), " "))


def _pad_with_spaces(words: Column) -> Column:
    return F.concat(F.lit(" "), words, F.lit(" "))


def _weighted_containment(window: Column, shingles: Column) -> Column:
    found = F.filter(shingles, lambda entry: window.contains(entry["shingle"]))
    held, total = (
        F.aggregate(entries["weight"], F.lit(0).cast("long"), add)
        for entries in (found, shingles)
    )
    return held / total


def _extract_bit_block(bits: Column, number: int) -> Column:
    return F.shiftright(bits, number * _BLOCK_BITS).bitwiseAND((1 << _BLOCK_BITS) - 1)


def _blocks(bits: Column) -> Column:
    return F.array(*(_extract_bit_block(bits, number) for number in range(_BLOCKS)))
