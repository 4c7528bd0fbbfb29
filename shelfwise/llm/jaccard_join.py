"""Exact Jaccard self-join of documents on word shingles, using T-occurrence search.

1. A document can only match if most of its shingles occur elsewhere. One pass selects these
   candidates and deduplicates identical shingle sets, keeping the smallest id.
2. Candidate sets are partitioned into blocks of bounded size that co-locate similar sets. Large
   groups of near-duplicates are salted across many blocks.
3. Two matching sets share one of their rarest shingles (the prefix filter), so a set only has to
   probe the blocks in which its prefix tokens occur.
4. Each block builds an inverted index and answers its probes with `divide_skip`.

Connected components use two passes. The first mostly searches each set's own block. The second runs
the remaining probes, skipping those whose candidates are already connected, which avoids all-pairs
comparison of near-duplicates.

Shingles are compared by 64-bit hash. Throughout this module, null text is treated as empty and an
empty set matches nothing; rows with a null id are excluded from matching; rows with the same id are
treated as one document, using the largest set; and other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import join_skewed
from shelfwise.llm.divide_skip import InvertedIndex, divide_skip
from shelfwise.llm.shingles import profile_sets, with_shingles
from shelfwise.llm.workers import map_to_rows
from shelfwise.operators.graph import connected_components
from shelfwise.session import temporary_setting
from shelfwise.sources.scratch import store

# Every step is materialized to a table, so Spark can clean up its shuffle files immediately.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A token packs a frequency level (high byte) with the shingle hash, so rare shingles sort first.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 2


@dataclass(frozen=True)
class JoinSettings:
    """Sets match when 100 * intersection >= percent * union, regardless of block size."""

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 1 << 17

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.block_shingles) < 1
        ):
            raise ValueError(f"impossible join settings: {self}")


DEFAULT_SETTINGS = JoinSettings()


class SimilarityGraph(NamedTuple):
    """``members`` (doc_id, n_shingles, representative) and ``pairs`` of representatives."""

    members: DataFrame
    pairs: DataFrame

    def per_document(self) -> DataFrame:
        """Return the members with ``n_links``, the count of other similar or identical documents."""
        group_sizes = store(
            self.members.groupBy("representative").agg(F.count("*").alias("members"))
        )
        neighbors = self.pairs.selectExpr(
            "stack(2, doc_a, doc_b, doc_b, doc_a) AS (own, partner)"
        )
        neighbor_sizes = neighbors.join(
            group_sizes.toDF("partner", "members"), "partner"
        ).drop("partner")
        link_counts = (
            group_sizes.union(neighbor_sizes)
            .groupBy("representative")
            .agg((F.sum("members") - 1).alias("n_links"))
        )
        with_counts = join_skewed(self.members, link_counts, "representative", "inner")
        return with_counts.select(*self.members.columns, "n_links")


def find_jaccard_components(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), identifying each component by its smallest id."""
    with temporary_setting(documents.sparkSession, _SHUFFLE_CLEANUP, "true"):
        index = _BlockIndex(documents, settings)
        labels = index.own_labels()
        labels = _merge_component_labels(
            labels, index.search(labels, index.leader_visits(), at_home=True)
        )
        remaining_probes = index.remaining_visits(labels)
        labels = _merge_component_labels(
            labels, index.search(labels, remaining_probes, at_home=False)
        )
    return index.members(labels).withColumnRenamed("label", "component_id")


def build_similarity_graph(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> SimilarityGraph:
    """Find all edges between distinct sets, as (doc_a, doc_b, similarity) with doc_a < doc_b.

    Documents with identical sets share one representative. A group of near-duplicates can produce
    quadratically many edges; `find_jaccard_components` avoids that cost.
    """
    with temporary_setting(documents.sparkSession, _SHUFFLE_CLEANUP, "true"):
        index = _BlockIndex(documents, settings)
    labels = index.own_labels()
    edges = index.search(
        labels, index.remaining_visits(labels), at_home=True, every_link=True
    )
    pairs = edges.selectExpr(
        "least(a, b) AS doc_a", "greatest(a, b) AS doc_b", "similarity"
    )
    members = index.members(labels).withColumnRenamed("label", "representative")
    return SimilarityGraph(members, store(pairs.distinct()))


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its component, preserving all columns.

    If several rows share that id, keep the one with the longest text.
    """
    components = find_jaccard_components(documents, settings)
    near_duplicate_ids = store(
        components.filter("doc_id != component_id").select("doc_id")
    )
    retained = documents.join(near_duplicate_ids, "doc_id", "left_anti").to(
        documents.schema
    )
    repeated_ids = store(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if repeated_ids.isEmpty():
        return retained
    longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias(
        "row"
    )
    deduplicated = (
        retained.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )
    return (
        retained.join(repeated_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .to(retained.schema.toNullable())
    )


class _BlockIndex:
    """Materialized index of candidate shingle sets, grouped into blocks for similarity search."""

    def __init__(self, documents: DataFrame, settings: JoinSettings):
        self.settings = settings
        self.profiles = store(profile_sets(documents, settings.shingle_words))
        self.classes = store(
            self.profiles.filter("size > 0")
            .filter(F.col("shared") >= self._least_overlap())
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        texts = documents.select("doc_id", "text").join(
            self.classes, "doc_id", "left_semi"
        )
        self.sets = store(
            with_shingles(texts, settings.shingle_words)
            .groupBy("doc_id")
            .agg(F.max_by("shingles", F.struct("size", "digest")).alias("shingles"))
        )
        self.entries = store(self._entries())

    def own_labels(self) -> DataFrame:
        return self.entries.select("doc_id", F.col("doc_id").alias("label"))

    def members(self, labels: DataFrame) -> DataFrame:
        """Return (doc_id, n_shingles, label) per document, using its representative's label."""
        resolved_label = F.coalesce("label", "doc_id").alias("label")
        digest_labels = self.classes.join(labels, "doc_id", "left").select(
            "digest", resolved_label
        )
        labelled = self.profiles.join(digest_labels, "digest", "left")
        return labelled.select(
            "doc_id", F.col("size").alias("n_shingles"), resolved_label
        )

    def leader_visits(self) -> DataFrame:
        """Return (doc_id, block) probes from each token's leader to other blocks with that token.

        The leader is the document with the highest ratio of ``reach`` to ``size``.
        """
        leader_rank = F.struct(
            (-F.col("reach") / F.col("size")).alias("oddness"), "doc_id", "block"
        )
        block_leaders = (
            self._postings()
            .groupBy("token", "block")
            .agg(F.min(leader_rank).alias("best"))
        )
        token_leaders = block_leaders.groupBy("token").agg(
            F.min("best").alias("leader")
        )
        return (
            join_skewed(block_leaders, token_leaders, "token", "inner")
            .filter("best != leader")
            .select("leader.doc_id", "block")
            .distinct()
        )

    def remaining_visits(self, labels: DataFrame) -> DataFrame:
        """Return all (doc_id, block) probes that could connect two components.

        For each token, documents in the largest component do not probe, since the others probe
        their blocks. Tokens are pruned on aggregate bounds before documents are joined to blocks.
        """
        component_sizes = labels.groupBy("label").agg(F.count("*").alias("crowd"))
        postings = self._postings(
            join_skewed(labels, component_sizes, "label", "inner")
        )
        rank = F.struct("crowd", "label")
        block_stats = postings.groupBy("token", F.col("block").alias("host")).agg(
            F.min(rank).alias("lowest"),
            F.max(rank).alias("highest"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        multi_label_tokens = store(
            block_stats.groupBy("token")
            .agg(
                F.min("lowest"),
                F.max("highest"),
                F.min("least_size"),
                F.max("most_reach"),
            )
            .toDF("token", "lowest", "highest", "least_size", "most_reach")
            .filter("lowest != highest")
        )
        size_filter = "reach >= least_size AND size <= most_reach"
        candidates = join_skewed(postings, multi_label_tokens, "token", "inner").filter(
            rank < F.col("highest")
        )
        return (
            join_skewed(
                candidates.filter(size_filter).select(postings.columns),
                block_stats,
                "token",
                "inner",
            )
            .filter(f"host != block AND {size_filter}")
            .filter(rank < F.col("highest"))
            .select("doc_id", F.col("host").alias("block"))
            .distinct()
        )

    def search(
        self,
        labels: DataFrame,
        probes: DataFrame,
        at_home: bool,
        every_link: bool = False,
    ) -> DataFrame:
        """Run the probes and return (a, b, similarity) edges between labels.

        With ``at_home``, also compare the sets within each block. Unless ``every_link`` is set,
        labels already connected within a block are not compared again.
        """
        indexed = self.entries.select("doc_id", "block", "shared")
        if not at_home:
            probes = store(probes)
            indexed = indexed.join(
                probes.select("block").distinct(), "block", "left_semi"
            )
        # Probes have a null ``shared`` count, so they sort last and stream against the block index.
        records = (
            indexed.unionByName(probes, allowMissingColumns=True)
            .join(labels, "doc_id")
            .join(self.sets, "doc_id")
            .repartition("block")
            .sortWithinPartitions("block", F.desc_nulls_last("shared"), "doc_id")
            .select("block", "label", "shared", "shingles")
        )
        search_fn = partial(
            _search_partition, self.settings.percent, at_home, every_link
        )
        return map_to_rows(records, search_fn, "a long, b long, similarity double")

    def _entries(self) -> DataFrame:
        """Return (doc_id, size, shared, prefix, block) for sets with enough shared shingles."""
        exploded = self.sets.select(
            "doc_id", F.size("shingles").cast("long"), F.explode("shingles")
        )
        exploded = exploded.toDF("doc_id", "size", "shingle")
        level = F.ceil(F.log2("count") * _LEVELS_PER_DOUBLING).alias("level")
        levels = (
            exploded.groupBy("shingle")
            .count()
            .filter("count > 1")
            .select("shingle", level)
        )
        token = F.shiftleft("level", _HASH_BITS) + F.shiftrightunsigned(
            "shingle", 64 - _HASH_BITS
        )

        # Co-locate sets of similar size with the same most frequent shingle, salted across as many
        # blocks as all the sets containing that shingle would need.
        top_token = F.element_at("tokens", -1)
        size_bucket = F.ceil(F.log2("size"))
        estimated_shingles = F.pow(
            2, F.shiftright(top_token, _HASH_BITS) / _LEVELS_PER_DOUBLING + size_bucket
        )
        salt = F.pmod(
            F.xxhash64("doc_id"),
            F.ceil(estimated_shingles / self.settings.block_shingles),
        )
        prefix_length = (F.col("shared") - self._least_overlap() + 1).cast("int")
        return (
            join_skewed(exploded, levels, "shingle", "inner")
            .groupBy("doc_id", "size")
            .agg(
                F.count("*").alias("shared"),
                F.sort_array(F.collect_list(token)).alias("tokens"),
            )
            .filter(F.col("shared") >= self._least_overlap())
            .withColumn("prefix", F.slice("tokens", 1, prefix_length))
            .withColumn("block", F.xxhash64(top_token, size_bucket, salt))
            .drop("tokens")
        )

    def _postings(self, doc_metadata: DataFrame | None = None) -> DataFrame:
        """Return one row per prefix token, joined with ``doc_metadata`` if given.

        ``reach`` is the maximum size of a matching set whose first shared token is this one.
        """
        entries = (
            self.entries
            if doc_metadata is None
            else self.entries.join(doc_metadata, "doc_id")
        )
        percent = self.settings.percent
        max_match_size = F.expr(
            f"(shared - position) * {100 + percent} div {percent} - size"
        )
        return (
            entries.select("*", F.posexplode("prefix").alias("position", "token"))
            .withColumn("reach", max_match_size)
            .drop("prefix", "position", "shared")
        )

    def _least_overlap(self) -> Column:
        return F.expr(f"(size * {self.settings.percent} + 99) div 100")


def _merge_component_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each label with the smallest label connected to it by the (a, b) edges."""
    edges = store(edges.select("a", "b").distinct())
    if edges.isEmpty():
        return labels
    components = connected_components(edges)
    min_labels = components.groupBy("component").agg(F.min("node").alias("smallest"))
    label_mapping = join_skewed(
        components, min_labels, "component", "inner"
    ).withColumnRenamed("node", "label")
    relabelled = labels.join(label_mapping, "label", "left")
    return store(
        relabelled.select("doc_id", F.coalesce("smallest", "label").alias("label"))
    )


class _SetRecord(NamedTuple):
    block: int
    label: int
    shared: int | None
    shingles: np.ndarray


def _iter_set_records(batches: Iterator[pa.RecordBatch]) -> Iterator[_SetRecord]:
    for batch in batches:
        *fields, sets = batch.columns
        end_offsets = np.cumsum(sets.value_lengths().to_numpy())
        shingles = np.split(sets.flatten().to_numpy(), end_offsets[:-1])
        yield from map(_SetRecord, *(field.to_pylist() for field in fields), shingles)


def _search_partition(
    percent: int, at_home: bool, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int, float]]:
    for _, records in groupby(
        _iter_set_records(batches), key=lambda record: record.block
    ):
        indexed, probes = [], ()
        for record in records:
            if record.shared is None:
                probes = chain([record], records)
                break
            indexed.append(record)
        searcher = _BlockSearcher(indexed, percent, every_link)
        for position in range(1, len(indexed)) if at_home else ():
            yield from searcher.links_of(indexed[position], among_first=position)
        for probe in probes:
            yield from searcher.links_of(probe, among_first=len(indexed))


class _BlockSearcher:
    """Searches one block's inverted index and tracks which labels have been merged."""

    def __init__(self, records: list[_SetRecord], percent: int, every_link: bool):
        self._percent = percent
        self._every_link = every_link
        self._lists = InvertedIndex([record.shingles for record in records])
        self._sizes = np.array([len(record.shingles) for record in records])
        self._shared = np.array([record.shared for record in records])
        self._labels = np.array([record.label for record in records])
        self._absorbed_by: dict[int, int] = {}

    def links_of(
        self, query: _SetRecord, among_first: int
    ) -> Iterator[tuple[int, int, float]]:
        label, size = query.label, len(query.shingles)
        while label in self._absorbed_by:
            label = self._absorbed_by[label]
        posting_lists = [
            entry
            for entry in self._lists.of(query.shingles)
            if entry[0][0] < among_first
        ]
        min_overlap = -(-self._percent * (size + self._sizes) // (100 + self._percent))
        is_candidate = min_overlap <= np.minimum(
            self._shared, sum(weight for _, weight in posting_lists)
        )
        is_candidate &= self._labels != label
        is_candidate[among_first:] = False
        if not is_candidate.any():
            return
        active_mask = bytearray(is_candidate.tobytes())
        for position, overlap in divide_skip(
            posting_lists, int(min_overlap[is_candidate].min()), active_mask
        ):
            if overlap < min_overlap[position]:
                continue
            match_label = int(self._labels[position])
            yield label, match_label, overlap / (
                size + int(self._sizes[position]) - overlap
            )
            if not self._every_link:
                self._labels[self._labels == label] = match_label
                self._absorbed_by[label], label = match_label, match_label
                np.frombuffer(active_mask, bool)[self._labels == match_label] = False
