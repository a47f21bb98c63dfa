"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al. 2017).

The global shingle order is partitioned into fragments, and each set into one segment per fragment.
A pair's overlap is computed per fragment and summed, and only that sum determines whether the pair
is linked. Candidate pairs are pruned by steps that cause no false negatives:

1. Identical sets are deduplicated and represented by their smallest ID.
2. A set is dropped if too many of its shingles occur in no other document.
3. Similar sets must share a shingle in their rarest-first prefixes (prefix filter).

In all functions, a null or blank text has an empty set and no links, and texts are never truncated.
Rows that share a `doc_id` count as one document, represented by the largest of their sets. Rows
with a null ID cannot be identified and are excluded from the join. Other columns are ignored.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import shingles
from ordermart.llm.frames import (
    Materializer,
    broadcast_if_small,
    scratch_tables,
    get_shuffle_partitions,
    select_texts,
    semi_join_ids,
    anti_join_ids,
)
from ordermart.operators.components import connected_components
from ordermart.session import materialize

WIDTH = 5
THRESHOLD = 0.8
FRAGMENTS = 8

# Sets that share a shingle are compared in tiles of roughly TILE_SIDE x TILE_SIDE.
TILE_SIDE = 1_000


class SimilarPairs(NamedTuple):
    """Result of a similarity self-join.

    `members` has `doc_id`, `n_shingles` and `representative`, the smallest ID with the same set.
    `links` has every similar pair of representatives (`left` < `right`) and its `jaccard` score.
    """

    members: DataFrame
    links: DataFrame


def find_jaccard_components(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    n_fragments: int = FRAGMENTS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its component's minimum ID).

    For each shingle in its prefix, a set is first compared with the most central set containing
    that shingle, which connects a cluster of near-duplicates in linear work. A second pass then
    verifies all candidate pairs that are still in different connected components.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        join = _SimilarityJoin(docs, width, threshold, n_fragments, checkpoint)
        parents = connected_components(join.links(join.central_pairs()).drop("jaccard"))
        cross_component_edges = checkpoint(
            join.links(join.pairs_across(parents)).drop("jaccard")
        )
        if not cross_component_edges.isEmpty():
            parents = connected_components(cross_component_edges.union(parents))
        labeled = join.members.join(
            parents, F.col("representative") == F.col("node"), "left"
        )
        component = F.coalesce("parent", "representative").alias("component_id")
        return materialize(labeled.select("doc_id", "n_shingles", component))


def find_similar_pairs(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    n_fragments: int = FRAGMENTS,
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. Output is quadratic in near-duplicate cluster size."""
    with scratch_tables(docs.sparkSession) as checkpoint:
        join = _SimilarityJoin(docs, width, threshold, n_fragments, checkpoint)
        empty_parents = docs.sparkSession.createDataFrame([], "node long, parent long")
        members = join.members.select("doc_id", "n_shingles", "representative")
        links = join.links(join.pairs_across(empty_parents))
        return SimilarPairs(materialize(members), materialize(links))


def count_links(pairs: SimilarPairs) -> DataFrame:
    """Return each `doc_id` with `n_links`, the number of other documents similar to it."""
    group_sizes = pairs.members.groupBy(F.col("representative").alias("other")).count()
    neighbours = pairs.links.selectExpr(
        "stack(2, left, right, right, left) AS (id, other)"
    )
    weighted_edges = neighbours.union(group_sizes.select("other", "other")).join(
        materialize(group_sizes), "other"
    )
    totals = materialize(
        weighted_edges.groupBy("id").agg((F.sum("count") - 1).alias("n_links"))
    )
    link_counts = pairs.members.join(totals, F.col("representative") == F.col("id"))
    return link_counts.select("doc_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest ID in each component, plus all rows with a null ID.

    Rows that share an ID are deduplicated, keeping one with the longest text.
    """
    components = find_jaccard_components(docs, width, threshold)
    doc_id = F.col("doc_id")
    canonical_docs = anti_join_ids(
        docs, components.where("doc_id != component_id").select(doc_id), doc_id
    )
    counts = docs.where(doc_id.isNotNull()).groupBy(doc_id).count()
    duplicate_ids = materialize(counts.where("count > 1").select(doc_id))
    if duplicate_ids.isEmpty():
        return canonical_docs
    longest = F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias("row")
    deduplicated = (
        semi_join_ids(canonical_docs, duplicate_ids, doc_id)
        .groupBy(doc_id)
        .agg(longest)
        .select("row.*")
    )
    return anti_join_ids(canonical_docs, duplicate_ids, doc_id).union(deduplicated)


class _SimilarityJoin:
    """Checkpointed tables for one self-join, with methods to generate and verify candidate pairs."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        n_fragments: int,
        checkpoint: Materializer,
    ):
        if not 0 < threshold <= 1 or width < 1 or n_fragments < 1:
            raise ValueError(
                "The threshold must be in (0, 1]; width and fragments at least 1."
            )
        self._store = checkpoint
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        rows = select_texts(docs, F.col("doc_id").cast("long")).where(
            "doc_id IS NOT NULL"
        )
        self.members = self._represent(shingles.set_digests(rows, width))
        self._segments = self._cut_suspects(rows, width, n_fragments)
        self._prefixes = self._take_prefixes()

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum per-fragment overlaps and keep the (`left`, `right`) pairs that meet the threshold."""
        ordered = pairs.select(F.least("left", "right"), F.greatest("left", "right"))
        candidates = self._store(ordered.toDF("left", "right").distinct())
        left, right = (
            self._segments.toDF(side, f"{side}_size", "fragment", f"{side}_shingles")
            for side in ("left", "right")
        )
        fragment_overlap = F.size(F.array_intersect("left_shingles", "right_shingles"))
        overlap = F.col("overlap")
        union_size = F.col("left_size") + F.col("right_size") - overlap
        return (
            candidates.join(right, "right")
            .join(left, ["left", "fragment"])
            .groupBy("left", "right", "left_size", "right_size")
            .agg(F.sum(fragment_overlap).alias("overlap"))
            .where(overlap * self._whole >= union_size * self._part)
            .select("left", "right", (overlap / union_size).alias("jaccard"))
        )

    def central_pairs(self) -> DataFrame:
        """For each prefix shingle, pair its sets with the one with the lowest share of rarer shingles."""
        rank = F.struct(
            (-F.col("rest") / F.col("size")).alias("rank"), "id", "size", "rest"
        )
        centres = self._store(
            self._prefixes.groupBy("shingle").agg(F.min(rank).alias("b"))
        )
        postings = self._prefixes.select(
            "shingle", F.struct("id", "size", "rest").alias("a")
        )
        return (
            postings.join(centres, "shingle")
            .where((F.col("a.id") != F.col("b.id")) & self._may_link("a.", "b."))
            .select(F.col("a.id").alias("left"), F.col("b.id").alias("right"))
        )

    def pairs_across(self, parents: DataFrame) -> DataFrame:
        """Return all pairs that pass the prefix filter and are still in different components.

        Sets that the filter cannot distinguish are compared as one equivalence class. The smaller
        set in a pair must also pass the filter against itself, which prunes most postings of a
        frequent shingle.
        """
        component = F.coalesce("parent", "id").alias("component")
        labeled = self._prefixes.join(parents, F.col("id") == F.col("node"), "left")
        postings = self._store(
            labeled.select("shingle", component, "size", "rest", "id")
        )
        classes = postings.drop("id").distinct()
        passes_self_filter = self._may_link("", "")
        grids = self._store(
            classes.groupBy("shingle")
            .agg(
                F.ceil(F.count_if(passes_self_filter) / TILE_SIDE).alias("rows"),
                F.ceil(F.count("*") / TILE_SIDE).alias("columns"),
                (F.min("component") != F.max("component")).alias("mixed"),
            )
            .where("mixed AND rows > 0")
        )
        if grids.isEmpty():
            return parents.limit(0).toDF("left", "right")
        class_key = F.struct("component", "size", "rest")
        tile_keys = ["shingle", "rows", "columns"]
        n_partitions = get_shuffle_partitions(postings.sparkSession)

        def partition_by_tile(
            side: str, df: DataFrame, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            bucket = F.pmod(F.xxhash64(class_key), F.col(hash_axis)).alias(hash_axis)
            replicas = F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1)).alias(
                replica_axis
            )
            with_grid = df.join(grids, "shingle")
            replicated = with_grid.select(
                "shingle", class_key.alias(side), bucket, replicas
            )
            return replicated.repartition(n_partitions, *tile_keys)

        def select_class_members(side: str, id_alias: str) -> DataFrame:
            return postings.select(
                "shingle", class_key.alias(side), F.col("id").alias(id_alias)
            )

        is_smaller = F.struct("a.size", "a.component") < F.struct(
            "b.size", "b.component"
        )
        is_cross_component = F.col("a.component") != F.col("b.component")
        return (
            partition_by_tile("a", classes.where(passes_self_filter), "rows", "columns")
            .join(partition_by_tile("b", classes, "columns", "rows"), tile_keys)
            .where(is_smaller & is_cross_component & self._may_link("a.", "b."))
            .join(select_class_members("a", "left"), ["shingle", "a"])
            .join(select_class_members("b", "right"), ["shingle", "b"])
        )

    def _may_link(self, a: str, b: str) -> Column:
        """Check whether a shared shingle and those after it could reach the required overlap."""
        max_overlap = F.least(f"{a}rest", f"{b}rest")
        return (
            max_overlap * self._whole
            >= (F.col(f"{a}size") + F.col(f"{b}size") - max_overlap) * self._part
        )

    def _represent(self, digests: DataFrame) -> DataFrame:
        largest = F.max(F.struct("size", "digest")).alias("set")
        per_id = digests.groupBy("doc_id").agg(largest, F.count("*").alias("n_rows"))
        sets = self._store(per_id.select("doc_id", "set.*", "n_rows"))
        min_id = F.when(F.max("size") > 0, F.min("doc_id")).alias("first")
        return self._store(
            sets.join(self._store(sets.groupBy("digest").agg(min_id)), "digest").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("first", "doc_id").alias("representative"),
                "digest",
                "n_rows",
            )
        )

    def _cut_suspects(self, rows: DataFrame, width: int, n_fragments: int) -> DataFrame:
        """Build segments for the representatives with enough shared shingles to be candidates."""
        size = F.col("n_shingles")
        total_shingles, max_rows_per_id = self.members.agg(
            F.sum(size * F.col("n_rows")), F.max("n_rows")
        ).first()
        unshared_counts = shingles.count_unshared_shingles(
            rows, width, total_shingles or 0
        )
        n_shared = size - F.coalesce("unshared", F.lit(0))
        candidates = self._store(
            self.members.where("doc_id = representative AND n_shingles > 0")
            .withColumnRenamed("doc_id", "id")
            .join(unshared_counts, "id", "left")
            .where(
                (n_shared * self._whole >= size * self._part) | (F.col("n_rows") > 1)
            )
            .select("id", "digest")
        )
        candidate_docs = semi_join_ids(rows, candidates.select("id"), F.col("doc_id"))
        segments = shingles.set_segments(candidate_docs, width, n_fragments)
        if max_rows_per_id != 1:
            canonical_segments = segments.join(
                broadcast_if_small(candidates), ["id", "digest"], "left_semi"
            )
            segments = canonical_segments.dropDuplicates(["id", "fragment"])
        return self._store(segments.select("id", "size", "fragment", "shingles"))

    def _take_prefixes(self) -> DataFrame:
        """Return each set's rarest shared shingles; `rest` counts each shingle and those after it."""
        postings = self._segments.select(
            "id", "size", F.explode("shingles").alias("shingle")
        )
        doc_frequencies = self._store(
            postings.groupBy("shingle").count().where("count > 1")
        )
        by_frequency_desc = Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
        return self._store(
            postings.join(doc_frequencies, "shingle")
            .withColumn("rest", F.row_number().over(by_frequency_desc).cast("long"))
            .where(F.col("rest") * self._whole >= F.col("size") * self._part)
            .drop("count")
        )
