"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketch every text in one pass. Documents with identical shingle sets are linked immediately and
   reduced to one representative, so any number of exact duplicates costs as much as one document.
2. Bucket documents whose sketches match in a band. Each is compared only with the bucket's first
   document, which connects most groups in linear time.
3. For buckets that still span several components, generate candidate pairs with the exact bounds
   in ``overlap_bounds`` and verify those too.

Bucket sizes are not capped, and a candidate pair is skipped only if it is already connected or
provably below the threshold. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.llm import overlap_bounds
from logmoat.llm.batches import annotate, to_list_array, named
from logmoat.llm.components import connected_components
from logmoat.llm.sketches import (
    MAX_SIZE,
    compute_band_keys,
    build_shingle_sets,
    compute_similarity_sketches,
)
from logmoat.primitives.lookup import join_lookup, semi_join
from logmoat.scratch import materialize, stage

# Enumerate all remaining pairs once the average number per posting is at most this.
_PAIRS_PER_POSTING = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive
    words, with A-Z lower-cased, is at least ``percent``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Not a usable similarity: {self}")
        if self.bands * self.band_size > MAX_SIZE:
            raise ValueError(f"A sketch has at most {MAX_SIZE} bins.")

    def miss_probability(self) -> float:
        """Estimate the probability that a pair at the threshold shares no band: 3e-6 by default."""
        return (1 - (self.percent / 100) ** self.band_size) ** self.bands


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. A text with too few words for a shingle counts as one shingle. Null,
    empty and blank texts are never linked. Rows with a null id are not linked either; they are kept
    with a null component. Rows that share an id are treated as one document, linked through any of
    their texts. Other columns are ignored.
    """
    texts = docs.select(
        named(doc_id).cast("bigint").alias("node"), named(text).alias("text")
    )
    sketches = stage(_compute_sketches(texts, similarity))
    representatives, exact_edges = _split_exact_duplicates(
        sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    )
    near_edges = _find_near_duplicate_edges(texts, representatives, similarity)
    groups = _with_components(
        sketches, connected_components(near_edges.union(exact_edges))
    )
    return groups.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`near_duplicate_groups`.

    Kept rows are deduplicated on id and text. All columns and all null-id rows are preserved.
    """
    duplicate_ids = materialize(
        near_duplicate_groups(docs, similarity, doc_id, text)
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    keyed_docs = docs.select(
        named(doc_id).cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    unique_docs = (
        join_lookup(keyed_docs, duplicate_ids, ["doc_id"])
        .filter("kept IS NULL")
        .select("row.*")
    )
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = semi_join(keyed_docs, repeated_ids).select("row.*")
    return unique_docs.union(repeated_docs.dropDuplicates([doc_id, text]))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingles, offsets = build_shingle_sets(batch, similarity.shingle_words)
        sketches = compute_similarity_sketches(
            shingles, offsets, similarity.bands * similarity.band_size
        )
        keys = compute_band_keys(sketches, similarity.bands).view(np.int64).ravel()
        return [
            np.diff(offsets),
            [
                xxhash.xxh3_128_digest(hashes)
                for hashes in np.split(shingles, offsets[1:-1])
            ],
            to_list_array(keys, np.arange(len(offsets)) * similarity.bands),
        ]

    output_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return annotate(texts, "text", output_schema, sketch_batch, keep=["node"])


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list:
        shingles, offsets = build_shingle_sets(batch, similarity.shingle_words)
        return [to_list_array(shingles.view(np.int64), offsets)]

    return annotate(
        texts, "text", "shingles array<bigint>", shingle_batch, keep=["node"]
    ).distinct()


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest-id document for each shingle set, and edges to it from its duplicates."""
    id_ranges = sketches.groupBy("fingerprint").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    joined = join_lookup(
        sketches, id_ranges.filter("first < last").drop("last"), ["fingerprint"]
    )
    representatives = joined.filter("first IS NULL OR node = first")
    return representatives, joined.filter("node > first").select("node", "first")


def _find_near_duplicate_edges(
    texts: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that yield the same components as all similar pairs within the LSH buckets."""
    bucketed = representatives.select("node", F.explode("buckets").alias("bucket"))
    buckets = bucketed.groupBy("bucket").agg(
        F.min("node").alias("partner"), F.max("node").alias("last")
    )
    joined = join_lookup(
        bucketed, buckets.filter("partner < last").drop("last"), ["bucket"]
    )
    members = stage(joined.filter("partner IS NOT NULL"))
    shingle_sets = stage(
        _compute_shingle_sets(semi_join(texts, members.select("node")), similarity)
    )

    candidate_pairs = members.filter("node > partner")
    components = connected_components(
        _verify_pairs(candidate_pairs, shingle_sets, similarity.percent)
    )
    labelled = _with_components(candidate_pairs, components)
    bucket_stats = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved_nodes = semi_join(
        candidate_pairs, bucket_stats.filter("mixed").select("bucket")
    ).select("node")
    unresolved_sets = _with_components(
        semi_join(shingle_sets, unresolved_nodes), components
    )
    postings = overlap_bounds.build_prefix_postings(unresolved_sets, similarity.percent)
    return _resolve_candidate_pairs(
        materialize(postings), components, shingle_sets, similarity.percent
    )


def _resolve_candidate_pairs(
    postings: DataFrame, edges: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Extend ``edges`` with the candidate pairs from the postings that pass verification.

    While many candidates remain, only pivot pairs are verified: each new edge merges two
    components, which eliminates all candidate pairs between them.
    """
    while True:
        candidates = materialize(overlap_bounds.filter_candidate_postings(postings))
        avg_pairs = candidates.agg(F.avg("outsiders")).first()[0]
        if avg_pairs is None:
            return edges
        if avg_pairs <= _PAIRS_PER_POSTING:
            break
        new_edges = materialize(
            _verify_pairs(overlap_bounds.pivot_pairs(candidates), shingle_sets, percent)
        )
        if new_edges.isEmpty():
            break
        edges = connected_components(edges.union(new_edges))
        non_pivots = candidates.filter("node <> pivot.node").select(
            "shingle", "node", "size", "reach"
        )
        postings = _with_components(non_pivots, edges)
    return edges.union(
        _verify_pairs(overlap_bounds.remaining_pairs(candidates), shingle_sets, percent)
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the (``node``, ``partner``) pairs whose exact Jaccard similarity meets the threshold.

    Both sides of each join come directly from a shuffle, so Spark can split a skewed partner's
    pairs across tasks.
    """
    joined = (
        pairs.select("node", "partner")
        .distinct()
        .join(shingle_sets.toDF("node", "own"), "node")
        .join(shingle_sets.toDF("partner", "other"), "partner")
    )
    overlap = "bigint(size(array_intersect(own, other)))"
    is_similar = (
        f"{100 + percent} * {overlap} >= {percent} * (bigint(size(own)) + size(other))"
    )
    return joined.filter(is_similar).select("node", "partner")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(df, components, ["node"])
    return joined.withColumn("component", F.coalesce("component", "node"))
