"""Group near-duplicate documents by the Jaccard similarity of their shingle sets.

1. Each text is sketched once. Documents with identical sets collapse into one *node*, so a million
   copies cost no more than one.
2. Nodes whose MinHash signatures match in a band share an LSH bucket.
3. Bucket members are connected to the bucket's centre, forming a *star* graph, rather than pairwise.
   Each edge is verified against the full sets before it is used.
4. Two members may match each other but not the centre. If a star still spans several components, the
   members outside the centre's component are compared exactly, in partitions of bounded size, and each
   task emits only edges that merge two components. Nothing is capped, and no edge within a bucket that
   would change a group is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from firmatlas.llm.arrays import matrix_to_list_array
from firmatlas.llm.minhash import OnePermutationHasher, ShingleSets, intersection_size
from firmatlas.llm.tasks import map_text_chunks, iter_text_chunks, to_utf8_bytes
from firmatlas.operators.components import connected_components_by_min_id
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize, materialize_with_count, scratch_scope

# Approximate member and shingle counts per partition when splitting a large bucket or star.
PART_MEMBERS = 256
SHINGLES_PER_PART = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    They fail to share a bucket with probability ``(1 - similarity ** rows_per_band) ** bands``: by default
    one in eight million pairs at 80%, and far fewer above that. A lower ``percent`` needs more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows_per_band: int = 5

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets of the given sizes that share ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (smallest reachable ID) and ``kept``.

    A text shorter than a shingle is treated as a single shingle. A null or blank text has an empty
    set and matches nothing. Rows are deduplicated by ``doc_id``, keeping the text with the most
    shingles. Rows with a null ``doc_id`` are dropped; other columns are ignored.
    """
    return _assign_duplicate_groups(docs, config).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row, with all columns, per group from `group_near_duplicates`: the one with the smallest ID.

    Rows with a null ``doc_id`` belong to no group and are all retained.
    """
    kept_keys = (
        _assign_duplicate_groups(docs, config)
        .filter("kept")
        .select("doc_id", "text_hash")
    )
    tiebreak_cols = [
        docs[i]
        for i, field in enumerate(docs.schema)
        if field.name != "text"
        and isinstance(field.dataType, AtomicType)
        and field.dataType != VariantType()
    ]
    distinct_docs = docs.groupBy("doc_id", xxhash64("text").alias("text_hash")).agg(
        min_by(struct("*"), struct(*tiebreak_cols)).alias("row")
    )
    deduplicated = distinct_docs.join(
        kept_keys, ["doc_id", "text_hash"], "left_semi"
    ).select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    with scratch_scope() as scope:
        sketches = materialize(_compute_sketches(texts, config))
        canonical_doc = F.min(
            struct(col("doc_id").alias("node"), "text_hash", "size", "buckets")
        ).alias("holder")
        nodes = sketches.filter("size > 0").groupBy("fingerprint").agg(canonical_doc)
        nodes = materialize(nodes.select("fingerprint", "holder.*"))

        components = _with_components(
            nodes.select("node", "fingerprint"), _cluster_nodes(nodes, texts, config)
        )
        grouped = join_lookup(
            sketches.drop("buckets"),
            materialize(components),
            "fingerprint",
            spread_by=["doc_id"],
        )
        component_id = coalesce("component", "doc_id")
        return scope.keep(
            grouped.select(
                "doc_id",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
                "text_hash",
            )
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set ``size``, 128-bit set ``fingerprint`` and LSH ``buckets``."""
    hasher = OnePermutationHasher(config.bands, config.rows_per_band)

    def sketch(chunk: list[bytes]) -> pa.Array:
        sets = ShingleSets(chunk, config.shingle_words)
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets.each()), pa.binary())
        columns = [sets.sizes, fingerprints, matrix_to_list_array(hasher.buckets(sets))]
        return pa.StructArray.from_arrays(columns, ["size", "fingerprint", "buckets"])

    sketched = texts.withColumn(
        "sketch",
        map_text_chunks(
            sketch, "size bigint, fingerprint binary, buckets array<bigint>"
        ),
    )
    largest_sketch = F.max(
        struct("sketch.size", "text_hash", "sketch.fingerprint", "sketch.buckets")
    )
    return (
        sketched.groupBy("doc_id")
        .agg(largest_sketch.alias("sketch"))
        .select("doc_id", "sketch.*")
    )


def _cluster_nodes(
    nodes: DataFrame, all_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    stars = materialize(
        _assign_bucket_centres(materialize(_find_candidate_buckets(nodes)))
    )
    texts = all_texts.withColumnRenamed("doc_id", "node").dropDuplicates(
        ["node", "text_hash"]
    )
    candidate_nodes = nodes.join(stars, "node", "left_semi")
    texts = materialize(
        texts.join(candidate_nodes, ["node", "text_hash"], "left_semi").drop(
            "text_hash"
        )
    )

    # One edge per node, to the centre it shares the most buckets with, resolves nearly all groups.
    nearest_centre = max_by("centre", struct("buckets", "centre")).alias("b")
    edges = (
        stars.filter("node <> centre")
        .groupBy(col("node").alias("a"))
        .agg(nearest_centre)
    )
    components = connected_components_by_min_id(_verify_edges(edges, texts, config))

    members, count = materialize_with_count(
        _filter_unresolved_stars(_with_components(stars.drop("buckets"), components))
    )
    if not count:
        return components
    tasks = _build_comparison_tasks(
        materialize(_prune_unmatchable_members(members, texts, config))
    ).join(texts, "node")
    extra_edges = tasks.groupBy("centre", "pair").applyInArrow(
        lambda task: _find_spanning_edges(task, config), "a bigint, b bigint"
    )
    return connected_components_by_min_id(
        extra_edges.union(components.select("node", "component"))
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, with each bucket's partition count in ``parts``.

    A node's ``centrality`` is the number of other members, summed over all its buckets.
    """
    memberships = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        memberships.groupBy("bucket").count().filter("count > 1")
    )
    return join_lookup(memberships, shared_buckets, "bucket", "inner").select(
        *memberships.columns,
        ceil(col("count") / PART_MEMBERS).alias("parts"),
        F.sum(col("count") - 1).over(Window.partitionBy("node")).alias("centrality"),
    )


def _assign_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``centre`` of each of its buckets and count the ``buckets`` per pair.

    The centre is the member with the highest centrality, which among edited copies tends to be the original.
    """
    centres = members.groupBy("bucket", "parts").agg(
        max_by("node", struct("centrality", "node")).alias("centre")
    )
    replicated = centres.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    salted = members.withColumn("part", pmod(xxhash64("node"), "parts"))
    return (
        salted.join(replicated, ["bucket", "part"])
        .groupBy("centre", "node", "size")
        .agg(F.count("*").alias("buckets"))
    )


def _filter_unresolved_stars(members: DataFrame) -> DataFrame:
    """Return the members of stars spanning several components, flagging those ``outside`` the centre's component."""
    stars = members.groupBy("centre").agg(
        F.max(when(col("node") == col("centre"), col("component"))).alias("central"),
        (F.min("component") != F.max("component")).alias("divided"),
    )
    # Materializing the stars lets adaptive query execution also split those that are too small to be salted.
    joined = join_lookup(
        members, materialize(stars.filter("divided")), "centre", "inner"
    )
    return joined.select(
        *members.columns, (col("component") != col("central")).alias("outside")
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members whose upper bound on similarity is below the threshold.

    A shingle unique to one member cannot appear in any intersection. This rules out, without pairwise
    comparison, the many documents that share only boilerplate or are too heavily edited.
    """

    def hash_shingles(chunk: list[bytes]) -> pa.Array:
        sets = ShingleSets(chunk, config.shingle_words)
        return pa.ListArray.from_arrays(
            sets.bounds.astype(np.int32), sets.hashes.view(np.int64)
        )

    unshared_counts = (
        texts.join(members, "node", "left_semi")
        .select(
            "node",
            explode_outer(map_text_chunks(hash_shingles, "array<bigint>")).alias(
                "shingle"
            ),
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    pruned = members.join(unshared_counts, "node", "left").filter(
        config.is_met(max_overlap, col("size"), max_overlap)
    )
    return pruned.drop("count")


def _build_comparison_tasks(members: DataFrame) -> DataFrame:
    """Assign each member to a partition (``part``) of its star and replicate it to each ``pair`` to be compared.

    Members of the centre's component get separate partitions, which are not compared with each other.
    The cost therefore stays linear for a million near duplicates with only a few outside members.
    """
    load = greatest(lit(1 / PART_MEMBERS), col("size") / SHINGLES_PER_PART)
    star_loads = members.groupBy("centre").agg(
        F.sum(when(col("outside"), load)).alias("outer_load"),
        F.sum(when(col("outside"), 0).otherwise(load)).alias("inner_load"),
        F.count("*").alias("members"),
    )
    partition_counts = star_loads.filter("outer_load > 0 AND members > 1").selectExpr(
        "centre",
        "ceil(outer_load) AS outer_parts",
        "IF(outer_load + inner_load <= 1, 0, ceil(inner_load)) AS inner_parts",
    )
    outer_parts = col("outer_parts")
    inner_parts = col("inner_parts")
    node_hash = xxhash64("node")
    in_outer_part = col("outside") | (inner_parts == 0)
    part = when(in_outer_part, pmod(node_hash, outer_parts)).otherwise(
        outer_parts + pmod(node_hash, inner_parts)
    )
    partners = sequence(
        lit(0), outer_parts + when(in_outer_part, inner_parts).otherwise(0) - 1
    )
    return (
        join_lookup(members, materialize(partition_counts), "centre", "inner")
        .select(
            "centre",
            "node",
            "component",
            "outside",
            part.alias("part"),
            explode(partners).alias("partner"),
        )
        .withColumn("pair", sort_array(array("part", "partner")))
    )


def _find_spanning_edges(task: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each ``outside`` member with all members of the task and return the edges that merge components."""
    sets = ShingleSets(to_utf8_bytes(task["text"]), config.shingle_words)
    distinct_hashes, shingle_ids = np.unique(sets.hashes, return_inverse=True)
    nodes = task["node"].to_numpy()
    components = task["component"].to_numpy()
    in_lower_part = task["part"].to_numpy() <= task["partner"].to_numpy()
    edges = []
    for member_idx in np.flatnonzero(task["outside"].to_numpy() & in_lower_part):
        has_shingle = np.zeros(len(distinct_hashes), bool)
        has_shingle[
            shingle_ids[sets.bounds[member_idx] : sets.bounds[member_idx + 1]]
        ] = True
        overlaps = np.add.reduceat(has_shingle.take(shingle_ids), sets.bounds[:-1])
        is_match = config.is_met(overlaps, sets.sizes[member_idx], sets.sizes) & (
            components != components[member_idx]
        )
        merged_components, first_match_idx = np.unique(
            components[is_match], return_index=True
        )
        edges += [
            (nodes[member_idx], match) for match in nodes[is_match][first_match_idx]
        ]
        components = np.where(
            np.isin(components, merged_components), components[member_idx], components
        )
    return pa.table(
        dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T, strict=True))
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _verify_edges(
    edges: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the edges ``(a, b)`` whose full shingle sets meet the similarity threshold.

    Texts are shuffled instead of shingle sets because they are smaller.
    """

    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        pair_sizes = []
        for left_texts in iter_text_chunks(left):
            right_texts = to_utf8_bytes(right.slice(len(pair_sizes), len(left_texts)))
            distinct_texts = list({*left_texts, *right_texts})
            sets = dict(
                zip(
                    distinct_texts,
                    ShingleSets(distinct_texts, config.shingle_words).each(),
                    strict=True,
                )
            )
            for left_set, right_set in zip(
                map(sets.get, left_texts), map(sets.get, right_texts), strict=True
            ):
                pair_sizes.append(
                    (
                        intersection_size(left_set, right_set),
                        len(left_set),
                        len(right_set),
                    )
                )
        return pa.array(config.is_met(*np.array(pair_sizes).T))

    # Both sides of both joins are freshly shuffled, so adaptive query execution can split a high-degree centre.
    with_a_text = edges.join(texts.selectExpr("node AS a", "text AS a_text"), "a")
    with_both_texts = with_a_text.join(
        texts.selectExpr("node AS b", "text AS b_text"), "b"
    )
    return with_both_texts.filter(
        arrow_udf(is_similar, "boolean")("a_text", "b_text")
    ).select("a", "b")
