"""Near-duplicate detection with b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010).

1. Documents with identical shingle sets are collapsed into one node.
2. Locality-sensitive hashing (LSH) assigns nodes to buckets by bands of MinHash values.
3. Within a bucket, Jaccard similarity is estimated from popcounts on the packed low bits of the MinHash values.
   Pairs that may reach the threshold are merged into candidate clusters.
4. Full shingle sets are loaded only for clustered nodes and used to verify the matches within each cluster.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.functions.vectors import to_list_array
from siftmill.llm.components import connected_components
from siftmill.llm.joins import (
    broadcast_or_salted_join,
    salted_join,
    prefiltered_join,
    row_key,
    split_by_key_bitmap,
)
from siftmill.llm.linking import link_within_groups
from siftmill.llm.sharing import Materializer, settle
from siftmill.llm.texts import (
    HASH_MULTIPLIER,
    TextBuffer,
    segments_to_binary,
    sizes_to_offsets,
    lookup_sorted,
    mix64,
    segment_sums,
    slice_batches,
    ngram_hashes,
)
from siftmill.operators.groups import look_up
from siftmill.runtime import materialize

# A pair is pruned only if its estimated similarity is more than this many standard errors below the threshold.
SAFETY_MARGIN = 5.0
# Texts that share half their shingles match on a third of their MinHash values; a quarter allows for sampling error.
REVISION_MINIMA, REVISION_AGREEMENT = 24, 6


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares none of the 42 bands is three in a million at the threshold
    and two in a billion at 85 percent similarity. ``block_nodes`` and ``block_shingles`` control the work per task
    and do not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    band_rows: int = 6
    bits: int = 2
    block_nodes: int = 256
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if (
            self.permutations % 64
            or not 0 < self.band_rows <= self.permutations
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Permutations must be a multiple of 64 and fill a band; min_percent must be 1 to 100."
            )

    def shingle_sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text that has words, but fewer than ``shingle_words``, yields a single shingle.
        """
        texts = TextBuffer(pc.ascii_lower(column))
        words = texts.words()
        word_hashes = texts.hashes(words)
        shingle_hashes = ngram_hashes(word_hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                sets.append(ngram_hashes(word_hashes[start:end], end - start))
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return sets

    def minima(
        self,
        sets: list[np.ndarray],
        permutations: int | None = None,
        dtype: type = np.uint32,
    ) -> np.ndarray:
        """Compute the MinHash value for each set and permutation. Empty sets get a constant value.

        A 32-bit ``dtype`` is enough for LSH bands. Values that are matched individually need 64 bits.
        """
        permutations = permutations or self.permutations
        offsets = sizes_to_offsets([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        values = np.concatenate(sets).astype(dtype) | 1
        starts = offsets[non_empty]
        multipliers = (
            mix64(
                np.arange(1, permutations + 1, dtype=np.uint64) * HASH_MULTIPLIER
            ).astype(dtype)
            | 1
        )
        minhashes = np.zeros((len(sets), permutations), np.uint64)
        permuted = np.empty_like(values)
        for permutation, multiplier in enumerate(multipliers):
            minhashes[non_empty, permutation] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(minhashes)

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into bit planes of 64-bit words, one plane per bit."""
        planes = [
            np.packbits((minhashes >> bit & 1).astype(np.bool_), axis=1)
            for bit in range(self.bits)
        ]
        return np.stack(planes, axis=1).view(np.uint64)

    def buckets(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, hashed from the full-width MinHash values."""
        num_bands = self.permutations // self.band_rows
        keys = np.arange(num_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix64(
                keys * HASH_MULTIPLIER
                + minhashes[:, row * num_bands : (row + 1) * num_bands]
            )
        return keys.view(np.int64)

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the fraction of matching b-bit values, corrected for random collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ signature, axis=1)
        ).sum(axis=1)
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def min_estimate(self) -> float:
        collision_prob = 0.5**self.bits
        threshold = self.min_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - SAFETY_MARGIN * math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)

    def plausible(self, sketches: pa.StructArray) -> Callable:
        """Return a matcher that filters candidates by estimated Jaccard similarity."""
        packed = np.frombuffer(
            b"".join(sketches.field("signature").to_pylist()), np.uint64
        )
        signatures = packed.reshape(len(sketches), self.bits, -1)
        cutoff = self.min_estimate()
        return lambda probe, candidates: candidates[
            self.estimate(signatures[probe], signatures[candidates]) >= cutoff
        ]

    def confirmed(self, sketches: pa.StructArray) -> Callable:
        """Return a matcher that prefilters by estimated Jaccard similarity, then verifies on the full shingle sets."""
        prefilter = self.plausible(sketches)
        sets = [
            np.frombuffer(item.as_buffer(), np.uint64)
            for item in sketches.field("shingles")
        ]
        sizes = np.array([len(shingles) for shingles in sets])

        def find_matches(probe: int, candidates: np.ndarray) -> np.ndarray:
            candidates = prefilter(probe, candidates)
            if not len(candidates):
                return candidates
            _, found = lookup_sorted(
                sets[probe],
                np.concatenate([sets[candidate] for candidate in candidates]),
            )
            overlap = segment_sums(found, sizes_to_offsets(sizes[candidates]), np.int64)
            return candidates[
                100 * overlap
                >= self.min_percent * (sizes[probe] + sizes[candidates] - overlap)
            ]

        return find_matches


def _compute_signatures(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest (null if empty), signature and LSH buckets."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = settings.shingle_sets(batch["text"])
            minhashes = settings.minima(sets)
            row_offsets = np.arange(len(sets) + 1)
            signatures = settings.signatures(minhashes)
            buckets = settings.buckets(minhashes)
            columns = {
                "row": batch["row"],
                "n_shingles": pa.array(
                    [len(shingles) for shingles in sets], pa.int64()
                ),
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(item) if len(item) else None
                        for item in sets
                    ],
                    pa.binary(),
                ),
                "signature": segments_to_binary(
                    signatures, row_offsets * signatures[0].size
                ),
                "buckets": pa.ListArray.from_arrays(
                    pa.array(row_offsets * buckets.shape[1], pa.int32()),
                    buckets.ravel(),
                ),
            }
            yield pa.RecordBatch.from_pydict(columns)

    row_type = texts.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, n_shingles bigint, digest binary, signature binary, buckets array<bigint>"
    return texts.mapInArrow(sketch_partition, schema)


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, with those buckets listed in ``groups``.

    Buckets with identical members are deduplicated. A node's centrality is the total size of its shared buckets,
    which is highest for the original of many near-duplicates.
    """
    entries = nodes.select("node", F.explode("buckets").alias("group"))
    bucket_stats = entries.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("content")
    )
    by_membership = bucket_stats.where(F.col("size") > 1).groupBy("size", "content")
    buckets = settle(
        by_membership.agg(F.min("group").alias("group"), F.sum("size").alias("company"))
    )
    candidates, _ = split_by_key_bitmap(entries, buckets, "group")
    by_node = broadcast_or_salted_join(candidates, buckets, "group", "node").groupBy(
        "node"
    )
    members = by_node.agg(
        F.collect_list("group").alias("groups"), F.sum("company").alias("centrality")
    )
    return members.join(nodes.select("node", "row", "n_shingles", "signature"), "node")


def _with_shingles(
    members: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Join each member to its text and replace its row key with the full shingle set."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = [
                shingles.tobytes() for shingles in settings.shingle_sets(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(sets, pa.binary())
            )

    with_text = (
        prefiltered_join(texts, members, "row").dropDuplicates(["row"]).drop("row")
    )
    return with_text.mapInArrow(
        shingle_partition,
        with_text.drop("text").schema.toNullable().add("shingles", "binary"),
    )


def _cluster_verified_nodes(
    nodes: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return (node, root) for each node with at least one verified match."""
    members = materialize(_find_bucket_members(nodes))
    node_load = F.lit(1 / settings.block_nodes)
    shingle_load = F.col("n_shingles") / settings.block_shingles
    bucketed = members.select(
        F.explode("groups").alias("group"),
        *("node", "centrality"),
        node_load.alias("load"),
        F.struct("signature").alias("sketch"),
    )
    candidate_clusters = connected_components(
        link_within_groups(bucketed, settings.plausible)
    )
    clustered = materialize(members.drop("groups").join(candidate_clusters, "node"))
    shingled = materialize(_with_shingles(clustered, texts, settings)).select(
        F.col("root").alias("group"),
        *("node", "centrality"),
        F.greatest(node_load, shingle_load).alias("load"),
        F.struct("signature", "shingles").alias("sketch"),
    )
    return connected_components(link_within_groups(shingled, settings.confirmed))


def _assign_components(documents: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return (row, n_shingles, component_id, keeper) per document.

    ``keeper`` is the smallest row key in the component, with null ids sorted last.
    """
    texts = documents.select(row_key().alias("row"), "text")
    sketches = materialize(_compute_signatures(texts, settings))
    first_row = F.min(
        F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row")
    ).alias("first")
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    )
    by_digest = sketches.where(F.col("digest").isNotNull()).groupBy("digest")
    node_columns = {"row": F.col("first.row"), "node": F.monotonically_increasing_id()}
    # Checkpoint so that the nondeterministic node ids stay stable.
    nodes = settle(
        by_digest.agg(F.count("*").alias("size"), first_row, *sketch_aggs).withColumns(
            node_columns
        )
    )
    clustered = settle(
        nodes.select("node", "digest", "first").join(
            _cluster_verified_nodes(nodes, texts, settings), "node"
        )
    )
    cluster_leaders = materialize(
        clustered.groupBy("root").agg(
            F.count("*").alias("size"), F.min("first").alias("leader")
        )
    )
    leader_by_digest = salted_join(
        clustered.select("digest", "root"), cluster_leaders, "root", "digest"
    ).select("digest", "leader")
    canonical_row = F.coalesce("leader", "first")["row"].alias("keeper")
    canonical_by_digest = materialize(
        nodes.join(leader_by_digest, "digest", "left").select(
            "digest", "size", canonical_row
        )
    )
    rows = sketches.select("row", "n_shingles", "digest")
    return (
        salted_join(
            rows.where(F.col("digest").isNotNull()),
            canonical_by_digest,
            "digest",
            "row",
        )
        .unionByName(
            rows.where(F.col("digest").isNull()).withColumn("keeper", F.col("row")),
            allowMissingColumns=True,
        )
        .select(
            "row", "n_shingles", F.col("keeper.doc_id").alias("component_id"), "keeper"
        )
    )


def cluster_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard similarity of
    their shingle sets is at least ``min_percent`` percent. ``component_id`` is the smallest id in the connected
    component, and that document is marked as kept.

    A null text, or one without words, has no shingles and no matches. Texts are compared on all their shingles,
    regardless of length. Duplicate rows each produce an output row, and rows with the same id match only by their
    texts. Null ids sort last. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    is_kept = F.col("row.doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _assign_components(documents, settings).select(
        "row.doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` component, with all its columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated to one.
    """
    keep_flags = (
        _assign_components(documents, settings)
        .groupBy("row", (F.col("row") == F.col("keeper")).alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        keep_flags.where(~F.col("stays") | (F.col("count") > 1))
    )
    keyed_docs = documents.select(
        row_key().alias("row"), F.struct("*").alias("document")
    )
    candidates, unaffected = split_by_key_bitmap(keyed_docs, duplicate_keys, "row")
    deduplicated = candidates.join(
        duplicate_keys.where(~F.col("stays")), "row", "anti"
    ).dropDuplicates(["row"])
    return unaffected.unionByName(deduplicated).select("document.*")


def find_repeated_texts(
    texts: DataFrame,
    materializer: Materializer,
    settings: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Return (key, is_revision) for the (key, text) rows that are duplicated or revise a text with a smaller key.

    A revision shares about half or more of its shingles with that text, regardless of how many other revisions exist.
    Detection uses only a few MinHash values and skips exact verification, which is sufficient for statistics that
    should count each text once.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            minhashes = settings.minima(
                settings.shingle_sets(batch["text"]), REVISION_MINIMA, np.uint64
            )
            yield pa.RecordBatch.from_pydict(
                {"key": batch["key"], "minima": to_list_array(minhashes.view(np.int64))}
            )

    sketches = texts.mapInArrow(sketch_partition, "key bigint, minima array<bigint>")
    distinct_texts = materializer(
        sketches.groupBy("key").agg(
            F.count("*").alias("copies"), F.first("minima").alias("minima")
        )
    )
    entries = distinct_texts.select("key", F.explode("minima").alias("minimum"))
    hash_stats = entries.groupBy("minimum").agg(
        F.count("*").alias("size"), F.min("key").alias("original")
    )
    shared_hashes = materializer(hash_stats.where(F.col("size") > 1))
    candidates, _ = split_by_key_bitmap(entries, shared_hashes, "minimum")
    matches = salted_join(candidates, shared_hashes, "minimum", "key").where(
        F.col("key") > F.col("original")
    )
    match_counts = materializer(matches.groupBy("key", "original").count())
    meets_threshold = F.col("count") >= REVISION_AGREEMENT
    # In a large cluster of revisions, matches are spread over several originals. Map each to the text that it revises.
    parents = (
        match_counts.where(meets_threshold)
        .groupBy("key")
        .agg(F.min("original"))
        .toDF("original", "elder")
    )
    by_parent = look_up(match_counts, parents, ["original"], ["key"], "left").groupBy(
        "key", F.coalesce("elder", "original")
    )
    revisions = by_parent.agg(F.sum("count").alias("count")).where(meets_threshold)
    exact_duplicates = distinct_texts.where(F.col("copies") > 1).select(
        "key", F.lit(False).alias("is_revision")
    )
    repeated_texts = exact_duplicates.unionByName(
        revisions.select("key", F.lit(True).alias("is_revision"))
    )
    return repeated_texts.groupBy("key").agg(F.max("is_revision").alias("is_revision"))
