"""Text fingerprints using FracMinHash scaled sketches (Irber et al., 2022; based on Broder, 1997).

A fingerprint contains every shingle hash of a text that falls in the lowest fraction of the hash space. Whether a
shingle is kept depends only on that shingle. As a result, an excerpt's sketch is a subset of the full text's sketch,
sketches can be merged by union, and containment can be estimated between texts of very different sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.llm.joins import salted_join, join_skewed_keys
from siftmill.llm.texts import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    TextBuffer,
    mix64,
    iter_text_slices,
    to_utf8_bytes,
)
from siftmill.runtime import materialize

# Small enough for a slice's hashes to fit in the CPU cache.
SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class ScaledSketchConfig:
    """Sketch settings: shingles are ``shingle_bytes`` bytes long and sampled at a rate of one in ``scale``.

    Byte shingles work for scripts with or without spaces between words. A-Z are lowercased, and each run of ASCII
    whitespace is collapsed to one space. A text shorter than ``shingle_bytes`` is treated as a single shingle.
    """

    shingle_bytes: int = 16
    scale: int = 32

    def __post_init__(self):
        if self.shingle_bytes < 1 or self.scale < 1:
            raise ValueError("The shingle length and the scale must be at least 1.")

    @property
    def highest_hash(self) -> int:
        """Inclusive upper bound on the 63-bit hashes kept in the sketch."""
        return (1 << 63) // self.scale - 1

    def _of_slice(self, column: pa.Array) -> pa.StructArray:
        texts = TextBuffer(
            pa.array(
                [b" ".join(text.lower().split()) for text in to_utf8_bytes(column)],
                pa.large_binary(),
            )
        )
        width = self.shingle_bytes
        sizes = np.diff(texts.bounds) - 1
        digests = np.array(
            [xxhash.xxh3_64_intdigest(text) >> 1 for text in texts.parts], np.uint64
        )

        shingle_hashes = np.full(max(texts.bounds[-1] - width, 0), HASH_MULTIPLIER)
        for offset in range(0, width, 8):
            shingle_hashes = mix64(
                shingle_hashes
                ^ texts.octets[offset : offset + len(shingle_hashes)]
                & LOW_BYTE_MASKS[min(width - offset, 8)]
            )
        starts = np.flatnonzero(shingle_hashes <= 2 * self.highest_hash + 1)
        rows = np.searchsorted(texts.bounds, starts, side="right") - 1
        in_bounds = starts + width < texts.bounds[rows + 1]
        short_rows = np.flatnonzero(
            (sizes > 0) & (sizes < width) & (digests <= self.highest_hash)
        )
        rows = np.append(rows[in_bounds], short_rows)
        hashes = np.append(shingle_hashes[starts[in_bounds]] >> 1, digests[short_rows])

        order = np.lexsort((hashes, rows))
        rows = rows[order]
        hashes = hashes[order].view(np.int64)
        is_first = (np.diff(rows, prepend=-1) > 0) | (np.diff(hashes, prepend=-1) != 0)
        list_offsets = pa.array(
            np.searchsorted(rows[is_first], np.arange(len(column) + 1)), pa.int32()
        )
        sketches = pa.ListArray.from_arrays(list_offsets, hashes[is_first])
        return pa.StructArray.from_arrays(
            [digests.view(np.int64), sketches], ["digest", "hashes"]
        )

    def __call__(self, text: Column | str) -> Column:
        """Return a text's fingerprint: its sorted, distinct sampled ``hashes`` and a ``digest`` of the whole text."""

        @F.arrow_udf("digest bigint, hashes array<bigint>")
        def fingerprint(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._of_slice(texts[batch])
                    for batch in iter_text_slices(texts, SLICE_BYTES)
                ]
            )

        return fingerprint(text)

    def coarsen(self, fingerprint: Column) -> Column:
        """Downsample a fingerprint with a smaller scale and the same shingle size, without needing the text."""
        return fingerprint.withField(
            "hashes",
            F.filter(fingerprint.hashes, lambda value: value <= self.highest_hash),
        )


def _overlap_ratio(left: Column, right: Column, denominator_hashes: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left.hashes, right.hashes))
    return F.coalesce(
        F.try_divide(intersection_size, F.size(denominator_hashes)),
        (left.digest == right.digest).cast("double"),
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the ``query`` text's shingles that occur in ``reference``, given their fingerprints.

    With n hashes in ``query``, the standard error is at most 1 / (2 sqrt(n)). If the query text is too short to have
    any hashes, the result is 1 when the texts are equal and 0 otherwise.
    """
    return _overlap_ratio(query, reference, query.hashes)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles, falling back to equality if neither has any hashes."""
    return _overlap_ratio(left, right, F.array_union(left.hashes, right.hashes))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint in hexadecimal as ``digest:hash,hash,...``."""
    return F.concat(
        F.hex(fingerprint.digest),
        F.lit(":"),
        F.array_join(F.transform(fingerprint.hashes, F.hex), ","),
    )


def with_fingerprint(
    documents: DataFrame, sketch: ScaledSketchConfig = ScaledSketchConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, without a shuffle.

    Equal texts get equal fingerprints. A null or blank text has no hashes and the digest of the empty string.
    Fingerprint size grows linearly with text length and is not capped. Duplicate rows and other columns are preserved,
    and an existing ``fingerprint`` column is replaced. Empty input produces empty output.
    """
    return documents.withColumn("fingerprint", sketch("text"))


def compare_texts(
    df: DataFrame,
    other_columns: Sequence[str],
    sketch: ScaledSketchConfig = ScaledSketchConfig(),
) -> DataFrame:
    """Add ``fingerprint``, plus ``<name>_fingerprint`` and ``near_<name>`` for each text column in ``other_columns``.

    ``near_<name>`` is the estimated containment of ``text`` in that column. Existing columns with these names are
    replaced.
    """
    fingerprinted = with_fingerprint(df, sketch).withColumns(
        {f"{name}_fingerprint": sketch(name) for name in other_columns}
    )
    fingerprint = F.col("fingerprint")
    return fingerprinted.withColumns(
        {
            f"near_{name}": estimate_containment(
                fingerprint, F.col(f"{name}_fingerprint")
            )
            for name in other_columns
        }
    )


def merge_fingerprints(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Union the sketches in each group, returning one row per ``hash`` to support arbitrarily large groups."""
    return documents.select(
        *keys, F.explode("fingerprint.hashes").alias("hash")
    ).distinct()


def compute_merged_containment(documents: DataFrame, merged: DataFrame) -> DataFrame:
    """Return (doc_id, containment) per row, estimating each fingerprinted text's containment in the ``merged`` sketch.

    Containment is null for a text without hashes. Duplicate texts are looked up once, and skewed hashes are salted.
    """
    fingerprints = materialize(documents.select("doc_id", "fingerprint.*"))
    distinct_texts = materialize(
        fingerprints.groupBy("digest").agg(
            F.count("*").alias("size"), F.first("hashes").alias("hashes")
        )
    )
    query_hashes = distinct_texts.select("digest", F.explode("hashes").alias("hash"))
    match_counts = (
        join_skewed_keys(
            query_hashes, merged.select("hash").distinct(), "hash", "digest"
        )
        .groupBy("digest")
        .count()
    )
    containment = F.try_divide(F.coalesce("count", F.lit(0)), F.size("hashes")).alias(
        "containment"
    )
    scores = materialize(
        distinct_texts.join(match_counts, "digest", "left").select(
            "digest", "size", containment
        )
    )
    return salted_join(
        fingerprints.select("doc_id", "digest"), scores, "digest", "doc_id"
    ).select("doc_id", "containment")
