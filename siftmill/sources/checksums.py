"""Checksum manifests for verifying the integrity of saved models."""

import hashlib
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when, evaluate_once
from siftmill.functions.json_values import is_json_string, json_object, decode_utf8
from siftmill.runtime import broadcast_if_small, collect_bounded, materialize
from siftmill.sources.files import read_state, scan_data_files, write_json

MANIFEST_SUFFIX = ".sha256"
MAX_MODEL_FILES = 100_000
LEGACY_HASH_FUNCTIONS = {"sha1": F.sha1, "md5": F.md5}

log = logging.getLogger(__name__)


class ChecksumMismatch(Exception):
    """Raised when a saved model's checksum does not match its manifest."""


def _parse_expected_checksums(manifests: DataFrame) -> DataFrame:
    """Parse each sidecar manifest into (file_path, checksum, algorithm) for the file it describes."""
    path = F.col("file_path")
    checksum = F.col("manifest.checksum")
    manifest = evaluate_once(
        json_object(decode_utf8(F.col("content")), "checksum variant, algorithm string")
    )
    return manifests.select(path, manifest.alias("manifest")).select(
        F.left(path, F.length(path) - len(MANIFEST_SUFFIX)).alias("file_path"),
        F.when(is_json_string(checksum), checksum.cast("string")).alias("checksum"),
        F.coalesce("manifest.algorithm", F.lit("sha256")).alias("algorithm"),
    )


def _compute_digests(files: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Compute each file's size and SHA-256, plus a legacy digest where ``expected_df`` requires one.

    If there are too many legacy manifests to broadcast, all digests are computed for every file, which is cheaper than
    shuffling file contents.
    """
    content = F.col("content")
    legacy_df = expected_df.where(F.col("algorithm").isin(*LEGACY_HASH_FUNCTIONS)).drop(
        "checksum"
    )
    legacy_digests = {
        name: hash_fn(content) for name, hash_fn in LEGACY_HASH_FUNCTIONS.items()
    }
    if (broadcast_df := broadcast_if_small(legacy_df)) is not legacy_df:
        files = files.join(broadcast_df, "file_path", "left")
        legacy_digests = {
            name: F.when(F.col("algorithm") == name, digest)
            for name, digest in legacy_digests.items()
        }
    columns = {
        "size_bytes": F.length(content).cast("bigint"),
        "sha256": F.sha2(content, 256),
        **legacy_digests,
    }
    return files.select(
        "file_path", *(column.alias(name) for name, column in columns.items())
    )


def verify_files(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Verify each file against its sidecar manifest, setting status to 'ok', 'mismatch' or 'unverified'.

    Each file is read once and hashed map-side, so only digests and paths are shuffled.
    """
    expected_df = materialize(_parse_expected_checksums(manifests))
    digest = case_when(
        (F.col("algorithm") == name, F.col(name))
        for name in ("sha256", *LEGACY_HASH_FUNCTIONS)
    )
    is_match = F.col("checksum") == digest
    status = case_when([(is_match, "ok"), (~is_match, "mismatch")], "unverified").alias(
        "status"
    )
    return (
        _compute_digests(files, expected_df)
        .join(expected_df, "file_path", "left")
        .select("file_path", "size_bytes", "sha256", status)
    )


def _folder_checksum(spark: SparkSession, folder: str) -> tuple[str, int]:
    """Return a SHA-256 over the paths and digests of a folder's files, and their total size in bytes."""
    digests = scan_data_files(spark, folder).select(
        "file_path", F.sha2("content", 256), F.length("content")
    )
    files = sorted(collect_bounded(digests, MAX_MODEL_FILES, "files in a model"))
    listing = "".join(f"{digest}  {path}\n" for path, digest, _ in files)
    return hashlib.sha256(listing.encode()).hexdigest(), sum(
        size for _, _, size in files
    )


def write_manifest(spark: SparkSession, folder: str) -> str:
    """Write a model folder's manifest to ``<folder>.sha256`` and return the checksum."""
    checksum, size = _folder_checksum(spark, folder)
    manifest = {
        "checksum": checksum,
        "algorithm": "sha256",
        "file": folder.rpartition("/")[2],
        "size_bytes": size,
        "created_at": datetime.now(UTC).isoformat(),
    }
    write_json(spark, folder + MANIFEST_SUFFIX, manifest)
    return checksum


def verify_folder(spark: SparkSession, folder: str) -> bool:
    """Return True if a model folder matches its manifest, or False if it has no readable manifest.

    Raises ``ChecksumMismatch`` if the checksums differ.
    """
    expected = read_state(spark, folder + MANIFEST_SUFFIX).get("checksum")
    if expected is None:
        log.warning("%s has no readable manifest and is used unverified.", folder)
        return False
    if _folder_checksum(spark, folder)[0] != expected:
        raise ChecksumMismatch(f"{folder} does not match its manifest.")
    return True
