"""A persistent cache of completed fits, so that a long hyperparameter search can resume after an interruption."""

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.sources.files import publish_text, read_state


class ResultCache:
    """Store each result as a small JSON file, written atomically as soon as it is available.

    The cache is keyed by a fingerprint of ``rows`` and ``seed``, so changing either starts an empty cache.
    """

    def __init__(self, folder: str, rows: DataFrame, seed: int):
        row_count, checksum = rows.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))
        ).first()
        self.spark, self.folder = (
            rows.sparkSession,
            f"{folder}/ledger/{self._name([row_count, checksum, seed])}",
        )

    @staticmethod
    def _name(value: object) -> str:
        return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[
            :32
        ]

    def find(self, fit_config: dict) -> dict:
        """Return the cached result for ``fit_config``, or an empty dict if that fit has not completed."""
        return read_state(self.spark, f"{self.folder}/{self._name(fit_config)}.json")

    def record(self, fit_config: dict, **results: object) -> dict:
        publish_text(
            self.spark,
            f"{self.folder}/{self._name(fit_config)}.json",
            json.dumps(fit_config | results),
        )
        return fit_config | results
