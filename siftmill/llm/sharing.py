"""Helpers for broadcasting objects and checkpointing intermediate results so they survive executor loss."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from siftmill.runtime import materialize

# Computes a DataFrame once and returns the materialized result.
Materializer = Callable[[DataFrame], DataFrame]


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, serializing its class with cloudpickle like task code."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Executors cache it across tasks and do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def settle(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and delete its upstream shuffle files without waiting for garbage collection."""
    checkpointed_df = materialize(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def interim_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of ``settle`` for temporary results. Its checkpoints are deleted when the context exits."""
    checkpoint_paths = []

    def checkpoint(frame: DataFrame) -> DataFrame:
        checkpointed_df = settle(frame)
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    try:
        yield checkpoint
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, checkpoint_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
