"""Per-task memory usage stays bounded regardless of input size."""

import numpy as np
import pyarrow as pa

from siftmill.operators.retrieval import sharding


def test_shards_have_bounded_size_and_preserve_all_passages():
    passages = pa.record_batch({"number": np.arange(100_000)})
    shards = list(
        sharding._iter_shards(
            iter([passages[:10_000], passages[10_000:90_000], passages[90_000:]])
        )
    )
    assert max(map(len, shards)) <= 20_000
    assert pa.concat_tables(shards)["number"].to_pylist() == list(range(100_000))
