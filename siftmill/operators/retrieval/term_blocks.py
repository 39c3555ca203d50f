"""Block-max inverted index. Postings are sorted by term, so a search reads only its own terms and their candidate blocks.

Passages are assigned to numbered blocks. Each file covers one shard and holds one row per term, block and term frequency,
sorted by term, so Parquet's page statistics let a scan skip all other terms. Each row also stores its minimum passage
length, which gives the term's maximum score in the block for any collection statistics at query time
(Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.operators.groups import build_key_filter

BLOCK_BITS = 7
POSITION_KEY = ["strategy", "block", "slot"]
BLOCK_KEY = ["strategy", "term", "block", "tf"]
BLOCK_SCHEMA = "strategy string, term string, block bigint, tf int, min_length int, slots array<tinyint>"
# Tuned for point lookups: small pages, and no dictionary encoding on keys, as the whole dictionary would be read first.
DATA_SKIPPING_OPTIONS = {"parquet.page.row.count.limit": "1024"} | {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("term", "chunk_id", "doc_id")
}


def assign_block_slots(passages: DataFrame, first_block: int = 0) -> DataFrame:
    """Assign each passage a ``block`` and a ``slot`` within it. The IDs are stable only once the result is persisted."""
    numbered = passages.sortWithinPartitions("strategy", "chunk_id").withColumn(
        "slot", F.monotonically_increasing_id()
    )
    block = F.shiftright("slot", BLOCK_BITS) + first_block
    slot = F.col("slot") % (1 << BLOCK_BITS)
    return numbered.withColumns({"block": block, "slot": slot.cast("tinyint")})


def build_term_blocks(postings: DataFrame) -> DataFrame:
    """Invert persisted passages with block, slot and postings into ``BLOCK_SCHEMA`` rows, without a shuffle."""
    aggregations = {"min_length": ("chunk_length", "min"), "slots": ("slot", "list")}

    def invert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_postings = pc.list_flatten(batch["postings"])
            parent_rows = (
                pa.table(batch)
                .drop_columns("postings")
                .take(pc.list_parent_indices(batch["postings"]))
            )
            exploded = parent_rows.append_column(
                "term", flat_postings.field("term")
            ).append_column("tf", flat_postings.field("tf"))
            blocks = exploded.group_by(BLOCK_KEY, use_threads=False).aggregate(
                list(aggregations.values())
            )
            projected = blocks.select(
                [*BLOCK_KEY, *map("_".join, aggregations.values())]
            )
            yield from projected.rename_columns(
                [*BLOCK_KEY, *aggregations]
            ).to_batches()

    inverted = postings.select(*POSITION_KEY, "chunk_length", "postings").mapInArrow(
        invert_partition, BLOCK_SCHEMA
    )
    return inverted.sortWithinPartitions(*BLOCK_KEY)


def lookup_postings(
    blocks: DataFrame, passages: DataFrame, candidate_blocks: DataFrame
) -> DataFrame:
    """Return the ``passages`` in ``candidate_blocks``, each joined with its ``postings`` from ``blocks``."""
    filter_by_block = build_key_filter(candidate_blocks, "block")
    entries = filter_by_block(blocks).select(
        *BLOCK_KEY, F.explode("slots").alias("slot")
    )
    postings = entries.groupBy(*POSITION_KEY).agg(
        F.sort_array(F.collect_list(F.struct("term", "tf"))).alias("postings")
    )
    return (
        filter_by_block(passages)
        .select(*POSITION_KEY, "chunk_id", "doc_id", "chunk_length")
        .join(postings, POSITION_KEY)
        .drop("block", "slot")
    )
