"""Corpus tables and their declared schemas. Each table is a file or directory at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's declared columns and cast them to their declared types. Other columns are pruned.

    Also lowers the session's Arrow batch size for Python tasks, unless it is already configured. The default of
    10,000 documents per batch would use most of a worker's memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    typed_cols = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[name])
    )
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*typed_cols)
