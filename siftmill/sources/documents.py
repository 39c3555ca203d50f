"""Reader for processed documents, stored as one JSON file per document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import evaluate_once
from siftmill.functions.json_values import json_object, decode_utf8

DOCUMENT_SCHEMA = """
    doc_id string, source_path string, title string, content string, doc_type string,
    metadata struct<file_name string, file_size bigint, sections array<string>>"""


def read_documents(files: DataFrame) -> DataFrame:
    """Parse each file into a row with file_path, status and the document's fields.

    A file that is not exactly one UTF-8 JSON object has status 'failed' and null fields.
    """
    document = json_object(decode_utf8(F.col("content")), DOCUMENT_SCHEMA)
    status = F.when(F.col("document").isNull(), "failed").otherwise("loaded")
    return files.select("file_path", evaluate_once(document).alias("document")).select(
        "file_path", status.alias("status"), "document.*"
    )
