"""Pipeline from raw documents to packed training sequences: toxicity, quality, line dedup, near dedup and packing.

Each stage takes a session, the previous stage's output, and the directory containing the ``documents`` and
``labels`` tables used to train the classifiers. All stages but the last return exactly the ``documents`` columns.
Every stage processes texts of any length without truncation, and handles nulls, duplicate rows and empty input as
described in its operator's docstring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill import cli
from siftmill.llm import jobs
from siftmill.llm.line_dedup import drop_repeated_lines
from siftmill.llm.minhash import drop_near_duplicates
from siftmill.llm.quality_classifier import with_quality
from siftmill.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from siftmill.llm.toxicity import with_toxicity
from siftmill.runtime import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including those with no words.

    A single toxic sentence rejects the whole document, regardless of its length.
    """
    scored_df = with_toxicity(
        docs.select(*DOCUMENT_COLUMNS), jobs.toxicity_model(spark, sf_dir)
    )
    return scored_df.where(F.col("toxicity.score") < jobs.TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose full text is classified above the junk grade. Documents with no words count as junk."""
    scored_df = with_quality(
        docs.select(*DOCUMENT_COLUMNS),
        jobs.quality_model(spark, sf_dir),
        min_grade=jobs.TAINTED,
    )
    return scored_df.where("quality.kept").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents, regardless of document length.

    No documents are dropped. ``n_chars`` is recomputed when the text changes.
    """
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles over the full text)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into windows that preserve the source mix, and return the segments with their token ids.

    Long documents span multiple windows.
    """
    return jobs.pack_windows(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_junk),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage writes Parquet to its own new subdirectory of ``output``, and the next stage reads it back.
    ``output`` defaults to a new directory under ``spark.checkpoint.dir``. Existing data is never overwritten.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(
            f"{output_dir}/{name}"
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
