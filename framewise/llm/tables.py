"""Corpus tables in a data directory, each stored as ``<name>.parquet`` (a file or directory)."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Binary labels for a subset of documents: quality = 1 means good, toxic = 1 means toxic.
    "labels": "doc_id long, quality int, toxic int",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `CORPUS_SCHEMAS`."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
