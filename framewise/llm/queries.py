"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
)

from framewise.llm.decontamination import find_leaks, split_answers
from framewise.llm.languages import train_language_model
from framewise.llm.lines import dedup_lines
from framewise.llm.main_text import extract_main_text
from framewise.llm.packing import pack_documents, word_count
from framewise.llm.quality import train_quality_model
from framewise.llm.search import quantize, top_k_inner_products
from framewise.llm.simhash import group_near_duplicates
from framewise.llm.substrings import dedup_substrings
from framewise.llm.tables import read_corpus_table
from framewise.llm.training import in_fold
from framewise.llm.warc import Archive, base32_sha1, header_field, parse_page_id
from framewise.operators.relational import ensure_min_partitions
from framewise.sources.scratch import scratch_path

MIN_QUALITY_SCORE = 0.3


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    result = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return result.select("document.doc_id", "n_lines", "n_removed", "document.text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and output text hash."""
    result = dedup_substrings(read_corpus_table(spark, data_dir, "documents"), width=20)
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, n_folds=5)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = ensure_min_partitions(docs).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512, 1024, 2048 or 4096 words and return the placements."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), word_count("text")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    result = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return result.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "repeated_share",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(
        docs, split_answers(read_corpus_table(spark, data_dir, "benchmark"))
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("score").alias("score"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("score").isNotNull().alias("contaminated"),
            coalesce("score", lit(0.0)).alias("score"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=1024).alias("vector")
    )
    return top_k_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id among its near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, n_folds=4)
    prediction = train_language_model(docs.filter(~held_out)).identify("text")
    classified = ensure_min_partitions(docs).select("doc_id", prediction.alias("found"))
    return classified.select("doc_id", held_out.alias("held_out"), "found.*")


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return record metadata."""
    path = scratch_path(spark, "archive")
    Archive.of_pages(
        read_corpus_table(spark, data_dir, "pages"), min_revisit_bytes=0
    ).write(path)
    records = Archive.read(spark, path).records()
    return records.select(
        parse_page_id(header_field("record", "WARC-Record-ID")).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
        header_field("record", "WARC-Type").alias("record_type"),
        parse_page_id(header_field("record", "WARC-Refers-To")).alias("refers_to"),
    )
