"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input schema, including extra columns. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from framewise.llm.decontamination import find_leaks, split_answers
from framewise.llm.languages import train_language_model
from framewise.llm.lines import dedup_lines
from framewise.llm.packing import pack_documents, word_count
from framewise.llm.simhash import group_near_duplicates
from framewise.llm.tables import read_corpus_table
from framewise.sources.scratch import stage, staging_area

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the lang column and filter out low-scoring documents.

    Texts that are null or contain no letters are dropped. Unlabelled documents can pass, but if no
    document has a lang label, the result is empty. Duplicate rows are kept or dropped together.
    """
    prediction = train_language_model(docs).identify("text")
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line.

    n_chars is recomputed for modified texts. Null or blank texts and rows with a null doc_id pass
    through unchanged. Duplicate rows are modified identically.
    """
    deduped_df = dedup_lines(docs).filter("n_removed = 0 OR n_removed < n_lines")
    text_length = length("document.text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("n_removed") > 0, text_length).otherwise(col("document.n_chars"))
    document = col("document").withField("n_chars", n_chars)
    return deduped_df.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one copy of the document with the smallest doc_id.

    Null and empty texts form one group. Rows with a null doc_id are deduplicated by exact text.
    """
    groups_df = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    duplicates_df = groups_df.filter("doc_id != component_id").select("doc_id")
    deduped_df = docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )
    return deduped_df.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table.

    Null texts are kept. Rows with the same doc_id, including null, are kept or dropped together.
    """
    leaks_df = find_leaks(
        docs, split_answers(read_corpus_table(spark, sf_dir, "benchmark"))
    )
    leak_ids_df = leaks_df.select("doc_id").distinct()
    return docs.join(
        leak_ids_df, docs["doc_id"].eqNullSafe(leak_ids_df["doc_id"]), "left_anti"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences by word count; see `pack_documents` for the schema."""
    return pack_documents(docs, word_count("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack_fn) = STAGES
    with staging_area(spark) as materialize:
        for _, filter_fn in filter_stages:
            docs = materialize(filter_fn(spark, docs, sf_dir))
        return stage(pack_fn(spark, docs, sf_dir))
