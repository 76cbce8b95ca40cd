"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its output is materialized
as Parquet in the shared scratch folder and read back as the next stage's `docs`, so losing an executor only
affects the running stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmart.llm import decontamination, language, lines, simhash
from stationmart.llm.documents import materialize_with_shuffle_cleanup
from stationmart.llm.queries import read_corpus_table, sequence_layout
from stationmart.sources.scratch import release


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language models on the `lang` labels and drop documents that match none of them.

    Texts that are null, empty or contain no letters are dropped. A null `lang` alone does not drop a document,
    even if there are no labeled rows to fit on.
    """
    return language.filter_by_language_score(docs, language.fit_languages(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and update `n_chars`.

    No rows are dropped. The next stage treats documents that end up empty as duplicates of each other.
    """
    cleaned = lines.drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return cleaned.select(output_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and its offset within that sequence."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the sequence layout of the remaining documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
