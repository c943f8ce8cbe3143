"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelmill.llm import language, line_runs, mixing, packing, simhash
from voxelmill.session import work_dir

# Documents whose words speak less clearly for one language than this are rejected.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a recognised language.

    Texts that are null or hold no letter go, and so do texts whose words point
    to no language.  The model learns from the documents' own labels; without
    any label, every text is kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("row"), language.language_column(model)(F.col("text").cast("string")).alias("found"))
    known = (F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)
    return found.filter(known).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that came earlier; ``n_chars`` follows the text."""
    return line_runs.remove_repeated_runs(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_mix(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_target_weights),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents table, each stage's result written to the shared work folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{work_dir(spark, 'corpus')}/{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
