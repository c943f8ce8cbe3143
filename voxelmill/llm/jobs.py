"""The operators of this package bound to a folder of Parquet tables.

Every job takes ``(spark, tables_dir)``.  Tokenizer vocabularies are read from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelmill.llm import collocations, language, licences, line_runs, mixing, packing, posting_lists, repeated_passages, simhash, token_lengths, word_bpe
from voxelmill.sources.tables import Tables


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read("documents")


def document_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact histogram of document lengths in tokens, with the corpus total at every context limit."""
    return token_lengths.token_length_histogram(_documents(spark, tables_dir))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document already has."""
    return line_runs.remove_repeated_runs(_documents(spark, tables_dir))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash over three-word shingles at two bits."""
    return simhash.near_duplicate_groups(_documents(spark, tables_dir), shingle_words=3, max_bits=2)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the training."""
    docs = _documents(spark, tables_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language.language_column(model)("text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies when packed into sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), size=1024, with_ids=False)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages that earlier documents have."""
    return repeated_passages.remove_repeated_passages(_documents(spark, tables_dir), window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(_documents(spark, tables_dir), licences.licence_templates(spark))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth embedding."""
    return posting_lists.nearest_neighbours(Tables(spark, tables_dir).read("embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of the sources at their target weights takes."""
    return mixing.mix_sources(_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids under the word vocabulary and of the text they decode to."""
    texts = word_bpe.decode_documents(word_bpe.encode_documents(_documents(spark, tables_dir)))
    return texts.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(_documents(spark, tables_dir))
