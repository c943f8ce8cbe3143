"""Exact histogram of document lengths in tokens, with suffix sums.

The histogram has one row per length that occurs, however many documents
there are, and answers for every context limit how many tokens a corpus
keeps when documents are cut at that limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelmill.llm.tokens import WordCachedEncoder, tokenizer_folder
from voxelmill.session import checkpoint_root

# Lengths per block of the two-level suffix sums.
BLOCK = 1024


def token_length_counts(docs: DataFrame, text_col: str = "text", tokenizers: str | None = None) -> DataFrame:
    """Number of documents of each encoded length: ``n_tokens``, ``n_docs``.

    Null and empty texts have length 0.  An empty input gives no rows.
    """
    folder = tokenizer_folder(tokenizers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordCachedEncoder(folder)
        for batch in batches:
            lengths = [len(encoder.encode(text)) // 4 for text in batch.column(0).to_pylist()]
            values, counts = np.unique(np.array(lengths, dtype=np.int64), return_counts=True)
            yield pa.record_batch([pa.array(values), pa.array(counts.astype(np.int64))], ["n_tokens", "n_docs"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def token_length_histogram(docs: DataFrame, text_col: str = "text", tokenizers: str | None = None) -> DataFrame:
    """One row per occurring length, with what a context limit of that length means.

    Columns: ``n_tokens``, ``n_docs``; ``docs_longer`` and ``tokens_longer``, the
    documents above the length and their tokens; ``tokens_kept``, the corpus
    total when every document is cut at the length; ``docs_within``, the share
    of documents that fit it whole.  Suffix sums are taken within blocks of
    lengths and over the blocks' totals, so no task holds the whole histogram.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    checkpoint_root(docs.sparkSession)
    # Read twice below; without this, so would the texts be.
    counts = (
        token_length_counts(docs, text_col, tokenizers).withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).checkpoint())
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        counts.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
            F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
            F.sum("d").over(everything).alias("all_docs"),
            F.sum("t").over(everything).alias("all_tokens"),
        )
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.join(blocks, "block")
        .withColumn("docs_longer", F.col("later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.col("later_tokens") + F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .select(
            "n_tokens", "n_docs", "docs_longer", "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_kept"),
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("docs_within"),
        )
    )


def tokens_within_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Corpus totals when documents are cut at each of ``limits``: ``context_limit``, ``tokens_kept``."""
    totals = histogram.agg(*[
        F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("n_docs")), F.lit(0)).alias(f"l{i}")
        for i, limit in enumerate(limits)
    ])
    pairs = F.array(*[
        F.struct(F.lit(limit).cast("long").alias("context_limit"), F.col(f"l{i}").alias("tokens_kept"))
        for i, limit in enumerate(limits)
    ])
    return totals.select(F.inline(pairs))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that at least each share of documents fits: ``share``, ``n_tokens``."""
    found = histogram.agg(*[
        F.min(F.when(F.col("docs_within") >= share, F.col("n_tokens"))).alias(f"q{i}") for i, share in enumerate(shares)
    ])
    pairs = F.array(*[
        F.struct(F.lit(float(share)).alias("share"), F.col(f"q{i}").alias("n_tokens")) for i, share in enumerate(shares)
    ])
    return found.select(F.inline(pairs))
