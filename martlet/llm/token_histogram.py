"""Exact token statistics of a corpus from a histogram of document lengths.

Documents are aggregated by encoded length. Everything a training run asks about
lengths then follows from the histogram, which is far smaller than the corpus:
sums over the lengths up to and beyond a context limit give the documents that
fit, quantiles, and the tokens that remain once longer documents are cut.

Null and empty texts have length 0. The running sums are taken within blocks of
lengths and carried over between blocks, so no single task sorts the histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.bpe import count_tokens, vocabulary_path
from martlet.llm.tables import cut_lineage, read_table

#: Lengths per block of the running sums.
BLOCK = 4096


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``(n_tokens, n_docs)`` from a frame with one ``n_tokens`` per document."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame, limits: Sequence[int] | None = None) -> DataFrame:
    """For each of ``limits``, or else every length that occurs, as a context limit:

    - ``n_docs``: documents of just this length
    - ``docs_within``, ``share_within``: documents that fit, and their share, so
      the smallest limit with a share of q is the q-quantile of lengths
    - ``tokens_within``: tokens of the documents that fit
    - ``docs_cut``: longer documents
    - ``tokens_kept``: tokens left when longer documents are cut to the limit
    - ``tokens_lost``: tokens beyond the limit
    """
    if limits is not None:
        asked = histogram.sparkSession.createDataFrame([(n, 0) for n in limits], "n_tokens long, n_docs long")
        histogram = histogram.unionByName(asked).groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    histogram = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    totals = histogram.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
    # One row per block of lengths: a few hundred for documents of a million tokens.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = totals.select(
        "block",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    within = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    docs_within = F.col("docs_before") + F.sum("n_docs").over(within)
    tokens_within = F.col("tokens_before") + F.sum("tokens").over(within)
    sums = histogram.join(carried, "block").select(
        "n_tokens", "n_docs", "all_docs", "all_tokens", docs_within.alias("docs_within"), tokens_within.alias("tokens_within")
    )
    docs_cut = F.col("all_docs") - F.col("docs_within")
    kept = F.col("tokens_within") + docs_cut * F.col("n_tokens")
    if limits is not None:
        sums = sums.where(F.col("n_tokens").isin(list(limits)))
    return sums.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        "docs_within",
        F.try_divide("docs_within", "all_docs").alias("share_within"),
        "tokens_within",
        docs_cut.alias("docs_cut"),
        kept.alias("tokens_kept"),
        (F.col("all_tokens") - kept).alias("tokens_lost"),
    )


def token_count_table(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals, quantiles and truncated totals of the ``documents`` table
    for every context limit."""
    docs = read_table(spark, source_dir, "documents")
    lengths = docs.select(count_tokens(F.col("text"), vocabulary_path(tokenizer_dir)).alias("n_tokens"))
    # Encoding is the cost here: the histogram is kept, as it is read twice.
    return context_limits(cut_lineage(length_histogram(lengths)))
