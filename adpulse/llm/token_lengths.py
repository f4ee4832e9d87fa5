"""Exact histogram of encoded document lengths, and what it says about every context limit.

The corpus is encoded once. From then on only the histogram is used, which has one row per distinct
length: sums over its longer end answer, for each limit, how many documents and tokens exceed it, how
many tokens are left when documents are cut there, and which quantile it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.encoding import default_tokenizer, encoder

#: Lengths whose sums are formed together before the blocks are added up.
BLOCK = 4096
#: Context limits in common use, from 512 to 131,072.
USUAL_LIMITS = tuple(2**k for k in range(9, 18))


def length_histogram(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Columns n_tokens and n_docs: how many documents have each encoded length. A null text has length 0."""
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(path).ids
        for batch in batches:
            lengths, counts = np.unique([len(ids(x.as_py())) for x in batch.column(0)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64()), pa.array(counts, pa.int64())], ["n_tokens", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "n_tokens long, n long")
    return counted.groupBy("n_tokens").agg(F.sum("n").alias("n_docs"))


def context_limits(histogram: DataFrame, limits: Iterable[int] = ()) -> DataFrame:
    """Answers for each length of the histogram taken as a context limit, and for each of the given limits.

    Columns: context_limit; n_docs of exactly this length; docs_over and tokens_over, of longer documents
    with all their tokens; tokens_kept, the corpus total when each document is cut at the limit; and
    share_within, the part of documents that fit whole, so the limit is that quantile of the lengths.
    An empty histogram gives rows for the given limits only, with a null share_within.
    """
    # A length that no document has changes no sum.
    asked = histogram.sparkSession.createDataFrame([(n, 0) for n in limits], "n_tokens long, n_docs long")
    histogram = histogram.select("n_tokens", "n_docs").union(asked).groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    blocks = histogram.withColumn("_block", F.floor(F.col("n_tokens") / BLOCK))
    tokens = F.col("n_docs") * F.col("n_tokens")
    # One row for each block of lengths reaches the only task that sees them all.
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("_block").agg(F.sum("n_docs").alias("_docs"), F.sum(tokens).alias("_tokens"))
    totals = totals.select(
        "_block",
        F.coalesce(F.sum("_docs").over(longer), F.lit(0)).alias("_docs_after"),
        F.coalesce(F.sum("_tokens").over(longer), F.lit(0)).alias("_tokens_after"),
        F.sum("_docs").over(Window.partitionBy()).alias("_all"),
    )
    within = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = blocks.join(totals, "_block").select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        (F.coalesce(F.sum("n_docs").over(within), F.lit(0)) + F.col("_docs_after")).alias("docs_over"),
        (F.coalesce(F.sum(tokens).over(within), F.lit(0)) + F.col("_tokens_after")).alias("tokens_over"),
        "_all",
    )
    all_tokens = histogram.agg(F.coalesce(F.sum(tokens), F.lit(0)).alias("_all_tokens"))
    return over.join(F.broadcast(all_tokens)).select(  # a single row
        "context_limit",
        "n_docs",
        "docs_over",
        "tokens_over",
        (F.col("_all_tokens") - F.col("tokens_over") + F.col("docs_over") * F.col("context_limit")).alias("tokens_kept"),
        (1 - F.col("docs_over") / F.nullif(F.col("_all"), F.lit(0))).alias("share_within"),
    )
