"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once, and only (length, count) pairs are shuffled. A corpus of T tokens has
fewer than sqrt(2T) + 1 distinct lengths, and all other statistics derive from their suffix sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from panelforge.llm.tasks import store
from panelforge.llm.tokenizing import map_encoded
from panelforge.operators.ordering import add_prefix_sums


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return one row per distinct document length in tokens.

    - ``n_tokens``, ``n_docs``: the length and the number of documents with that length.
    - ``docs_longer``, ``tokens_longer``: the number of longer documents and their total tokens.
    - ``tokens_kept``: the tokens remaining if every document is truncated to this length.
    - ``quantile``: the fraction of documents of at most this length.
    - ``total_docs``, ``total_tokens``: corpus totals, identical in every row.

    Every row is counted regardless of its ID, including duplicates. Null and empty texts have
    length 0, and long texts are not truncated. No EOS token is added. Empty input produces no rows.
    Other columns are ignored.
    """
    lengths_df = map_encoded(
        docs,
        lambda _, encoded: [{"n_tokens": encoded.lengths()}],
        "n_tokens long",
        tokenizer_file,
    )
    counts_df = store(
        lengths_df.groupBy("n_tokens").agg(count("*").alias("n_docs")), "lengths"
    )
    length = col("n_tokens")
    n_docs = col("n_docs")
    total_docs, total_tokens = counts_df.agg(
        F.sum(n_docs), F.sum(length * n_docs)
    ).first()
    total_docs = lit(total_docs).cast("long")
    total_tokens = lit(total_tokens).cast("long")

    suffix_sums = {"docs_longer": n_docs, "tokens_longer": length * n_docs}
    tokens_lost = col("tokens_longer") - length * col("docs_longer")
    return add_prefix_sums(
        counts_df.withColumn("falling", -length), suffix_sums, ["falling"]
    ).select(
        length,
        n_docs,
        *suffix_sums,
        (total_tokens - tokens_lost).alias("tokens_kept"),
        ((total_docs - col("docs_longer")) / total_docs).alias("quantile"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return, per ``share``, the smallest ``n_tokens`` that covers that fraction of documents."""
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError(f"Shares must lie between 0 and 1, unlike {quantiles}")
    exploded_df = _explode_literals(
        histogram, "share", [Decimal(str(q)) for q in quantiles]
    )
    total_docs = col("total_docs")
    candidates_df = exploded_df.filter(
        total_docs - col("docs_longer") >= col("share") * total_docs
    )
    by_quantile = candidates_df.groupBy(col("share").cast("double").alias("share"))
    return by_quantile.agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Compute ``docs_truncated``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``."""
    if any(limit < 0 for limit in context_limits):
        raise ValueError(f"Context limits cannot be negative, unlike {context_limits}")
    length = col("n_tokens")
    limit = col("context_limit")

    def total_above_limit(suffix_sum: Column) -> Column:
        return F.max(when(length > limit, suffix_sum).otherwise(0))

    docs_truncated = total_above_limit(col("docs_longer") + col("n_docs"))
    tokens_lost = (
        total_above_limit(col("tokens_longer") + length * col("n_docs"))
        - limit * docs_truncated
    )
    return (
        _explode_literals(histogram, "context_limit", context_limits)
        .groupBy(limit)
        .agg(
            docs_truncated.alias("docs_truncated"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def _explode_literals(
    histogram: DataFrame, col_name: str, values: Sequence
) -> DataFrame:
    return histogram.withColumn(col_name, explode(array(*map(lit, values))))
