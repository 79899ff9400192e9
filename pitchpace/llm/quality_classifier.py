"""Classify document quality by perplexity under a Kneser-Ney model trained on trusted text.

One model covers all languages. Each language gets its own threshold, since perplexities of
different languages are not comparable. A null language is treated as a separate language.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, concat, lit, xxhash64

from pitchpace.llm.kneser_ney import NgramModel
from pitchpace.llm.ngram_scoring import JoinSettings, score_perplexity
from pitchpace.llm.order_statistics import value_at_rank
from pitchpace.operators.joins import broadcast_if_small
from pitchpace.operators.quantiles import nearest_rank
from pitchpace.scratch import saved

MAX_TRUSTED_DOCUMENTS = 2500


def select_trusted_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int | None = MAX_TRUSTED_DOCUMENTS,
) -> DataFrame:
    """Return documents where every label has ``quality`` 1 and none has ``toxic`` 1.

    The result is limited to the ``max_documents`` ids with the smallest hashes. Pass ``None`` for
    no limit.
    """
    is_trusted = col("quality").eqNullSafe(1) & ~col("toxic").eqNullSafe(1)
    ids = (
        labels.groupBy("doc_id")
        .agg(bool_and(is_trusted).alias("is_good"))
        .filter("is_good")
    )
    if max_documents is not None:
        ids = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    ids = broadcast_if_small(saved(ids.select("doc_id")))
    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")


def classify_by_perplexity(
    docs: DataFrame,
    model: NgramModel,
    keep_quantile: float = 0.9,
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Return the output of ``score_perplexity`` with ``threshold`` and ``kept`` columns added.

    ``threshold`` is the exact ``keep_quantile`` of perplexity within the row's language, and ``kept``
    is true for rows at or below it. Tied rows get the same result, and a language's only row is
    always kept.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    scores = saved(score_perplexity(docs, model, settings))
    keyed_scores = scores.withColumn(
        "lang_key", coalesce(concat(lit("="), "lang"), lit(""))
    )
    rank = nearest_rank(Fraction(keep_quantile).limit_denominator(), col("n_values"))
    thresholds = saved(value_at_rank(keyed_scores, ["lang_key"], "perplexity", rank))
    return keyed_scores.join(broadcast_if_small(thresholds), "lang_key").select(
        *scores.columns,
        col("cutoff").alias("threshold"),
        (col("perplexity") <= col("cutoff")).alias("kept"),
    )
