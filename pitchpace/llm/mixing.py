"""Mix sources to target weights using Pareto order sampling.

Sizes are word counts. A source's sampling rate is its target divided by its size. The integer part
of the rate is the number of guaranteed copies of each document. The fractional part is sampled
without replacement: each document has an inclusion probability and is ranked by its random odds
divided by its inclusion odds, and a fixed number of documents with the lowest ranks is selected.

A fixed document count only gives a nearly fixed word count when documents are similar in size, so
each source is stratified by size, and each stratum's rounding error is carried over to the next
smaller one. Strata are never sorted: the rank cutoff is found with a histogram.

A null source is treated as a separate source. Texts with no words get only the guaranteed copies.
Rows with the same id and text share a random draw and therefore a rank. If the cutoff falls within
such a tie, only enough of the tied rows are selected to reach the sample size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pitchpace.llm.order_statistics import find_rank_cutoff, rank_with_ties
from pitchpace.llm.texts import WORD_PATTERN, doc_id, row_as_struct, text_or_empty
from pitchpace.operators.joins import broadcast_if_small
from pitchpace.operators.ranking import RANK_COLUMN, with_list_rank
from pitchpace.scratch import saved

# Takes one row per source, with ``source`` and ``source_size``, and adds ``weight``.
WeightFn = Callable[[DataFrame], DataFrame]

# Document sizes within a stratum differ by less than 20%.
_STRATA_PER_DOUBLING = 4
_STRATUM_KEYS = ["source_key", "size_class"]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Assign weights by source name. Sources with zero weight are excluded from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [when(col("source").eqNullSafe(name), w) for name, w in weights.items()]
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return assign_weights


def cyclic_weights(pattern: Sequence[float]) -> WeightFn:
    """Assign weights from ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        index = ((col(RANK_COLUMN) - 1) % len(pattern)).cast("int")
        ranked = with_list_rank(sources, [col("source").asc_nulls_last()])
        return ranked.withColumn("weight", lit(list(pattern))[index]).drop(RANK_COLUMN)

    return assign_weights


def prefer_substantial(row: Column, size: Column) -> Column:
    """Return a length-based preference: 0 when empty, 0.5 at 200 words, then approaching 1."""
    return size / (size + 200)


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    The budget is ``budget_share`` times the total word count, and each document appears at most
    ``max_copies`` times.

    ``preference`` maps a document's row struct and size to a value from 0 to 1, with null treated
    as 0.5. It biases inclusion probabilities within a source without changing the source's total.
    """

    weights: WeightFn
    budget_share: float = 1.0
    max_copies: int = 2
    preference: Callable[[Column, Column], Column] = prefer_substantial
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan, deterministic for given documents and settings regardless of partitioning."""

    _rows: DataFrame
    _sizes: DataFrame
    _strata: DataFrame

    def allocation(self) -> DataFrame:
        """Return the allocation for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.
        """
        sampled_words = (col("copies") * col("size")).alias("taken")
        columns = ["doc_id", "size", "source_size", "target", sampled_words, "copies"]
        return self._with_copies(self._sizes).select(*columns)

    def documents(self) -> DataFrame:
        """Return the sampled rows, each repeated according to its copy count."""
        repeated = array_repeat("row", col("copies").cast("int"))
        return self._with_copies(self._rows).select(inline(repeated))

    def _with_copies(self, df: DataFrame) -> DataFrame:
        joined = df.join(broadcast_if_small(self._strata), _STRATUM_KEYS, "left")
        within_cutoff = _pareto_rank() <= col("cutoff")
        needs_tiebreak = col("n_within") < col("n_tied")
        if self._strata.filter(needs_tiebreak).isEmpty():
            return _with_copy_counts(joined, within_cutoff)
        is_tied = coalesce(
            needs_tiebreak & (_pareto_rank() == col("cutoff")), lit(False)
        )
        row_hash = xxhash64(struct(*df.columns).cast("string"))
        tied = rank_with_ties(
            joined.filter(is_tied), ["doc_id", row_hash], _STRATUM_KEYS
        )
        resolved = _with_copy_counts(tied, col(RANK_COLUMN) <= col("n_within")).drop(
            RANK_COLUMN
        )
        return _with_copy_counts(joined.filter(~is_tied), within_cutoff).unionByName(
            resolved
        )


def plan_mix(docs: DataFrame, settings: MixSettings) -> MixPlan:
    """Plan how many copies of each row to include. ``docs`` must also have a ``source`` column."""
    if settings.budget_share < 0 or settings.max_copies < 1:
        raise ValueError(
            "budget_share must not be negative, and max_copies must be at least 1"
        )
    measured = _measure_documents(docs, settings)
    sizes = saved(measured.drop("row"))
    totals = saved(
        sizes.groupBy("source", *_STRATUM_KEYS).agg(
            count("*").alias("n_documents"),
            F.sum("size").alias("n_words"),
            F.sum(col("size").cast("decimal(10)") * col("preference")).alias(
                "preferred_words"
            ),
        )
    )
    strata = saved(
        _with_sample_sizes(totals, _compute_sampling_rates(totals, settings))
    )
    ranked = sizes.join(
        broadcast_if_small(strata.filter(col("sample_size") > 0)), _STRATUM_KEYS
    )
    ranked = ranked.withColumn("rank", _pareto_rank())
    cutoffs = find_rank_cutoff(
        ranked, [*_STRATUM_KEYS, "sample_size"], "rank", col("sample_size")
    )
    return MixPlan(
        measured,
        sizes,
        saved(strata.join(cutoffs.drop("sample_size"), _STRATUM_KEYS, "left")),
    )


def _with_copy_counts(df: DataFrame, is_sampled: Column) -> DataFrame:
    return df.withColumn("copies", floor("rate") + when(is_sampled, 1).otherwise(0))


def _measure_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = col("size")
    source = col("source").cast("string")
    random_bits = shiftrightunsigned(
        xxhash64(lit(settings.seed), doc_id(), text_or_empty()), 12
    )
    preference = coalesce(settings.preference(col("row"), size), lit(0.5))
    size_class = coalesce(floor(log2(size) * _STRATA_PER_DOUBLING), lit(-1))
    return docs.select(
        row_as_struct(),
        doc_id(),
        source.alias("source"),
        coalesce(concat(lit("="), source), lit("")).alias("source_key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        ((random_bits + 0.5) / 2.0**52).alias("draw"),
    ).select(
        "*",
        size_class.alias("size_class"),
        # Decimal sums are order-independent, so reruns give bit-identical results.
        least(greatest(preference, lit(0)), lit(1))
        .cast("decimal(7, 6)")
        .alias("preference"),
    )


def _compute_sampling_rates(totals: DataFrame, settings: MixSettings) -> DataFrame:
    sources = totals.groupBy("source", "source_key").agg(
        F.sum("n_words").alias("source_size"),
        try_divide(F.sum("preferred_words").cast("double"), F.sum("n_words")).alias(
            "usual"
        ),
    )
    weighted = settings.weights(sources)
    weighted = saved(weighted.withColumn("weight", greatest("weight", lit(0.0))))
    cap = (col("source_size") * settings.max_copies).cast("double")
    words_per_weight = _solve_words_per_weight(weighted, cap, settings.budget_share)
    target = least(cap, words_per_weight * col("weight"))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    columns = [
        "source_key",
        "source_size",
        "usual",
        target.alias("target"),
        rate.alias("rate"),
    ]
    return weighted.select(*columns)


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, budget_share: float
) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    Excess budget from capped sources is redistributed until no further source reaches its cap.
    """
    level = 0.0
    while True:
        capped = level * col("weight") >= cap
        remaining = F.sum("source_size") * budget_share - F.sum(
            when(capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_sample_sizes(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each stratum's expected word count to a sample size in documents.

    Rounding error carries over to the next smaller size class. A source has at most four strata per
    doubling of document size, which bounds the window.
    """
    mean_preference = try_divide(col("preferred_words").cast("double"), "n_words")
    stratum = struct(
        (col("n_words") * _inclusion_probability(mean_preference)).alias(
            "expected_words"
        ),
        (col("n_words") / col("n_documents")).alias("mean_size"),
        "n_documents",
    )

    def round_with_carry(acc: Column, stratum: Column) -> Column:
        quota = acc["owed"] + stratum["expected_words"]
        rounded = F.round(quota / stratum["mean_size"]).cast("long")
        n_docs = least(greatest(rounded, lit(0)), stratum["n_documents"])
        return struct(
            (quota - n_docs * stratum["mean_size"]).alias("owed"), n_docs.alias("taken")
        )

    largest_first = Window.partitionBy("source_key").orderBy(desc("size_class"))
    initial = struct(lit(0.0).alias("owed"), lit(0).cast("long").alias("taken"))
    is_sampled = (col("n_words") > 0) & (col("rate") > floor("rate"))
    sample_size = when(
        is_sampled, aggregate("so_far", initial, round_with_carry)["taken"]
    ).otherwise(0)
    return (
        totals.join(rates, "source_key")
        .withColumn("so_far", collect_list(stratum).over(largest_first))
        .select(*rates.columns, "size_class", sample_size.alias("sample_size"))
    )


def _inclusion_probability(preference: Column) -> Column:
    """Return a probability whose word-weighted mean over a source is the rate's fractional part."""
    fraction = col("rate") - floor("rate")
    return fraction + fraction * (1 - fraction) * (preference - col("usual"))


def _pareto_rank() -> Column:
    draw = col("draw")
    probability = _inclusion_probability(col("preference").cast("double"))
    inclusion_odds = probability / greatest(1 - probability, lit(2.0**-53))
    return try_divide(draw / (1 - draw), inclusion_odds)
