"""Quality rules as a short-circuit cascade, in DataFrame operations only.

Every rule is timed on a sample of the documents. The rules are then ordered by how many of the
remaining documents they reject per unit of time, and compiled into one CASE expression, which stops
at the first rule that rejects. The sample decides the order and so the cost, never what is kept.
Nothing is shuffled. A null or empty text has no words, which the standard rules reject.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    reflect,
    struct,
    transform,
    try_divide,
    when,
)

from pitchpace.functions.sql import let
from pitchpace.llm.text_measures import (
    Measure,
    n_capitals,
    n_dup_lines,
    n_letterless_words,
    n_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)
from pitchpace.llm.texts import doc_id, text_or_empty, split_words

SAMPLE_DOCUMENTS = 2000


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a function that gives the value of a measure, and returns a condition."""

    name: str
    rejects: Callable[[Callable[[Measure], Column]], Column]


TOO_SHORT = Rule("too_short", lambda of: of(n_words) < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda of: 2 * of(n_repeat_words) > of(n_words)
)

STANDARD_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda of: 2 * of(n_dup_lines) > of(n_lines)),
    Rule("many_symbols", lambda of: 10 * of(n_symbols) > of(n_words)),
    Rule("few_letters", lambda of: 5 * of(n_letterless_words) > of(n_words)),
    Rule("mostly_capitals", lambda of: 2 * of(n_capitals) > of(word_chars)),
    Rule(
        "odd_word_length",
        lambda of: ~try_divide(of(word_chars), of(n_words)).between(2, 12),
    ),
)


@dataclass(frozen=True)
class Step:
    """A rule with its estimates over the sampled documents that no earlier rule rejects."""

    rule: Rule
    rejected_share: float = 0.0
    nanos_per_document: float = 0.0


@dataclass(frozen=True)
class Cascade:
    """Rules in the order that they are tried. A rule whose condition is null does not reject."""

    steps: tuple[Step, ...]

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that no rule rejects."""
        rejection = let(
            split_words(text_or_empty()), lambda words: self._first_rejection(words, {})
        )
        return docs.filter(rejection.isNull())

    def judge(
        self, docs: DataFrame, report: Sequence[Measure] = (n_words,)
    ) -> DataFrame:
        """Per row: ``doc_id``, the measures in ``report``, ``rejected_by`` and ``kept``.

        Reported measures are computed for every row and reused by the rules. ``rejected_by`` is the
        first rule that rejects, and so depends on the order.
        """

        def measured(words: Column) -> Column:
            values = struct(
                *[_make_measure_getter(words, {})(m).alias(m.__name__) for m in report]
            )
            return let(
                values, lambda row: row.withField("rejected_by", rejection(words, row))
            )

        def rejection(words: Column, row: Column) -> Column:
            return self._first_rejection(words, {m: row[m.__name__] for m in report})

        verdict = inline(transform(array(split_words(text_or_empty())), measured))
        return docs.select(doc_id(), verdict).withColumn(
            "kept", col("rejected_by").isNull()
        )

    def _first_rejection(
        self, words: Column, known: Mapping[Measure, Column]
    ) -> Column:
        rejection = lit(None).cast("string")
        for step in reversed(self.steps):
            rejects = step.rule.rejects(_make_measure_getter(words, known))
            rejection = when(rejects, step.rule.name).otherwise(rejection)
        return rejection


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> Cascade:
    """Order ``rules`` by trying all of them on about ``sample_documents`` rows of ``docs``."""
    sample = docs.sample(min(1.0, sample_documents / max(docs.count(), 1)), seed=0)
    return order_rules(rules, _profile_rules(sample, rules).collect())


def order_rules(rules: Sequence[Rule], trials: Sequence[Row]) -> Cascade:
    """Pick the rule with most rejections per cost, drop what it rejects, and pick again.

    ``trials`` has one row per pattern of ``rejects``, with its ``n_documents`` and each rule's
    ``nanos``. Choosing on what is left accounts for rules that reject the same documents. Ties go
    to the cheaper rule, then to the earlier one.
    """
    steps, waiting = [], list(range(len(rules)))
    while waiting:
        estimates = {at: _estimate_rule(rules[at], at, trials) for at in waiting}
        best = max(waiting, key=lambda at: _rule_priority(estimates[at]))
        steps.append(estimates[best])
        waiting.remove(best)
        trials = [trial for trial in trials if not trial.rejects[best]]
    return Cascade(tuple(steps))


def _estimate_rule(rule: Rule, at: int, trials: Sequence[Row]) -> Step:
    tried = max(sum(trial.n_documents for trial in trials), 1)
    rejected = sum(trial.n_documents for trial in trials if trial.rejects[at])
    return Step(
        rule, rejected / tried, sum(trial.nanos[at] for trial in trials) / tried
    )


def _rule_priority(step: Step) -> tuple[float, float]:
    return (
        step.rejected_share / max(step.nanos_per_document, 1),
        -step.nanos_per_document,
    )


def _profile_rules(sample: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Read the executor's clock around each rule, which leaves scanning and scheduling out."""

    def clock() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def timed(rule: Rule, words: Column) -> Column:
        rejects = rule.rejects(_make_measure_getter(words, {})).alias("rejects")
        return struct(clock().alias("began"), rejects, clock().alias("ended"))

    tried = transform(
        array(split_words(text_or_empty())),
        lambda words: array(*[timed(r, words) for r in rules]),
    )
    runs = [col("runs")[at] for at in range(len(rules))]
    nanos = array(*[F.sum(run["ended"] - run["began"]) for run in runs])
    return (
        sample.select(explode(tried).alias("runs"))
        .groupBy(array(*[run["rejects"] for run in runs]).alias("rejects"))
        .agg(count("*").alias("n_documents"), nanos.alias("nanos"))
    )


def _make_measure_getter(
    words: Column, known: Mapping[Measure, Column]
) -> Callable[[Measure], Column]:
    def value_of(measure: Measure) -> Column:
        return (
            known[measure]
            if measure in known
            else measure(text_or_empty(), words).cast("long")
        )

    return value_of
