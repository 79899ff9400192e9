from __future__ import annotations

import random

from pyspark.sql import Row
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    shiftleft,
    when,
    xxhash64,
)

from pitchpace.llm import queries
from pitchpace.llm import text_measures as measures
from pitchpace.llm.quality_rules import (
    TOO_SHORT,
    Cascade,
    Rule,
    Step,
    order_rules,
    plan_cascade,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    get_executed_plan,
    make_numbered_documents,
    generate_text,
)

REPORT_METRICS = [
    measures.n_words,
    measures.word_chars,
    measures.n_symbols,
    measures.n_dup_lines,
    measures.n_repeat_words,
]


def expected_metrics(rows):
    return to_multiset(
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text, *_ in rows
    )


def test_query_matches_reference_metrics_and_sample_labels(
    spark, sample_dir, sample_rows
):
    results = queries.quality_rule_results(spark, sample_dir).collect()
    assert to_multiset(row[:6] for row in results) == expected_metrics(sample_rows)
    quality_labels = dict(
        row[:2]
        for row in queries.read_input_table(spark, sample_dir, "labels").collect()
    )
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        if row.base_failed or row.doc_id in quality_labels:
            assert row.kept == (not row.base_failed and quality_labels[row.doc_id] == 1)


def test_metrics_handle_overlapping_repeats(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "A\t", "\n", "#\r\n"]
    texts = ["".join(rng.choices(fragments, k=n % 20)) for n in range(300)]
    results_df = Cascade(()).judge(
        make_numbered_documents(spark, texts), REPORT_METRICS
    )
    assert to_multiset(results_df.drop("rejected_by", "kept")) == expected_metrics(
        enumerate(texts)
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    words = [f"w{i}" for i in range(200_000)]
    trigram = [concat(lit("w"), col("id") + offset) for offset in range(3)]
    hashes = spark.range(len(words) - 2).select(shiftleft(xxhash64(*trigram), 32))
    assert hashes.distinct().count() < len(words) - 2
    docs = make_numbered_documents(spark, [" ".join(words + words[:4])])
    assert (
        Cascade(()).judge(docs, [measures.n_repeat_words]).first().n_repeat_words == 8
    )


def test_word_and_letterless_word_counts_split_only_on_ascii_whitespace(spark):
    rng = random.Random(1)
    alphabet = "aé語𝒜1-🙂 \t\n\v\f\r\x1c\x85\xa0\u2028\u3000"
    texts = ["".join(rng.choices(alphabet, k=n % 15)) for n in range(300)]
    metrics = [measures.n_words, measures.n_letterless_words]
    results_df = Cascade(()).judge(make_numbered_documents(spark, texts), metrics)
    assert to_multiset(results_df.drop("rejected_by", "kept")) == to_multiset(
        (doc_id, len(words), sum(not any(map(str.isalpha, word)) for word in words))
        for doc_id, words in enumerate(map(brute_force.words, texts))
    )


def test_edge_case_rows(odd_docs):
    cascade = plan_cascade(odd_docs)
    results_df = cascade.judge(odd_docs, REPORT_METRICS)
    filtered_df = cascade.keep(odd_docs)
    assert to_multiset(results_df.drop("rejected_by", "kept")) == expected_metrics(
        EDGE_CASE_ROWS
    )
    assert filtered_df.columns == odd_docs.columns
    expected_ids = to_multiset(
        row[:1] for row in EDGE_CASE_ROWS if len(brute_force.words(row[1])) >= 50
    )
    assert (
        to_multiset(filtered_df.select("doc_id"))
        == to_multiset(results_df.filter("kept").select("doc_id"))
        == expected_ids
    )


def test_each_standard_rule_rejects_matching_low_quality_text(spark):
    # Apart from the first, each text is deliberately built to fail the rule named by its key.
    words = generate_text(1).split()
    texts = {
        None: generate_text(1),
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(1, 30)} {generate_text(1, 30)}",
        "repeated_lines": generate_text(1) + "\nmenu" * 5,
        "many_symbols": "# ".join(words),
        "few_letters": " 12 ".join(words),
        "mostly_capitals": generate_text(1).upper(),
        "odd_word_length": " ".join(word * 5 for word in words),
    }
    docs = make_numbered_documents(spark, texts.values())
    actual = plan_cascade(docs).judge(docs).orderBy("doc_id").collect()
    assert [row.rejected_by for row in actual] == list(texts)


def test_cascade_short_circuits_on_rejected_rows(spark):
    def raise_on_short_text(get_metric):
        return when(get_metric(measures.n_words) < 50, raise_error("ran")).otherwise(
            False
        )

    cascade = Cascade((Step(TOO_SHORT), Step(Rule("trap", raise_on_short_text))))
    assert to_multiset(
        cascade.keep(
            make_numbered_documents(spark, ["short", generate_text(1)])
        ).select("doc_id")
    ) == to_multiset([(1,)])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, TOO_SHORT.rejects)
        for name in ("costly", "cheap", "overlapping", "idle")
    ]
    profile_rows = [
        Row(rejects=rejects, n_documents=n, nanos=[n * cost for cost in (100, 2, 3, 1)])
        for rejects, n in [
            ([False, True, True, False], 10),
            ([True, False, False, False], 40),
            ([False, False, False, False], 50),
        ]
    ]
    steps = order_rules(rules, profile_rows).steps
    assert [step.rule.name for step in steps] == [
        "cheap",
        "costly",
        "idle",
        "overlapping",
    ]
    assert (steps[1].rejected_share, steps[1].nanos_per_document) == (40 / 90, 100)


def test_profiling_orders_cheaper_rule_first(spark):
    expensive_rule = Rule(
        "costly", lambda get_metric: get_metric(measures.n_repeat_words) >= 0
    )
    cheap_rule = Rule("cheap", lambda get_metric: get_metric(measures.n_words) >= 0)
    docs = make_numbered_documents(
        spark, [generate_text(seed, 5000, "ab") for seed in range(40)]
    )
    assert plan_cascade(docs, [expensive_rule, cheap_rule]).steps[0].rule is cheap_rule


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_executed_plan(queries.quality_rule_results(spark, sample_dir))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_empty_table(no_docs):
    cascade = plan_cascade(no_docs)
    assert cascade.keep(no_docs).isEmpty() and cascade.judge(no_docs).isEmpty()
