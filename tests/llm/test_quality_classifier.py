from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from pitchpace.llm import ngram_scoring, queries
from pitchpace.llm.kneser_ney import FALLBACK_DISCOUNTS, train_ngram_model
from pitchpace.llm.ngram_scoring import JoinSettings, score_perplexity
from pitchpace.llm.quality_classifier import (
    classify_by_perplexity,
    select_trusted_documents,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_numbered_documents,
    generate_text,
)

TRUSTED_TEXTS = [
    None,
    "Aa",
    *(generate_text(seed, 90, "ab") for seed in range(25)),
    generate_text(1),
]

JOIN_ONLY_SETTINGS = JoinSettings(
    hot_ngrams=0, max_filter_words=1, min_shards=5, text_bytes_per_task=20_000
)


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(make_numbered_documents(spark, TRUSTED_TEXTS))


def assert_quantile_thresholds(results) -> None:
    by_lang = defaultdict(list)
    for row in sorted(results, key=lambda row: row.perplexity):
        by_lang[row.lang].append(row.perplexity)
    for row in results:
        assert (
            row.threshold
            == by_lang[row.lang][math.ceil(len(by_lang[row.lang]) * 9 / 10) - 1]
        )
        assert row.kept == (row.perplexity <= row.threshold)


def test_reference_model_estimates_discounts_and_sums_to_one():
    reference_model = brute_force.KneserNey(TRUSTED_TEXTS, 3)
    assert tuple(reference_model.discounts[1][1:]) != FALLBACK_DISCOUNTS
    for context in [("<S>",), ("aa", "ab"), ("never", "ab"), ("never", "seen")]:
        words = [*reference_model.followers[()], "unknown"]
        assert sum(
            reference_model.probability(word, context) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_kneser_ney(spark, order):
    texts = [
        *TRUSTED_TEXTS[:5],
        *(generate_text(seed, 40, "aabbc") for seed in range(100, 120)),
    ]
    trained_model = train_ngram_model(
        make_numbered_documents(spark, TRUSTED_TEXTS), order
    )
    actual = (
        score_perplexity(make_numbered_documents(spark, texts), trained_model)
        .orderBy("doc_id")
        .collect()
    )
    expected = list(
        map(brute_force.KneserNey(TRUSTED_TEXTS, order).log10_probability, texts)
    )
    assert [row.log10_probability for row in actual] == pytest.approx(
        expected, rel=1e-7
    )
    for row in actual:
        assert row.perplexity == pytest.approx(
            10 ** (-row.log10_probability / row.n_tokens)
        )


def test_edge_case_scores_are_independent_of_broadcast_settings(odd_docs, model):
    actual = classify_by_perplexity(odd_docs, model).collect()
    assert to_multiset(actual) == to_multiset(
        classify_by_perplexity(odd_docs, model, 0.9, JOIN_ONLY_SETTINGS)
    )
    assert_quantile_thresholds(actual)
    reference_model = brute_force.KneserNey(TRUSTED_TEXTS, 3)
    assert to_multiset(
        (*row[:3], round(row.log10_probability, 1)) for row in actual
    ) == to_multiset(
        (
            doc_id,
            lang,
            len(brute_force.words(text)) + 1,
            round(reference_model.log10_probability(text), 1),
        )
        for doc_id, text, lang, _ in EDGE_CASE_ROWS
    )


def test_document_hash_collisions_do_not_affect_scores(spark, model, monkeypatch):
    monkeypatch.setattr(ngram_scoring, "_document_hash", lambda: lit(7).cast("long"))
    actual = (
        score_perplexity(make_numbered_documents(spark, TRUSTED_TEXTS), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = list(
        map(brute_force.KneserNey(TRUSTED_TEXTS, 3).log10_probability, TRUSTED_TEXTS)
    )
    assert [row.log10_probability for row in actual] == pytest.approx(
        expected, rel=1e-7
    )


def test_query_applies_quantile_threshold_per_language(spark, sample_dir, sample_rows):
    actual = queries.perplexity_filter_results(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(row[0] for row in sample_rows)
    assert_quantile_thresholds(actual)


def test_keeps_clean_and_rejects_most_low_quality_held_out_texts(spark, sample_dir):
    docs = queries.read_input_table(spark, sample_dir)
    labels = queries.read_input_table(spark, sample_dir, "labels")
    trained_model = train_ngram_model(
        select_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    held_out = classify_by_perplexity(docs, trained_model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    by_label = held_out.selectExpr("quality", "int(kept)").groupBy("quality")
    pass_rates = dict(by_label.avg("kept").collect())
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.5


def test_trusted_documents_require_clean_labels_and_respect_limit(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, None, 0),
        (4, 1, 0),
        (4, 0, 0),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    docs = make_numbered_documents(spark, "abcdef")
    assert to_multiset(select_trusted_documents(docs, labels, None)) == to_multiset(
        [(0, "a"), (1, "b")]
    )
    assert select_trusted_documents(docs, labels, 1).count() == 1


def test_empty_tables(spark, no_docs, model):
    assert classify_by_perplexity(no_docs, model).isEmpty()
    actual = classify_by_perplexity(
        make_numbered_documents(spark, ["a b"]), train_ngram_model(no_docs)
    ).first()
    assert (actual.perplexity, actual.kept) == (1.0, True)
