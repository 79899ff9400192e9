from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from pitchpace.llm import exact_dedup, queries
from pitchpace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_duplicate_candidates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    get_executed_plan,
    make_numbered_documents,
)


def expected_report(rows) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    return [
        (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
        for digest, ids in ids_by_digest.items()
        for canonical_id in [max((x for x in ids if x is not None), default=None)]
        for doc_id in ids
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    assert to_multiset(queries.exact_duplicates(spark, sample_dir)) == to_multiset(
        expected_report(sample_rows)
    )


@pytest.mark.parametrize("max_filter_words", [1, 1 << 22])
def test_edge_case_rows_match_brute_force_at_any_filter_size(
    odd_docs, max_filter_words
):
    assert to_multiset(
        find_exact_duplicates(odd_docs, max_filter_words)
    ) == to_multiset(expected_report(EDGE_CASE_ROWS))


@pytest.mark.parametrize("max_filter_words", [2, 1 << 22])
def test_deduplication_keeps_one_complete_row_per_text(odd_docs, max_filter_words):
    deduplicated_df = drop_exact_duplicates(odd_docs, max_filter_words)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df) <= to_multiset(odd_docs)
    canonical_docs = {(row[1], row[4]) for row in expected_report(EDGE_CASE_ROWS)}
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, _ in canonical_docs
    )


def test_deduplication_is_case_and_whitespace_sensitive(spark):
    assert (
        drop_exact_duplicates(
            make_numbered_documents(spark, ["a b", "A b", "a  b", "a b\n"])
        ).count()
        == 4
    )


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    digest = when(col("id") < 10_000, 0).when(col("id") < 12_000, floor(col("id") / 2))
    input_df = spark.range(30_000).withColumn("digest", digest.otherwise(col("id")))
    unique_df, candidates_df = split_duplicate_candidates(input_df, 30_000)
    assert unique_df.agg(F.min("id")).first()[0] >= 12_000
    assert 12_000 <= candidates_df.count() < 12_200
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)


def test_false_positives_stay_low_when_filter_exceeds_broadcast_limit(
    spark, monkeypatch
):
    filter_sizes = []
    original_probe = exact_dedup._probed

    def probe_spy(df, filter_df):
        filter_sizes.append(filter_df.count())
        plan = (
            original_probe(df, filter_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert "Exchange hashpartitioning" not in plan and "Python" not in plan
        return original_probe(df, filter_df)

    monkeypatch.setattr(exact_dedup, "_probed", probe_spy)
    digest = when(col("id") < 30_000, floor(col("id") / 2)).otherwise(col("id"))
    input_df = spark.range(60_000).withColumn("digest", digest)
    unique_df, candidates_df = split_duplicate_candidates(
        input_df, 60_000, max_filter_words=2048
    )
    assert len(filter_sizes) == 8 and max(filter_sizes) <= 2048
    assert unique_df.agg(F.min("id")).first()[0] >= 30_000
    assert 30_000 <= candidates_df.count() == 60_000 - unique_df.count() < 30_200


def test_filter_build_shuffles_once_without_row_expansion(spark):
    filter_df = exact_dedup.build_duplicate_filter(
        spark.range(1000).toDF("digest"), 256
    )
    plan = get_executed_plan(filter_df)
    assert (
        plan.count("Exchange") == 1 and "Generate" not in plan and "Expand" not in plan
    )


@pytest.mark.parametrize("copies", [2, 8, 15, 16, 32])
def test_counter_overflow_causes_no_false_negatives(spark, copies):
    input_df = spark.range(500 * copies).select((col("id") % 500).alias("digest"))
    assert split_duplicate_candidates(input_df, 500 * copies)[0].isEmpty()


def test_plan_has_no_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        drop_exact_duplicates(queries.read_input_table(spark, sample_dir))
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
