from __future__ import annotations

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from pitchpace import scratch
from pitchpace.llm import queries
from pitchpace.scratch import saved
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, generate_text


def run_pipeline_stages(spark, docs, data_dir: str) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = saved(stage(spark, docs, data_dir))
        assert docs.columns == input_columns or stage is corpus_pipeline.encode_pieces
        results.append(docs.collect())
    return results


def test_every_stage_transforms_its_input(spark, sample_rows, tmp_path, monkeypatch):
    near_duplicates = [
        (-1, generate_text(1, 5000)),
        (-2, f"{generate_text(1, 5000)} more"),
    ]
    docs = documents(spark, sample_rows + near_duplicates)
    data_dir = str(tmp_path)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    filtered, exact_deduped, near_deduped, mixed, encoded = run_pipeline_stages(
        spark, docs, data_dir
    )
    assert (
        to_multiset(near_deduped)
        < to_multiset(exact_deduped)
        < to_multiset(filtered)
        < to_multiset(docs)
    )
    assert all(len(brute_force.words(row.text)) >= 50 for row in filtered)
    assert {row.text: row.doc_id for row in sorted(filtered)} == {
        r.text: r.doc_id for r in exact_deduped
    }
    fingerprints = {brute_force.simhash(row.text) for row in near_deduped}
    assert len(fingerprints) == len(near_deduped) and not brute_force.find_close_pairs(
        fingerprints, 2
    )
    assert set(to_multiset(mixed)) <= set(to_multiset(near_deduped)) and set(
        to_multiset(mixed).values()
    ) == {1, 2}

    reference_tokenizer = SentencePieceProcessor(
        model_proto=queries.load_standard_piece_model().serialized
    )
    expected = to_multiset(
        (row.doc_id, *reference_tokenizer.encode(row.text)) for row in mixed
    )
    assert to_multiset((row.doc_id, *row.ids) for row in encoded) == expected
    monkeypatch.setattr(scratch, "shared_root", lambda _: f"{data_dir}/shared")
    pipeline_output = corpus_pipeline.run(spark, data_dir).collect()
    assert to_multiset((row.doc_id, *row.ids) for row in pipeline_output) == expected
    assert len(list((tmp_path / "shared").iterdir())) == 1


def test_all_stages_handle_edge_case_rows(spark, odd_docs, sample_dir):
    *_, near_deduped, mixed, encoded = run_pipeline_stages(spark, odd_docs, sample_dir)
    assert to_multiset(row[:1] for row in near_deduped) == to_multiset(
        zip([2, 8, 9, 9, None, -(2**63), 10])
    )
    assert to_multiset(row[:1] for row in encoded) == to_multiset(
        row[:1] for row in mixed
    )


def test_empty_table(spark, no_docs, sample_dir):
    assert not any(run_pipeline_stages(spark, no_docs, sample_dir))
