"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output, and the input directory. All stages but the
last preserve the input columns. Null text is treated as empty and dropped by the quality rules; see
each operator's docstring for other edge cases.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchpace.llm.batches import configure_arrow_batch_size
from pitchpace.llm.exact_dedup import drop_exact_duplicates
from pitchpace.llm.mixing import plan_mix
from pitchpace.llm.quality_rules import plan_cascade
from pitchpace.llm.queries import (
    STANDARD_MIX,
    read_input_table,
    load_standard_piece_model,
)
from pitchpace.llm.sentence_pieces import encode_documents
from pitchpace.llm.simhash import SimHashSettings, drop_near_duplicates
from pitchpace.scratch import run_steps
from pitchpace.session import prepared


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return plan_cascade(docs).keep(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    prepared(spark)
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the smallest id in each cluster."""
    prepared(spark)
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=2))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to approximate its target, preserving document ids."""
    prepared(spark)
    return plan_mix(docs, STANDARD_MIX).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix into SentencePiece ids."""
    configure_arrow_batch_size(spark)
    return encode_documents(docs, load_standard_piece_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents.parquet``, materializing each output and keeping only the last."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_steps(read_input_table(spark, sf_dir), steps)
