"""Ready-made corpus queries. Each takes a session and a folder of Parquet tables.

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names,
unless one is given.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from pitchpace.llm import text_measures
from pitchpace.llm.batches import configure_arrow_batch_size
from pitchpace.llm.exact_dedup import find_exact_duplicates
from pitchpace.llm.jaccard_join import JaccardJoin, JaccardSettings
from pitchpace.llm.kneser_ney import train_ngram_model
from pitchpace.llm.lm_scoring import score_documents
from pitchpace.llm.mixing import MixSettings, plan_mix, cyclic_weights
from pitchpace.llm.piece_model import PieceModel
from pitchpace.llm.quality_classifier import (
    classify_by_perplexity,
    select_trusted_documents,
)
from pitchpace.llm.quality_rules import REPEATED_PHRASES, TOO_SHORT, plan_cascade
from pitchpace.llm.secret_scan import CORE_RULES, scan_secrets, expand_to_full_matches
from pitchpace.llm.sentence_pieces import encode_documents
from pitchpace.llm.simhash import find_near_duplicates
from pitchpace.llm.token_files import (
    DocumentTokenizer,
    read_token_files,
    write_token_files,
)
from pitchpace.llm.whitening import fit_whitening, is_finite, infer_dimension
from pitchpace.scratch import new_shared_folder
from pitchpace.session import prepared

STANDARD_MIX = MixSettings(cyclic_weights([3, 1, 2]), budget_share=1.5, max_copies=2)

# Embeddings in fixed point: steps of 1/1024, counted from a zero point that keeps them positive.
FIXED_POINT_SCALE = 1024
FIXED_POINT_ZERO = 100_000


def read_input_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return prepared(spark).read.parquet(f"{folder}/{name}.parquet")


def load_standard_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel.from_file(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )


def hmm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text's probability under a hidden Markov model that learns from six texts in seven."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_input_table(spark, sf_dir), held_out)


def token_files(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all texts as token files, and give each document's place and checksum as read back."""
    path = _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    docs = read_input_table(spark, sf_dir)
    folder = new_shared_folder(spark, "tokens")
    write_token_files(
        docs, folder, DocumentTokenizer.from_file(path, end_id=2, by_word=True)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return find_near_duplicates(read_input_table(spark, sf_dir))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every text holds secrets, with counts and a digest of what the core rules find.

    ``spans`` and the digest cover whole matches, with leads such as "token=". ``value_spans`` cover
    the secrets alone, and ``match_spans`` gives the whole match of each of those, in their order.
    """
    matches = expand_to_full_matches(col("spans"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter(matches, lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column, start: str = "start") -> Column:
        each = transform(spans, lambda s: concat_ws(":", s["kind"], s[start], s["end"]))
        return array_join(each, ",")

    core = [rule.kind for rule in CORE_RULES]
    return scan_secrets(read_input_table(spark, sf_dir)).select(
        "doc_id",
        *[size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in core],
        sha2(listed(of_kinds(*core)), 256).alias("base_sha256"),
        listed(matches).alias("spans"),
        listed(col("spans"), "lead_start").alias("match_spans"),
        listed(col("spans")).alias("value_spans"),
    )


def quality_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text's basic measures, and whether the cascade of quality rules keeps it.

    ``base_failed`` says whether it is too short or mostly repeated phrases.
    """
    docs = read_input_table(spark, sf_dir)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = plan_cascade(docs).judge(
        docs, [getattr(text_measures, name) for name in names]
    )

    def reported(measure: text_measures.Measure) -> Column:
        return col(measure.__name__)

    base_failed = TOO_SHORT.rejects(reported) | REPEATED_PHRASES.rejects(reported)
    return judged.select("doc_id", *names, base_failed.alias("base_failed"), "kept")


def piece_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Every text's SentencePiece ids, whether they decode to it again, and its best path.

    A session that names no size for Arrow batches is given a small one.
    """
    configure_arrow_batch_size(spark)
    model = replace(load_standard_piece_model(tokenizer_dir), keeps_best_path=True)
    return encode_documents(read_input_table(spark, sf_dir), model)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of identical texts, and which of them stays."""
    return find_exact_duplicates(read_input_table(spark, sf_dir))


def perplexity_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text's perplexity under a trigram model of trusted texts, and whether it stays."""
    docs = read_input_table(spark, sf_dir)
    model = train_ngram_model(
        select_trusted_documents(docs, read_input_table(spark, sf_dir, "labels"))
    )
    return classify_by_perplexity(docs, model)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the standard mix takes."""
    return plan_mix(read_input_table(spark, sf_dir), STANDARD_MIX).allocation()


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every finite vector of ``embeddings``, in fixed point.

    ``deviation`` is the exact squared distance from the mean, times n squared, or null if that is
    beyond a long. ``identity_error`` says how far the result's covariance is from the identity.
    """

    def fixed_point(entry: Column) -> Column:
        return try_add(
            floor(entry.cast("double") * FIXED_POINT_SCALE), lit(FIXED_POINT_ZERO)
        )

    finite = read_input_table(spark, sf_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    dimension = infer_dimension(finite, "embedding")
    vectors = finite.filter(size("embedding") == dimension).select(
        "vec_id", transform("embedding", fixed_point).alias("x")
    )
    model = fit_whitening(vectors, "x", n_components=8, dimension=dimension)
    explained = lit(model.explained.tolist()).cast("array<double>")
    return (
        model.apply(vectors, "x")
        .select(
            "vec_id", _scaled_deviation(vectors, model.n).alias("deviation"), "whitened"
        )
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[col("place")].alias("explained"),
            lit(model.identity_error(vectors, "x")).alias("identity_error"),
        )
    )


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group, where documents link if they share 85% of their 4-word shingles."""
    settings = JaccardSettings(shingle_words=4, threshold=0.85)
    return JaccardJoin(read_input_table(spark, sf_dir), settings).groups()


def _scaled_deviation(vectors: DataFrame, n: int) -> Column:
    """The sum of (n * x - S)^2 over the entries of ``x``, where S is their sum over all vectors."""
    entries = vectors.select(posexplode("x").alias("place", "entry"))
    totals = sorted(entries.groupBy("place").agg(try_sum("entry")).collect())
    sums = lit([total for _, total in totals]).cast("array<long>")
    offsets = zip_with("x", sums, lambda x, s: try_subtract(try_multiply(x, lit(n)), s))
    zero = lit(0).cast("long")
    return aggregate(offsets, zero, lambda total, d: try_add(total, try_multiply(d, d)))


def _resolve_tokenizer_path(name: str, folder: str | None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
