"""Score documents with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into its ASCII-lowercased words and an end token. Every distinct word has its
own emission probabilities, so the model grows with the corpus and stays distributed, one row per
vocabulary shard. In each Baum-Welch iteration, the shards send each document block the parameters
for its words, the blocks run forward-backward over whole texts and return expected counts, and the
shards aggregate them. Only the transitions and a few totals are collected to the driver.

Emission probabilities use add-one smoothing, with each word's count scaled by its lift: the state's
share of that word relative to its share of all words. With one state, the score therefore equals
the base score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, posexplode

from pitchpace.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    map_groups,
    get_bytes_and_offsets,
)
from pitchpace.llm.hidden_markov import WINDOW, HiddenMarkovModel
from pitchpace.llm.texts import doc_id, text_or_empty
from pitchpace.llm.word_blocks import (
    BLOCK_BYTES,
    WordBlocks,
    flatten_sequences,
    hash_words,
)
from pitchpace.scratch import run_steps

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# States initially persist for tens of words, so that they specialize in different types of text.
_INITIAL_PERSISTENCE = 0.98

_SHARD_SCHEMA = "shard long, words binary, blocks array<string>, places array<binary>, sums array<double>"
_MESSAGE_SCHEMA = "shard long, block string, words binary, moves binary"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class TrainingSettings:
    """HMM training settings. ``smoothing`` is the weight of corpus frequencies in each state's emissions.

    During training, per-word state probabilities are shuffled as floats of ``share_bytes`` bytes
    (2, 4 or 8), and forward-backward uses floats of that size, with a minimum of 4. With 2, scores
    differ from exact training at about the fifth digit. Scoring runs in double precision. Apart
    from such rounding, ``window`` and ``block_bytes`` only bound memory usage.
    """

    states: int = 8
    iterations: int = 5
    smoothing: float = 0.05
    seed: int = 0
    share_bytes: int = 2
    window: int = WINDOW
    block_bytes: int = BLOCK_BYTES

    @property
    def word(self) -> np.dtype:
        """The word record dtype: index in its shard (``place``), ``count`` and state probabilities."""
        shares_field = "shares", f"<f{self.share_bytes}", (self.states,)
        return np.dtype([("place", "<u4"), ("count", "<i8"), shares_field])

    @property
    def precise(self) -> TrainingSettings:
        return replace(self, share_bytes=max(self.share_bytes, 4))

    @property
    def first_transitions(self) -> np.ndarray:
        return (
            _INITIAL_PERSISTENCE * np.eye(self.states)
            + (1 - _INITIAL_PERSISTENCE) / self.states
        )

    def first_shares(self, words: pa.Array) -> np.ndarray:
        """Return random initial state probabilities, deterministic per word regardless of sharding."""
        factors = np.random.default_rng(self.seed).integers(
            0, 2**64, self.states, np.uint64
        )
        return _normalize_counts(
            np.exp(np.outer(hash_words(words), factors | 1) / 2.0**63)
        )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, and score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. The last two are log10 probabilities of the whole
    text under a unigram model with add-one smoothing and under the hidden Markov model,
    respectively. An empty text contains only the end token. Without training rows, every token is
    out of vocabulary and scores zero.
    """

    def train_and_score(rows: DataFrame) -> DataFrame:
        blocks = WordBlocks.sized_for(rows, settings.block_bytes)
        iterations = [
            partial(_run_training_iteration, blocks, settings)
        ] * settings.iterations
        shards = run_steps(
            rows, [partial(_initialize_shards, blocks, settings), *iterations]
        )
        model_pass = _ModelPass.to(blocks, shards, settings.precise)
        return model_pass.run(shards, model_pass.score, _SCORE_SCHEMA)

    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    with _enable_shuffle_cleanup(docs.sparkSession):
        texts = docs.select(
            doc_id(), is_held_out.alias("held_out"), text_or_empty().alias("text")
        )
        return run_steps(texts, [train_and_score])


def _initialize_shards(
    blocks: WordBlocks, settings: TrainingSettings, rows: DataFrame
) -> DataFrame:
    def initialize_shard(block_vocabs: pa.Table) -> Batches:
        word_lists = block_vocabs["words"].combine_chunks()
        encoded = pc.dictionary_encode(word_lists.flatten())
        word_indices = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        counts = np.bincount(
            word_indices, pc.list_flatten(block_vocabs["counts"]).to_numpy()
        )
        state_probs = settings.first_shares(encoded.dictionary)
        transitions = np.zeros(0)
        yield _build_shard_row(
            settings,
            block_vocabs,
            word_indices,
            offsets,
            counts,
            state_probs,
            transitions,
        )

    return map_groups(
        blocks.write(rows),
        "shard",
        initialize_shard,
        _SHARD_SCHEMA,
        2 * blocks.n_shards,
    )


def _run_training_iteration(
    blocks: WordBlocks, settings: TrainingSettings, shards: DataFrame
) -> DataFrame:
    def update_shard(messages: pa.Table) -> Batches:
        words, offsets = _unpack_binary(messages["words"], settings.word)
        word_indices = words["place"].astype(np.intp)
        word_counts = words["count"].astype(np.float64)
        expected = [
            np.bincount(word_indices, word_counts * probs)
            for probs in words["shares"].T
        ]
        transitions, _ = _unpack_binary(messages["moves"], np.dtype(np.float64))
        counts = np.bincount(word_indices, word_counts)
        state_probs = _normalize_counts(np.column_stack(expected))
        yield _build_shard_row(
            settings, messages, word_indices, offsets, counts, state_probs, transitions
        )

    model_pass = _ModelPass.to(blocks, shards, settings)
    count_messages = model_pass.run(shards, model_pass.count, _MESSAGE_SCHEMA)
    return map_groups(
        count_messages, "shard", update_shard, _SHARD_SCHEMA, 2 * blocks.n_shards
    )


def _build_shard_row(
    settings: TrainingSettings,
    messages: pa.Table,
    word_indices: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    state_probs: np.ndarray,
    transitions: np.ndarray,
) -> pa.RecordBatch:
    """Build a shard's row from its words, each block's word indices, and its partial model totals."""
    words = _to_structured_array(
        settings.precise.word, np.arange(len(counts)), counts, state_probs
    )
    transition_totals = transitions.reshape(
        -1, (settings.states + 1) * settings.states
    ).sum(axis=0)
    sums = [
        counts.sum(),
        np.count_nonzero(counts),
        *(counts @ words["shares"]),
        *transition_totals,
    ]
    wrap_in_list = partial(pa.ListArray.from_arrays, [0, len(messages)])
    return pa.record_batch(
        {
            "shard": [messages["shard"][0].as_py()],
            "words": [words.tobytes()],
            "blocks": wrap_in_list(messages["block"].combine_chunks()),
            "places": wrap_in_list(
                to_binary_array(word_indices.astype(np.uint32), offsets)
            ),
            "sums": [np.array(sums, np.float64)],
        }
    )


@dataclass(frozen=True)
class _ModelPass:
    """One pass of the model over all blocks. Holds the parameters small enough to copy to every task."""

    blocks: WordBlocks
    settings: TrainingSettings
    n_tokens: int
    n_distinct: int
    state_shares: np.ndarray
    transition: np.ndarray
    initial: np.ndarray

    @classmethod
    def to(
        cls, blocks: WordBlocks, shards: DataFrame, settings: TrainingSettings
    ) -> _ModelPass:
        """Build a pass from shard totals. One pseudocount per distribution keeps unused states defined."""
        n_states = settings.states
        sums = np.zeros(2 + (n_states + 2) * n_states)
        for i, total in (
            shards.select(posexplode("sums")).groupBy("pos").sum("col").collect()
        ):
            sums[i] = total
        emissions, *transitions, initial = sums[2:].reshape(-1, n_states)
        probs = _normalize_counts(
            transitions + settings.first_transitions
        ), _normalize_counts(initial + 1 / n_states)
        return cls(
            blocks,
            settings,
            int(sums[0]),
            int(sums[1]),
            emissions / max(sums[0], 1),
            *probs,
        )

    def run(
        self, shards: DataFrame, block_fn: Callable[[pa.Table], Batches], schema: str
    ) -> DataFrame:
        """Apply ``block_fn`` to each block's messages, sorted by shard."""

        def process_block(messages: pa.Table) -> Batches:
            return block_fn(messages.sort_by("shard"))

        messages_df = map_batches(shards.drop("sums"), self._send, _MESSAGE_SCHEMA)
        return map_groups(
            messages_df, "block", process_block, schema, 2 * self.blocks.n_shards
        )

    def count(self, messages: pa.Table) -> Batches:
        """Emit expected counts for each shard. Transition and initial counts go to only one shard."""
        rows, words, offsets = self._received(messages)
        training = flatten_sequences(rows.filter(pc.invert(rows["held_out"])))
        model = self._model(words, f"f{self.settings.precise.share_bytes}")
        counts = model.expected_counts(*training, self.settings.window)
        emissions, transitions = np.split(counts, [len(words)])
        word_counts = np.bincount(training[0], minlength=len(words))
        updates = _to_structured_array(
            self.settings.word,
            words["place"],
            word_counts,
            _normalize_counts(emissions),
        )
        target_index = len(training[0]) % len(messages)
        yield pa.record_batch(
            {
                **{
                    name: messages[name].combine_chunks() for name in ("shard", "block")
                },
                "words": to_binary_array(updates, offsets),
                "moves": [
                    transitions.tobytes() if i == target_index else b""
                    for i in range(len(messages))
                ],
            }
        )

    def score(self, messages: pa.Table) -> Batches:
        rows, words, _ = self._received(messages)
        symbols, offsets = flatten_sequences(rows)
        unigram_log_probs = np.log10(words["count"] + 1) - math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        scores = {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (words["count"] > 0)[symbols], offsets[:-1], dtype=np.int64
            ),
            "train_tokens": np.full(len(rows), self.n_tokens),
            "base_score": np.add.reduceat(unigram_log_probs[symbols], offsets[:-1]),
            "score": self._model(words).log10_likelihoods(
                symbols, offsets, self.settings.window
            ),
        }
        yield from pa.table(scores).to_batches()

    def _send(self, batches: Batches) -> Batches:
        for shard in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            words, _ = _unpack_binary(shard["words"], self.settings.precise.word)
            word_indices, offsets = _unpack_binary(
                shard["places"].flatten(), np.dtype(np.uint32)
            )
            yield pa.record_batch(
                {
                    "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
                    "block": shard["blocks"].flatten(),
                    "words": to_binary_array(
                        words.astype(self.settings.word).take(word_indices), offsets
                    ),
                    "moves": pa.repeat(b"", len(offsets) - 1),
                }
            )

    def _received(self, messages: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        rows = self.blocks.read(messages["block"][0].as_py())
        return rows, *_unpack_binary(messages["words"], self.settings.word)

    def _model(self, words: np.ndarray, dtype: str = "f8") -> HiddenMarkovModel:
        is_used = self.state_shares > 0
        smoothing = self.settings.smoothing
        lift = (1 - smoothing) / np.where(is_used, self.state_shares, np.inf)
        emission = words["shares"] * lift
        emission += np.where(is_used, smoothing, 1)
        emission *= words["count"][:, None]
        emission += 1
        emission /= self.n_tokens + self.n_distinct + 1
        params = self.initial, self.transition, emission
        return HiddenMarkovModel(*(param.astype(dtype, copy=False) for param in params))


def _to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(fields, dtype, shape=len(fields[0])).view(
        dtype, np.ndarray
    )


def _unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into one flat array, and return it with each value's element offset."""
    data, offsets = get_bytes_and_offsets(pa.chunked_array(values).combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        if previous_value is not None:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
