"""SentencePiece encoding and decoding of document tables. Neither requires a shuffle.

The model is broadcast, and each Python worker builds its automaton once.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from pitchpace.llm.batches import Batches, map_batches, map_text_chunks, slice_by_size
from pitchpace.llm.piece_model import PieceModel
from pitchpace.llm.texts import doc_id, text_or_empty

_IDS_PER_CHUNK = 1 << 20


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

    An empty text has no ids. ``round_trip`` is true if decoding the ids reproduces the text. It is
    false when the model's normalization changes the text, including any text containing U+2581,
    SentencePiece's whitespace marker.

    A model with ``keeps_best_path`` adds ``best_ids``, the segmentation with the highest total
    score, and that total as ``best_score``. Use ``batches.configure_arrow_batch_size`` to reduce
    task memory usage.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = broadcast_model.value
        texts = chunk["text"]
        extra_columns = {}
        if tokenizer.keeps_best_path:
            ids, best_ids = tokenizer.encode_both(texts)
            extra_columns = {
                "best_ids": best_ids,
                "best_score": tokenizer.total_scores(best_ids),
            }
        else:
            ids = tokenizer.encode(texts)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids": ids,
                "round_trip": pc.equal(tokenizer.decode(ids), texts),
                **extra_columns,
            }
        )

    schema = "doc_id long, n_tokens long, ids array<int>, round_trip boolean"
    schema += (
        ", best_ids array<int>, best_score double" if model.keeps_best_path else ""
    )
    return map_text_chunks(
        docs.select(doc_id(), text_or_empty().alias("text")), encode_chunk, schema
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null ids decode to empty text.

    Byte pieces that are not valid UTF-8 are replaced with U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["ids"].value_lengths().to_numpy(), _IDS_PER_CHUNK
            ):
                texts = broadcast_model.value.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids = coalesce(col("ids").try_cast("array<int>"), array().cast("array<int>"))
    return map_batches(
        encoded.select(doc_id(), ids.alias("ids")),
        decode_batches,
        "doc_id long, text string",
    )
