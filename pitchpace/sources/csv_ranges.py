"""Find record boundaries in a CSV file that has no offset index.

Under RFC 4180, a line break ends a record if an even number of quotes precede it. Each task counts
the quotes in one byte range and finds its first record boundary for both even and odd starting
quote parity. A running sum of the per-range counts then determines which parity applies.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, lead, lit
from pyspark.sql.pandas.types import from_arrow_schema

from pitchpace.filesystem import SharedPath
from pitchpace.scratch import saved
from pitchpace.sources.task_files import Batches, resolve_filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 16 << 20

# The list columns are indexed by the parity of the preceding quote count (0 = even, 1 = odd).
_QUOTE_COUNT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "n_quotes": pa.int64(),
        "first_starts": pa.list_(pa.int64()),
        "are_regular": pa.list_(pa.bool_()),
    }
)


def compute_record_ranges(spark: SparkSession, file: SharedPath) -> DataFrame | None:
    """Return record-aligned ``start`` and ``stop`` offsets after the header, one range per task.

    Returns None if the file is too small to split, has no line feed outside quotes, or has
    malformed quoting (a quote inside an unquoted field, or an unclosed quote).
    """
    size = file.size()
    n_ranges = len(range(0, size, RANGE_BYTES))
    if n_ranges < 2:
        return None
    count_quotes = partial(_count_quotes, file.uri(), RANGE_BYTES)
    offset_window = Window.partitionBy("file_path").orderBy("offset")
    parity = ((F.sum("n_quotes").over(offset_window) - col("n_quotes")) % 2).cast("int")
    quote_stats = saved(
        spark.range(0, size, RANGE_BYTES, n_ranges)
        .mapInArrow(count_quotes, from_arrow_schema(_QUOTE_COUNT_SCHEMA))
        .withColumn("start", col("first_starts")[parity])
        .withColumn("is_regular", col("are_regular")[parity])
    )
    is_splittable = (
        every("is_regular") & (F.sum("n_quotes") % 2 == 0) & (count("start") > 0)
    )
    if not quote_stats.agg(is_splittable).first()[0]:
        return None
    return (
        quote_stats.where(col("start") < size)
        .withColumn("stop", coalesce(lead("start").over(offset_window), lit(size)))
        .repartitionById(n_ranges, (col("offset") / RANGE_BYTES).cast("int"))
        .select("start", "stop")
    )


def _count_quotes(uri: str, n_bytes: int, batches: Batches) -> Batches:
    fs, path = resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        for offset in (
            offset for batch in batches for offset in batch["id"].to_pylist()
        ):
            prev_byte = file.read_at(1, offset - 1) if offset else b"\n"
            buffer = np.frombuffer(prev_byte + file.read_at(n_bytes, offset), np.uint8)
            quotes, newlines = (np.flatnonzero(buffer[1:] == byte) for byte in b'"\n')
            is_valid_opening = np.isin(buffer[quotes], list(b',\n"'))
            quotes_before = np.searchsorted(quotes, newlines)
            record_ends = [newlines[quotes_before % 2 == parity] for parity in (0, 1)]
            stats = {
                "file_path": path,
                "offset": offset,
                "n_quotes": len(quotes),
                "first_starts": [
                    offset + int(ends[0]) + 1 if len(ends) else None
                    for ends in record_ends
                ],
                "are_regular": [
                    bool(is_valid_opening[parity::2].all()) for parity in (0, 1)
                ],
            }
            yield pa.RecordBatch.from_pylist([stats], _QUOTE_COUNT_SCHEMA)
