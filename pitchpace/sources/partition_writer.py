"""Write one Parquet file per partition directly from tasks, for tables partitioned by game.

On a mounted disk, Hadoop spawns a process for every file and folder it creates, and the driver then
moves them into place serially. For a typical game, this overhead exceeds the cost of writing its
rows. Here Spark still partitions and sorts the rows, and Arrow writes them in Spark's own layout.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle

from pitchpace.sources.task_files import Batches, resolve_filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# A task buffers roughly this many rows at a time, regardless of partition size.
ROW_GROUP_ROWS = 250_000

_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_partitions(
    root: str, prefix: str, keys: Sequence[str], batches: Batches
) -> Batches:
    """Write rows presorted by their string ``keys`` under ``root``, and yield each ``folder``.

    Files are moved into place only when complete and are named after the task's partition ID, so a
    retried task overwrites the output of its previous attempt.
    """
    fs, base_path = resolve_filesystem(root)
    file_name = f"{prefix}-{TaskContext.get().partitionId():05d}.zstd.parquet"
    written_folders = []
    for folder, slices in groupby(
        _split_batches_by_partition(batches, keys), key=itemgetter(0)
    ):
        fs.create_dir(f"{base_path}/{folder}")
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.unfinished"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            _write_parquet(stream, _buffer_row_groups(batch for _, batch in slices))
        fs.move(temp_path, f"{base_path}/{folder}/{file_name}")
        written_folders.append(folder)
    yield pa.record_batch({"folder": pa.array(written_folders, pa.string())})


def _split_batches_by_partition(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries, yielding (folder, slice) without the key columns."""
    for batch in batches:
        key_columns = {key: batch[key].fill_null("") for key in keys}
        run_ends = [
            pc.run_end_encode(column).run_ends.to_pylist()
            for column in key_columns.values()
        ]
        data_batch = batch.drop_columns(list(keys))
        for start, stop in pairwise(sorted({0}.union(*run_ends))):
            segments = [
                _format_partition_dir(key, column[start].as_py())
                for key, column in key_columns.items()
            ]
            yield "/".join(segments), data_batch.slice(start, stop - start)


def _format_partition_dir(key: str, value: str) -> str:
    def escape(text: str) -> str:
        return _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )

    return f"{escape(key)}={escape(value) or NULL_PARTITION_VALUE}"


def _buffer_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROW_GROUP_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_parquet(stream: pa.NativeFile, row_groups: Iterator[pa.Table]) -> None:
    """Write Parquet, delta-encoding increasing frame IDs and times (int64 columns).

    Only strings are dictionary-encoded, since other values rarely repeat.
    """
    row_group = next(row_groups)
    int64_columns = [
        field.name for field in row_group.schema if field.type == pa.int64()
    ]
    with pq.ParquetWriter(
        stream,
        row_group.schema,
        compression="zstd",
        use_dictionary=[
            field.name for field in row_group.schema if field.type == pa.string()
        ],
        column_encoding=dict.fromkeys(int64_columns, "DELTA_BINARY_PACKED"),
        write_page_checksum=True,
        store_schema=False,
    ) as writer:
        writer.write_table(row_group)
        for row_group in row_groups:
            writer.write_table(row_group)
