"""Parallel reads and writes of a single CSV file.

Tasks sort, format and write part files in parallel, which are then concatenated without parsing.
Each part's start offset is stored in a sidecar file. A reader cannot distinguish a quoted newline
from a record boundary without scanning from the start of the file, but it can seek to those
offsets. For a large file that was edited or written by another tool, an extra pass computes them.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_csv
from pyspark.sql.types import StructType

from pitchpace.filesystem import SharedPath, file_prefix_options, generate_unique_token
from pitchpace.schemas import STRING, make_schema
from pitchpace.scratch import saved
from pitchpace.session import shared_folder
from pitchpace.sources import task_files
from pitchpace.sources.csv_ranges import compute_record_ranges

_OFFSETS_FILE = "_record_offsets.json"


def write_single_csv(df: DataFrame, path: str, options: Mapping[str, str]) -> None:
    """Overwrite the directory ``path`` with one CSV file: a header, then each partition of ``df``.

    Part files and the in-progress output are prefixed with an underscore so readers skip them.
    """
    spark = df.sparkSession
    token = generate_unique_token()
    folder = SharedPath(spark, path)
    prefix = f"_piece-{token}"
    lines_df = df.select(to_csv(struct(*df.columns), options))
    lines_df.write.mode("overwrite").options(
        **file_prefix_options(f"{prefix}-records")
    ).text(path)
    SharedPath(spark, f"{path}/{prefix}-header").write_text(",".join(df.columns) + "\n")

    part_files = [name for name in folder.child_names() if name.startswith(prefix)]
    part_files.sort(key=lambda name: (len(name), name))
    sizes = {
        name: size
        for name in part_files
        if (size := SharedPath(spark, f"{path}/{name}").size())
    }
    name = f"part-{token}.csv"
    folder.rename_child(
        _concat_part_files(spark, path, sizes, f"_joined-{token}"), name
    )
    metadata = {"file": name, "offsets": list(accumulate(sizes.values()))}
    SharedPath(spark, f"{path}/{_OFFSETS_FILE}").write_text(json.dumps(metadata))
    for part_file in part_files:
        SharedPath(spark, f"{path}/{part_file}").remove_own()


def read_split_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Parse a CSV file, or the only one in a directory, in parallel and materialize the result.

    Return None if there is nothing to split, if the file cannot be split safely, or if tasks cannot
    both open it and store the parsed records.
    """
    data_files = [
        child for child in SharedPath(spark, path).child_names() if child[0] not in "._"
    ]
    if (
        len(data_files) != 1
        or not data_files[0].endswith(".csv")
        or shared_folder(spark) is None
    ):
        return None
    (name,) = data_files
    folder = path if SharedPath(spark, path).contains(name) else posixpath.dirname(path)
    if not task_files.can_open(SharedPath(spark, folder).uri()):
        return None
    file = SharedPath(spark, f"{folder}/{name}")
    if len(offsets := _read_record_offsets(spark, folder, name)) > 2:
        ranges_df = _distribute_one_row_per_task(
            spark, [{"start": start, "stop": stop} for start, stop in pairwise(offsets)]
        )
    elif (ranges_df := compute_record_ranges(spark, file)) is None:
        return None
    read_fn = partial(task_files.read_csv_ranges, file.uri(), schema.names)
    raw_df = ranges_df.mapInArrow(
        read_fn, make_schema(**dict.fromkeys(schema.names, STRING))
    )
    return saved(
        raw_df.select(
            *[raw_df[i].cast(field.dataType) for i, field in enumerate(schema)]
        )
    )


def _read_record_offsets(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the sidecar's offsets, or [] if it is missing or the file name or size differs."""
    sidecar = SharedPath(spark, f"{folder}/{_OFFSETS_FILE}")
    if not sidecar.exists():
        return []
    metadata = json.loads(sidecar.read_text())
    size = SharedPath(spark, f"{folder}/{name}").size()
    offsets = metadata["offsets"]
    return offsets if (metadata["file"], offsets[-1]) == (name, size) else []


def _concat_part_files(
    spark: SparkSession, path: str, sizes: Mapping[str, int], target: str
) -> str:
    """Concatenate part files using the file system's best method and return the output file name.

    HDFS relinks their blocks. On a mounted disk, tasks copy each part to its offset in parallel.
    Object stores support neither, so a single task streams the parts in order.
    """
    folder, (first_part, *remaining_parts) = SharedPath(spark, path), sizes
    if not remaining_parts:
        return first_part
    if folder.can_concatenate():
        folder.concatenate_children(first_part, remaining_parts)
        return first_part
    offsets = accumulate(sizes.values(), initial=0)
    parts_df = _distribute_one_row_per_task(
        spark,
        [{"file_path": name, "start": offset} for name, offset in zip(sizes, offsets)],
    )
    copy_fn = task_files.copy_to_offsets
    if not folder.is_mounted():
        parts_df = parts_df.coalesce(1).sortWithinPartitions("start")
        copy_fn = task_files.copy_in_order
    parts_df.mapInArrow(partial(copy_fn, folder.uri(), target), parts_df.schema).count()
    return target


def _distribute_one_row_per_task(spark: SparkSession, rows: list[dict]) -> DataFrame:
    indexed_table = pa.Table.from_pylist(
        [row | {"task": task_id} for task_id, row in enumerate(rows)]
    )
    partitioned_df = spark.createDataFrame(indexed_table).repartitionById(
        len(rows), col("task").cast("int")
    )
    return partitioned_df.drop("task")
