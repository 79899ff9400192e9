"""Finding the faults of chat logs, and repairing their order of roles at the least cost.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A turn's
first fault counts: it is *blank* without a visible character, a *duplicate* if its role and text
came earlier in the conversation, and *truncated* unless it ends in a full stop, ``!`` or ``?``.
Blank and duplicate turns are always deleted. Roles go by their initials: s, u and a.

A null role or text counts as empty, and texts of any length are kept whole. Rows with a null
``conv_id`` form one conversation. Rows are ordered by turn, nulls first, and ties by role and text,
so a repeated row is a duplicate. An empty table gives empty results.

Conversations are cut into segments of turn numbers, which are sorted, parsed and edited apart. Only
one cell per segment, and no text, comes together in a task. A segment that is crowded, because many
rows share a turn number or have none, is cut into parts by a distributed sort.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    left,
    length,
    lit,
    posexplode,
    replace,
    row_number,
    rtrim,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pitchpace.llm import repair_grammar as grammar
from pitchpace.llm.batches import Batches, map_batches
from pitchpace.llm.order_statistics import rank_with_ties
from pitchpace.llm.repair_grammar import RepairCosts, RepairParser
from pitchpace.llm.texts import text_or_empty
from pitchpace.operators.joins import broadcast_if_small
from pitchpace.operators.ranking import RANK_COLUMN
from pitchpace.scratch import saved

SEGMENT_BITS = 10

# A segment is crowded if it has more than this many rows for each turn number that it spans.
_DENSE_SEGMENT_ROWS = 4

_SORT_COLUMNS = ("turn", "role", "text")
_ROWS_PER_BATCH = 1000
_FAULT_TYPES = (grammar.BLANK, grammar.DUPLICATE, grammar.TRUNCATED, "illegal")
_REPORT_METRICS = ("gaps", *_FAULT_TYPES, "cost")

# The edit of one turn, with the insertions before it and, for the last turn, those after it.
_STEP_PATTERN = re.compile("I*[DKR](?:I+$)?")

_KEY = dict.fromkeys(["conv_id", "segment", "part"], pa.int64())
_PARSED_SCHEMA = pa.schema({**_KEY, "summary": pa.string()})
_REPAIR_PLAN_SCHEMA = pa.schema(
    {
        **_KEY,
        "steps": pa.list_(pa.string()),
        "n_before": pa.int64(),
        "first_user": pa.int64(),
        **dict.fromkeys(_REPORT_METRICS, pa.int64()),
        "audit": pa.string(),
    }
)
_DIGEST_SCHEMA = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})


class RepairedConversations(NamedTuple):
    """What was wrong with each conversation, and what it is now.

    Attributes:
        report: Per ``conv_id``: ``gaps`` in its turn numbers, its ``blank``, ``duplicate`` and
            ``truncated`` turns, ``illegal`` pairs of neighbouring roles, the ``cost`` of the repair
            and its ``audit``: the initials of Keep, Rerole, Delete and Insert in order. Of equally
            cheap repairs, the one whose audit sorts first is taken.
        turns: The repaired ``conv_id``, ``turn`` from 0, ``role`` and ``text``, with the ``edit``
            and the ``source_turn``. An inserted turn has an empty text and no source.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    rows: DataFrame,
    costs: RepairCosts = RepairCosts(),
    segment_bits: int = SEGMENT_BITS,
) -> RepairedConversations:
    """Repair every conversation. No result depends on ``segment_bits``, a segment's span."""
    placed = _assign_segments(rows, segment_bits)
    parse = partial(_parse_segments, costs)
    decide = partial(_plan_repairs, costs)
    parsed = map_batches(_segments(placed), parse, from_arrow_schema(_PARSED_SCHEMA))
    in_order = parsed.repartition("conv_id").sortWithinPartitions(*_KEY)
    decided = map_batches(in_order, decide, from_arrow_schema(_REPAIR_PLAN_SCHEMA))
    report = decided.where(col("audit").isNotNull()).select(
        "conv_id", *_REPORT_METRICS, "audit"
    )
    return RepairedConversations(report, _apply_edits(placed, decided))


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Per ``conv_id``, the ``sha256`` of its lines ``role:text``, which are read as a stream."""
    lines = turns.select(
        "conv_id", "turn", concat_ws(":", "role", "text").cast("binary")
    )
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return map_batches(
        in_order.drop("turn"), _hash_lines, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _assign_segments(rows: DataFrame, segment_bits: int) -> DataFrame:
    """Each row with the ``key`` of its segment, in which nulls equal each other, and its place."""
    turn = col("turn").cast("long")
    segment = shiftright(turn, segment_bits).alias("segment")
    part = lit(0).cast("long").alias("part")
    turns = rows.select(
        struct(col("conv_id").cast("long").alias("conv_id"), segment, part).alias(
            "key"
        ),
        turn.alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    place = row_number().over(Window.partitionBy("key").orderBy(*_SORT_COLUMNS)) - 1
    crowded = (
        turns.groupBy("key")
        .count()
        .where(col("count") > _DENSE_SEGMENT_ROWS * 2.0**segment_bits)
    )
    if crowded.isEmpty():
        return turns.withColumn("place", place)

    crowded = broadcast_if_small(saved(crowded))
    earlier = col(RANK_COLUMN) - 1
    parts = rank_with_ties(
        turns.join(crowded, "key", "left_semi"), _SORT_COLUMNS, ["key"]
    ).select(
        col("key").withField("part", shiftright(earlier, segment_bits)).alias("key"),
        *_SORT_COLUMNS,
        (earlier % (1 << segment_bits)).cast("int").alias("place"),
    )
    return (
        turns.join(crowded, "key", "left_anti")
        .withColumn("place", place)
        .unionByName(parts)
    )


def _segments(placed: DataFrame) -> DataFrame:
    """One row per segment, without texts, that lists its turns and which of them are new."""
    initial = left("role", lit(1))
    visible = rtrim("text", lit(" \t\n\x0b\x0c\r"))
    condition = (
        when(col("ending") == "", grammar.BLANK)
        .when(col("ending").isin(*".!?"), grammar.SOUND)
        .otherwise(grammar.TRUNCATED)
    )
    known = when(initial.isin(*grammar.ROLE_INITIALS), initial).otherwise(
        grammar.ROLE_INITIALS[-1]
    )
    mark = struct("place", known.alias("initial"), condition.alias("condition"))
    marks = sort_array(collect_list(mark))
    listed = (
        placed.withColumn("ending", substring(visible, -1, 1))
        .groupBy("key")
        .agg(
            array_join(marks["initial"], "").alias("initials"),
            array_join(marks["condition"], " ").alias("conditions"),
            F.min("turn").alias("lowest"),
            F.max("turn").alias("highest"),
            size(collect_set("turn")).alias("n_numbers"),
        )
    )
    first = F.min(struct("key", "place")).alias("first")
    new = (
        placed.groupBy("key.conv_id", "role", unhex(sha2("text", 256)))
        .agg(first)
        .groupBy("first.key")
        .agg(collect_list("first.place").alias("new_places"))
    )
    return listed.join(new, "key", "left").select(
        "key.*", *listed.columns[1:], "new_places"
    )


def _apply_edits(placed: DataFrame, decided: DataFrame) -> DataFrame:
    # A key that differs even in nullability would be cast, and the texts shuffled again.
    key = struct("conv_id", "segment", coalesce("part", lit(0)).alias("part"))
    plans = decided.select(key.alias("key"), "steps", "n_before", "first_user")
    outputs = replace(col("steps")[col("place")], lit(grammar.DELETE))
    so_far = F.sum(length("outputs")).over(Window.partitionBy("key").orderBy("place"))
    position = col("first_output") + col("offset")
    due = when((position - col("first_user")) % 2 == 0, "user").otherwise("assistant")
    edit = col("edit")
    return (
        placed.join(plans, "key")
        .withColumn("outputs", outputs)
        .withColumn("first_output", col("n_before") + so_far - length("outputs"))
        .select("*", posexplode(split("outputs", "")).alias("offset", "edit"))
        .where(edit != "")
        .select(
            "key.conv_id",
            position.alias("turn"),
            when(edit == grammar.KEEP, col("role")).otherwise(due).alias("role"),
            when(edit == grammar.INSERT, "").otherwise(col("text")).alias("text"),
            "edit",
            when(edit != grammar.INSERT, col("turn")).alias("source_turn"),
        )
    )


def _parse_segments(costs: RepairCosts, batches: Batches) -> Batches:
    parser = RepairParser(costs)

    def parsed(segment: dict) -> dict:
        new = set(segment["new_places"] or ())
        initials = segment["initials"]
        conditions = [
            (
                condition
                if condition == grammar.BLANK or place in new
                else grammar.DUPLICATE
            )
            for place, condition in enumerate(segment["conditions"].split())
        ]
        summary = {
            "cell": parser.parse(bytes(map(grammar.symbol, initials, conditions))),
            "faults": {
                **Counter(conditions),
                "illegal": _count_illegal_transitions(pairwise(initials)),
            },
            "ends": initials[0] + initials[-1],
            "n_rows": len(initials),
            **{name: segment[name] for name in ("lowest", "highest", "n_numbers")},
        }
        return segment | {"summary": json.dumps(summary)}

    return _to_record_batches(map(parsed, _rows(batches)), _PARSED_SCHEMA)


def _plan_repairs(costs: RepairCosts, batches: Batches) -> Batches:
    """Per segment, the steps for its turns. The last one also has the conversation's report."""
    parser = RepairParser(costs)

    def decided(segments: list[dict]) -> Iterator[dict]:
        parts = [json.loads(segment["summary"]) for segment in segments]
        cost, audit = grammar.get_best_repair(
            parser.join([part["cell"] for part in parts])
        )
        segments[-1] |= {**_sum_faults(parts), "cost": cost, "audit": audit}
        # Turns come in pairs, so an odd number of them begins with the system's.
        first_user = (len(audit) - audit.count(grammar.DELETE)) % 2
        remaining = (found[0] for found in _STEP_PATTERN.finditer(audit))
        n_before = 0
        for segment, part in zip(segments, parts, strict=True):
            steps = list(islice(remaining, part["n_rows"]))
            yield segment | {
                "steps": steps,
                "n_before": n_before,
                "first_user": first_user,
            }
            n_before += len("".join(steps).replace(grammar.DELETE, ""))

    conversations = groupby(_rows(batches), key=itemgetter("conv_id"))
    return _to_record_batches(
        (row for _, same in conversations for row in decided(list(same))),
        _REPAIR_PLAN_SCHEMA,
    )


def _sum_faults(parts: list[dict]) -> dict[str, int | None]:
    """Add up the faults of a conversation's segments. Gaps too many for a long are null."""
    faults = {
        name: sum(part["faults"].get(name, 0) for part in parts)
        for name in _FAULT_TYPES
    }
    faults["illegal"] += _count_illegal_transitions(
        (a["ends"][1], b["ends"][0]) for a, b in pairwise(parts)
    )
    numbered = [part for part in parts if part["n_numbers"]]
    span = numbered[-1]["highest"] - numbered[0]["lowest"] + 1 if numbered else 0
    counted_again = sum(a["highest"] == b["lowest"] for a, b in pairwise(numbered))
    gaps = span - sum(part["n_numbers"] for part in numbered) + counted_again
    return faults | {"gaps": gaps if gaps < 2**63 else None}


def _count_illegal_transitions(neighbours: Iterable[tuple[str, str]]) -> int:
    return sum(
        before + after not in grammar.LEGAL_TRANSITIONS for before, after in neighbours
    )


def _hash_lines(batches: Batches) -> Batches:
    def digest(conv_id: int | None, lines: Iterable[tuple]) -> dict:
        state, separator = hashlib.sha256(), b""
        for _, line in lines:
            state.update(separator + line)
            separator = b"\n"
        return {"conv_id": conv_id, "sha256": state.hexdigest()}

    lines = (
        line
        for batch in batches
        for line in zip(*batch.to_pydict().values(), strict=True)
    )
    return _to_record_batches(
        (digest(*same) for same in groupby(lines, key=itemgetter(0))), _DIGEST_SCHEMA
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    while some := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(some, schema)
