from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pitchpace.llm import conversation_repair
from pitchpace.llm.conversation_repair import repair_conversations, hash_transcripts
from pitchpace.llm.repair_grammar import (
    RepairCosts,
    RepairParser,
    get_best_repair,
    symbol,
)
from tests.llm.corpus import to_multiset, with_colliding_columns
from tests.llm.repair_search import (
    find_min_cost_repair,
    find_first_violations,
    compute_expected_repair,
)

SCHEMA = "conv_id long, turn long, role string, text string"

# All chat turns in this module are synthetic test data.
ROLES = ["user", "assistant"] * 3 + ["system", "tool"]
EDGE_CASE_TURNS = [
    (None, 0, "user", "Hello?"),
    (None, 1, "assistant", "Hi.\n"),
    (-1, None, None, None),
    (-2, None, "user", "No number."),
    (-2, None, "assistant", "None either."),
    (-3, 0, "user", "Twice."),
    (-3, 0, "user", "Twice."),
    (-3, 0, "user", "A tie."),
    (-3, None, "system", "First!"),
    (-3, 9, "", "word " * 200_000 + "."),
    (-4, -(2**62), "usher", "é\x00?"),
    (-4, 2**61, "agent", "\x0b\x0c.\t"),
    (-4, 5, "User", "A no-break space is visible.\xa0"),
]


def repair_with_parser(turns, costs):
    violations = [violation or "sound" for violation in find_first_violations(turns)]
    initials = [role[0] if role != "tool" else "?" for role, _ in turns]
    return get_best_repair(
        RepairParser(costs).parse(bytes(map(symbol, initials, violations)))
    )


def generate_random_rows(rng, conv_id, n_rows):
    texts = ["", "cut off", "Same.", *(f"Line {n}." for n in range(3 * n_rows))]
    return [
        (conv_id, rng.randrange(2 * n_rows), rng.choice(ROLES), rng.choice(texts))
        for _ in range(n_rows)
    ]


text_strategy = st.sampled_from(["", "Same."]) | st.from_regex(
    r"[a-z]{3}\.?", fullmatch=True
)
costs_strategy = st.builds(
    RepairCosts, *[st.integers(min_cost, 7) for min_cost in (0, 0, 1, 0)]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from(ROLES), text_strategy), max_size=40),
    costs_strategy,
)
def test_parser_matches_edit_script_search(turns, costs):
    assert repair_with_parser(turns, costs) == find_min_cost_repair(turns, costs)[:2]


def test_parser_matches_exhaustive_enumeration():
    costs = RepairCosts(rerole=3, delete=3, insert=1)
    op_costs = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
    scripts = ["".join(ops) for n in range(3, 8) for ops in product("DIKR", repeat=n)]
    scripts = [script for script in scripts if len(script.replace("I", "")) == 3]

    def is_valid(script, roles):
        remaining = iter(roles)
        initials = ["" if op == "I" else next(remaining)[0] for op in script]
        patterns = [
            {"K": i, "D": ""}.get(op, "[ua]") for op, i in zip(script, initials)
        ]
        n = len(script.replace("D", ""))
        return n != 1 and re.fullmatch(
            "".join(patterns), "s" * (n % 2) + "ua" * (n // 2)
        )

    for roles in product(["system", "user", "assistant", "tool"], repeat=3):
        repairs = [
            (sum(map(op_costs.get, script)), script)
            for script in scripts
            if is_valid(script, roles)
        ]
        assert repair_with_parser(
            [(role, f"{n}.") for n, role in enumerate(roles)], costs
        ) == min(repairs)


@pytest.mark.parametrize(
    ("segment_bits", "costs"),
    [(10, RepairCosts()), (1, RepairCosts(rerole=3, insert=1))],
)
def test_report_and_turns_match_brute_force_at_any_segment_size(
    spark, segment_bits, costs
):
    rng = random.Random(segment_bits)
    lengths = [700, *(rng.randint(1, 15) for _ in range(150))]
    rows = EDGE_CASE_TURNS + [
        row for i, n in enumerate(lengths) for row in generate_random_rows(rng, i, n)
    ]
    assert_matches_brute_force(spark, rows, costs, segment_bits)


def test_skewed_turn_numbers_are_split_across_segments(spark):
    rng = random.Random(5)
    hot_keys = [(1, [None]), (None, [None, 3]), (2, [0, 1, 1, 1, 5, 40])]
    rows = EDGE_CASE_TURNS + [(3, 0, "user", "Again.")] * 100
    for conv_id, turn_numbers in hot_keys:
        random_rows = generate_random_rows(rng, conv_id, 150)
        rows += [
            (conv_id, rng.choice(turn_numbers), role, text)
            for _, _, role, text in random_rows
        ]
    segmented_df = conversation_repair._assign_segments(
        spark.createDataFrame(rows, SCHEMA), segment_bits=3
    )
    assert max(to_multiset(segmented_df.select("key")).values()) <= 32
    assert_matches_brute_force(spark, rows, RepairCosts(), segment_bits=3)


def assert_matches_brute_force(spark, rows, costs, segment_bits):
    by_conversation = defaultdict(list)
    for conv_id, *row in rows:
        by_conversation[conv_id].append(row)
    expected = {
        conv_id: compute_expected_repair(conv_rows, costs)
        for conv_id, conv_rows in by_conversation.items()
    }

    input_df = with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
    input_df = input_df.withColumns(
        dict.fromkeys(["key", "place", "segment", "edit"], lit("x"))
    )
    report_df, turns_df = repair_conversations(input_df, costs, segment_bits)
    assert to_multiset(report_df) == Counter(
        (conv_id, *metrics) for conv_id, (metrics, _) in expected.items()
    )
    assert to_multiset(turns_df.select("conv_id", "turn", "role", "text")) == Counter(
        (conv_id, n, *turn)
        for conv_id, (_, turns) in expected.items()
        for n, turn in enumerate(turns)
    )
    assert dict(hash_transcripts(turns_df).collect()) == {
        conv_id: hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        for conv_id, (_, turns) in expected.items()
        if turns
    }


def test_repaired_turns_record_edit_and_source_turn(spark):
    rows = [
        (1, 4, "assistant", "An answer."),
        (1, 5, "user", " "),
        (1, 7, "user", "And then?"),
    ]
    repaired = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), RepairCosts(9, 9, 1)
    )
    assert sorted(map(tuple, repaired.turns.drop("conv_id").collect())) == [
        (0, "user", "", "I", None),
        (1, "assistant", "An answer.", "K", 4),
        (2, "user", "And then?", "K", 7),
        (3, "assistant", "", "I", None),
    ]


def test_empty_table(spark):
    report_df, turns_df = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report_df.isEmpty() and hash_transcripts(turns_df).isEmpty()


def test_zero_insert_cost_is_rejected():
    with pytest.raises(ValueError):
        RepairCosts(insert=0)
