"""Reference conversation repair using uniform-cost search over edit scripts, with no grammar."""

from __future__ import annotations

import heapq
import re
from itertools import pairwise

from pitchpace.llm.repair_grammar import RepairCosts

_SPEAKER_ROLES = ("user", "assistant")
_VALID_SEQUENCE_PATTERN = re.compile("(s?(ua)+)?")
_VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_first_violations(turns):
    violations = []
    for i, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in turns[:i]:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return violations


def find_min_cost_repair(turns, costs=RepairCosts()):
    """Return the minimum cost, its edit script and the repaired (role, text) pairs."""
    violations = find_first_violations(turns)
    frontier = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, script, pos, initials, output = heapq.heappop(frontier)
        if (
            not _VALID_PREFIX_PATTERN.fullmatch(initials)
            or (pos, initials[-1:]) in visited
        ):
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(turns) and _VALID_SEQUENCE_PATTERN.fullmatch(initials):
            return cost, script, list(output)
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in _SPEAKER_ROLES]
        if pos < len(turns):
            edits.append((costs.delete, "D", 1, []))
            if violations[pos] in (None, "truncated"):
                penalty, text = costs.truncated * bool(violations[pos]), turns[pos][1]
                edits.append((penalty, "K", 1, [turns[pos]]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(role, text)])
                    for role in _SPEAKER_ROLES
                ]
        for edit_cost, op, consumed, emitted in edits:
            next_initials = initials + "".join(role[:1] or "?" for role, _ in emitted)
            state = (
                cost + edit_cost,
                script + op,
                pos + consumed,
                next_initials,
                (*output, *emitted),
            )
            heapq.heappush(frontier, state)


def compute_expected_repair(rows, costs=RepairCosts()):
    """Return the report metrics and repaired turns for a conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    n_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    counts = [
        find_first_violations(turns).count(violation)
        for violation in ("blank", "duplicate", "truncated")
    ]
    n_invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    cost, script, repaired = find_min_cost_repair(turns, costs)
    return (n_missing, *counts, n_invalid_transitions, cost, script), repaired
