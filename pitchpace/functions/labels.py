"""Grouping dimensions for reports: position group, tournament phase and run count change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_element_at, when

# Detailed position codes by position group.
POSITION_GROUPS = {
    "GK": ("GK",),
    "DEF": ("CB", "LCB", "RCB", "LB", "RB", "LWB", "RWB", "SW"),
    "MID": ("CDM", "CM", "LCM", "RCM", "CAM", "LAM", "RAM", "LM", "RM"),
    "FWD": ("LW", "RW", "LF", "RF", "CF", "SS", "ST"),
}
UNKNOWN_GROUP = "UNK"

# Tournament phases and the last week of the group stage.
GROUP_STAGE = "Group Stage"
KNOCKOUT = "Knockout"
LAST_GROUP_WEEK = 3

# Change in a player's run count when switching from the absolute to the per-player threshold.
GAINED = "gained"
LOST = "lost"
UNCHANGED = "unchanged"


def position_group(code: Column) -> Column:
    """Map a position code to its group by exact match, or ``UNKNOWN_GROUP`` if null or unmatched."""
    pairs = [
        f"'{position}', '{group}'"
        for group, codes in POSITION_GROUPS.items()
        for position in codes
    ]
    groups_by_code = expr(f"map({', '.join(pairs)})")
    return coalesce(try_element_at(groups_by_code, code), lit(UNKNOWN_GROUP))


def match_round(week: Column, last_group_week: int = LAST_GROUP_WEEK) -> Column:
    """Return the tournament phase for a match week, or null if the week is null."""
    return when(week <= last_group_week, GROUP_STAGE).when(
        week > last_group_week, KNOCKOUT
    )


def change_category(run_delta: Column) -> Column:
    """Classify a run count delta as gained, lost or unchanged."""
    return when(run_delta > 0, GAINED).when(run_delta < 0, LOST).otherwise(UNCHANGED)
