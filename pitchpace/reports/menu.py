"""Report registry: builds any report by name for a single dashboard filter setting."""

from __future__ import annotations

from operator import attrgetter
from typing import Any

from pyspark.sql import DataFrame

from pitchpace.config import SLIDER_DEFAULT
from pitchpace.plans.gold import Gold
from pitchpace.reports import matches, tournament, zones
from pitchpace.reports.dashboard import Dashboard
from pitchpace.reports.measures import filter_runs_by_threshold
from pitchpace.reports.settings import report_setting

# Reports that ignore the dashboard filters: name -> (builder, source gold table).
_UNFILTERED_REPORTS = {
    "top_players": (tournament.top_players, "player_summary"),
    "position_report": (tournament.position_report, "player_summary"),
    "team_report": (tournament.team_report, "player_summary"),
    "category_counts": (tournament.category_counts, "comparison"),
    "most_affected_players": (tournament.most_affected_players, "comparison"),
    "team_outperformance": (tournament.team_outperformance, "comparison"),
    "threshold_vs_standard": (tournament.threshold_vs_standard, "comparison"),
    "fewest_absolute_runs": (tournament.fewest_absolute_runs, "absolute_run_counts"),
    "zone_position_report": (zones.zone_position_report, "runs"),
    "thirds_summary": (zones.thirds_summary, "runs"),
    "thirds_by_position": (zones.thirds_by_position, "runs"),
    "match_list": (matches.match_list, "matches"),
}

# Reports built from runs filtered by threshold and match.
_QUALIFYING_RUN_REPORTS = {
    "player_zone_grid": zones.player_zone_grid,
    "player_top_zones": lambda runs, *n: zones.player_top_zones(
        zones.player_zone_grid(runs), *n
    ),
    "match_zone_grid": zones.match_zone_grid,
    "match_team_comparison": matches.match_team_comparison,
    "match_position_breakdown": matches.match_position_breakdown,
    "match_top_performers": matches.match_top_performers,
    "weekly_trend": matches.weekly_trend,
}

# Reports that also filter by team, position group and minimum number of games.
_PER_SETTING_REPORTS = {
    "dashboard_kpis": Dashboard.kpis,
    "filter_options": Dashboard.filter_options,
    "qualifying_runs": attrgetter("qualifying_runs"),
    "dynamic_player_summary": attrgetter("players"),
    "player_table": Dashboard.player_table,
    "player_card": Dashboard.player_cards,
    "dynamic_top_players": Dashboard.top_players,
    "speed_profile": Dashboard.speed_profile,
    "team_profile": Dashboard.team_profile,
    "top_teams_by_distance": Dashboard.top_teams_by_distance,
    "position_profile": Dashboard.position_profile,
    "position_radar": Dashboard.position_radar,
    "dynamic_comparison": Dashboard.ranked_comparison,
    "run_delta_histogram": Dashboard.run_delta_histogram,
    "dynamic_team_outperformance": Dashboard.team_outperformance,
    "zone_grid": Dashboard.zone_grid,
    "phase_summary": Dashboard.phase_summary,
    "phase_position_breakdown": Dashboard.phase_position_breakdown,
}

REPORT_NAMES = (*_UNFILTERED_REPORTS, *_QUALIFYING_RUN_REPORTS, *_PER_SETTING_REPORTS)

# Reports that accept a top-N limit.
_RANKED_REPORTS = {
    "top_players",
    "most_affected_players",
    "fewest_absolute_runs",
    "player_top_zones",
    "match_top_performers",
    "dynamic_top_players",
    "top_teams_by_distance",
}


def report(
    name: str,
    gold: Gold,
    threshold_pct: float = SLIDER_DEFAULT,
    game_id: str | None = None,
    player_id: str | None = None,
    n: int | None = None,
    **filters: Any,
) -> DataFrame:
    """Build one of ``REPORT_NAMES``. ``filters`` takes ``teams``, ``positions`` and ``min_games``.

    ``player_id`` filters a player-level report to one player. ``n`` is a ranking's top-N limit.
    """
    if name not in REPORT_NAMES:
        raise ValueError(
            f"unknown report {name!r}; choose from {', '.join(REPORT_NAMES)}"
        )
    if n is not None and (name not in _RANKED_REPORTS or n < 1):
        raise ValueError(
            f"n must be 1 or more, and applies to {', '.join(sorted(_RANKED_REPORTS))}"
        )
    limit_args = [] if n is None else [n]
    if name in _UNFILTERED_REPORTS:
        build_report, table_name = _UNFILTERED_REPORTS[name]
        df = build_report(getattr(gold, table_name), *limit_args)
    elif name in _QUALIFYING_RUN_REPORTS:
        df = _QUALIFYING_RUN_REPORTS[name](
            filter_runs_by_threshold(gold.runs, threshold_pct, game_id), *limit_args
        )
    else:
        spark = gold.player_summary.sparkSession
        setting = report_setting(spark, threshold_pct, game_id=game_id, **filters)
        df = _PER_SETTING_REPORTS[name](Dashboard(gold, setting), *limit_args).drop(
            "filter_id"
        )
    if player_id is None:
        return df
    if "player_id" not in df.columns:
        raise ValueError(f"{name} has no rows for single players")
    return df.filter(df["player_id"] == player_id)
