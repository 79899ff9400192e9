"""Filter-dependent dashboard tables, built from one set of gold tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pitchpace.plans.gold import Gold
from pitchpace.reports import comparison, matches, overview, players, settings, zones


@dataclass(frozen=True)
class Dashboard:
    """Builds the data for each chart or table, for all filter ``settings`` at once.

    Not every filter applies to every chart. The heat map ignores the minimum number of games, and
    the phase reports ignore both that and the selected match.
    """

    gold: Gold
    settings: DataFrame

    @cached_property
    def qualifying_runs(self) -> DataFrame:
        return settings.qualifying_runs(self.gold.runs, self.settings)

    @cached_property
    def players(self) -> DataFrame:
        summary = self.gold.player_summary
        return players.dynamic_player_summary(
            summary, self.qualifying_runs, self.settings
        )

    @cached_property
    def comparison(self) -> DataFrame:
        gold_comparison = self.gold.comparison
        return comparison.dynamic_comparison(
            gold_comparison, self.qualifying_runs, self.settings
        )

    def kpis(self) -> DataFrame:
        return overview.kpis(self.players, self.comparison, self.settings)

    def filter_options(self) -> DataFrame:
        return players.filter_options(
            self.gold.player_summary, self.players, self.settings
        )

    def speed_profile(self) -> DataFrame:
        teams = players.team_profile(self.players)
        return overview.speed_profile(self.players, teams, self.comparison)

    def player_table(self) -> DataFrame:
        return players.player_table(self.players)

    def top_players(self, n: int = 20) -> DataFrame:
        return players.dynamic_top_players(self.players, n)

    def player_cards(self, player_id: str | None = None) -> DataFrame:
        return players.player_cards(self.players, player_id)

    def team_profile(self) -> DataFrame:
        return _sort_by_run_rate(players.team_profile(self.players))

    def top_teams_by_distance(self, n: int = 16) -> DataFrame:
        return players.top_teams_by_distance(players.team_profile(self.players), n)

    def position_profile(self) -> DataFrame:
        return _sort_by_run_rate(players.position_profile(self.players))

    def position_radar(self) -> DataFrame:
        return players.position_radar(players.position_profile(self.players))

    def ranked_comparison(self) -> DataFrame:
        return comparison.rank_by_change(self.comparison)

    def run_delta_histogram(self, bins: int = 30) -> DataFrame:
        return comparison.run_delta_histogram(self.comparison, bins)

    def team_outperformance(self, recounted_totals: bool = False) -> DataFrame:
        return comparison.dynamic_team_outperformance(self.comparison, recounted_totals)

    def zone_grid(self) -> DataFrame:
        return zones.zone_grid(self.qualifying_runs, self.settings)

    def phase_summary(self) -> DataFrame:
        return matches.phase_summary(self._selected_runs(), self.gold.matches)

    def phase_position_breakdown(self) -> DataFrame:
        return matches.phase_position_breakdown(
            self._selected_runs(), self.gold.matches
        )

    def _selected_runs(self) -> DataFrame:
        return settings.selected_runs(self.gold.runs, self.settings)


def _sort_by_run_rate(profiles: DataFrame) -> DataFrame:
    return profiles.orderBy("filter_id", desc("avg_runs_per_game"))
