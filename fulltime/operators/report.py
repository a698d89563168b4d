"""Display rows of a league table: zone, escaped name and crest, integer totals, PPG text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fulltime.functions.columns import escape_html, ppg_text
from fulltime.operators.league import zones

REPORT_COLUMNS = (
    "position", "zone", "team_html", "logo_html", "points", "matches", "goals_for", "goals_against",
    "goal_diff", "ppg_text",
)


def attach_logos(table: DataFrame, logos: DataFrame) -> DataFrame:
    """Crest address by exact team name; a team without a crest row keeps its row with NULL.

    The lookup grows with the number of teams, so the join strategy is left to the planner
    (broadcast when the crest table is measured small, a shuffle join otherwise).
    """
    return table.join(logos.select("team", "logo_url"), "team", "left")


def standings_report(table: DataFrame, logos: DataFrame, relegation_from: int = 16) -> DataFrame:
    """League table rows ready for display, in the table's own position order."""
    labelled = attach_logos(zones(table, relegation_from), logos)
    return labelled.select(
        "position", "zone",
        escape_html("team").alias("team_html"),
        escape_html("logo_url").alias("logo_html"),
        "points", "matches", "goals_for", "goals_against", "goal_diff",
        ppg_text("points_per_game").alias("ppg_text"),
    )
