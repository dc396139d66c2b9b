"""Entry points about events within matches, line-ups and ids, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchline.operators import lineups, match_events
from pitchline.operators.integrity import reference_integrity
from pitchline.operators.tournament_marts import tournament_honours as honours
from pitchline.plans.context import default_context
from pitchline.plans.matches import conformed_matches
from pitchline.plans.team_queries import source
from pitchline.sources.layouts import LAYOUTS
from pitchline.sources.readers import dataset_path


def match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals, cards and substitutions of every match in order of time, with the running score."""
    return match_events.match_timeline(*[source(spark, data_dir, n) for n in ("goals", "bookings", "substitutions")])


def player_on_pitch_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals scored and conceded by each player's team while the player was on the pitch."""
    events = [source(spark, data_dir, n) for n in ("player_appearances", "substitutions", "bookings")]
    matches = conformed_matches(spark, dataset_path(data_dir, "matches"), default_context(spark))
    return match_events.player_on_pitch_goals(*events, matches, source(spark, data_dir, "goals"))


def lineup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and experience of each side's starting players before every match."""
    return lineups.lineup_features(*[source(spark, data_dir, n) for n in ("player_appearances", "players", "goals")])


def tournament_honours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three of every tournament."""
    matches = conformed_matches(spark, dataset_path(data_dir, "matches"), default_context(spark), ["tournament_id"])
    return honours(matches)


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every source table that no match, tournament, player or team has."""
    return reference_integrity({name: source(spark, data_dir, name) for name in LAYOUTS})
