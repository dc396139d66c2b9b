"""Source layouts of the ten tournament datasets.

Every dataset has one layout; columns are bound by name, never by position, and
every column is nullable. Minutes and 0/1 flags are integers after landing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}


def _layout(spec: str) -> StructType:
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# The 37-column match feed, in source order.
MATCHES = _layout(
    "key_id bigint, tournament_id string, tournament_name string, match_id string, "
    "match_name string, stage_name string, group_name string, group_stage string, "
    "knockout_stage string, replayed string, replay string, match_date date, match_time string, "
    "stadium_id string, stadium_name string, city_name string, country_name string, "
    "home_team_id string, home_team_name string, home_team_code string, away_team_id string, "
    "away_team_name string, away_team_code string, score string, home_team_score int, "
    "away_team_score int, home_team_score_margin int, away_team_score_margin int, extra_time int, "
    "penalty_shootout int, score_penalties string, home_team_score_penalties int, "
    "away_team_score_penalties int, result string, home_team_win int, away_team_win int, draw int"
)

TEAMS = _layout(
    "key_id bigint, team_id string, team_name string, team_code string, mens_team int, "
    "womens_team int, federation_name string, region_name string, confederation_id string, "
    "confederation_name string, confederation_code string, mens_team_wikipedia_link string, "
    "womens_team_wikipedia_link string, federation_wikipedia_link string"
)

PLAYERS = _layout(
    "key_id bigint, player_id string, family_name string, given_name string, birth_date date, "
    "female int, goal_keeper int, defender int, midfielder int, forward int, "
    "count_tournaments int, list_tournaments string"
)

SQUADS = _layout(
    "key_id bigint, tournament_id string, tournament_name string, team_id string, team_name string, "
    "team_code string, player_id string, family_name string, given_name string, shirt_number int, "
    "position_name string, position_code string"
)

PLAYER_APPEARANCES = _layout(
    "key_id bigint, tournament_id string, tournament_name string, match_id string, "
    "match_name string, match_date date, stage_name string, group_name string, team_id string, "
    "team_name string, team_code string, home_team int, away_team int, player_id string, "
    "family_name string, given_name string, shirt_number int, position_name string, "
    "position_code string, starter int, substitute int"
)

_EVENT_CONTEXT = (
    "tournament_id string, tournament_name string, match_id string, match_name string, "
    "match_date date, stage_name string, group_name string, team_id string, team_name string, "
    "team_code string, home_team int, away_team int, player_id string, family_name string, "
    "given_name string, shirt_number int"
)

GOALS = _layout(
    "key_id bigint, goal_id string, " + _EVENT_CONTEXT + ", player_team_id string, "
    "player_team_name string, minute_label string, minute_regulation int, minute_stoppage int, "
    "match_period string, own_goal int, penalty int"
)

BOOKINGS = _layout(
    "key_id bigint, booking_id string, " + _EVENT_CONTEXT + ", minute_label string, "
    "minute_regulation int, minute_stoppage int, match_period string, yellow_card int, "
    "red_card int, second_yellow_card int, sending_off int"
)

SUBSTITUTIONS = _layout(
    "key_id bigint, substitution_id string, " + _EVENT_CONTEXT + ", minute_label string, "
    "minute_regulation int, minute_stoppage int, match_period string, going_off int, coming_on int"
)

PENALTY_KICKS = _layout(
    "key_id bigint, penalty_kick_id string, " + _EVENT_CONTEXT + ", converted int"
)

HOST_COUNTRIES = _layout(
    "key_id bigint, tournament_id string, tournament_name string, team_id string, team_name string, team_code string"
)

LAYOUTS: dict[str, StructType] = {
    "matches": MATCHES,
    "teams": TEAMS,
    "players": PLAYERS,
    "squads": SQUADS,
    "player_appearances": PLAYER_APPEARANCES,
    "goals": GOALS,
    "bookings": BOOKINGS,
    "substitutions": SUBSTITUTIONS,
    "penalty_kicks": PENALTY_KICKS,
    "host_countries": HOST_COUNTRIES,
}

# Natural key of each dataset.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "matches": ("match_id",),
    "teams": ("team_id",),
    "players": ("player_id",),
    "squads": ("tournament_id", "player_id"),
    "player_appearances": ("match_id", "player_id"),
    "goals": ("goal_id",),
    "bookings": ("booking_id",),
    "substitutions": ("substitution_id",),
    "penalty_kicks": ("penalty_kick_id",),
}

# Minute columns that arrive as text in some feeds and are landed as INT.
MINUTE_COLUMNS = ("minute_regulation", "minute_stoppage")
