"""The player analysis: landing, eight per-player aggregates, quality gate and gold tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pitchline.operators import player_marts as pm
from pitchline.operators.quality import enrichment_coverage, table_checks, union_all
from pitchline.plans.context import RunContext, default_context
from pitchline.plans.team_queries import source
from pitchline.sources.scratch import stored
from pitchline.sources.sinks import ensure_namespace, replace_table, write_version

log = logging.getLogger(__name__)

PLAYER_SOURCES = (
    "players", "matches", "squads", "goals", "bookings", "substitutions", "penalty_kicks", "player_appearances",
)

AGGREGATES = {
    "player_goals_by_tournament": ("goals", pm.goals_per_player, True),
    "player_goals": ("goals", pm.goals_per_player, False),
    "player_bookings_by_tournament": ("bookings", pm.bookings_per_player, True),
    "player_bookings": ("bookings", pm.bookings_per_player, False),
    "player_substitutions_by_tournament": ("substitutions", pm.substitutions_per_player, True),
    "player_substitutions": ("substitutions", pm.substitutions_per_player, False),
    "player_penalties_by_tournament": ("penalty_kicks", pm.penalties_per_player, True),
    "player_penalties": ("penalty_kicks", pm.penalties_per_player, False),
}

PER_TOURNAMENT = tuple(name for name, (_, _, per) in AGGREGATES.items() if per)


def build_aggregates(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight per-player aggregates, enriched with gender and (per tournament) position."""
    out = {}
    for name, (dataset, build, per_tournament) in AGGREGATES.items():
        agg = build(sources[dataset], per_tournament)
        out[name] = pm.enrich(agg, sources["players"], sources["squads"] if per_tournament else None)
    return out


def _sources(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: source(spark, data_dir, n) for n in names}


def _aggregate(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    dataset, build, per_tournament = AGGREGATES[name]
    src = _sources(spark, data_dir, [dataset, "players"] + (["squads"] if per_tournament else []))
    agg = build(src[dataset], per_tournament)
    return pm.enrich(agg, src["players"], src.get("squads"))


def player_goals_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals per player per tournament, with gender and position."""
    return _aggregate(spark, data_dir, "player_goals_by_tournament")


def player_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time goals per player and team, with gender."""
    return _aggregate(spark, data_dir, "player_goals")


def player_bookings_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per player per tournament, with gender and position."""
    return _aggregate(spark, data_dir, "player_bookings_by_tournament")


def player_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time bookings per player and team, with gender."""
    return _aggregate(spark, data_dir, "player_bookings")


def player_substitutions_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times on and off per player per tournament, with gender and position."""
    return _aggregate(spark, data_dir, "player_substitutions_by_tournament")


def player_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time times on and off per player and team, with gender."""
    return _aggregate(spark, data_dir, "player_substitutions")


def player_penalties_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoot-out kicks per player per tournament, with gender and position."""
    return _aggregate(spark, data_dir, "player_penalties_by_tournament")


def player_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time shoot-out kicks per player and team, with gender."""
    return _aggregate(spark, data_dir, "player_penalties")


def top_scorers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top scorers of every tournament, ties kept."""
    return pm.top_scorers(player_goals_by_tournament(spark, data_dir), n)


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's position in their latest tournament."""
    return pm.latest_position(source(spark, data_dir, "squads"))


def _career(aggs: dict[str, DataFrame], squads: DataFrame) -> DataFrame:
    return pm.player_career_summary(
        aggs["player_goals"], aggs["player_bookings"], aggs["player_substitutions"], aggs["player_penalties"], squads
    )


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career line per scoring player and team."""
    src = _sources(spark, data_dir, ["goals", "bookings", "substitutions", "penalty_kicks", "players", "squads"])
    aggs = {
        name: build(src[dataset], False)
        for name, (dataset, build, per) in AGGREGATES.items()
        if not per
    }
    aggs["player_goals"] = pm.enrich_with_gender(aggs["player_goals"], src["players"])
    return _career(aggs, src["squads"])


def player_appearance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, starts and substitute appearances per player per tournament."""
    return pm.appearance_counts(source(spark, data_dir, "player_appearances"))


def coverage_report(aggs: dict[str, DataFrame]) -> DataFrame:
    return union_all([enrichment_coverage(aggs[name], name) for name in PER_TOURNAMENT])


def position_enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows of each per-tournament aggregate that received a squad position."""
    src = _sources(spark, data_dir, ["goals", "bookings", "substitutions", "penalty_kicks", "players", "squads"])
    return coverage_report(build_aggregates(src))


SUITE = {
    "player_goals_by_tournament": (("player_id", "tournament_id"), ("num_goals",)),
    "player_goals": (("player_id",), ("num_goals",)),
    "player_bookings_by_tournament": (("player_id", "tournament_id"), ("num_bookings",)),
    "player_bookings": (("player_id",), ()),
    "player_substitutions_by_tournament": (("player_id", "tournament_id"), ()),
    "player_substitutions": (("player_id",), ()),
    "player_penalties_by_tournament": (("player_id", "tournament_id"), ()),
    "player_penalties": (("player_id",), ()),
}


def quality_report(aggs: dict[str, DataFrame]) -> DataFrame:
    """Row count, null, duplicate-key and non-negative checks over the eight aggregates."""
    frames = []
    for name, (not_null, non_negative) in SUITE.items():
        keys = list(pm.PLAYER_KEY) + (["tournament_id"] if name in PER_TOURNAMENT else [])
        frames.append(
            table_checks(aggs[name], name, min_rows=1, not_null=not_null, unique_keys=keys, non_negative=non_negative)
        )
    return union_all(frames)


def player_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality suite over the eight player aggregates; a failure blocks their publication."""
    src = _sources(spark, data_dir, ["goals", "bookings", "substitutions", "penalty_kicks", "players", "squads"])
    return quality_report(build_aggregates(src))


def _counts(spark: SparkSession, rows: list[tuple[str, int]], first: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{first} string, row_count bigint")


def land_player_sources(spark: SparkSession, data_dir: str, ctx: RunContext) -> DataFrame:
    """Write the eight player-analysis datasets as typed Parquet folders; rows read per dataset."""
    rows = []
    for name in PLAYER_SOURCES:
        landed = write_version(source(spark, data_dir, name), ctx.folder("player", "bronze", name))
        rows.append((name, landed.count()))
    return _counts(spark, rows, "dataset")


def player_bronze_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the eight player datasets; one row count per dataset."""
    return land_player_sources(spark, data_dir, default_context(spark))


def publish_player_aggregates(
    spark: SparkSession, sources: dict[str, DataFrame], ctx: RunContext
) -> tuple[DataFrame, DataFrame, bool]:
    """Stage the eight enriched aggregates, gate them with the suite, then publish them."""
    staged = {}
    for name, df in build_aggregates(sources).items():
        staged[name] = stored(df, name)
    report = quality_report(staged)
    failed = report.filter("NOT passed").collect()
    coverage = coverage_report(staged).collect()
    for row in coverage:
        log.info("position coverage %s: %s%%", row["table_name"], row["coverage_pct"])
    published = not failed
    if published:
        ensure_namespace(spark, ctx.database("player"))
        for name, df in staged.items():
            write_version(df, ctx.folder("player", "silver", name))
            replace_table(df, ctx.table("player", name))
    else:
        log.warning("player quality suite failed %d checks; published rows left unchanged", len(failed))
    counts = _counts(spark, [(name, df.count()) for name, df in staged.items()], "table_name")
    return counts, report, published


def player_silver_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, gate and publish the eight per-player aggregates; one row count each."""
    ctx = default_context(spark)
    src = _sources(spark, data_dir, ["goals", "bookings", "substitutions", "penalty_kicks", "players", "squads"])
    counts, _, _ = publish_player_aggregates(spark, src, ctx)
    return counts


def publish_player_gold(spark: SparkSession, aggs: dict[str, DataFrame], squads: DataFrame, ctx: RunContext) -> DataFrame:
    """Replace the top-scorer board (n = 5) and the career summary catalog tables."""
    ensure_namespace(spark, ctx.database("player"))
    tables = {
        "top_scorers": pm.top_scorers(aggs["player_goals_by_tournament"], 5),
        "player_career_summary": _career(aggs, squads),
    }
    rows = []
    for name, df in tables.items():
        replace_table(df, ctx.table("player", name))
        rows.append((name, spark.table(ctx.table("player", name)).count()))
    return _counts(spark, rows, "table_name")


def player_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top-scorer board and the career summary."""
    ctx = default_context(spark)
    src = _sources(spark, data_dir, ["goals", "bookings", "substitutions", "penalty_kicks", "players", "squads"])
    return publish_player_gold(spark, build_aggregates(src), src["squads"], ctx)


def player_scoring_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals per match played for players with at least five matches, ranked."""
    return pm.scoring_rates(source(spark, data_dir, "goals"), source(spark, data_dir, "player_appearances"))
