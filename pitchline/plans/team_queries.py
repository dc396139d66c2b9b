"""The team analysis: landing, flagged event tables and the seven team marts.

Bronze lands the six source datasets as Parquet folders bound by header name;
silver writes the four flagged event tables; gold publishes the seven marts both
as Parquet folders and as catalog tables, each under its own name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchline.operators import team_marts as tm
from pitchline.plans.context import RunContext, default_context
from pitchline.sources.layouts import LAYOUTS
from pitchline.sources.readers import bind_layout, dataset_path, read_raw
from pitchline.sources.sinks import ensure_namespace, replace_table, write_version

TEAM_SOURCES = ("teams", "squads", "goals", "bookings", "substitutions", "penalty_kicks")


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source dataset bound by name to its layout (minutes typed as INT)."""
    return bind_layout(read_raw(spark, dataset_path(data_dir, name)), LAYOUTS[name])


def _counts(spark: SparkSession, rows: list[tuple[str, int]], first: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{first} string, row_count bigint")


# ----------------------------------------------------------------------------- flagged events


def goal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal events with typed minutes, year and the early-goal flag."""
    return tm.goal_flags(source(spark, data_dir, "goals"))


def booking_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking events with card and timing flags."""
    return tm.booking_flags(source(spark, data_dir, "bookings"))


def substitution_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitution events with timing and in / out flags."""
    return tm.substitution_flags(source(spark, data_dir, "substitutions"))


def penalty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoot-out kicks with scored / missed flags."""
    return tm.penalty_flags(source(spark, data_dir, "penalty_kicks"))


# ----------------------------------------------------------------------------- marts


def team_goal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams ranked by all-time goals."""
    return tm.team_goal_ranking(goal_flags(spark, data_dir))


def top_team_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-scoring team of each year."""
    return tm.top_team_per_year(goal_flags(spark, data_dir))


def team_discipline_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team discipline per year."""
    return tm.team_discipline_by_year(booking_flags(spark, data_dir))


def team_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time team discipline."""
    return tm.team_discipline(booking_flags(spark, data_dir))


def team_tactics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team substitution habits per year."""
    return tm.team_tactics(substitution_flags(spark, data_dir))


def team_penalties_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team shoot-out finishing per year."""
    return tm.team_penalties_by_year(penalty_flags(spark, data_dir))


def team_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time team shoot-out record."""
    return tm.team_penalties(penalty_flags(spark, data_dir))


# ----------------------------------------------------------------------------- layers


def land_team_sources(spark: SparkSession, data_dir: str, ctx: RunContext) -> DataFrame:
    """Write the six team-analysis datasets as typed Parquet folders; rows read per dataset."""
    rows = []
    for name in TEAM_SOURCES:
        df = source(spark, data_dir, name)
        rows.append((name, write_version(df, ctx.folder("team", "bronze", name)).count()))
    return _counts(spark, rows, "dataset")


def team_bronze_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the six team datasets; one row count per dataset."""
    return land_team_sources(spark, data_dir, default_context(spark))


FLAG_BUILDERS = {
    "goal_flags": ("goals", tm.goal_flags),
    "booking_flags": ("bookings", tm.booking_flags),
    "substitution_flags": ("substitutions", tm.substitution_flags),
    "penalty_flags": ("penalty_kicks", tm.penalty_flags),
}


def write_team_flags(spark: SparkSession, landed: dict[str, DataFrame], ctx: RunContext) -> DataFrame:
    """Write the four flagged event tables from landed datasets; one row count per table."""
    rows = []
    for table, (dataset, build) in FLAG_BUILDERS.items():
        written = write_version(build(landed[dataset]), ctx.folder("team", "silver", table))
        rows.append((table, written.count()))
    return _counts(spark, rows, "table_name")


def team_silver_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the four flagged event tables."""
    ctx = default_context(spark)
    landed = {dataset: source(spark, data_dir, dataset) for dataset, _ in FLAG_BUILDERS.values()}
    return write_team_flags(spark, landed, ctx)


MART_BUILDERS = {
    "team_goal_ranking": ("goal_flags", tm.team_goal_ranking),
    "top_team_per_year": ("goal_flags", tm.top_team_per_year),
    "team_discipline_by_year": ("booking_flags", tm.team_discipline_by_year),
    "team_discipline": ("booking_flags", tm.team_discipline),
    "team_tactics": ("substitution_flags", tm.team_tactics),
    "team_penalties_by_year": ("penalty_flags", tm.team_penalties_by_year),
    "team_penalties": ("penalty_flags", tm.team_penalties),
}


def publish_team_marts(spark: SparkSession, flags: dict[str, DataFrame], ctx: RunContext) -> DataFrame:
    """Publish the seven team marts as Parquet folders and catalog tables; one row count each."""
    ensure_namespace(spark, ctx.database("team"))
    rows = []
    for mart, (flag_table, build) in MART_BUILDERS.items():
        written = write_version(build(flags[flag_table]), ctx.folder("team", "gold", mart))
        replace_table(written, ctx.table("team", mart))
        rows.append((mart, spark.table(ctx.table("team", mart)).count()))
    return _counts(spark, rows, "table_name")


def team_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the seven team marts."""
    ctx = default_context(spark)
    flags = {table: build(source(spark, data_dir, dataset)) for table, (dataset, build) in FLAG_BUILDERS.items()}
    return publish_team_marts(spark, flags, ctx)
