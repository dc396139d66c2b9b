"""The match pipeline: bronze ingest, silver conform and gold marts.

Each layer is written once to a staging folder and read back before its checks
run, so the checks, the publish and the next layer read materialised rows instead
of recomputing the plan (and a lost executor recomputes from the staged files,
not from the raw feed). A contract is evaluated before publishing; a failed
contract leaves the published table as it was.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.labels import timestamp_sql
from pitchline.operators import match_marts as mm
from pitchline.operators.conform import silver_matches
from pitchline.operators.form import team_form
from pitchline.operators.lineage import add_lineage, row_hash, split_quarantine
from pitchline.operators.perspectives import team_match_log
from pitchline.operators.quality import (
    bronze_contract,
    bronze_profile,
    enforce_freshness,
    freshness,
    gold_contract,
    require_rows,
    schema_drift,
    silver_contract,
    silver_profile,
)
from pitchline.plans.context import RunContext
from pitchline.plans.mart_comments import column_comments
from pitchline.sources.layouts import MATCHES
from pitchline.sources.readers import CORRUPT_COLUMN, bind_layout, read_raw
from pitchline.sources.scratch import stored
from pitchline.sources.sinks import publish_table, replace_table

log = logging.getLogger(__name__)

MATCH_SOURCE_COLUMNS = [f.name for f in MATCHES.fields]
QUARANTINE_COLUMNS = (
    "key_id", "tournament_id", "match_date", "home_team_name", "away_team_name", "reason", CORRUPT_COLUMN,
)


# ----------------------------------------------------------------------------- bronze


def parse_match_feed(spark: SparkSession, source: str, ctx: RunContext) -> tuple[DataFrame, DataFrame]:
    """Read the feed as it is, report drift, bind it to the layout and add lineage and hashes."""
    raw = read_raw(spark, source)
    drift = schema_drift(spark, raw.columns, MATCHES)
    located = raw.selectExpr("*", "_metadata.file_path AS _src")
    parsed = bind_layout(located, MATCHES, keep_corrupt=True, carry=("_src",))
    parsed = add_lineage(parsed, ctx.run_id, ctx.now, F.col("_src")).drop("_src")
    return parsed.withColumn("_row_hash", row_hash(MATCH_SOURCE_COLUMNS)), drift


def bronze_rows(spark: SparkSession, source: str, ctx: RunContext) -> DataFrame:
    """Lazy bronze rows (no staging or publishing), for marts computed on the fly."""
    parsed, _ = parse_match_feed(spark, source, ctx)
    clean, _ = split_quarantine(parsed)
    return clean


def report_profile(profile: DataFrame, layer: str) -> None:
    """Log every finding of a layer's profile; an empty layer stops the run."""
    for row in profile.collect():
        log.info("%s profile: %s", layer, row.asDict())
    require_rows(profile)


@dataclass
class BronzeLanding:
    bronze: DataFrame
    quarantine: DataFrame
    drift: DataFrame
    profile: DataFrame
    contract: DataFrame
    published: bool


def land_match_feed(spark: SparkSession, source: str, ctx: RunContext, publish: bool = True) -> BronzeLanding:
    """Land the match feed as bronze with lineage, quarantine, profile and contract."""
    parsed, drift = parse_match_feed(spark, source, ctx)
    for row in drift.collect():
        log.warning("schema drift: %s column %s", row["drift"], row["column_name"])
    staged = stored(parsed, "bronze_parse")

    clean, held = split_quarantine(staged)
    quarantine = held.select(*QUARANTINE_COLUMNS)
    profile = bronze_profile(staged)
    report_profile(profile, "bronze")
    contract = bronze_contract(clean)
    passed = all(r["passed"] for r in contract.collect())
    published = False
    if publish:
        replace_table(quarantine, ctx.table("bronze", "matches_quarantine"))
        if passed:
            publish_table(
                clean,
                ctx.table("bronze", "matches"),
                mode="replace",
                properties={"pitchline.run_id": ctx.run_id, "pitchline.layer": "bronze"},
                table_comment="Raw match feed with lineage and row hashes",
            )
            published = True
        else:
            log.warning("bronze contract failed; bronze table left unchanged")
    return BronzeLanding(clean, quarantine, drift, profile, contract, published)


# ----------------------------------------------------------------------------- silver


@dataclass
class SilverConform:
    silver: DataFrame
    freshness: DataFrame
    profile: DataFrame
    contract: DataFrame
    published: bool


def conform_match_layer(spark: SparkSession, bronze: DataFrame, ctx: RunContext, publish: bool = True) -> SilverConform:
    """Conform bronze into silver, gated by freshness, profile and contract."""
    fresh = freshness(bronze, ctx.now, "_ingestion_timestamp", ctx.max_stale_hours)
    status = enforce_freshness(fresh, ctx.environment)
    if status != "fresh":
        log.warning("bronze freshness: %s", status)
    silver = stored(silver_matches(bronze, ctx.now), "silver_matches")
    profile = silver_profile(silver, ctx.as_of)
    report_profile(profile, "silver")
    contract = silver_contract(silver, bronze)
    passed = all(r["passed"] for r in contract.collect())
    published = False
    if publish and passed:
        publish_table(
            silver,
            ctx.table("silver", "matches"),
            mode="replace",
            properties={"pitchline.run_id": ctx.run_id, "pitchline.layer": "silver"},
            table_comment="One conformed row per match",
        )
        published = True
    elif publish:
        log.warning("silver contract failed; silver table left unchanged")
    return SilverConform(silver, fresh, profile, contract, published)


def conformed_matches(spark: SparkSession, source: str, ctx: RunContext, carry: Sequence[str] = ()) -> DataFrame:
    """Lazy silver matches straight from the feed, with the feed's ``carry`` columns added as they are."""
    return silver_matches(bronze_rows(spark, source, ctx), ctx.now, carry)


# ----------------------------------------------------------------------------- gold

MART_KEYS: dict[str, tuple[str, ...]] = {
    "team_performance": ("team", "team_code"),
    "tournament_summary": ("tournament_name",),
    "head_to_head": ("team_1", "team_2"),
    "team_form": ("team", "match_id"),
    "home_advantage": ("era", "stage_name", "country_name"),
    "stage_performance": ("team", "team_code", "stage_category"),
    "upset_analysis": ("match_id",),
    "era_trends": ("era",),
}

MART_COMMENTS: dict[str, str] = {
    "team_performance": "Career record per team and code",
    "tournament_summary": "Totals per tournament",
    "head_to_head": "Record of every unordered team pair",
    "team_form": "Pre-match form per team and match",
    "home_advantage": "Home advantage by era, stage and host country",
    "stage_performance": "Record per team and stage category",
    "upset_analysis": "Favourite, underdog and upset flag per match",
    "era_trends": "Trends per decade",
}

def gold_marts(silver: DataFrame) -> dict[str, DataFrame]:
    """The eight match marts, built lazily from conformed matches."""
    log_rows = team_match_log(silver)
    performance = mm.team_performance(log_rows)
    return {
        "team_performance": performance,
        "tournament_summary": mm.tournament_summary(silver),
        "head_to_head": mm.head_to_head(silver),
        "team_form": team_form(log_rows),
        "home_advantage": mm.home_advantage(silver),
        "stage_performance": mm.stage_performance(log_rows),
        "upset_analysis": mm.upset_analysis(silver, performance),
        "era_trends": mm.era_trends(silver),
    }


def data_dictionary(silver: DataFrame) -> DataFrame:
    """(table_name, column_name, data_type, is_key, total_rows, null_rows, description) of every mart's columns."""
    tables = []
    for name, mart in gold_marts(silver).items():
        mart = mart.withColumn("_gold_processed_at", F.current_timestamp())
        comments = column_comments(name)
        entries = [
            f"struct('{name}' AS table_name, '{c}' AS column_name, '{kind.upper()}' AS data_type, {c in MART_KEYS[name]} AS is_key, "
            f"count(1) AS total_rows, count_if(`{c}` IS NULL) AS null_rows, '{comments[c].replace(chr(39), chr(92) + chr(39))}' AS description)"
            for c, kind in mart.dtypes
        ]
        tables.append(mart.agg(F.expr(f"array({', '.join(entries)}) AS entries")).selectExpr("inline(entries)"))
    return reduce(DataFrame.unionByName, tables)


VIEW_SQL: dict[str, str] = {
    "match_features": """
        SELECT m.match_id, m.match_date, m.tournament_name, m.stage_name, m.home_team, m.away_team,
               m.home_goals, m.away_goals, h.result AS home_result,
               h.form_5_win_rate AS home_form_5_win_rate, h.form_10_win_rate AS home_form_10_win_rate,
               h.form_5_avg_goals_scored AS home_form_5_avg_goals, h.days_since_last_match AS home_days_rest,
               a.form_5_win_rate AS away_form_5_win_rate, a.form_10_win_rate AS away_form_10_win_rate,
               a.form_5_avg_goals_scored AS away_form_5_avg_goals, a.days_since_last_match AS away_days_rest,
               p.total_meetings, p.team_1_wins AS h2h_team1_wins, p.team_2_wins AS h2h_team2_wins
        FROM {db}.match_context m
        LEFT JOIN {db}.team_form h ON h.match_id = m.match_id AND h.is_home
        LEFT JOIN {db}.team_form a ON a.match_id = m.match_id AND NOT a.is_home
        LEFT JOIN {db}.head_to_head p
          ON p.team_1 <=> LEAST(m.home_team, m.away_team) AND p.team_2 <=> GREATEST(m.home_team, m.away_team)
    """,
    "team_rankings": """
        WITH rated AS (SELECT * FROM {db}.team_performance WHERE total_matches >= 5),
        rates AS (SELECT win_rate AS rate, count(1) AS teams FROM rated GROUP BY win_rate),
        goals AS (SELECT total_goals_scored AS scored, count(1) AS teams FROM rated GROUP BY total_goals_scored),
        rate_places AS (SELECT rate, CAST(1 + sum(teams) OVER (ORDER BY rate DESC) - teams AS INT) AS place FROM rates),
        goal_places AS (SELECT scored, CAST(1 + sum(teams) OVER (ORDER BY scored DESC) - teams AS INT) AS place FROM goals)
        SELECT rated.*, r.place AS win_rate_rank, g.place AS goals_rank
        FROM rated
        JOIN rate_places r ON rated.win_rate <=> r.rate
        JOIN goal_places g ON rated.total_goals_scored <=> g.scored
    """,
    "tournament_dashboard": """
        SELECT t.*, e.era, e.home_win_rate AS era_home_win_rate, e.close_match_rate AS era_close_match_rate
        FROM {db}.tournament_summary t
        LEFT JOIN {db}.era_trends e
          ON e.era = CONCAT(CAST(YEAR(t.start_date) - YEAR(t.start_date) % 10 AS STRING), 's')
    """,
}


def publish_views(spark: SparkSession, ctx: RunContext) -> list[str]:
    """Publish the three views over the gold marts."""
    db = ctx.database("gold")
    names = []
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {sql.format(db=db)}")
        names.append(f"{db}.{name}")
    return names


def publish_marts(spark: SparkSession, staged: Mapping[str, DataFrame], silver: DataFrame, ctx: RunContext) -> None:
    """Publish the marts in ``staged``, the matches that the views need, and the views over all marts."""
    for name, df in staged.items():
        publish_table(
            df,
            ctx.table("gold", name),
            mode=ctx.mode,
            keys=MART_KEYS[name],
            properties={"pitchline.run_id": ctx.run_id, "pitchline.run_at": ctx.now.isoformat(), "pitchline.mode": ctx.mode},
            table_comment=MART_COMMENTS[name],
            column_comments=column_comments(name),
        )
    context = silver.select(
        "match_id", "match_date", "tournament_name", "stage_name", "home_team", "away_team", "home_goals", "away_goals"
    )
    replace_table(context, ctx.table("gold", "match_context"))
    publish_views(spark, ctx)


@dataclass
class GoldRefresh:
    counts: DataFrame
    violations: DataFrame
    published: bool


def refresh_gold(spark: SparkSession, silver: DataFrame, ctx: RunContext, publish: bool = True) -> GoldRefresh:
    """Build the marts, check the gold contract on the staged marts, then publish them and the views."""
    fresh = freshness(silver, ctx.now, "_silver_processed_at", ctx.max_stale_hours)
    status = enforce_freshness(fresh, ctx.environment)
    if status != "fresh":
        log.warning("silver freshness: %s", status)
    stamp = F.expr(timestamp_sql(ctx.now))
    staged: dict[str, DataFrame] = {}
    for name, df in gold_marts(silver).items():
        staged[name] = stored(df.withColumn("_gold_processed_at", stamp), name)
    violations = gold_contract(staged)
    found = violations.collect()
    counts = {name: df.count() for name, df in staged.items()}
    published = False
    if publish and not found:
        publish_marts(spark, staged, silver, ctx)
        published = True
    elif publish:
        log.warning("gold contract failed with %d violations; marts left unchanged", len(found))
    rows = [(name, int(n)) for name, n in counts.items()]
    return GoldRefresh(spark.createDataFrame(rows, "table_name string, row_count bigint"), violations, published)


# ----------------------------------------------------------------------------- incremental


def refresh_team_form_table(spark: SparkSession, name: str, new_matches: DataFrame) -> DataFrame:
    """Extend a published form table with new conformed matches; merge on (team, match_id), no deletes."""
    from pitchline.operators.form import extend_team_form
    from pitchline.sources.sinks import upsert

    existing = spark.table(name)
    additions = extend_team_form(existing, team_match_log(new_matches)).select(*existing.columns)
    upsert(additions, name, ["team", "match_id"])
    return spark.table(name)
