"""Entry points of the match analyses, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet dataset per source (``matches.parquet``, ...). Marts
are computed lazily from the feed; the jobs that publish (ingest, conform, gold
refresh, audit) write to the session catalog and the storage root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.labels import timestamp_sql
from pitchline.operators import match_marts as mm
from pitchline.operators.form import team_form as _team_form
from pitchline.operators.perspectives import team_match_log as _team_match_log
from pitchline.operators.quality import freshness, gold_contract, schema_drift
from pitchline.plans import matches as layers
from pitchline.plans.context import RunContext, default_context
from pitchline.sources.layouts import MATCHES
from pitchline.sources.readers import dataset_path, read_dataset, read_raw
from pitchline.sources.scratch import stored
from pitchline.sources.sinks import append_table, set_properties

HOT_TEAM_ID = "T-001"


def _ctx(spark: SparkSession) -> RunContext:
    return default_context(spark)


def _source(data_dir: str) -> str:
    return dataset_path(data_dir, "matches")


def silver(spark: SparkSession, data_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Conformed matches of a data folder, computed lazily."""
    return layers.conformed_matches(spark, _source(data_dir), ctx or _ctx(spark))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _team_match_log(silver(spark, data_dir))


# ----------------------------------------------------------------------------- layers


def match_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the match feed as bronze (drift report, quarantine, profile, contract, publish)."""
    return layers.land_match_feed(spark, _source(data_dir), _ctx(spark)).bronze


def match_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feed held back from bronze: unreadable or without a match id."""
    return layers.land_match_feed(spark, _source(data_dir), _ctx(spark)).quarantine


def match_silver_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bronze, then conform it into one clean row per match, gated and published."""
    ctx = _ctx(spark)
    landing = layers.land_match_feed(spark, _source(data_dir), ctx)
    return layers.conform_match_layer(spark, landing.bronze, ctx).silver


def match_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eight match marts and three views; one row count per mart; audit rows appended."""
    ctx = _ctx(spark)
    source = stored(silver(spark, data_dir, ctx), "silver_matches")
    result = layers.refresh_gold(spark, source, ctx)
    record_audit(spark, ctx, result, source)
    return result.counts


def gold_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the match marts with its type, key role, missing values and description."""
    return layers.data_dictionary(stored(silver(spark, data_dir), "silver_matches"))


def audit_rows(
    ctx: RunContext, counts: DataFrame, violations: DataFrame, staleness_hours: float | None
) -> DataFrame:
    """One audit row per table of a run: rows, violations and PASS / FAIL."""
    per_table = violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    j = counts.join(per_table, "table_name", "left")
    v = F.coalesce(F.col("violations"), F.lit(0)).cast("long")
    return j.select(
        F.lit(ctx.run_id).alias("run_id"),
        F.expr(timestamp_sql(ctx.now)).alias("run_at"),
        F.lit(ctx.mode).alias("mode"),
        "table_name",
        F.lit(staleness_hours).cast("double").alias("source_staleness_hours"),
        F.col("row_count").cast("long").alias("row_count"),
        v.alias("violations"),
        F.when(v == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def record_audit(spark: SparkSession, ctx: RunContext, result: layers.GoldRefresh, source: DataFrame) -> DataFrame:
    """Append the run's audit rows and stamp the audit table with the run."""
    age = freshness(source, ctx.now, "_silver_processed_at").collect()[0]["age_hours"]
    rows = audit_rows(ctx, result.counts, result.violations, age)
    name = ctx.table("gold", "run_audit")
    append_table(rows, name)
    set_properties(spark, name, {"pitchline.last_run_id": ctx.run_id, "pitchline.last_run_at": ctx.now.isoformat()})
    return spark.table(name).filter(F.col("run_id") == ctx.run_id)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full gold refresh and return the audit rows it appended."""
    ctx = _ctx(spark)
    src = stored(silver(spark, data_dir, ctx), "silver_matches")
    result = layers.refresh_gold(spark, src, ctx)
    return record_audit(spark, ctx, result, src)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unexpected columns of the match feed against its 37-column layout."""
    return schema_drift(spark, read_raw(spark, _source(data_dir)).columns, MATCHES)


def bronze_match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw match feed, all rows as read."""
    from pitchline.operators.quality import bronze_profile

    parsed, _ = layers.parse_match_feed(spark, _source(data_dir), _ctx(spark))
    return bronze_profile(parsed)


def silver_match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of conformed matches as of 2026-12-31."""
    from datetime import date

    from pitchline.operators.quality import silver_profile

    return silver_profile(silver(spark, data_dir), date(2026, 12, 31))


def bronze_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze contract rule over the landed match rows."""
    from pitchline.operators.quality import bronze_contract

    return bronze_contract(layers.bronze_rows(spark, _source(data_dir), _ctx(spark)))


def silver_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver contract rule over conformed matches against bronze."""
    from pitchline.operators.quality import silver_contract

    ctx = _ctx(spark)
    bronze = layers.bronze_rows(spark, _source(data_dir), ctx)
    return silver_contract(layers.silver_matches(bronze, ctx.now), bronze)


def gold_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold contract violation over the marts as built."""
    return gold_contract(layers.gold_marts(silver(spark, data_dir)))


# ----------------------------------------------------------------------------- marts


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match from both teams' perspectives."""
    return _log(spark, data_dir)


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career record per team."""
    return mm.team_performance(_log(spark, data_dir))


def tournament_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per tournament."""
    return mm.tournament_summary(silver(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of every unordered team pair."""
    return mm.head_to_head(silver(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-match form of every team in every match."""
    return _team_form(_log(spark, data_dir))


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model feature row per match with the pair's full head-to-head record."""
    s = silver(spark, data_dir)
    return mm.match_features(s, _team_form(_team_match_log(s)), mm.head_to_head(s))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free feature row per match: head-to-head over earlier meetings only."""
    s = silver(spark, data_dir)
    return mm.point_in_time_features(s, _team_form(_team_match_log(s)))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home advantage by era, stage and host country."""
    return mm.home_advantage(silver(spark, data_dir))


def home_advantage_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away win percentages per decade."""
    return mm.home_advantage_by_era(mm.home_advantage(silver(spark, data_dir)))


def stage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record per team and stage category."""
    return mm.stage_performance(_log(spark, data_dir))


def knockout_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten teams by knockout win rate."""
    return mm.knockout_specialists(mm.stage_performance(_log(spark, data_dir)))


def upset_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite, underdog and upset flag per match."""
    s = silver(spark, data_dir)
    return mm.upset_analysis(s, mm.team_performance(_team_match_log(s)))


def upset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upset counts and rates per gap bucket."""
    return mm.upset_summary(upset_analysis(spark, data_dir))


def era_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends per decade."""
    return mm.era_trends(silver(spark, data_dir))


def team_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with at least five matches ranked by win rate and goals."""
    return mm.team_rankings(mm.team_performance(_log(spark, data_dir)))


def tournament_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tournament rows with their decade's rates."""
    s = silver(spark, data_dir)
    return mm.tournament_dashboard(mm.tournament_summary(s), mm.era_trends(s))


def hot_team_name(spark: SparkSession, data_dir: str, team_id: str = HOT_TEAM_ID) -> str:
    """Current name of a team id in the teams dimension."""
    row = read_dataset(spark, data_dir, "teams").filter(F.col("team_id") == team_id).select("team_name").first()
    if row is None:
        raise LookupError(f"no team {team_id}")
    return row[0]


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ten form rows of the team with id T-001."""
    return mm.recent_form(team_form(spark, data_dir), hot_team_name(spark, data_dir))


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run of consecutive wins, with its first and last match."""
    from pitchline.operators.form import win_streaks

    return win_streaks(_log(spark, data_dir))
