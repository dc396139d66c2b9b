"""Bring the match marts up to date after corrected match records arrive."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.labels import timestamp_sql
from pitchline.operators.changes import changed_values, row_changes
from pitchline.operators.conform import keep_latest, silver_matches
from pitchline.operators.quality import gold_contract
from pitchline.plans.context import RunContext
from pitchline.plans.matches import MATCH_SOURCE_COLUMNS, gold_marts, publish_marts
from pitchline.sources.scratch import intermediates, stored
from pitchline.sources.sinks import append_table, table_exists

log = logging.getLogger(__name__)

CHANGES = "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint"


@dataclass
class CorrectionRefresh:
    """``changes`` has one row per mart; ``published`` names the marts that were replaced."""

    changes: DataFrame
    corrected_values: int
    published: list[str]


def apply_corrections(spark: SparkSession, known: DataFrame, arrived: DataFrame, ctx: RunContext) -> CorrectionRefresh:
    """Rebuild the marts from ``known`` and ``arrived`` bronze rows and publish those that differ from their tables.

    A correction reaches rows of other matches too, such as later form and career rates, so
    every mart is built from all matches and compared with what ``known`` alone gives. Each corrected
    value of a match is added to the log table ``match_corrections``. If the gold contract fails,
    the published marts stay as they were; the next run that passes brings them up to date. A
    second run with the same corrections replaces no mart.
    """
    with intermediates(spark):
        return _apply(spark, known, arrived, replace(ctx, mode="full"))


def _is_current(spark: SparkSession, name: str, mart: DataFrame) -> bool:
    """Whether the published table holds exactly the rows of ``mart``; an earlier run may have left it behind."""
    if not table_exists(spark, name):
        return False
    published = spark.table(name)
    if not set(mart.columns) <= set(published.columns):
        return False
    changes = row_changes(published.select(*mart.columns), mart).first()
    return not changes["rows_removed"] and not changes["rows_added"]


def _apply(spark: SparkSession, known: DataFrame, arrived: DataFrame, ctx: RunContext) -> CorrectionRefresh:
    def latest(rows: DataFrame) -> DataFrame:
        return stored(keep_latest(rows.filter("match_id IS NOT NULL"), ["match_id"], "key_id"), "match_records")

    old, new = latest(known), latest(known.unionByName(arrived))
    compared = [c for c in MATCH_SOURCE_COLUMNS if c not in ("key_id", "match_id")]
    corrected = stored(changed_values(old, new, "match_id", compared), "corrected_values")
    silver = stored(silver_matches(new, ctx.now), "silver_matches")

    staged = {name: stored(mart, name) for name, mart in gold_marts(silver).items()}
    earlier = gold_marts(stored(silver_matches(old, ctx.now), "silver_matches"))
    changes = [(name, *row_changes(earlier[name], mart).first()) for name, mart in staged.items()]

    values = corrected.count()
    if values:
        run = corrected.selectExpr(f"'{ctx.run_id}' AS run_id", f"{timestamp_sql(ctx.now)} AS run_at", "*")
        append_table(run, ctx.table("gold", "match_corrections"))

    violations, outdated = gold_contract(staged).collect(), []
    if violations:
        log.warning("gold contract failed with %d violations; marts left unchanged", len(violations))
    else:
        outdated = [name for name, mart in staged.items() if not _is_current(spark, ctx.table("gold", name), mart)]
        if outdated or values:
            stamp = F.expr(timestamp_sql(ctx.now))
            publish_marts(spark, {n: staged[n].withColumn("_gold_processed_at", stamp) for n in outdated}, silver, ctx)
    return CorrectionRefresh(spark.createDataFrame(changes, CHANGES), values, outdated)
