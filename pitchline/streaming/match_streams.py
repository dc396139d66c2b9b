"""Structured Streaming jobs over arriving match and goal files.

* ``ingest_match_stream`` lands each micro-batch into bronze and quarantine
  folders, one sub-folder per batch id written with overwrite, so a batch that is
  replayed after a failure replaces its own output: no row is lost or repeated.
* ``upsert_match_stream`` keeps the latest version of every match in streaming state, by
  match_id. A batch looks up only the matches that arrive with it, and never reads what
  earlier batches wrote. It adds the matches that it changed, each with the version that it
  replaced, and what they change in the teams' career counts, in folders named for the
  batch. Both follow from the state before the batch, so a batch that is replayed after a
  stop, wherever it stopped, writes the same rows again.
  ``current_matches`` and ``team_records`` read the two as tables.
* ``dedup_goal_stream`` flags goal events and drops repeated deliveries with a
  state entry for every key_id.

Progress is checkpointed under the given checkpoint folder; restarting with the
same folders resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from pitchline.functions.numeric import pct_sql
from pitchline.operators import match_marts as mm
from pitchline.operators.conform import conform_matches, derive_results
from pitchline.operators.lineage import add_lineage, row_hash_sql, split_quarantine
from pitchline.operators.perspectives import team_match_log
from pitchline.operators.team_marts import goal_flags
from pitchline.sources.layouts import GOALS, MATCHES
from pitchline.sources.readers import bind_layout

BATCH_COLUMN = "_batch"
REPLACED_COLUMN = "_replaced"
#: Keeps the microseconds of timestamps in versions held as text.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
MATCH_COLUMNS = [f.name for f in MATCHES.fields]


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream, columns bound by name to ``schema``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A folder written batch by batch, without its batch sub-folder column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def _with_lineage(rows: DataFrame, batch_id: str, keep_corrupt: bool) -> DataFrame:
    """Bind arriving rows to the match layout and add lineage (with the arriving file) and row hashes."""
    parsed = bind_layout(rows, MATCHES, keep_corrupt=keep_corrupt, carry=("_src",))
    stamped = add_lineage(parsed, batch_id, _now(), F.col("_src")).drop("_src")
    return stamped.selectExpr("*", f"{row_hash_sql(MATCH_COLUMNS)} AS _row_hash")


def _arriving_matches(spark: SparkSession, source_dir: str, max_files_per_trigger: int) -> DataFrame:
    stream = file_stream(spark, source_dir, MATCHES, max_files_per_trigger)
    return stream.selectExpr("*", "_metadata.file_path AS _src")


def _bronze_batch(batch: DataFrame, epoch: int, run_tag: str) -> DataFrame:
    return _with_lineage(batch, f"{run_tag}-{epoch}", keep_corrupt=True)


def ingest_match_stream(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    run_tag: str = "stream",
) -> StreamingQuery:
    """Land arriving match files into bronze and quarantine, one overwritten folder per batch."""

    def land(batch: DataFrame, epoch: int) -> None:
        staged = _bronze_batch(batch, epoch, run_tag).cache()
        try:
            clean, held = split_quarantine(staged)
            clean.write.mode("overwrite").parquet(f"{bronze_dir}/{BATCH_COLUMN}={epoch}")
            held.write.mode("overwrite").parquet(f"{quarantine_dir}/{BATCH_COLUMN}={epoch}")
        finally:
            staged.unpersist()

    stream = _arriving_matches(spark, source_dir, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _latest(versions: DataFrame) -> DataFrame:
    """The last version of every match among the rows of several batches."""
    columns = [c for c in versions.columns if c != BATCH_COLUMN]
    best = versions.groupBy("match_id").agg(F.expr(f"max_by(struct({', '.join(columns)}), {BATCH_COLUMN}) AS best"))
    return best.select("best.*")


def current_matches(spark: SparkSession, conformed_dir: str) -> DataFrame:
    """The conformed match table: one row per match, in its latest version."""
    return _latest(spark.read.parquet(conformed_dir).drop(REPLACED_COLUMN))


def keep_newest(key: tuple, arriving: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hold a match's version with the largest key_id; gives it with the one that it replaced, if it is new."""
    before = tuple(state.get) if state.exists else (None, None)
    newest = before
    for rows in arriving:
        largest = rows[rows["key_id"] == rows["key_id"].max()]
        found = int(largest["key_id"].iloc[0]), largest["version"].max()
        if newest[0] is None or found[0] > newest[0] or newest is not before and found > newest:
            newest = found
    if newest is not before:
        state.update(newest)
        yield pd.DataFrame({"version": [newest[1]], REPLACED_COLUMN: [before[1]]})


def upsert_match_stream(
    spark: SparkSession,
    source_dir: str,
    conformed_dir: str,
    team_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    run_tag: str = "stream",
) -> StreamingQuery:
    """Keep the conformed match table and team records current from arriving match files.

    A row replaces the stored version of its match only when its key_id is larger.
    """
    stream = _arriving_matches(spark, source_dir, max_files_per_trigger)
    bronze = _with_lineage(stream, run_tag, keep_corrupt=False).filter("match_id IS NOT NULL")
    bronze = bronze.select(*MATCH_COLUMNS, "_ingestion_timestamp", "_batch_id", "_row_hash")
    version = F.to_json(F.struct(*bronze.columns), JSON_OPTIONS)
    key = f"coalesce(key_id, {-(1 << 63)}) AS key_id"
    latest = bronze.select("match_id", F.expr(key), version.alias("version")).groupBy("match_id").applyInPandasWithState(
        keep_newest, f"version string, {REPLACED_COLUMN} string", "key_id long, version string", "update",
        GroupStateTimeout.NoTimeout,
    )

    def merge(batch: DataFrame, epoch: int) -> None:
        changed = _conformed(batch, "version", bronze.schema, REPLACED_COLUMN)
        changed.write.mode("overwrite").parquet(f"{conformed_dir}/{BATCH_COLUMN}={epoch}")
        write_team_changes(spark, conformed_dir, team_dir, epoch, bronze.schema)

    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _conformed(rows: DataFrame, column: str, schema: StructType, *carry: str) -> DataFrame:
    """The matches that ``column`` holds as text, conformed, with the columns ``carry``."""
    held = rows.select(F.from_json(column, schema, JSON_OPTIONS).alias("held"), *carry)
    return derive_results(conform_matches(held.select("held.*", *carry), _now(), carry), carry)


ADDITIVE = (
    "total_matches", "total_wins", "total_draws", "total_losses", "total_goals_scored", "total_goals_conceded",
    "home_matches", "home_wins", "away_matches", "away_wins",
)


def _contributions(matches: DataFrame, sign: int) -> DataFrame:
    """Each (team, code)'s additive career counts from some matches, multiplied by ``sign``."""
    counts = mm.team_performance(team_match_log(matches))
    return counts.selectExpr("team", "team_code", *[f"{sign} * {c} AS {c}" for c in ADDITIVE])


def write_team_changes(spark: SparkSession, conformed_dir: str, team_dir: str, epoch: int, schema: StructType) -> None:
    """Write what a batch changes in the career counts: its matches' counts minus those of the versions they replace.

    ``schema`` is that of a replaced version. Only the batch's own folder is read.
    """
    changed = spark.read.parquet(f"{conformed_dir}/{BATCH_COLUMN}={epoch}")
    replaced = _conformed(changed.filter(f"{REPLACED_COLUMN} IS NOT NULL"), REPLACED_COLUMN, schema)
    changes = _contributions(changed, 1).unionByName(_contributions(replaced, -1))
    changes.write.mode("overwrite").parquet(f"{team_dir}/{BATCH_COLUMN}={epoch}")


def team_records(spark: SparkSession, team_dir: str) -> DataFrame:
    """Career record per (team, code), summed over the changes of all batches; teams left without a match are dropped."""
    totals = spark.read.parquet(team_dir).groupBy("team", "team_code").agg(
        *[F.expr(f"CAST(sum({c}) AS BIGINT) AS {c}") for c in ADDITIVE]
    )
    return totals.filter("total_matches > 0").selectExpr(
        "team", "team_code", "total_matches", "total_wins", "total_draws", "total_losses",
        f"{pct_sql('total_wins', 'total_matches')} AS win_rate",
        "total_goals_scored", "total_goals_conceded", "total_goals_scored - total_goals_conceded AS goal_difference",
        "home_matches", "home_wins", "away_matches", "away_wins",
    )


def dedup_goal_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    source_schema: StructType,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Flag arriving goal events, keeping the first delivery of every key_id (exactly-once file sink)."""
    stream = file_stream(spark, source_dir, source_schema, max_files_per_trigger)
    flagged = goal_flags(bind_layout(stream, GOALS))
    return (
        flagged.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
