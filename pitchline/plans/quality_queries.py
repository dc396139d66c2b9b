"""Cross-dataset quality reports and approximate summaries, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import approx
from pitchline.operators.quality import union_all
from pitchline.plans import team_queries as tq
from pitchline.sources.layouts import NATURAL_KEYS
from pitchline.sources.readers import read_dataset


def key_counts(df: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows, distinct key tuples (a null counting as a value) and repeats of one table."""
    key = "struct(" + ", ".join(keys) + ")"
    return df.agg(F.expr("count(1) AS total_rows"), F.expr(f"count(DISTINCT {key}) AS distinct_keys")).selectExpr(
        f"'{name}' AS table_name", "total_rows", "distinct_keys",
        "total_rows - distinct_keys AS duplicate_rows",
        "CASE WHEN total_rows = distinct_keys THEN 'PASS' ELSE 'FAIL' END AS status",
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct natural keys and repeated keys of every source dataset."""
    return union_all(
        [key_counts(read_dataset(spark, data_dir, name), name, keys) for name, keys in NATURAL_KEYS.items()]
    )


def distinct_players_by_era_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances and approximate distinct players per decade."""
    return approx.distinct_players_by_era(tq.source(spark, data_dir, "player_appearances"))


def goal_minute_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of goal minutes per match period."""
    return approx.minute_quartiles(tq.goal_flags(spark, data_dir))
