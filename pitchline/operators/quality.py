"""Data-quality profiles, contracts and checks.

Every check over one table is a single aggregation that yields a one-row frame;
the rows of the report are produced from it with ``inline`` so the report stays a
lazy DataFrame. Only a gate (``require_pass``) brings the few report rows to the
driver. Expressions are Spark SQL text, handed over in one call per list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchline.functions.labels import quote, timestamp_sql
from pitchline.functions.numeric import pct_sql

PROFILE_SCHEMA = "table_name string, check_name string, observed string, status string"
RULE_SCHEMA = "rule string, passed boolean, detail string"
CHECK_SCHEMA = "df_name string, check string, passed boolean, detail string"
VIOLATION_SCHEMA = "kind string, table_name string, column_name string, count bigint"


class QualityGateError(RuntimeError):
    """A contract or check failed, so the write it guards was not made."""


class StaleSourceError(RuntimeError):
    """The newest source row is older than the staleness limit in production."""


def _agg(df: DataFrame, aggs: Sequence[str]) -> DataFrame:
    return df.agg(*[F.expr(a) for a in aggs])


def _rows(agg: DataFrame, entries: Sequence[Sequence[str]], schema: str) -> DataFrame:
    """Turn a one-row aggregate into report rows, one entry (a tuple of SQL values) per row."""
    fields = [(f.strip().split()[0], f.strip().split()[1]) for f in schema.split(",")]
    structs = [
        "named_struct(" + ", ".join(f"'{n}', CAST({v} AS {t})" for v, (n, t) in zip(values, fields)) + ")"
        for values in entries
    ]
    return agg.selectExpr(f"inline(array({', '.join(structs)}))")


def _null_grade(nulls: str, rows: str) -> str:
    """PASS when 0, WARN when below 5% of rows, FAIL otherwise."""
    return f"CASE WHEN {nulls} = 0 THEN 'PASS' WHEN {nulls} * 100 < {rows} * 5 THEN 'WARN' ELSE 'FAIL' END"


def _text(expr: str) -> str:
    return f"CAST({expr} AS STRING)"


# ----------------------------------------------------------------------------- schema drift


def schema_drift(spark: SparkSession, actual_columns: Sequence[str], layout: StructType) -> DataFrame:
    """Missing and unexpected columns of an input against a layout; ``_``-prefixed names ignored."""
    expected = [f.name for f in layout.fields if not f.name.startswith("_")]
    actual = [c for c in actual_columns if not c.startswith("_")]
    rows = [(c, "missing") for c in expected if c not in set(actual)]
    rows += [(c, "unexpected") for c in actual if c not in set(expected)]
    return spark.createDataFrame(rows, "column_name string, drift string")


# ----------------------------------------------------------------------------- bronze profile


BRONZE_CRITICAL = ("key_id", "match_id", "match_date", "home_team_name", "away_team_name", "result")


def bronze_profile(parsed: DataFrame, table_name: str = "bronze_matches") -> DataFrame:
    """Rows, corrupt rows, duplicate keys, date range and graded nulls of the raw match feed."""
    corrupt = "count(_corrupt_record)" if "_corrupt_record" in parsed.columns else "CAST(0 AS BIGINT)"
    agg = _agg(
        parsed,
        [
            "count(1) AS rows", f"{corrupt} AS corrupt", "count(DISTINCT key_id) AS distinct_keys",
            "min(match_date) AS min_date", "max(match_date) AS max_date",
            *[f"count_if({c} IS NULL) AS null_{c}" for c in BRONZE_CRITICAL],
        ],
    )
    t = quote(table_name)
    entries = [
        (t, "'row_count'", _text("rows"), "'INFO'"),
        (t, "'corrupt_rows'", _text("corrupt"), "'INFO'"),
        (t, "'duplicate_rows'", _text("rows - distinct_keys"),
         "CASE WHEN rows - distinct_keys = 0 THEN 'PASS' ELSE 'WARN' END"),
        (t, "'min_date'", _text("min_date"), "'INFO'"),
        (t, "'max_date'", _text("max_date"), "'INFO'"),
    ] + [(t, f"'null_{c}'", _text(f"null_{c}"), _null_grade(f"null_{c}", "rows")) for c in BRONZE_CRITICAL]
    return _rows(agg, entries, PROFILE_SCHEMA)


# ----------------------------------------------------------------------------- silver profile


SILVER_CRITICAL = ("match_id", "match_date", "home_team", "away_team", "home_goals", "away_goals", "winner")


def silver_profile(silver: DataFrame, today: date, table_name: str = "silver_matches") -> DataFrame:
    """Duplicates, graded nulls, negative and extreme goals and future dates of conformed matches."""
    agg = _agg(
        silver,
        [
            "count(1) AS rows", "count(DISTINCT match_id) AS distinct_ids",
            *[f"count_if({c} IS NULL) AS null_{c}" for c in SILVER_CRITICAL],
            "count_if(home_goals < 0) + count_if(away_goals < 0) AS negative",
            "count_if(home_goals > 20) + count_if(away_goals > 20) AS extreme",
            f"count_if(match_date > DATE '{today.isoformat()}') AS future",
            "min(match_date) AS min_date", "max(match_date) AS max_date",
        ],
    )
    t = quote(table_name)
    entries = [
        (t, "'row_count'", _text("rows"), "'INFO'"),
        (t, "'duplicate_match_ids'", _text("rows - distinct_ids"),
         "CASE WHEN rows - distinct_ids = 0 THEN 'PASS' ELSE 'WARN' END"),
        *[(t, f"'null_{c}'", _text(f"null_{c}"), _null_grade(f"null_{c}", "rows")) for c in SILVER_CRITICAL],
        (t, "'negative_goals'", _text("negative"), "CASE WHEN negative > 0 THEN 'FAIL' ELSE 'PASS' END"),
        (t, "'extreme_goals'", _text("extreme"), "CASE WHEN extreme > 0 THEN 'WARN' ELSE 'PASS' END"),
        (t, "'future_dates'", _text("future"), "CASE WHEN future > 0 THEN 'FAIL' ELSE 'PASS' END"),
        (t, "'min_date'", _text("min_date"), "'INFO'"),
        (t, "'max_date'", _text("max_date"), "'INFO'"),
    ]
    return _rows(agg, entries, PROFILE_SCHEMA)


def require_rows(profile: DataFrame) -> None:
    """Stop when a profile saw an empty input; every other finding only informs."""
    row = profile.filter("check_name = 'row_count'").select("observed").collect()
    if not row or int(row[0][0]) == 0:
        raise QualityGateError("input has no rows")


# ----------------------------------------------------------------------------- freshness


def freshness(
    df: DataFrame,
    now: datetime,
    ts_col: str = "_ingestion_timestamp",
    max_hours: float = 168,
) -> DataFrame:
    """One row: newest timestamp, its age in hours and 'fresh', 'stale' or 'no timestamp'."""
    spark = df.sparkSession
    if ts_col not in df.columns:
        return spark.createDataFrame(
            [(None, None, "no timestamp")], "newest timestamp, age_hours double, status string"
        )
    now_sql = timestamp_sql(now)
    limit_micros = int(round(max_hours * 3600 * 1_000_000))
    agg = _agg(df, [f"CAST(max({ts_col}) AS TIMESTAMP) AS newest"])
    return agg.selectExpr(
        "newest",
        f"CAST(unix_micros({now_sql}) - unix_micros(newest) AS DOUBLE) / 3.6e9 AS age_hours",
        f"CASE WHEN newest IS NULL THEN 'no timestamp' "
        f"WHEN unix_micros(newest) < unix_micros({now_sql}) - {limit_micros} THEN 'stale' ELSE 'fresh' END AS status",
    )


def enforce_freshness(report: DataFrame, environment: str) -> str:
    """Raise on a stale source in ``prod``; elsewhere return the status so callers can warn."""
    row = report.collect()[0]
    status = row["status"]
    if status == "stale" and environment == "prod":
        raise StaleSourceError(f"newest source row is {row['age_hours']:.1f} hours old")
    return status


# ----------------------------------------------------------------------------- bronze contract


BRONZE_REQUIRED = (
    "match_id", "match_date", "home_team_name", "away_team_name", "tournament_name", "stage_name",
    "stadium_name", "city_name", "country_name", "home_team_code", "away_team_code",
    "home_team_score", "away_team_score", "extra_time", "penalty_shootout",
    "home_team_score_penalties", "away_team_score_penalties", "key_id",
)
LINEAGE = ("_ingestion_timestamp", "_batch_id", "_row_hash")


def bronze_contract(bronze: DataFrame, min_rows: int = 900, min_year: int = 1930) -> DataFrame:
    """Rules of the bronze contract, one row each with ``passed`` and a detail text."""
    cols = set(bronze.columns)
    missing = [c for c in BRONZE_REQUIRED if c not in cols]
    lineage_missing = [c for c in LINEAGE if c not in cols]
    lineage_nulls = " + ".join([f"count_if({c} IS NULL)" for c in LINEAGE if c in cols] or ["CAST(0 AS BIGINT)"])
    agg = _agg(
        bronze,
        [
            "count(1) AS rows",
            ("count_if(match_id IS NULL)" if "match_id" in cols else "-1") + " AS null_ids",
            f"{lineage_nulls} AS lineage_nulls",
            ("min(match_date)" if "match_date" in cols else "CAST(NULL AS DATE)") + " AS min_date",
        ],
    )
    lineage_ok = "lineage_nulls = 0" if not lineage_missing else "FALSE"
    lineage_detail = (
        "format_string('%d null lineage values', lineage_nulls)"
        if not lineage_missing
        else quote("missing: " + ", ".join(lineage_missing))
    )
    entries = [
        ("'min_rows'", f"rows >= {min_rows}", f"format_string('%d rows, at least {min_rows} required', rows)"),
        ("'no_null_match_id'", "null_ids = 0", "format_string('%d rows with a null match_id', null_ids)"),
        ("'required_columns'", "TRUE" if not missing else "FALSE",
         quote("all present" if not missing else "missing: " + ", ".join(missing))),
        ("'lineage_populated'", lineage_ok, lineage_detail),
        ("'earliest_date'", f"coalesce(min_date IS NOT NULL AND year(min_date) >= {min_year}, FALSE)",
         "concat('earliest match_date ', coalesce(CAST(min_date AS STRING), 'none'))"),
    ]
    return _rows(agg, entries, RULE_SCHEMA)


# ----------------------------------------------------------------------------- silver contract


SILVER_REQUIRED = (
    "match_id", "match_date", "home_team", "away_team", "home_goals", "away_goals", "winner", "match_outcome",
)


def silver_contract(silver: DataFrame, bronze: DataFrame, min_kept_pct: int = 95) -> DataFrame:
    """Rules of the silver contract, checked against the bronze rows it came from."""
    null_any = " OR ".join(f"{c} IS NULL" for c in SILVER_REQUIRED)
    s = _agg(
        silver,
        [
            "count(1) AS rows",
            f"count_if({null_any}) AS null_rows",
            "count_if(match_outcome <> 'draw' AND (winner = 'Draw' OR winner IS NULL)) AS fake_winners",
            "count_if(home_goals < 0 OR home_goals > 20 OR away_goals < 0 OR away_goals > 20) AS out_of_range",
            "count(DISTINCT match_id) AS distinct_ids",
            "count_if(match_id IS NULL) AS null_ids",
            "count_if(_silver_processed_at IS NULL) AS no_stamp",
        ],
    )
    agg = s.crossJoin(_agg(bronze, ["count(1) AS bronze_rows"]))
    dup = "(rows - distinct_ids - CASE WHEN null_ids > 0 THEN null_ids - 1 ELSE 0 END)"
    entries = [
        ("'row_preservation'", f"rows * 100 >= bronze_rows * {min_kept_pct}",
         f"format_string('%d of %d bronze rows kept, at least {min_kept_pct}%% required', rows, bronze_rows)"),
        ("'no_nulls'", "null_rows = 0", "format_string('%d rows with a null required column', null_rows)"),
        ("'real_winner'", "fake_winners = 0", "format_string('%d decided matches without a winner', fake_winners)"),
        ("'goal_range'", "out_of_range = 0", "format_string('%d rows with goals outside 0-20', out_of_range)"),
        ("'unique_match_id'", f"{dup} = 0", f"format_string('%d repeated match_id rows', {dup})"),
        ("'processed_timestamp'", "no_stamp = 0", "format_string('%d rows without _silver_processed_at', no_stamp)"),
    ]
    return _rows(agg, entries, RULE_SCHEMA)


def require_pass(rules: DataFrame, what: str) -> None:
    """Raise unless every rule passed; the message lists each failed rule."""
    failed = rules.filter("NOT coalesce(passed, FALSE)").collect()
    if failed:
        raise QualityGateError(f"{what} failed: " + "; ".join(f"{r['rule']}: {r['detail']}" for r in failed))


# ----------------------------------------------------------------------------- gold contract


GOLD_DIMENSIONS: dict[str, tuple[str, ...]] = {
    "team_performance": ("team", "team_code"),
    "tournament_summary": ("tournament_name",),
    "head_to_head": ("team_1", "team_2"),
    "team_form": ("team", "match_id", "match_date"),
    "home_advantage": ("era", "stage_name"),
    "stage_performance": ("team", "stage_category"),
    "era_trends": ("era",),
}


def gold_contract(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of the gold contracts: nulls in dimensions, empty marts, leakage, rate range."""
    parts = []
    for name, df in marts.items():
        dims = GOLD_DIMENSIONS.get(name, ())
        aggs = ["count(1) AS _rows", *[f"count_if({c} IS NULL) AS _null_{c}" for c in dims]]
        t = quote(name)
        entries = [("'EMPTY'", t, "NULL", "CASE WHEN _rows = 0 THEN 1 ELSE 0 END")]
        entries += [("'NULLS'", t, quote(c), f"_null_{c}") for c in dims]
        if name == "team_form":
            aggs.append("count_if(team_match_number = 1 AND form_5_wins IS NOT NULL) AS _leak")
            entries.append(("'LEAKAGE'", t, "'form_5_wins'", "_leak"))
        if name == "team_performance":
            aggs.append("count_if(win_rate < 0 OR win_rate > 100) AS _range")
            entries.append(("'RANGE'", t, "'win_rate'", "_range"))
        parts.append(_rows(_agg(df, aggs), entries, VIOLATION_SCHEMA))
    return union_all(parts).filter("count > 0").selectExpr(
        "kind", "table_name", "column_name", "CAST(CASE WHEN kind = 'EMPTY' THEN 0 ELSE count END AS BIGINT) AS count"
    )


# ----------------------------------------------------------------------------- table checks


def table_checks(
    df: DataFrame,
    name: str,
    min_rows: int = 1,
    not_null: Sequence[str] = (),
    unique_keys: Sequence[str] | None = None,
    non_negative: Sequence[str] = (),
) -> DataFrame:
    """Row count, null, duplicate-key and non-negative checks of one table in one aggregation.

    A duplicate key is counted over whole key tuples, a null part counting as a value.
    """
    aggs = ["count(1) AS _rows"]
    aggs += [f"count_if({c} IS NULL) AS _null_{c}" for c in not_null]
    aggs += [f"count_if({c} < 0) AS _neg_{c}" for c in non_negative]
    if unique_keys:
        aggs.append(f"count(DISTINCT struct({', '.join(unique_keys)})) AS _distinct")
    n = quote(name)
    entries = [(n, "'row_count'", f"_rows >= {min_rows}", f"format_string('%d rows, at least {min_rows}', _rows)")]
    entries += [(n, f"'no_nulls:{c}'", f"_null_{c} = 0", f"format_string('%d nulls', _null_{c})") for c in not_null]
    if unique_keys:
        entries.append(
            (n, quote("no_duplicates:" + ",".join(unique_keys)), "_rows - _distinct = 0",
             "format_string('%d repeated keys', _rows - _distinct)")
        )
    entries += [
        (n, f"'non_negative:{c}'", f"_neg_{c} = 0", f"format_string('%d negative values', _neg_{c})")
        for c in non_negative
    ]
    return _rows(_agg(df, aggs), entries, CHECK_SCHEMA)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def require_checks(report: DataFrame, what: str) -> None:
    failed = report.filter("NOT passed").collect()
    if failed:
        raise QualityGateError(
            f"{what} blocked: " + "; ".join(f"{r['df_name']} {r['check']}: {r['detail']}" for r in failed)
        )


# ----------------------------------------------------------------------------- enrichment coverage


def enrichment_coverage(df: DataFrame, name: str, col: str = "position_code") -> DataFrame:
    """Rows that received an enrichment value against all rows."""
    return _agg(df, ["count(1) AS total_rows", f"count({col}) AS rows_with_position"]).selectExpr(
        f"{quote(name)} AS table_name", "total_rows", "rows_with_position",
        f"{pct_sql('rows_with_position', 'total_rows')} AS coverage_pct",
    )
