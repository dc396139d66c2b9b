"""Quality checks on rows with known faults."""

from __future__ import annotations

from datetime import date

import pytest

from pitchline.operators.conform import silver_matches
from pitchline.operators.quality import QualityGateError, require_checks, silver_profile, table_checks
from tests.test_edge_cases import NOW, game, match_rows


def test_table_checks_find_repeats_nulls_and_negative_values(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 1, -2), (None, 1, -1), (None, 1, None)], "k string, n int, v int")
    report = table_checks(rows, "t", min_rows=5, not_null=["k", "n"], unique_keys=["k", "n"], non_negative=["n", "v"])
    got = {r["check"]: (r["passed"], r["detail"]) for r in report.collect()}
    assert got == {
        "row_count": (False, "4 rows, at least 5"),
        "no_nulls:k": (False, "2 nulls"),
        "no_nulls:n": (True, "0 nulls"),
        "no_duplicates:k,n": (False, "2 repeated keys"),
        "non_negative:n": (True, "0 negative values"),
        "non_negative:v": (False, "2 negative values"),
    }
    with pytest.raises(QualityGateError, match="2 repeated keys"):
        require_checks(report, "publishing")


def test_silver_profile_reports_each_fault(spark):
    games = [
        game(1, "M1", date(2000, 1, 1), "final", "A", "B", -1, 21),
        game(2, "M2", date(2030, 1, 1), "final", "A", "B", 1, None),
        game(3, "M3", None, "final", "A", "B", 1, 1),
    ]
    silver = silver_matches(match_rows(spark, games), NOW)
    profile = silver_profile(silver.unionByName(silver.filter("match_id = 'M3'")), date(2026, 1, 1))
    got = {r["check_name"]: (r["observed"], r["status"]) for r in profile.collect()}
    assert got["row_count"] == ("4", "INFO") and got["duplicate_match_ids"] == ("1", "WARN")
    assert got["null_match_date"][0] == "2" and got["null_away_goals"][0] == "1" and got["null_match_id"] == ("0", "PASS")
    assert got["negative_goals"] == ("1", "FAIL") and got["extreme_goals"] == ("1", "WARN") and got["future_dates"] == ("1", "FAIL")
    assert (got["min_date"][0], got["max_date"][0]) == ("2000-01-01", "2030-01-01")
