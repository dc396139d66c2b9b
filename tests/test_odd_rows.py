"""Every result with reference SQL, over the small copy of the tables with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from pitchline.plans import match_queries, model_queries, player_queries, quality_queries, team_queries
from pitchline.plans.reference_sql import MATCH_SQL, MODEL_SQL, PLAYER_SQL, QUALITY_SQL, TEAM_SQL
from tests.oracle import assert_matches_sql

CASES = [
    *[(match_queries, n, MATCH_SQL[n]) for n in sorted(MATCH_SQL)],
    *[(team_queries, n, TEAM_SQL[n]) for n in sorted(TEAM_SQL)],
    *[(player_queries, n, PLAYER_SQL[n]) for n in sorted(PLAYER_SQL)],
    *[(model_queries, n, MODEL_SQL[n]) for n in sorted(MODEL_SQL)],
    *[(quality_queries, n, QUALITY_SQL[n]) for n in sorted(QUALITY_SQL)],
]


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, odd_dir), odd_dir, sql)
