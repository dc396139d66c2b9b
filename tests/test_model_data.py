"""Model input queries against their reference SQL."""

from __future__ import annotations

import pytest

from pitchline.plans import model_queries as q
from pitchline.plans.reference_sql import MODEL_SQL
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", sorted(MODEL_SQL))
def test_model_query_matches_reference_sql(spark, medium_dir, name):
    df = getattr(q, name)(spark, medium_dir)
    assert_matches_sql(df, medium_dir, MODEL_SQL[name])
