"""How far a model's inputs have moved away from the rows that it learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.sources.scratch import stored

#: Least share of an interval, so that empty ones give no infinite terms.
LEAST_SHARE = 0.0001


def feature_drift(rows: DataFrame, features: Sequence[str], intervals: int = 10) -> DataFrame:
    """Population stability index of every feature in each year of the ``test`` rows against ``train``.

    The intervals hold equal shares of the training rows. Everything is computed from the
    rows per distinct value, which are counted once. Without training rows ``train_mean``
    and ``psi`` are null.
    """
    pairs = ", ".join(f"struct('{c}' AS feature, CAST({c} AS DOUBLE) AS value)" for c in features)
    values = stored(
        rows.selectExpr("if(split = 'test', year(match_date), NULL) AS year", f"inline(array({pairs}))")
        .groupBy("year", "feature", "value")
        .agg(F.expr("count(1) AS n")),
        "feature_values",
    )
    train = values.filter("year IS NULL")
    ranked = train.selectExpr(
        "feature", "value",
        "sum(n) OVER (PARTITION BY feature ORDER BY value) AS upto", "sum(n) OVER (PARTITION BY feature) AS total",
    )
    limits = ranked.groupBy("feature").agg(
        F.expr("array(" + ", ".join(
            f"min(if({intervals} * upto >= {k} * total, value, NULL))" for k in range(1, intervals)) + ") AS limits")
    )
    placed = values.join(limits, "feature", "left").selectExpr("*", "size(filter(limits, l -> l < value)) AS place")
    shares = placed.groupBy("year", "feature").agg(
        F.expr("sum(n) AS year_rows"),
        F.expr("sum(value * n) / sum(n) AS mean"),
        F.expr("array(" + ", ".join(
            f"greatest(sum(if(place = {k}, n, 0)) / sum(n), {LEAST_SHARE}D)" for k in range(intervals)) + ") AS shares"),
    )
    learned = shares.filter("year IS NULL").selectExpr("feature", "mean AS train_mean", "shares AS p")
    return shares.filter("year IS NOT NULL").join(learned, "feature", "left").selectExpr(
        "year", "feature", "year_rows", "train_mean", "mean AS year_mean",
        "aggregate(zip_with(p, shares, (p, q) -> (q - p) * ln(q / p)), 0D, (a, b) -> a + b) AS psi",
    )
