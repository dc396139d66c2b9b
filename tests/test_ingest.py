"""Landing a CSV match feed: bronze rows, quarantine, contract gate and reruns."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pitchline.plans import matches as layers
from pitchline.plans.context import RunContext
from pitchline.sources.layouts import MATCHES


def _write_feed(folder, rows):
    names = [f.name for f in MATCHES.fields]
    path = os.path.join(folder, "matches.csv")
    with open(path, "w") as fh:
        fh.write(",".join(names) + "\n")
        for r in rows:
            fh.write(",".join("" if r.get(n) is None else str(r[n]) for n in names) + "\n")
    return path


def _row(key, mid, goals="1"):
    return {"key_id": key, "match_id": mid, "match_date": "2001-06-01", "home_team_name": "A", "away_team_name": "B",
            "home_team_score": goals, "away_team_score": 0, "tournament_name": "T"}


def test_csv_feed_lands_bronze_and_quarantine(spark, scratch):
    folder = os.path.join(scratch, f"feed-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    # Made-up feed rows: one without a match id and one with text in an integer column.
    rows = [_row(i, f"M{i}") for i in range(1, 950)] + [_row(950, None), _row(951, "M951", goals="x")]
    path = _write_feed(folder, rows)
    ctx = RunContext(root=os.path.join(scratch, "lake"), namespace=f"t{uuid.uuid4().hex[:8]}", now=datetime(2026, 1, 1))
    landing = layers.land_match_feed(spark, "file://" + path, ctx)
    assert landing.published
    assert spark.table(ctx.table("bronze", "matches")).count() == 949
    held = {r["key_id"]: r for r in spark.table(ctx.table("bronze", "matches_quarantine")).collect()}
    assert held[950]["reason"] == "null_match_id" and held[951]["reason"] == "unreadable"
    assert held[951]["_corrupt_record"] is not None
    hashes = landing.bronze.select("_row_hash").distinct().count()
    assert hashes == 949

    # A clean rerun empties the quarantine table; a too-small feed fails the gate and keeps bronze.
    clean = os.path.join(scratch, f"feed-{uuid.uuid4().hex[:8]}")
    os.makedirs(clean)
    small = _write_feed(clean, [_row(i, f"N{i}") for i in range(1, 10)])
    rerun = RunContext(root=ctx.root, namespace=ctx.namespace, now=datetime(2026, 1, 2))
    second = layers.land_match_feed(spark, "file://" + small, rerun)
    assert not second.published
    assert spark.table(ctx.table("bronze", "matches_quarantine")).count() == 0
    assert spark.table(ctx.table("bronze", "matches")).count() == 949
