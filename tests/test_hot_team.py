"""Ordered windows where one made-up team plays half of all matches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitchline.operators import form, sequence
from pitchline.sources.scratch import stored


@pytest.fixture(scope="module")
def played():
    draw, rows = random.Random(2), []
    for i in range(3000):
        day = None if i % 50 == 0 else dt.date(1990, 1, 1) + dt.timedelta(days=draw.randrange(40))
        team = "hot" if i % 2 else f"team {i % 7}"
        rows.append((team, "AAA", f"M-{i:05d}", day, draw.choice("WDL"), draw.randrange(5), draw.randrange(5), True))
    return rows


@pytest.fixture(scope="module")
def team_matches(spark, played):
    columns = (
        "team string, team_code string, match_id string, match_date date, result string, goals_scored int, "
        "goals_conceded int, is_home boolean"
    )
    return spark.createDataFrame(played, columns).repartition(6)


def test_form_of_a_hot_team_matches_a_plain_loop(team_matches, played, monkeypatch):
    monkeypatch.setattr(sequence, "BLOCK", 50)
    got = {(r.team, r.match_id): r for r in form.team_form(team_matches).collect()}
    assert len(got) == len(played)
    history: dict[str, list] = {}
    for row in sorted(played, key=lambda r: (r[3] or dt.date.min, r[2])):
        past, found = history.setdefault(row[0], []), got[row[0], row[2]]
        assert found.team_match_number == len(past) + 1
        assert found.prev_result == (past[-1][4] if past else None)
        for n in (5, 10):
            last = past[-n:]
            assert found[f"form_{n}_matches"] == len(last)
            assert (found[f"form_{n}_wins"] or 0) == sum(r[4] == "W" for r in last)
            assert (found[f"form_{n}_goals_scored"] or 0) == sum(r[5] for r in last)
        past.append(row)


def test_a_hot_team_is_cut_into_pieces(team_matches, monkeypatch):
    written = []
    monkeypatch.setattr(sequence, "stored", lambda df, name: written.append(stored(df, name)) or written[-1])
    merge = "spark.sql.adaptive.coalescePartitions.enabled"  # so few rows would else end in one piece
    team_matches.sparkSession.conf.set(merge, "false")
    try:
        form.match_sequence(team_matches).count()
    finally:
        team_matches.sparkSession.conf.unset(merge)
    sizes = [r["count"] for r in written[0].where("team = 'hot'").groupBy("_piece").count().collect()]
    assert len(sizes) > 2 and max(sizes) < 1000
