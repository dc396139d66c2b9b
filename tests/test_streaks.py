"""Longest winning runs against a brute-force walk over each team's ordered matches."""

from __future__ import annotations

from itertools import groupby

from pitchline.plans import match_queries as q


def test_win_streaks_match_brute_force(spark, medium_dir):
    rows = q.team_match_log(spark, medium_dir).select("team", "match_id", "match_date", "is_home", "result").collect()
    expected = {}
    for team, games in groupby(sorted(rows, key=lambda r: (r["team"] or "", r["match_date"] is not None,
                                                           r["match_date"] or 0, r["match_id"], not r["is_home"])),
                               key=lambda r: r["team"]):
        games = list(games)
        best, runs, current = None, 0, []
        for g in games + [None]:
            if g is not None and g["result"] == "W":
                current.append(g)
                continue
            if current:
                runs += 1
                if best is None or len(current) > len(best):
                    best = current
            current = []
        if best:
            expected[team] = (len(best), best[0]["match_id"], best[-1]["match_id"], runs)
    got = {
        r["team"]: (r["longest_win_streak"], r["first_match_id"], r["last_match_id"], r["streaks"])
        for r in q.team_win_streaks(spark, medium_dir).collect()
    }
    assert got == expected
