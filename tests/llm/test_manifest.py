"""The Merkle manifest against a plain recursive version, on small made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from pitchline.llm.manifest import audit, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, found string, root string, tree int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    shown = [None if f is None else str(f) for f in fields]
    return digest(*["-" if f is None else f"{len(f.encode())}:{f}" for f in shown])


def climb(hashes: list[str], siblings: dict[int, list[str]]) -> str:
    """The root of ``hashes``; adds each leaf's siblings, level by level, to ``siblings``."""
    members = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = range(0, len(hashes), 8)
        for start in runs:
            run = hashes[start : start + 8]
            for slot in range(len(run)):
                for i in members[start + slot]:
                    siblings[i] += run[:slot] + run[slot + 1 :]
        members = [sum(members[s : s + 8], []) for s in runs]
        hashes = [digest(*hashes[s : s + 8]) for s in runs]
    return hashes[0]


def expected(rows) -> dict:
    out, trees = {}, {}
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        mine = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
        siblings = {i: [] for i in range(len(mine))}
        trees[lang] = mine, siblings, climb([leaf(*r[:5]) for r in mine], siblings)
    above = {i: [] for i in range(len(trees))}
    root = climb([t[2] for t in trees.values()], above)
    for i, (mine, siblings, subroot) in enumerate(trees.values()):
        for j, r in enumerate(mine):
            out[r[0]] = (leaf(*r[:5]), subroot, root, digest(*siblings[j], *above[i]))
    return out


def made_rows(langs: dict) -> list[tuple]:
    draw, rows = random.Random(4), []
    for lang, n in langs.items():
        rows += [(0, draw.choice(["web", None, "bücher"]), lang, draw.choice([None, 3, -7]), draw.choice([None, "", "Ab: é 😀", "x" * 5000])) for _ in range(n)]
    ids = draw.sample(range(-50, 10 * len(rows)), len(rows))
    return [(i, *r[1:], r[4] and r[4].lower(), "clash", 1) for i, r in zip(ids, rows)]


@pytest.mark.parametrize(
    "langs",
    [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 700, "de": 65, "": 64, None: 2, "é": 1, "z": 17, "Z": 3, "a": 1, "b": 2, "c": 513}],
)
def test_proofs_match_a_plain_version(spark, langs):
    rows = made_rows(langs)
    got = audit(spark.createDataFrame(rows, SCHEMA).repartition(4), {"text": "found"}).collect()
    want = expected(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want
    assert len(got) == len(rows)
    changed = {r[0] for r in rows if r[4] != r[5]}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_repeated_rows_and_missing_ids_are_leaves(spark):
    row = (None, "web", "en", 1, "a", "a", None, None)
    got = audit(spark.createDataFrame([row, row, (5, *row[1:]), (5, *row[1:4], "b", "b", None, None)], SCHEMA)).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    assert len({r.root for r in got}) == 1


def test_an_empty_table_has_no_proofs(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
