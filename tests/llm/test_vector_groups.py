"""Near-duplicate vectors against all pairs in double precision, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pitchline.llm import vector_groups, vector_tiles
from pitchline.llm.vector_groups import near_vectors, quantised

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def expected(rows, alike=0.9):
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = {i: set() for i, _ in rows}
    for i, x in good.items():
        for j, y in good.items():
            if i < j and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= alike:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - reached)
            reached |= new
        out[i] = (len(links[i]), min(reached), min(reached) == i)
    return out


def made_vectors() -> list[tuple[int, list | None]]:
    """Made-up vectors: a large group of near copies, chains around the limit, other scales and sizes, and odd values."""
    draw = np.random.default_rng(2)
    centre = draw.normal(size=16)
    found = [centre + draw.normal(size=16) * 0.05 for _ in range(80)]
    for angle in np.arange(0, 4, 0.4505):  # next to each other the cosine is just above the limit
        found.append(np.concatenate(([np.cos(angle), np.sin(angle)], np.zeros(14))))
    for scale in (0.3, 0.45, 0.5, 0.55):
        found += [x + draw.normal(size=16) * scale for x in draw.normal(size=(25, 16)) for _ in range(2)]
    found += [centre * 1e-30, centre * 1e30, -centre, np.ones(3), np.ones(3) * 7, np.zeros(16)]
    found = [np.float32(x).tolist() for x in found]
    found += [None, [], [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    return [(int(i), x) for i, x in zip(draw.permutation(len(found)) * 3 - 40, found)]


@pytest.mark.parametrize("page, tile", [(2048, 1 << 25), (7, 2000)])
def test_groups_match_all_pairs(spark, monkeypatch, page, tile):
    monkeypatch.setattr(vector_groups, "PAGE", page)
    monkeypatch.setattr(vector_tiles, "TILE_BYTES", tile)
    monkeypatch.setattr(vector_groups, "ROWS", 16)
    rows = made_vectors()
    table = spark.createDataFrame([(i, x, None, "clash") for i, x in rows], SCHEMA).repartition(3)
    got = {r[0]: tuple(r[1:]) for r in near_vectors(table).collect()}
    assert got == expected(rows)


def test_codes_miss_a_vector_by_no_more_than_the_error():
    vectors = np.random.default_rng(1).normal(size=(200, 40)) * np.logspace(-5, 5, 200)[:, None]
    codes, steps, errors, lengths = quantised(vectors)
    missed = np.linalg.norm(vectors / lengths[:, None] - codes * steps[:, None], axis=1)
    assert (missed <= errors + 1e-12).all() and errors.max() < 0.05


def test_rows_that_share_an_id_are_one_vector(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (2, None), (3, [1.0, 0.1]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_vectors(table).collect())) == [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False)]


def test_an_empty_table_has_no_groups(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
