"""Hard negatives against a search of all rows, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pitchline.llm import hard_negatives as mined
from pitchline.llm import vector_tiles

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def expected(rows, every=5, positives=5, negatives=3):
    good = {
        i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(object), label)
        for i, v, label in rows
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v)
    }
    out = set()
    for a, (x, label) in good.items():
        if a % every:
            continue
        scores = sorted((-int(sum(x * y)), i, other) for i, (y, other) in good.items() if i != a and len(x) == len(y))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, r + 1, i, -p, -n) for r, (n, i) in enumerate(fits[:negatives])}
    return out


def made_vectors(size: int = 12) -> list[tuple]:
    """Made-up vectors: groups of near copies, very different lengths, ties, odd values and another size."""
    draw = np.random.default_rng(7)
    found = list(draw.normal(size=(150, size)) / np.sqrt(size))
    centre = np.abs(draw.normal(size=size))
    found += [centre + draw.normal(size=size) * 0.03 for _ in range(100)]
    found += [x * s for x, s in zip(draw.normal(size=(60, size)), np.logspace(-3, 2, 60))]
    found += [np.eye(size)[i % 3] for i in range(40)] + [np.zeros(size), -centre, np.ones(3), np.ones(3) * 2, np.ones(3)]
    values = [np.float32(x).tolist() for x in found] + [None, [], [None] * size, [float("nan")] * size, [float("-inf")] * size]
    labels = [None if i % 41 == 7 else int(draw.integers(4)) for i in range(len(values))]
    return [(int(i), v, label) for i, v, label in zip(draw.permutation(len(values)), values, labels)]


@pytest.mark.parametrize("page, tile", [(2048, 1 << 25), (16, 3000)])
def test_negatives_match_a_search_of_all_rows(spark, monkeypatch, page, tile):
    monkeypatch.setattr(mined, "PAGE", page)
    monkeypatch.setattr(vector_tiles, "TILE_BYTES", tile)
    rows = made_vectors()
    table = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in mined.hard_negatives(table, "vec_id % 5 = 0").collect()]
    assert set(got) == expected(rows) and len(got) == len(set(got))


def test_candidates_keep_every_vector_that_scores_enough():
    draw = np.random.default_rng(3)
    numbers = np.concatenate((draw.normal(size=(300, 6)) * 100, draw.normal(size=(100, 6)) * 5 + 200)).round()

    def bucket(x):
        lengths = np.sqrt((x**2).sum(axis=1))
        order = np.argsort(x / lengths[:, None], axis=0).T.astype(np.uint16)
        ids = np.arange(len(x)).tobytes()
        return mined.Bucket({"dims": 6, "ids": ids, "labels": ids, "lengths": lengths.tobytes(), "numbers": x.tobytes(), "sorted": order.tobytes()})

    anchors, others = bucket(numbers[::7].copy()), bucket(numbers)
    scores = anchors.numbers @ others.numbers.T
    for share in (0.3, 0.9, 0.99):
        needed = share * anchors.lengths * others.longest
        found = np.zeros(scores.shape, bool)
        for rows, columns in mined.candidates(anchors, others, needed):
            found[rows[:, None], columns if isinstance(columns, slice) else columns[None]] = True
        assert not ((scores >= needed[:, None]) & ~found).any()
    spread = found[anchors.ids * 7 < 300]  # the others lie in one group, which they are multiplied with
    assert spread.mean() < 0.1


def test_rows_that_share_an_id_count_once(spark):
    rows = [(0, [1.0, 0.0], 1)] * 2 + [(1, [1.0, 0.0], 1)] * 3 + [(2, [0.75, 0.0], 2)] * 2 + [(None, [0.75, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = mined.hard_negatives(table, "vec_id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 256, 192 * 256)]


def test_no_rows_or_no_anchors_give_nothing(spark):
    assert mined.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 5 = 0").collect() == []
    table = spark.createDataFrame([(1, [1.0], 0, None, None)], SCHEMA)
    assert mined.hard_negatives(table, "vec_id % 5 = 0").collect() == []
