"""Hard negatives against brute force on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import hard_negatives
from crease.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, part string"


def brute(rows, positives=5, negatives=5):
    whole = {}
    for i, label, x, _ in rows:
        if None not in (i, label, x) and all(v is not None and np.isfinite(v) for v in x):
            whole[i] = label, [int(np.floor(256 * float(np.float32(v)))) for v in x] + [0] * (4 - len(x))
    out = set()
    for a in (i for i in whole if i % 10 == 0):
        score = {i: sum(p * q for p, q in zip(whole[a][1], x)) for i, (_, x) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == whole[a][0]][:positives]:
            hard = [i for i in order if whole[i][0] != whole[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 4)).round(1)
    vectors[100:220] = vectors[0]  # one vector many times over
    rows = [(int(i), int(rng.integers(3)), [float(v) for v in x], "x") for i, x in enumerate(vectors)]
    rows += [(1000, None, [1.0] * 4, "x"), (1010, 1, None, "x"), (1020, 1, [1.0, None, 0.0, 0.0], "x"),
             (1030, 1, [float("nan")] * 4, "x"), (1040, 1, [float("inf")] * 4, "x"), (1050, 1, [1.0], "x"),
             (1060, 1, [], "x"), (1070, 9, [0.5] * 4, "x"), (None, 1, [1.0] * 4, "x")]
    return rows


@pytest.mark.parametrize("block, most_values", [(4096, 1 << 21), (16, 60)])
def test_hard_negatives(spark, rows, block, most_values):
    vectors = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(6)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_rows=block,
                                most_values=most_values).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute(rows)


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(nothing, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 2, None, "x")], SCHEMA)
    assert mine_hard_negatives(alone, F.lit(True)).count() == 0
    assert mine_hard_negatives(alone, F.lit(False)).count() == 0


def test_far_blocks_stay_closed():
    """A zone map away from all windows is not reached, one around them is."""
    search = hard_negatives.Search(np.array([1]), np.array([0]), np.array([[10.0, -10.0]]), False,
                                   np.array([[80.0]]), np.array([[100.0]]), 5)
    assert list(search.reach(np.array([4, -6]), np.array([5, -4]))) == [0]
    assert not len(search.reach(np.array([6, -9]), np.array([9, -5])))
    assert not len(search.reach(np.array([-9, 1]), np.array([3, 9])))


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_moves_one_step_at_a_time(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    keys = hilbert_keys(cells, bits)
    walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
