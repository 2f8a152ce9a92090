"""Hard negatives against a brute-force version, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives as hn


def expected(rows, anchors):
    """Rows are (id, vector, label)."""
    ints = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and None not in v and all(map(math.isfinite, v))}
    score = {a: {i: sum(x * y for x, y in zip(ints[a][0], v)) for i, (v, _) in ints.items() if i != a} for a in ints if anchors(a)}
    out = []
    for a, scores in score.items():
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if ints[i][1] == ints[a][1]][:5]:
            fits = [i for i in ranked if ints[i][1] != ints[a][1] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(a, p, k, n, scores[p], scores[n]) for k, n in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 24, 9000])
def test_matches_brute_force(spark, block_bytes):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 20))
    vectors = [(centres[rng.integers(6)] + rng.normal(size=20) * rng.choice([0, 0.05, 0.5, 2])) / 5 for _ in range(700)]
    rows = [(int(i * 3 - 60), v.tolist(), int(rng.integers(4))) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5010, [1.0, None] * 10, 1), (5020, [math.nan] * 20, 1), (5030, [math.inf] * 20, 1), (None, [9.0] * 20, 1),
             (5040, [9.0] * 20, None), (5050, [0.5] * 7, 1), (5060, [], 2), (5070, [-0.001] * 20, 3)]
    table = spark.createDataFrame(rows + [rows[3]], "vec_id bigint, embedding array<float>, label int").repartition(6)
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0, block_bytes=block_bytes).collect()
    want = expected(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found)) == want and len(want) > 200


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], "vec_id bigint, embedding array<float>, label int")
    assert hn.hard_negatives(table, F.col("vec_id") == 0).count() == 0
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_bounds_never_exclude_a_score(spark):
    rng = np.random.default_rng(2)
    data = [(i, (rng.normal(size=32) + (i % 3) * 2).tolist(), 1, True) for i in range(200)]
    table = spark.createDataFrame(data, "vec_id bigint, embedding array<float>, label int, anchor boolean")
    schema = "vec_id bigint, label bigint, anchor boolean, vector binary, summary binary"
    held = hn._Vectors.read(table.mapInArrow(hn._summaries(256, 32), schema).toArrow(), 32)
    exact = held.exact @ held.exact.T
    for a in range(0, 200, 9):
        for r in range(200):
            one = np.array([exact[a, r]])
            assert len(hn._possible(held.part([a]), held.part([r]), one, one)[1]) == 1
    far = hn._possible(held.part([2]), held, np.array([exact.max() * 0.9]), np.array([np.inf]))[1]
    assert len(far) < 120
